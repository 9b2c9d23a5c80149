-- Instalment-loan snapshots per applicant: month and days-past-due statistics, row counts and status shares.
WITH s AS (SELECT DISTINCT NAME_CONTRACT_STATUS AS v FROM pos_cash_balance WHERE NAME_CONTRACT_STATUS IS NOT NULL),
c AS (
  SELECT SK_ID_CURR,
         max(MONTHS_BALANCE)::DOUBLE AS mb_max, avg(MONTHS_BALANCE) AS mb_mean, count(*)::DOUBLE AS n,
         max(SK_DPD)::DOUBLE AS dpd_max, avg(SK_DPD) AS dpd_mean,
         max(SK_DPD_DEF)::DOUBLE AS def_max, avg(SK_DPD_DEF) AS def_mean,
         count(*) FILTER (WHERE NAME_CONTRACT_STATUS IS NULL)::DOUBLE AS nn
  FROM pos_cash_balance GROUP BY SK_ID_CURR
),
k AS (SELECT SK_ID_CURR, NAME_CONTRACT_STATUS AS v, count(*) AS cnt FROM pos_cash_balance GROUP BY 1, 2)
SELECT SK_ID_CURR, 'POS_MONTHS_BALANCE_MAX' AS feature, mb_max AS value FROM c
UNION ALL SELECT SK_ID_CURR, 'POS_MONTHS_BALANCE_MEAN', mb_mean FROM c
UNION ALL SELECT SK_ID_CURR, 'POS_MONTHS_BALANCE_SIZE', n FROM c
UNION ALL SELECT SK_ID_CURR, 'POS_SK_DPD_MAX', dpd_max FROM c
UNION ALL SELECT SK_ID_CURR, 'POS_SK_DPD_MEAN', dpd_mean FROM c
UNION ALL SELECT SK_ID_CURR, 'POS_SK_DPD_DEF_MAX', def_max FROM c
UNION ALL SELECT SK_ID_CURR, 'POS_SK_DPD_DEF_MEAN', def_mean FROM c
UNION ALL SELECT SK_ID_CURR, 'POS_COUNT', n FROM c
UNION ALL
SELECT c.SK_ID_CURR, 'POS_NAME_CONTRACT_STATUS_' || s.v || '_MEAN', coalesce(k.cnt, 0)::DOUBLE / c.n
FROM c CROSS JOIN s LEFT JOIN k ON k.SK_ID_CURR = c.SK_ID_CURR AND k.v = s.v
UNION ALL SELECT SK_ID_CURR, 'POS_NAME_CONTRACT_STATUS_nan_MEAN', nn / n FROM c
