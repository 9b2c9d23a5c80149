-- Per bureau credit: month range, number of months and the share of months in each status seen in the table.
WITH s AS (SELECT DISTINCT STATUS FROM bureau_balance WHERE STATUS IS NOT NULL),
c AS (
  SELECT SK_ID_BUREAU, min(MONTHS_BALANCE) AS mn, max(MONTHS_BALANCE) AS mx, count(*) AS n,
         count(*) FILTER (WHERE STATUS IS NULL) AS nn
  FROM bureau_balance GROUP BY SK_ID_BUREAU
),
k AS (SELECT SK_ID_BUREAU, STATUS, count(*) AS cnt FROM bureau_balance GROUP BY SK_ID_BUREAU, STATUS)
SELECT SK_ID_BUREAU, 'MONTHS_BALANCE_MIN' AS feature, mn::DOUBLE AS value FROM c
UNION ALL SELECT SK_ID_BUREAU, 'MONTHS_BALANCE_MAX', mx::DOUBLE FROM c
UNION ALL SELECT SK_ID_BUREAU, 'MONTHS_BALANCE_SIZE', n::DOUBLE FROM c
UNION ALL
SELECT c.SK_ID_BUREAU, 'STATUS_' || s.STATUS || '_MEAN', coalesce(k.cnt, 0)::DOUBLE / c.n
FROM c CROSS JOIN s LEFT JOIN k ON k.SK_ID_BUREAU = c.SK_ID_BUREAU AND k.STATUS = s.STATUS
UNION ALL SELECT SK_ID_BUREAU, 'STATUS_nan_MEAN', nn::DOUBLE / n FROM c
