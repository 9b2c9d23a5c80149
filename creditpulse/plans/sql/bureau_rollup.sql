-- Bureau credits with their monthly-balance roll-up, per applicant: numeric statistics, category and status shares
-- overall, and numeric statistics of active and closed credits (null when there are none).
WITH bb AS (SELECT SK_ID_BUREAU, min(MONTHS_BALANCE) AS MONTHS_BALANCE_MIN, max(MONTHS_BALANCE) AS MONTHS_BALANCE_MAX, count(*) AS MONTHS_BALANCE_SIZE FROM bureau_balance GROUP BY SK_ID_BUREAU),
st AS (SELECT c.SK_ID_BUREAU, 'STATUS_' || s.v || '_MEAN' AS name, avg(CASE WHEN c.STATUS = s.v THEN 1.0 ELSE 0.0 END) AS share FROM bureau_balance c CROSS JOIN (SELECT DISTINCT STATUS AS v FROM bureau_balance WHERE STATUS IS NOT NULL) s GROUP BY c.SK_ID_BUREAU, s.v UNION ALL SELECT SK_ID_BUREAU, 'STATUS_nan_MEAN', avg(CASE WHEN STATUS IS NULL THEN 1.0 ELSE 0.0 END) FROM bureau_balance GROUP BY SK_ID_BUREAU),
b AS (SELECT bureau.*, bb.MONTHS_BALANCE_MIN, bb.MONTHS_BALANCE_MAX, bb.MONTHS_BALANCE_SIZE FROM bureau LEFT JOIN bb USING (SK_ID_BUREAU))
SELECT SK_ID_CURR, 'BURO_DAYS_CREDIT_MIN' AS feature, CASE WHEN isnan(min(DAYS_CREDIT::DOUBLE)) THEN NULL ELSE min(DAYS_CREDIT::DOUBLE) END AS value FROM b GROUP BY SK_ID_CURR
UNION ALL
SELECT SK_ID_CURR, 'BURO_DAYS_CREDIT_MAX' AS feature, CASE WHEN isnan(max(DAYS_CREDIT::DOUBLE)) THEN NULL ELSE max(DAYS_CREDIT::DOUBLE) END AS value FROM b GROUP BY SK_ID_CURR
UNION ALL
SELECT SK_ID_CURR, 'BURO_DAYS_CREDIT_MEAN' AS feature, CASE WHEN isnan(avg(DAYS_CREDIT::DOUBLE)) THEN NULL ELSE avg(DAYS_CREDIT::DOUBLE) END AS value FROM b GROUP BY SK_ID_CURR
UNION ALL
SELECT SK_ID_CURR, 'BURO_DAYS_CREDIT_VAR' AS feature, CASE WHEN isnan(var_samp(DAYS_CREDIT::DOUBLE)) THEN NULL ELSE var_samp(DAYS_CREDIT::DOUBLE) END AS value FROM b GROUP BY SK_ID_CURR
UNION ALL
SELECT SK_ID_CURR, 'BURO_DAYS_CREDIT_ENDDATE_MIN' AS feature, CASE WHEN isnan(min(DAYS_CREDIT_ENDDATE::DOUBLE)) THEN NULL ELSE min(DAYS_CREDIT_ENDDATE::DOUBLE) END AS value FROM b GROUP BY SK_ID_CURR
UNION ALL
SELECT SK_ID_CURR, 'BURO_DAYS_CREDIT_ENDDATE_MAX' AS feature, CASE WHEN isnan(max(DAYS_CREDIT_ENDDATE::DOUBLE)) THEN NULL ELSE max(DAYS_CREDIT_ENDDATE::DOUBLE) END AS value FROM b GROUP BY SK_ID_CURR
UNION ALL
SELECT SK_ID_CURR, 'BURO_DAYS_CREDIT_ENDDATE_MEAN' AS feature, CASE WHEN isnan(avg(DAYS_CREDIT_ENDDATE::DOUBLE)) THEN NULL ELSE avg(DAYS_CREDIT_ENDDATE::DOUBLE) END AS value FROM b GROUP BY SK_ID_CURR
UNION ALL
SELECT SK_ID_CURR, 'BURO_DAYS_CREDIT_UPDATE_MEAN' AS feature, CASE WHEN isnan(avg(DAYS_CREDIT_UPDATE::DOUBLE)) THEN NULL ELSE avg(DAYS_CREDIT_UPDATE::DOUBLE) END AS value FROM b GROUP BY SK_ID_CURR
UNION ALL
SELECT SK_ID_CURR, 'BURO_CREDIT_DAY_OVERDUE_MAX' AS feature, CASE WHEN isnan(max(CREDIT_DAY_OVERDUE::DOUBLE)) THEN NULL ELSE max(CREDIT_DAY_OVERDUE::DOUBLE) END AS value FROM b GROUP BY SK_ID_CURR
UNION ALL
SELECT SK_ID_CURR, 'BURO_CREDIT_DAY_OVERDUE_MEAN' AS feature, CASE WHEN isnan(avg(CREDIT_DAY_OVERDUE::DOUBLE)) THEN NULL ELSE avg(CREDIT_DAY_OVERDUE::DOUBLE) END AS value FROM b GROUP BY SK_ID_CURR
UNION ALL
SELECT SK_ID_CURR, 'BURO_AMT_CREDIT_MAX_OVERDUE_MEAN' AS feature, CASE WHEN isnan(avg(AMT_CREDIT_MAX_OVERDUE::DOUBLE)) THEN NULL ELSE avg(AMT_CREDIT_MAX_OVERDUE::DOUBLE) END AS value FROM b GROUP BY SK_ID_CURR
UNION ALL
SELECT SK_ID_CURR, 'BURO_AMT_CREDIT_SUM_MAX' AS feature, CASE WHEN isnan(max(AMT_CREDIT_SUM::DOUBLE)) THEN NULL ELSE max(AMT_CREDIT_SUM::DOUBLE) END AS value FROM b GROUP BY SK_ID_CURR
UNION ALL
SELECT SK_ID_CURR, 'BURO_AMT_CREDIT_SUM_MEAN' AS feature, CASE WHEN isnan(avg(AMT_CREDIT_SUM::DOUBLE)) THEN NULL ELSE avg(AMT_CREDIT_SUM::DOUBLE) END AS value FROM b GROUP BY SK_ID_CURR
UNION ALL
SELECT SK_ID_CURR, 'BURO_AMT_CREDIT_SUM_SUM' AS feature, CASE WHEN isnan(sum(AMT_CREDIT_SUM::DOUBLE)) THEN NULL ELSE coalesce(sum(AMT_CREDIT_SUM::DOUBLE), 0.0) END AS value FROM b GROUP BY SK_ID_CURR
UNION ALL
SELECT SK_ID_CURR, 'BURO_AMT_CREDIT_SUM_DEBT_MAX' AS feature, CASE WHEN isnan(max(AMT_CREDIT_SUM_DEBT::DOUBLE)) THEN NULL ELSE max(AMT_CREDIT_SUM_DEBT::DOUBLE) END AS value FROM b GROUP BY SK_ID_CURR
UNION ALL
SELECT SK_ID_CURR, 'BURO_AMT_CREDIT_SUM_DEBT_MEAN' AS feature, CASE WHEN isnan(avg(AMT_CREDIT_SUM_DEBT::DOUBLE)) THEN NULL ELSE avg(AMT_CREDIT_SUM_DEBT::DOUBLE) END AS value FROM b GROUP BY SK_ID_CURR
UNION ALL
SELECT SK_ID_CURR, 'BURO_AMT_CREDIT_SUM_DEBT_SUM' AS feature, CASE WHEN isnan(sum(AMT_CREDIT_SUM_DEBT::DOUBLE)) THEN NULL ELSE coalesce(sum(AMT_CREDIT_SUM_DEBT::DOUBLE), 0.0) END AS value FROM b GROUP BY SK_ID_CURR
UNION ALL
SELECT SK_ID_CURR, 'BURO_AMT_CREDIT_SUM_OVERDUE_MEAN' AS feature, CASE WHEN isnan(avg(AMT_CREDIT_SUM_OVERDUE::DOUBLE)) THEN NULL ELSE avg(AMT_CREDIT_SUM_OVERDUE::DOUBLE) END AS value FROM b GROUP BY SK_ID_CURR
UNION ALL
SELECT SK_ID_CURR, 'BURO_AMT_CREDIT_SUM_LIMIT_MEAN' AS feature, CASE WHEN isnan(avg(AMT_CREDIT_SUM_LIMIT::DOUBLE)) THEN NULL ELSE avg(AMT_CREDIT_SUM_LIMIT::DOUBLE) END AS value FROM b GROUP BY SK_ID_CURR
UNION ALL
SELECT SK_ID_CURR, 'BURO_AMT_CREDIT_SUM_LIMIT_SUM' AS feature, CASE WHEN isnan(sum(AMT_CREDIT_SUM_LIMIT::DOUBLE)) THEN NULL ELSE coalesce(sum(AMT_CREDIT_SUM_LIMIT::DOUBLE), 0.0) END AS value FROM b GROUP BY SK_ID_CURR
UNION ALL
SELECT SK_ID_CURR, 'BURO_AMT_ANNUITY_MAX' AS feature, CASE WHEN isnan(max(AMT_ANNUITY::DOUBLE)) THEN NULL ELSE max(AMT_ANNUITY::DOUBLE) END AS value FROM b GROUP BY SK_ID_CURR
UNION ALL
SELECT SK_ID_CURR, 'BURO_AMT_ANNUITY_MEAN' AS feature, CASE WHEN isnan(avg(AMT_ANNUITY::DOUBLE)) THEN NULL ELSE avg(AMT_ANNUITY::DOUBLE) END AS value FROM b GROUP BY SK_ID_CURR
UNION ALL
SELECT SK_ID_CURR, 'BURO_CNT_CREDIT_PROLONG_SUM' AS feature, CASE WHEN isnan(sum(CNT_CREDIT_PROLONG::DOUBLE)) THEN NULL ELSE coalesce(sum(CNT_CREDIT_PROLONG::DOUBLE), 0.0) END AS value FROM b GROUP BY SK_ID_CURR
UNION ALL
SELECT SK_ID_CURR, 'BURO_MONTHS_BALANCE_MIN_MIN' AS feature, CASE WHEN isnan(min(MONTHS_BALANCE_MIN::DOUBLE)) THEN NULL ELSE min(MONTHS_BALANCE_MIN::DOUBLE) END AS value FROM b GROUP BY SK_ID_CURR
UNION ALL
SELECT SK_ID_CURR, 'BURO_MONTHS_BALANCE_MAX_MAX' AS feature, CASE WHEN isnan(max(MONTHS_BALANCE_MAX::DOUBLE)) THEN NULL ELSE max(MONTHS_BALANCE_MAX::DOUBLE) END AS value FROM b GROUP BY SK_ID_CURR
UNION ALL
SELECT SK_ID_CURR, 'BURO_MONTHS_BALANCE_SIZE_MEAN' AS feature, CASE WHEN isnan(avg(MONTHS_BALANCE_SIZE::DOUBLE)) THEN NULL ELSE avg(MONTHS_BALANCE_SIZE::DOUBLE) END AS value FROM b GROUP BY SK_ID_CURR
UNION ALL
SELECT SK_ID_CURR, 'BURO_MONTHS_BALANCE_SIZE_SUM' AS feature, CASE WHEN isnan(sum(MONTHS_BALANCE_SIZE::DOUBLE)) THEN NULL ELSE coalesce(sum(MONTHS_BALANCE_SIZE::DOUBLE), 0.0) END AS value FROM b GROUP BY SK_ID_CURR
UNION ALL
SELECT r.SK_ID_CURR, 'BURO_CREDIT_ACTIVE_' || l.v || '_MEAN', avg(CASE WHEN r.CREDIT_ACTIVE = l.v THEN 1.0 ELSE 0.0 END) FROM b r CROSS JOIN (SELECT DISTINCT CREDIT_ACTIVE AS v FROM b WHERE CREDIT_ACTIVE IS NOT NULL) l GROUP BY r.SK_ID_CURR, l.v
UNION ALL
SELECT SK_ID_CURR, 'BURO_CREDIT_ACTIVE_nan_MEAN', avg(CASE WHEN CREDIT_ACTIVE IS NULL THEN 1.0 ELSE 0.0 END) FROM b GROUP BY SK_ID_CURR
UNION ALL
SELECT r.SK_ID_CURR, 'BURO_CREDIT_CURRENCY_' || l.v || '_MEAN', avg(CASE WHEN r.CREDIT_CURRENCY = l.v THEN 1.0 ELSE 0.0 END) FROM b r CROSS JOIN (SELECT DISTINCT CREDIT_CURRENCY AS v FROM b WHERE CREDIT_CURRENCY IS NOT NULL) l GROUP BY r.SK_ID_CURR, l.v
UNION ALL
SELECT SK_ID_CURR, 'BURO_CREDIT_CURRENCY_nan_MEAN', avg(CASE WHEN CREDIT_CURRENCY IS NULL THEN 1.0 ELSE 0.0 END) FROM b GROUP BY SK_ID_CURR
UNION ALL
SELECT r.SK_ID_CURR, 'BURO_CREDIT_TYPE_' || l.v || '_MEAN', avg(CASE WHEN r.CREDIT_TYPE = l.v THEN 1.0 ELSE 0.0 END) FROM b r CROSS JOIN (SELECT DISTINCT CREDIT_TYPE AS v FROM b WHERE CREDIT_TYPE IS NOT NULL) l GROUP BY r.SK_ID_CURR, l.v
UNION ALL
SELECT SK_ID_CURR, 'BURO_CREDIT_TYPE_nan_MEAN', avg(CASE WHEN CREDIT_TYPE IS NULL THEN 1.0 ELSE 0.0 END) FROM b GROUP BY SK_ID_CURR
UNION ALL
SELECT b.SK_ID_CURR, 'BURO_' || n.name || '_MEAN', avg(st.share) FROM b CROSS JOIN (SELECT DISTINCT name FROM st) n LEFT JOIN st ON st.SK_ID_BUREAU = b.SK_ID_BUREAU AND st.name = n.name GROUP BY b.SK_ID_CURR, n.name
UNION ALL
SELECT SK_ID_CURR, 'ACTIVE_DAYS_CREDIT_MIN' AS feature, CASE WHEN isnan(min(DAYS_CREDIT::DOUBLE) FILTER (WHERE CREDIT_ACTIVE = 'Active')) THEN NULL ELSE min(DAYS_CREDIT::DOUBLE) FILTER (WHERE CREDIT_ACTIVE = 'Active') END AS value FROM b GROUP BY SK_ID_CURR
UNION ALL
SELECT SK_ID_CURR, 'ACTIVE_DAYS_CREDIT_MAX' AS feature, CASE WHEN isnan(max(DAYS_CREDIT::DOUBLE) FILTER (WHERE CREDIT_ACTIVE = 'Active')) THEN NULL ELSE max(DAYS_CREDIT::DOUBLE) FILTER (WHERE CREDIT_ACTIVE = 'Active') END AS value FROM b GROUP BY SK_ID_CURR
UNION ALL
SELECT SK_ID_CURR, 'ACTIVE_DAYS_CREDIT_MEAN' AS feature, CASE WHEN isnan(avg(DAYS_CREDIT::DOUBLE) FILTER (WHERE CREDIT_ACTIVE = 'Active')) THEN NULL ELSE avg(DAYS_CREDIT::DOUBLE) FILTER (WHERE CREDIT_ACTIVE = 'Active') END AS value FROM b GROUP BY SK_ID_CURR
UNION ALL
SELECT SK_ID_CURR, 'ACTIVE_DAYS_CREDIT_VAR' AS feature, CASE WHEN isnan(var_samp(DAYS_CREDIT::DOUBLE) FILTER (WHERE CREDIT_ACTIVE = 'Active')) THEN NULL ELSE var_samp(DAYS_CREDIT::DOUBLE) FILTER (WHERE CREDIT_ACTIVE = 'Active') END AS value FROM b GROUP BY SK_ID_CURR
UNION ALL
SELECT SK_ID_CURR, 'ACTIVE_DAYS_CREDIT_ENDDATE_MIN' AS feature, CASE WHEN isnan(min(DAYS_CREDIT_ENDDATE::DOUBLE) FILTER (WHERE CREDIT_ACTIVE = 'Active')) THEN NULL ELSE min(DAYS_CREDIT_ENDDATE::DOUBLE) FILTER (WHERE CREDIT_ACTIVE = 'Active') END AS value FROM b GROUP BY SK_ID_CURR
UNION ALL
SELECT SK_ID_CURR, 'ACTIVE_DAYS_CREDIT_ENDDATE_MAX' AS feature, CASE WHEN isnan(max(DAYS_CREDIT_ENDDATE::DOUBLE) FILTER (WHERE CREDIT_ACTIVE = 'Active')) THEN NULL ELSE max(DAYS_CREDIT_ENDDATE::DOUBLE) FILTER (WHERE CREDIT_ACTIVE = 'Active') END AS value FROM b GROUP BY SK_ID_CURR
UNION ALL
SELECT SK_ID_CURR, 'ACTIVE_DAYS_CREDIT_ENDDATE_MEAN' AS feature, CASE WHEN isnan(avg(DAYS_CREDIT_ENDDATE::DOUBLE) FILTER (WHERE CREDIT_ACTIVE = 'Active')) THEN NULL ELSE avg(DAYS_CREDIT_ENDDATE::DOUBLE) FILTER (WHERE CREDIT_ACTIVE = 'Active') END AS value FROM b GROUP BY SK_ID_CURR
UNION ALL
SELECT SK_ID_CURR, 'ACTIVE_DAYS_CREDIT_UPDATE_MEAN' AS feature, CASE WHEN isnan(avg(DAYS_CREDIT_UPDATE::DOUBLE) FILTER (WHERE CREDIT_ACTIVE = 'Active')) THEN NULL ELSE avg(DAYS_CREDIT_UPDATE::DOUBLE) FILTER (WHERE CREDIT_ACTIVE = 'Active') END AS value FROM b GROUP BY SK_ID_CURR
UNION ALL
SELECT SK_ID_CURR, 'ACTIVE_CREDIT_DAY_OVERDUE_MAX' AS feature, CASE WHEN isnan(max(CREDIT_DAY_OVERDUE::DOUBLE) FILTER (WHERE CREDIT_ACTIVE = 'Active')) THEN NULL ELSE max(CREDIT_DAY_OVERDUE::DOUBLE) FILTER (WHERE CREDIT_ACTIVE = 'Active') END AS value FROM b GROUP BY SK_ID_CURR
UNION ALL
SELECT SK_ID_CURR, 'ACTIVE_CREDIT_DAY_OVERDUE_MEAN' AS feature, CASE WHEN isnan(avg(CREDIT_DAY_OVERDUE::DOUBLE) FILTER (WHERE CREDIT_ACTIVE = 'Active')) THEN NULL ELSE avg(CREDIT_DAY_OVERDUE::DOUBLE) FILTER (WHERE CREDIT_ACTIVE = 'Active') END AS value FROM b GROUP BY SK_ID_CURR
UNION ALL
SELECT SK_ID_CURR, 'ACTIVE_AMT_CREDIT_MAX_OVERDUE_MEAN' AS feature, CASE WHEN isnan(avg(AMT_CREDIT_MAX_OVERDUE::DOUBLE) FILTER (WHERE CREDIT_ACTIVE = 'Active')) THEN NULL ELSE avg(AMT_CREDIT_MAX_OVERDUE::DOUBLE) FILTER (WHERE CREDIT_ACTIVE = 'Active') END AS value FROM b GROUP BY SK_ID_CURR
UNION ALL
SELECT SK_ID_CURR, 'ACTIVE_AMT_CREDIT_SUM_MAX' AS feature, CASE WHEN isnan(max(AMT_CREDIT_SUM::DOUBLE) FILTER (WHERE CREDIT_ACTIVE = 'Active')) THEN NULL ELSE max(AMT_CREDIT_SUM::DOUBLE) FILTER (WHERE CREDIT_ACTIVE = 'Active') END AS value FROM b GROUP BY SK_ID_CURR
UNION ALL
SELECT SK_ID_CURR, 'ACTIVE_AMT_CREDIT_SUM_MEAN' AS feature, CASE WHEN isnan(avg(AMT_CREDIT_SUM::DOUBLE) FILTER (WHERE CREDIT_ACTIVE = 'Active')) THEN NULL ELSE avg(AMT_CREDIT_SUM::DOUBLE) FILTER (WHERE CREDIT_ACTIVE = 'Active') END AS value FROM b GROUP BY SK_ID_CURR
UNION ALL
SELECT SK_ID_CURR, 'ACTIVE_AMT_CREDIT_SUM_SUM' AS feature, CASE WHEN count(*) FILTER (WHERE CREDIT_ACTIVE = 'Active') > 0 THEN CASE WHEN isnan(sum(AMT_CREDIT_SUM::DOUBLE) FILTER (WHERE CREDIT_ACTIVE = 'Active')) THEN NULL ELSE coalesce(sum(AMT_CREDIT_SUM::DOUBLE) FILTER (WHERE CREDIT_ACTIVE = 'Active'), 0.0) END END AS value FROM b GROUP BY SK_ID_CURR
UNION ALL
SELECT SK_ID_CURR, 'ACTIVE_AMT_CREDIT_SUM_DEBT_MAX' AS feature, CASE WHEN isnan(max(AMT_CREDIT_SUM_DEBT::DOUBLE) FILTER (WHERE CREDIT_ACTIVE = 'Active')) THEN NULL ELSE max(AMT_CREDIT_SUM_DEBT::DOUBLE) FILTER (WHERE CREDIT_ACTIVE = 'Active') END AS value FROM b GROUP BY SK_ID_CURR
UNION ALL
SELECT SK_ID_CURR, 'ACTIVE_AMT_CREDIT_SUM_DEBT_MEAN' AS feature, CASE WHEN isnan(avg(AMT_CREDIT_SUM_DEBT::DOUBLE) FILTER (WHERE CREDIT_ACTIVE = 'Active')) THEN NULL ELSE avg(AMT_CREDIT_SUM_DEBT::DOUBLE) FILTER (WHERE CREDIT_ACTIVE = 'Active') END AS value FROM b GROUP BY SK_ID_CURR
UNION ALL
SELECT SK_ID_CURR, 'ACTIVE_AMT_CREDIT_SUM_DEBT_SUM' AS feature, CASE WHEN count(*) FILTER (WHERE CREDIT_ACTIVE = 'Active') > 0 THEN CASE WHEN isnan(sum(AMT_CREDIT_SUM_DEBT::DOUBLE) FILTER (WHERE CREDIT_ACTIVE = 'Active')) THEN NULL ELSE coalesce(sum(AMT_CREDIT_SUM_DEBT::DOUBLE) FILTER (WHERE CREDIT_ACTIVE = 'Active'), 0.0) END END AS value FROM b GROUP BY SK_ID_CURR
UNION ALL
SELECT SK_ID_CURR, 'ACTIVE_AMT_CREDIT_SUM_OVERDUE_MEAN' AS feature, CASE WHEN isnan(avg(AMT_CREDIT_SUM_OVERDUE::DOUBLE) FILTER (WHERE CREDIT_ACTIVE = 'Active')) THEN NULL ELSE avg(AMT_CREDIT_SUM_OVERDUE::DOUBLE) FILTER (WHERE CREDIT_ACTIVE = 'Active') END AS value FROM b GROUP BY SK_ID_CURR
UNION ALL
SELECT SK_ID_CURR, 'ACTIVE_AMT_CREDIT_SUM_LIMIT_MEAN' AS feature, CASE WHEN isnan(avg(AMT_CREDIT_SUM_LIMIT::DOUBLE) FILTER (WHERE CREDIT_ACTIVE = 'Active')) THEN NULL ELSE avg(AMT_CREDIT_SUM_LIMIT::DOUBLE) FILTER (WHERE CREDIT_ACTIVE = 'Active') END AS value FROM b GROUP BY SK_ID_CURR
UNION ALL
SELECT SK_ID_CURR, 'ACTIVE_AMT_CREDIT_SUM_LIMIT_SUM' AS feature, CASE WHEN count(*) FILTER (WHERE CREDIT_ACTIVE = 'Active') > 0 THEN CASE WHEN isnan(sum(AMT_CREDIT_SUM_LIMIT::DOUBLE) FILTER (WHERE CREDIT_ACTIVE = 'Active')) THEN NULL ELSE coalesce(sum(AMT_CREDIT_SUM_LIMIT::DOUBLE) FILTER (WHERE CREDIT_ACTIVE = 'Active'), 0.0) END END AS value FROM b GROUP BY SK_ID_CURR
UNION ALL
SELECT SK_ID_CURR, 'ACTIVE_AMT_ANNUITY_MAX' AS feature, CASE WHEN isnan(max(AMT_ANNUITY::DOUBLE) FILTER (WHERE CREDIT_ACTIVE = 'Active')) THEN NULL ELSE max(AMT_ANNUITY::DOUBLE) FILTER (WHERE CREDIT_ACTIVE = 'Active') END AS value FROM b GROUP BY SK_ID_CURR
UNION ALL
SELECT SK_ID_CURR, 'ACTIVE_AMT_ANNUITY_MEAN' AS feature, CASE WHEN isnan(avg(AMT_ANNUITY::DOUBLE) FILTER (WHERE CREDIT_ACTIVE = 'Active')) THEN NULL ELSE avg(AMT_ANNUITY::DOUBLE) FILTER (WHERE CREDIT_ACTIVE = 'Active') END AS value FROM b GROUP BY SK_ID_CURR
UNION ALL
SELECT SK_ID_CURR, 'ACTIVE_CNT_CREDIT_PROLONG_SUM' AS feature, CASE WHEN count(*) FILTER (WHERE CREDIT_ACTIVE = 'Active') > 0 THEN CASE WHEN isnan(sum(CNT_CREDIT_PROLONG::DOUBLE) FILTER (WHERE CREDIT_ACTIVE = 'Active')) THEN NULL ELSE coalesce(sum(CNT_CREDIT_PROLONG::DOUBLE) FILTER (WHERE CREDIT_ACTIVE = 'Active'), 0.0) END END AS value FROM b GROUP BY SK_ID_CURR
UNION ALL
SELECT SK_ID_CURR, 'ACTIVE_MONTHS_BALANCE_MIN_MIN' AS feature, CASE WHEN isnan(min(MONTHS_BALANCE_MIN::DOUBLE) FILTER (WHERE CREDIT_ACTIVE = 'Active')) THEN NULL ELSE min(MONTHS_BALANCE_MIN::DOUBLE) FILTER (WHERE CREDIT_ACTIVE = 'Active') END AS value FROM b GROUP BY SK_ID_CURR
UNION ALL
SELECT SK_ID_CURR, 'ACTIVE_MONTHS_BALANCE_MAX_MAX' AS feature, CASE WHEN isnan(max(MONTHS_BALANCE_MAX::DOUBLE) FILTER (WHERE CREDIT_ACTIVE = 'Active')) THEN NULL ELSE max(MONTHS_BALANCE_MAX::DOUBLE) FILTER (WHERE CREDIT_ACTIVE = 'Active') END AS value FROM b GROUP BY SK_ID_CURR
UNION ALL
SELECT SK_ID_CURR, 'ACTIVE_MONTHS_BALANCE_SIZE_MEAN' AS feature, CASE WHEN isnan(avg(MONTHS_BALANCE_SIZE::DOUBLE) FILTER (WHERE CREDIT_ACTIVE = 'Active')) THEN NULL ELSE avg(MONTHS_BALANCE_SIZE::DOUBLE) FILTER (WHERE CREDIT_ACTIVE = 'Active') END AS value FROM b GROUP BY SK_ID_CURR
UNION ALL
SELECT SK_ID_CURR, 'ACTIVE_MONTHS_BALANCE_SIZE_SUM' AS feature, CASE WHEN count(*) FILTER (WHERE CREDIT_ACTIVE = 'Active') > 0 THEN CASE WHEN isnan(sum(MONTHS_BALANCE_SIZE::DOUBLE) FILTER (WHERE CREDIT_ACTIVE = 'Active')) THEN NULL ELSE coalesce(sum(MONTHS_BALANCE_SIZE::DOUBLE) FILTER (WHERE CREDIT_ACTIVE = 'Active'), 0.0) END END AS value FROM b GROUP BY SK_ID_CURR
UNION ALL
SELECT SK_ID_CURR, 'CLOSED_DAYS_CREDIT_MIN' AS feature, CASE WHEN isnan(min(DAYS_CREDIT::DOUBLE) FILTER (WHERE CREDIT_ACTIVE = 'Closed')) THEN NULL ELSE min(DAYS_CREDIT::DOUBLE) FILTER (WHERE CREDIT_ACTIVE = 'Closed') END AS value FROM b GROUP BY SK_ID_CURR
UNION ALL
SELECT SK_ID_CURR, 'CLOSED_DAYS_CREDIT_MAX' AS feature, CASE WHEN isnan(max(DAYS_CREDIT::DOUBLE) FILTER (WHERE CREDIT_ACTIVE = 'Closed')) THEN NULL ELSE max(DAYS_CREDIT::DOUBLE) FILTER (WHERE CREDIT_ACTIVE = 'Closed') END AS value FROM b GROUP BY SK_ID_CURR
UNION ALL
SELECT SK_ID_CURR, 'CLOSED_DAYS_CREDIT_MEAN' AS feature, CASE WHEN isnan(avg(DAYS_CREDIT::DOUBLE) FILTER (WHERE CREDIT_ACTIVE = 'Closed')) THEN NULL ELSE avg(DAYS_CREDIT::DOUBLE) FILTER (WHERE CREDIT_ACTIVE = 'Closed') END AS value FROM b GROUP BY SK_ID_CURR
UNION ALL
SELECT SK_ID_CURR, 'CLOSED_DAYS_CREDIT_VAR' AS feature, CASE WHEN isnan(var_samp(DAYS_CREDIT::DOUBLE) FILTER (WHERE CREDIT_ACTIVE = 'Closed')) THEN NULL ELSE var_samp(DAYS_CREDIT::DOUBLE) FILTER (WHERE CREDIT_ACTIVE = 'Closed') END AS value FROM b GROUP BY SK_ID_CURR
UNION ALL
SELECT SK_ID_CURR, 'CLOSED_DAYS_CREDIT_ENDDATE_MIN' AS feature, CASE WHEN isnan(min(DAYS_CREDIT_ENDDATE::DOUBLE) FILTER (WHERE CREDIT_ACTIVE = 'Closed')) THEN NULL ELSE min(DAYS_CREDIT_ENDDATE::DOUBLE) FILTER (WHERE CREDIT_ACTIVE = 'Closed') END AS value FROM b GROUP BY SK_ID_CURR
UNION ALL
SELECT SK_ID_CURR, 'CLOSED_DAYS_CREDIT_ENDDATE_MAX' AS feature, CASE WHEN isnan(max(DAYS_CREDIT_ENDDATE::DOUBLE) FILTER (WHERE CREDIT_ACTIVE = 'Closed')) THEN NULL ELSE max(DAYS_CREDIT_ENDDATE::DOUBLE) FILTER (WHERE CREDIT_ACTIVE = 'Closed') END AS value FROM b GROUP BY SK_ID_CURR
UNION ALL
SELECT SK_ID_CURR, 'CLOSED_DAYS_CREDIT_ENDDATE_MEAN' AS feature, CASE WHEN isnan(avg(DAYS_CREDIT_ENDDATE::DOUBLE) FILTER (WHERE CREDIT_ACTIVE = 'Closed')) THEN NULL ELSE avg(DAYS_CREDIT_ENDDATE::DOUBLE) FILTER (WHERE CREDIT_ACTIVE = 'Closed') END AS value FROM b GROUP BY SK_ID_CURR
UNION ALL
SELECT SK_ID_CURR, 'CLOSED_DAYS_CREDIT_UPDATE_MEAN' AS feature, CASE WHEN isnan(avg(DAYS_CREDIT_UPDATE::DOUBLE) FILTER (WHERE CREDIT_ACTIVE = 'Closed')) THEN NULL ELSE avg(DAYS_CREDIT_UPDATE::DOUBLE) FILTER (WHERE CREDIT_ACTIVE = 'Closed') END AS value FROM b GROUP BY SK_ID_CURR
UNION ALL
SELECT SK_ID_CURR, 'CLOSED_CREDIT_DAY_OVERDUE_MAX' AS feature, CASE WHEN isnan(max(CREDIT_DAY_OVERDUE::DOUBLE) FILTER (WHERE CREDIT_ACTIVE = 'Closed')) THEN NULL ELSE max(CREDIT_DAY_OVERDUE::DOUBLE) FILTER (WHERE CREDIT_ACTIVE = 'Closed') END AS value FROM b GROUP BY SK_ID_CURR
UNION ALL
SELECT SK_ID_CURR, 'CLOSED_CREDIT_DAY_OVERDUE_MEAN' AS feature, CASE WHEN isnan(avg(CREDIT_DAY_OVERDUE::DOUBLE) FILTER (WHERE CREDIT_ACTIVE = 'Closed')) THEN NULL ELSE avg(CREDIT_DAY_OVERDUE::DOUBLE) FILTER (WHERE CREDIT_ACTIVE = 'Closed') END AS value FROM b GROUP BY SK_ID_CURR
UNION ALL
SELECT SK_ID_CURR, 'CLOSED_AMT_CREDIT_MAX_OVERDUE_MEAN' AS feature, CASE WHEN isnan(avg(AMT_CREDIT_MAX_OVERDUE::DOUBLE) FILTER (WHERE CREDIT_ACTIVE = 'Closed')) THEN NULL ELSE avg(AMT_CREDIT_MAX_OVERDUE::DOUBLE) FILTER (WHERE CREDIT_ACTIVE = 'Closed') END AS value FROM b GROUP BY SK_ID_CURR
UNION ALL
SELECT SK_ID_CURR, 'CLOSED_AMT_CREDIT_SUM_MAX' AS feature, CASE WHEN isnan(max(AMT_CREDIT_SUM::DOUBLE) FILTER (WHERE CREDIT_ACTIVE = 'Closed')) THEN NULL ELSE max(AMT_CREDIT_SUM::DOUBLE) FILTER (WHERE CREDIT_ACTIVE = 'Closed') END AS value FROM b GROUP BY SK_ID_CURR
UNION ALL
SELECT SK_ID_CURR, 'CLOSED_AMT_CREDIT_SUM_MEAN' AS feature, CASE WHEN isnan(avg(AMT_CREDIT_SUM::DOUBLE) FILTER (WHERE CREDIT_ACTIVE = 'Closed')) THEN NULL ELSE avg(AMT_CREDIT_SUM::DOUBLE) FILTER (WHERE CREDIT_ACTIVE = 'Closed') END AS value FROM b GROUP BY SK_ID_CURR
UNION ALL
SELECT SK_ID_CURR, 'CLOSED_AMT_CREDIT_SUM_SUM' AS feature, CASE WHEN count(*) FILTER (WHERE CREDIT_ACTIVE = 'Closed') > 0 THEN CASE WHEN isnan(sum(AMT_CREDIT_SUM::DOUBLE) FILTER (WHERE CREDIT_ACTIVE = 'Closed')) THEN NULL ELSE coalesce(sum(AMT_CREDIT_SUM::DOUBLE) FILTER (WHERE CREDIT_ACTIVE = 'Closed'), 0.0) END END AS value FROM b GROUP BY SK_ID_CURR
UNION ALL
SELECT SK_ID_CURR, 'CLOSED_AMT_CREDIT_SUM_DEBT_MAX' AS feature, CASE WHEN isnan(max(AMT_CREDIT_SUM_DEBT::DOUBLE) FILTER (WHERE CREDIT_ACTIVE = 'Closed')) THEN NULL ELSE max(AMT_CREDIT_SUM_DEBT::DOUBLE) FILTER (WHERE CREDIT_ACTIVE = 'Closed') END AS value FROM b GROUP BY SK_ID_CURR
UNION ALL
SELECT SK_ID_CURR, 'CLOSED_AMT_CREDIT_SUM_DEBT_MEAN' AS feature, CASE WHEN isnan(avg(AMT_CREDIT_SUM_DEBT::DOUBLE) FILTER (WHERE CREDIT_ACTIVE = 'Closed')) THEN NULL ELSE avg(AMT_CREDIT_SUM_DEBT::DOUBLE) FILTER (WHERE CREDIT_ACTIVE = 'Closed') END AS value FROM b GROUP BY SK_ID_CURR
UNION ALL
SELECT SK_ID_CURR, 'CLOSED_AMT_CREDIT_SUM_DEBT_SUM' AS feature, CASE WHEN count(*) FILTER (WHERE CREDIT_ACTIVE = 'Closed') > 0 THEN CASE WHEN isnan(sum(AMT_CREDIT_SUM_DEBT::DOUBLE) FILTER (WHERE CREDIT_ACTIVE = 'Closed')) THEN NULL ELSE coalesce(sum(AMT_CREDIT_SUM_DEBT::DOUBLE) FILTER (WHERE CREDIT_ACTIVE = 'Closed'), 0.0) END END AS value FROM b GROUP BY SK_ID_CURR
UNION ALL
SELECT SK_ID_CURR, 'CLOSED_AMT_CREDIT_SUM_OVERDUE_MEAN' AS feature, CASE WHEN isnan(avg(AMT_CREDIT_SUM_OVERDUE::DOUBLE) FILTER (WHERE CREDIT_ACTIVE = 'Closed')) THEN NULL ELSE avg(AMT_CREDIT_SUM_OVERDUE::DOUBLE) FILTER (WHERE CREDIT_ACTIVE = 'Closed') END AS value FROM b GROUP BY SK_ID_CURR
UNION ALL
SELECT SK_ID_CURR, 'CLOSED_AMT_CREDIT_SUM_LIMIT_MEAN' AS feature, CASE WHEN isnan(avg(AMT_CREDIT_SUM_LIMIT::DOUBLE) FILTER (WHERE CREDIT_ACTIVE = 'Closed')) THEN NULL ELSE avg(AMT_CREDIT_SUM_LIMIT::DOUBLE) FILTER (WHERE CREDIT_ACTIVE = 'Closed') END AS value FROM b GROUP BY SK_ID_CURR
UNION ALL
SELECT SK_ID_CURR, 'CLOSED_AMT_CREDIT_SUM_LIMIT_SUM' AS feature, CASE WHEN count(*) FILTER (WHERE CREDIT_ACTIVE = 'Closed') > 0 THEN CASE WHEN isnan(sum(AMT_CREDIT_SUM_LIMIT::DOUBLE) FILTER (WHERE CREDIT_ACTIVE = 'Closed')) THEN NULL ELSE coalesce(sum(AMT_CREDIT_SUM_LIMIT::DOUBLE) FILTER (WHERE CREDIT_ACTIVE = 'Closed'), 0.0) END END AS value FROM b GROUP BY SK_ID_CURR
UNION ALL
SELECT SK_ID_CURR, 'CLOSED_AMT_ANNUITY_MAX' AS feature, CASE WHEN isnan(max(AMT_ANNUITY::DOUBLE) FILTER (WHERE CREDIT_ACTIVE = 'Closed')) THEN NULL ELSE max(AMT_ANNUITY::DOUBLE) FILTER (WHERE CREDIT_ACTIVE = 'Closed') END AS value FROM b GROUP BY SK_ID_CURR
UNION ALL
SELECT SK_ID_CURR, 'CLOSED_AMT_ANNUITY_MEAN' AS feature, CASE WHEN isnan(avg(AMT_ANNUITY::DOUBLE) FILTER (WHERE CREDIT_ACTIVE = 'Closed')) THEN NULL ELSE avg(AMT_ANNUITY::DOUBLE) FILTER (WHERE CREDIT_ACTIVE = 'Closed') END AS value FROM b GROUP BY SK_ID_CURR
UNION ALL
SELECT SK_ID_CURR, 'CLOSED_CNT_CREDIT_PROLONG_SUM' AS feature, CASE WHEN count(*) FILTER (WHERE CREDIT_ACTIVE = 'Closed') > 0 THEN CASE WHEN isnan(sum(CNT_CREDIT_PROLONG::DOUBLE) FILTER (WHERE CREDIT_ACTIVE = 'Closed')) THEN NULL ELSE coalesce(sum(CNT_CREDIT_PROLONG::DOUBLE) FILTER (WHERE CREDIT_ACTIVE = 'Closed'), 0.0) END END AS value FROM b GROUP BY SK_ID_CURR
UNION ALL
SELECT SK_ID_CURR, 'CLOSED_MONTHS_BALANCE_MIN_MIN' AS feature, CASE WHEN isnan(min(MONTHS_BALANCE_MIN::DOUBLE) FILTER (WHERE CREDIT_ACTIVE = 'Closed')) THEN NULL ELSE min(MONTHS_BALANCE_MIN::DOUBLE) FILTER (WHERE CREDIT_ACTIVE = 'Closed') END AS value FROM b GROUP BY SK_ID_CURR
UNION ALL
SELECT SK_ID_CURR, 'CLOSED_MONTHS_BALANCE_MAX_MAX' AS feature, CASE WHEN isnan(max(MONTHS_BALANCE_MAX::DOUBLE) FILTER (WHERE CREDIT_ACTIVE = 'Closed')) THEN NULL ELSE max(MONTHS_BALANCE_MAX::DOUBLE) FILTER (WHERE CREDIT_ACTIVE = 'Closed') END AS value FROM b GROUP BY SK_ID_CURR
UNION ALL
SELECT SK_ID_CURR, 'CLOSED_MONTHS_BALANCE_SIZE_MEAN' AS feature, CASE WHEN isnan(avg(MONTHS_BALANCE_SIZE::DOUBLE) FILTER (WHERE CREDIT_ACTIVE = 'Closed')) THEN NULL ELSE avg(MONTHS_BALANCE_SIZE::DOUBLE) FILTER (WHERE CREDIT_ACTIVE = 'Closed') END AS value FROM b GROUP BY SK_ID_CURR
UNION ALL
SELECT SK_ID_CURR, 'CLOSED_MONTHS_BALANCE_SIZE_SUM' AS feature, CASE WHEN count(*) FILTER (WHERE CREDIT_ACTIVE = 'Closed') > 0 THEN CASE WHEN isnan(sum(MONTHS_BALANCE_SIZE::DOUBLE) FILTER (WHERE CREDIT_ACTIVE = 'Closed')) THEN NULL ELSE coalesce(sum(MONTHS_BALANCE_SIZE::DOUBLE) FILTER (WHERE CREDIT_ACTIVE = 'Closed'), 0.0) END END AS value FROM b GROUP BY SK_ID_CURR
