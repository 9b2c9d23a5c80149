-- Previous applications per applicant: numeric statistics and category shares overall, numeric statistics of
-- approved and refused applications (null when there are none); sums over no value 0, NaN results null.
WITH p AS (SELECT *, CASE WHEN AMT_APPLICATION IS NULL OR AMT_CREDIT IS NULL THEN NULL WHEN AMT_CREDIT <> 0 THEN AMT_APPLICATION / AMT_CREDIT WHEN AMT_APPLICATION > 0 THEN 'inf'::DOUBLE WHEN AMT_APPLICATION < 0 THEN '-inf'::DOUBLE END AS APP_CREDIT_PERC FROM previous_application)
SELECT SK_ID_CURR, 'PREV_AMT_ANNUITY_MIN' AS feature, CASE WHEN isnan(min(AMT_ANNUITY::DOUBLE)) THEN NULL ELSE min(AMT_ANNUITY::DOUBLE) END AS value FROM p GROUP BY SK_ID_CURR
UNION ALL
SELECT SK_ID_CURR, 'PREV_AMT_ANNUITY_MAX' AS feature, CASE WHEN isnan(max(AMT_ANNUITY::DOUBLE)) THEN NULL ELSE max(AMT_ANNUITY::DOUBLE) END AS value FROM p GROUP BY SK_ID_CURR
UNION ALL
SELECT SK_ID_CURR, 'PREV_AMT_ANNUITY_MEAN' AS feature, CASE WHEN isnan(avg(AMT_ANNUITY::DOUBLE)) THEN NULL ELSE avg(AMT_ANNUITY::DOUBLE) END AS value FROM p GROUP BY SK_ID_CURR
UNION ALL
SELECT SK_ID_CURR, 'PREV_AMT_APPLICATION_MIN' AS feature, CASE WHEN isnan(min(AMT_APPLICATION::DOUBLE)) THEN NULL ELSE min(AMT_APPLICATION::DOUBLE) END AS value FROM p GROUP BY SK_ID_CURR
UNION ALL
SELECT SK_ID_CURR, 'PREV_AMT_APPLICATION_MAX' AS feature, CASE WHEN isnan(max(AMT_APPLICATION::DOUBLE)) THEN NULL ELSE max(AMT_APPLICATION::DOUBLE) END AS value FROM p GROUP BY SK_ID_CURR
UNION ALL
SELECT SK_ID_CURR, 'PREV_AMT_APPLICATION_MEAN' AS feature, CASE WHEN isnan(avg(AMT_APPLICATION::DOUBLE)) THEN NULL ELSE avg(AMT_APPLICATION::DOUBLE) END AS value FROM p GROUP BY SK_ID_CURR
UNION ALL
SELECT SK_ID_CURR, 'PREV_AMT_CREDIT_MIN' AS feature, CASE WHEN isnan(min(AMT_CREDIT::DOUBLE)) THEN NULL ELSE min(AMT_CREDIT::DOUBLE) END AS value FROM p GROUP BY SK_ID_CURR
UNION ALL
SELECT SK_ID_CURR, 'PREV_AMT_CREDIT_MAX' AS feature, CASE WHEN isnan(max(AMT_CREDIT::DOUBLE)) THEN NULL ELSE max(AMT_CREDIT::DOUBLE) END AS value FROM p GROUP BY SK_ID_CURR
UNION ALL
SELECT SK_ID_CURR, 'PREV_AMT_CREDIT_MEAN' AS feature, CASE WHEN isnan(avg(AMT_CREDIT::DOUBLE)) THEN NULL ELSE avg(AMT_CREDIT::DOUBLE) END AS value FROM p GROUP BY SK_ID_CURR
UNION ALL
SELECT SK_ID_CURR, 'PREV_APP_CREDIT_PERC_MIN' AS feature, CASE WHEN isnan(min(APP_CREDIT_PERC::DOUBLE)) THEN NULL ELSE min(APP_CREDIT_PERC::DOUBLE) END AS value FROM p GROUP BY SK_ID_CURR
UNION ALL
SELECT SK_ID_CURR, 'PREV_APP_CREDIT_PERC_MAX' AS feature, CASE WHEN isnan(max(APP_CREDIT_PERC::DOUBLE)) THEN NULL ELSE max(APP_CREDIT_PERC::DOUBLE) END AS value FROM p GROUP BY SK_ID_CURR
UNION ALL
SELECT SK_ID_CURR, 'PREV_APP_CREDIT_PERC_MEAN' AS feature, CASE WHEN isnan(avg(APP_CREDIT_PERC::DOUBLE)) THEN NULL ELSE avg(APP_CREDIT_PERC::DOUBLE) END AS value FROM p GROUP BY SK_ID_CURR
UNION ALL
SELECT SK_ID_CURR, 'PREV_APP_CREDIT_PERC_VAR' AS feature, CASE WHEN isnan(var_samp(APP_CREDIT_PERC::DOUBLE)) THEN NULL ELSE var_samp(APP_CREDIT_PERC::DOUBLE) END AS value FROM p GROUP BY SK_ID_CURR
UNION ALL
SELECT SK_ID_CURR, 'PREV_AMT_DOWN_PAYMENT_MIN' AS feature, CASE WHEN isnan(min(AMT_DOWN_PAYMENT::DOUBLE)) THEN NULL ELSE min(AMT_DOWN_PAYMENT::DOUBLE) END AS value FROM p GROUP BY SK_ID_CURR
UNION ALL
SELECT SK_ID_CURR, 'PREV_AMT_DOWN_PAYMENT_MAX' AS feature, CASE WHEN isnan(max(AMT_DOWN_PAYMENT::DOUBLE)) THEN NULL ELSE max(AMT_DOWN_PAYMENT::DOUBLE) END AS value FROM p GROUP BY SK_ID_CURR
UNION ALL
SELECT SK_ID_CURR, 'PREV_AMT_DOWN_PAYMENT_MEAN' AS feature, CASE WHEN isnan(avg(AMT_DOWN_PAYMENT::DOUBLE)) THEN NULL ELSE avg(AMT_DOWN_PAYMENT::DOUBLE) END AS value FROM p GROUP BY SK_ID_CURR
UNION ALL
SELECT SK_ID_CURR, 'PREV_AMT_GOODS_PRICE_MIN' AS feature, CASE WHEN isnan(min(AMT_GOODS_PRICE::DOUBLE)) THEN NULL ELSE min(AMT_GOODS_PRICE::DOUBLE) END AS value FROM p GROUP BY SK_ID_CURR
UNION ALL
SELECT SK_ID_CURR, 'PREV_AMT_GOODS_PRICE_MAX' AS feature, CASE WHEN isnan(max(AMT_GOODS_PRICE::DOUBLE)) THEN NULL ELSE max(AMT_GOODS_PRICE::DOUBLE) END AS value FROM p GROUP BY SK_ID_CURR
UNION ALL
SELECT SK_ID_CURR, 'PREV_AMT_GOODS_PRICE_MEAN' AS feature, CASE WHEN isnan(avg(AMT_GOODS_PRICE::DOUBLE)) THEN NULL ELSE avg(AMT_GOODS_PRICE::DOUBLE) END AS value FROM p GROUP BY SK_ID_CURR
UNION ALL
SELECT SK_ID_CURR, 'PREV_HOUR_APPR_PROCESS_START_MIN' AS feature, CASE WHEN isnan(min(HOUR_APPR_PROCESS_START::DOUBLE)) THEN NULL ELSE min(HOUR_APPR_PROCESS_START::DOUBLE) END AS value FROM p GROUP BY SK_ID_CURR
UNION ALL
SELECT SK_ID_CURR, 'PREV_HOUR_APPR_PROCESS_START_MAX' AS feature, CASE WHEN isnan(max(HOUR_APPR_PROCESS_START::DOUBLE)) THEN NULL ELSE max(HOUR_APPR_PROCESS_START::DOUBLE) END AS value FROM p GROUP BY SK_ID_CURR
UNION ALL
SELECT SK_ID_CURR, 'PREV_HOUR_APPR_PROCESS_START_MEAN' AS feature, CASE WHEN isnan(avg(HOUR_APPR_PROCESS_START::DOUBLE)) THEN NULL ELSE avg(HOUR_APPR_PROCESS_START::DOUBLE) END AS value FROM p GROUP BY SK_ID_CURR
UNION ALL
SELECT SK_ID_CURR, 'PREV_RATE_DOWN_PAYMENT_MIN' AS feature, CASE WHEN isnan(min(RATE_DOWN_PAYMENT::DOUBLE)) THEN NULL ELSE min(RATE_DOWN_PAYMENT::DOUBLE) END AS value FROM p GROUP BY SK_ID_CURR
UNION ALL
SELECT SK_ID_CURR, 'PREV_RATE_DOWN_PAYMENT_MAX' AS feature, CASE WHEN isnan(max(RATE_DOWN_PAYMENT::DOUBLE)) THEN NULL ELSE max(RATE_DOWN_PAYMENT::DOUBLE) END AS value FROM p GROUP BY SK_ID_CURR
UNION ALL
SELECT SK_ID_CURR, 'PREV_RATE_DOWN_PAYMENT_MEAN' AS feature, CASE WHEN isnan(avg(RATE_DOWN_PAYMENT::DOUBLE)) THEN NULL ELSE avg(RATE_DOWN_PAYMENT::DOUBLE) END AS value FROM p GROUP BY SK_ID_CURR
UNION ALL
SELECT SK_ID_CURR, 'PREV_DAYS_DECISION_MIN' AS feature, CASE WHEN isnan(min(DAYS_DECISION::DOUBLE)) THEN NULL ELSE min(DAYS_DECISION::DOUBLE) END AS value FROM p GROUP BY SK_ID_CURR
UNION ALL
SELECT SK_ID_CURR, 'PREV_DAYS_DECISION_MAX' AS feature, CASE WHEN isnan(max(DAYS_DECISION::DOUBLE)) THEN NULL ELSE max(DAYS_DECISION::DOUBLE) END AS value FROM p GROUP BY SK_ID_CURR
UNION ALL
SELECT SK_ID_CURR, 'PREV_DAYS_DECISION_MEAN' AS feature, CASE WHEN isnan(avg(DAYS_DECISION::DOUBLE)) THEN NULL ELSE avg(DAYS_DECISION::DOUBLE) END AS value FROM p GROUP BY SK_ID_CURR
UNION ALL
SELECT SK_ID_CURR, 'PREV_CNT_PAYMENT_MEAN' AS feature, CASE WHEN isnan(avg(CNT_PAYMENT::DOUBLE)) THEN NULL ELSE avg(CNT_PAYMENT::DOUBLE) END AS value FROM p GROUP BY SK_ID_CURR
UNION ALL
SELECT SK_ID_CURR, 'PREV_CNT_PAYMENT_SUM' AS feature, CASE WHEN isnan(sum(CNT_PAYMENT::DOUBLE)) THEN NULL ELSE coalesce(sum(CNT_PAYMENT::DOUBLE), 0.0) END AS value FROM p GROUP BY SK_ID_CURR
UNION ALL
SELECT r.SK_ID_CURR, 'PREV_NAME_CONTRACT_TYPE_' || l.v || '_MEAN', avg(CASE WHEN r.NAME_CONTRACT_TYPE = l.v THEN 1.0 ELSE 0.0 END) FROM p r CROSS JOIN (SELECT DISTINCT NAME_CONTRACT_TYPE AS v FROM p WHERE NAME_CONTRACT_TYPE IS NOT NULL) l GROUP BY r.SK_ID_CURR, l.v
UNION ALL
SELECT SK_ID_CURR, 'PREV_NAME_CONTRACT_TYPE_nan_MEAN', avg(CASE WHEN NAME_CONTRACT_TYPE IS NULL THEN 1.0 ELSE 0.0 END) FROM p GROUP BY SK_ID_CURR
UNION ALL
SELECT r.SK_ID_CURR, 'PREV_WEEKDAY_APPR_PROCESS_START_' || l.v || '_MEAN', avg(CASE WHEN r.WEEKDAY_APPR_PROCESS_START = l.v THEN 1.0 ELSE 0.0 END) FROM p r CROSS JOIN (SELECT DISTINCT WEEKDAY_APPR_PROCESS_START AS v FROM p WHERE WEEKDAY_APPR_PROCESS_START IS NOT NULL) l GROUP BY r.SK_ID_CURR, l.v
UNION ALL
SELECT SK_ID_CURR, 'PREV_WEEKDAY_APPR_PROCESS_START_nan_MEAN', avg(CASE WHEN WEEKDAY_APPR_PROCESS_START IS NULL THEN 1.0 ELSE 0.0 END) FROM p GROUP BY SK_ID_CURR
UNION ALL
SELECT r.SK_ID_CURR, 'PREV_FLAG_LAST_APPL_PER_CONTRACT_' || l.v || '_MEAN', avg(CASE WHEN r.FLAG_LAST_APPL_PER_CONTRACT = l.v THEN 1.0 ELSE 0.0 END) FROM p r CROSS JOIN (SELECT DISTINCT FLAG_LAST_APPL_PER_CONTRACT AS v FROM p WHERE FLAG_LAST_APPL_PER_CONTRACT IS NOT NULL) l GROUP BY r.SK_ID_CURR, l.v
UNION ALL
SELECT SK_ID_CURR, 'PREV_FLAG_LAST_APPL_PER_CONTRACT_nan_MEAN', avg(CASE WHEN FLAG_LAST_APPL_PER_CONTRACT IS NULL THEN 1.0 ELSE 0.0 END) FROM p GROUP BY SK_ID_CURR
UNION ALL
SELECT r.SK_ID_CURR, 'PREV_NAME_CASH_LOAN_PURPOSE_' || l.v || '_MEAN', avg(CASE WHEN r.NAME_CASH_LOAN_PURPOSE = l.v THEN 1.0 ELSE 0.0 END) FROM p r CROSS JOIN (SELECT DISTINCT NAME_CASH_LOAN_PURPOSE AS v FROM p WHERE NAME_CASH_LOAN_PURPOSE IS NOT NULL) l GROUP BY r.SK_ID_CURR, l.v
UNION ALL
SELECT SK_ID_CURR, 'PREV_NAME_CASH_LOAN_PURPOSE_nan_MEAN', avg(CASE WHEN NAME_CASH_LOAN_PURPOSE IS NULL THEN 1.0 ELSE 0.0 END) FROM p GROUP BY SK_ID_CURR
UNION ALL
SELECT r.SK_ID_CURR, 'PREV_NAME_CONTRACT_STATUS_' || l.v || '_MEAN', avg(CASE WHEN r.NAME_CONTRACT_STATUS = l.v THEN 1.0 ELSE 0.0 END) FROM p r CROSS JOIN (SELECT DISTINCT NAME_CONTRACT_STATUS AS v FROM p WHERE NAME_CONTRACT_STATUS IS NOT NULL) l GROUP BY r.SK_ID_CURR, l.v
UNION ALL
SELECT SK_ID_CURR, 'PREV_NAME_CONTRACT_STATUS_nan_MEAN', avg(CASE WHEN NAME_CONTRACT_STATUS IS NULL THEN 1.0 ELSE 0.0 END) FROM p GROUP BY SK_ID_CURR
UNION ALL
SELECT r.SK_ID_CURR, 'PREV_NAME_PAYMENT_TYPE_' || l.v || '_MEAN', avg(CASE WHEN r.NAME_PAYMENT_TYPE = l.v THEN 1.0 ELSE 0.0 END) FROM p r CROSS JOIN (SELECT DISTINCT NAME_PAYMENT_TYPE AS v FROM p WHERE NAME_PAYMENT_TYPE IS NOT NULL) l GROUP BY r.SK_ID_CURR, l.v
UNION ALL
SELECT SK_ID_CURR, 'PREV_NAME_PAYMENT_TYPE_nan_MEAN', avg(CASE WHEN NAME_PAYMENT_TYPE IS NULL THEN 1.0 ELSE 0.0 END) FROM p GROUP BY SK_ID_CURR
UNION ALL
SELECT r.SK_ID_CURR, 'PREV_CODE_REJECT_REASON_' || l.v || '_MEAN', avg(CASE WHEN r.CODE_REJECT_REASON = l.v THEN 1.0 ELSE 0.0 END) FROM p r CROSS JOIN (SELECT DISTINCT CODE_REJECT_REASON AS v FROM p WHERE CODE_REJECT_REASON IS NOT NULL) l GROUP BY r.SK_ID_CURR, l.v
UNION ALL
SELECT SK_ID_CURR, 'PREV_CODE_REJECT_REASON_nan_MEAN', avg(CASE WHEN CODE_REJECT_REASON IS NULL THEN 1.0 ELSE 0.0 END) FROM p GROUP BY SK_ID_CURR
UNION ALL
SELECT r.SK_ID_CURR, 'PREV_NAME_TYPE_SUITE_' || l.v || '_MEAN', avg(CASE WHEN r.NAME_TYPE_SUITE = l.v THEN 1.0 ELSE 0.0 END) FROM p r CROSS JOIN (SELECT DISTINCT NAME_TYPE_SUITE AS v FROM p WHERE NAME_TYPE_SUITE IS NOT NULL) l GROUP BY r.SK_ID_CURR, l.v
UNION ALL
SELECT SK_ID_CURR, 'PREV_NAME_TYPE_SUITE_nan_MEAN', avg(CASE WHEN NAME_TYPE_SUITE IS NULL THEN 1.0 ELSE 0.0 END) FROM p GROUP BY SK_ID_CURR
UNION ALL
SELECT r.SK_ID_CURR, 'PREV_NAME_CLIENT_TYPE_' || l.v || '_MEAN', avg(CASE WHEN r.NAME_CLIENT_TYPE = l.v THEN 1.0 ELSE 0.0 END) FROM p r CROSS JOIN (SELECT DISTINCT NAME_CLIENT_TYPE AS v FROM p WHERE NAME_CLIENT_TYPE IS NOT NULL) l GROUP BY r.SK_ID_CURR, l.v
UNION ALL
SELECT SK_ID_CURR, 'PREV_NAME_CLIENT_TYPE_nan_MEAN', avg(CASE WHEN NAME_CLIENT_TYPE IS NULL THEN 1.0 ELSE 0.0 END) FROM p GROUP BY SK_ID_CURR
UNION ALL
SELECT r.SK_ID_CURR, 'PREV_NAME_GOODS_CATEGORY_' || l.v || '_MEAN', avg(CASE WHEN r.NAME_GOODS_CATEGORY = l.v THEN 1.0 ELSE 0.0 END) FROM p r CROSS JOIN (SELECT DISTINCT NAME_GOODS_CATEGORY AS v FROM p WHERE NAME_GOODS_CATEGORY IS NOT NULL) l GROUP BY r.SK_ID_CURR, l.v
UNION ALL
SELECT SK_ID_CURR, 'PREV_NAME_GOODS_CATEGORY_nan_MEAN', avg(CASE WHEN NAME_GOODS_CATEGORY IS NULL THEN 1.0 ELSE 0.0 END) FROM p GROUP BY SK_ID_CURR
UNION ALL
SELECT r.SK_ID_CURR, 'PREV_NAME_PORTFOLIO_' || l.v || '_MEAN', avg(CASE WHEN r.NAME_PORTFOLIO = l.v THEN 1.0 ELSE 0.0 END) FROM p r CROSS JOIN (SELECT DISTINCT NAME_PORTFOLIO AS v FROM p WHERE NAME_PORTFOLIO IS NOT NULL) l GROUP BY r.SK_ID_CURR, l.v
UNION ALL
SELECT SK_ID_CURR, 'PREV_NAME_PORTFOLIO_nan_MEAN', avg(CASE WHEN NAME_PORTFOLIO IS NULL THEN 1.0 ELSE 0.0 END) FROM p GROUP BY SK_ID_CURR
UNION ALL
SELECT r.SK_ID_CURR, 'PREV_NAME_PRODUCT_TYPE_' || l.v || '_MEAN', avg(CASE WHEN r.NAME_PRODUCT_TYPE = l.v THEN 1.0 ELSE 0.0 END) FROM p r CROSS JOIN (SELECT DISTINCT NAME_PRODUCT_TYPE AS v FROM p WHERE NAME_PRODUCT_TYPE IS NOT NULL) l GROUP BY r.SK_ID_CURR, l.v
UNION ALL
SELECT SK_ID_CURR, 'PREV_NAME_PRODUCT_TYPE_nan_MEAN', avg(CASE WHEN NAME_PRODUCT_TYPE IS NULL THEN 1.0 ELSE 0.0 END) FROM p GROUP BY SK_ID_CURR
UNION ALL
SELECT r.SK_ID_CURR, 'PREV_CHANNEL_TYPE_' || l.v || '_MEAN', avg(CASE WHEN r.CHANNEL_TYPE = l.v THEN 1.0 ELSE 0.0 END) FROM p r CROSS JOIN (SELECT DISTINCT CHANNEL_TYPE AS v FROM p WHERE CHANNEL_TYPE IS NOT NULL) l GROUP BY r.SK_ID_CURR, l.v
UNION ALL
SELECT SK_ID_CURR, 'PREV_CHANNEL_TYPE_nan_MEAN', avg(CASE WHEN CHANNEL_TYPE IS NULL THEN 1.0 ELSE 0.0 END) FROM p GROUP BY SK_ID_CURR
UNION ALL
SELECT r.SK_ID_CURR, 'PREV_NAME_SELLER_INDUSTRY_' || l.v || '_MEAN', avg(CASE WHEN r.NAME_SELLER_INDUSTRY = l.v THEN 1.0 ELSE 0.0 END) FROM p r CROSS JOIN (SELECT DISTINCT NAME_SELLER_INDUSTRY AS v FROM p WHERE NAME_SELLER_INDUSTRY IS NOT NULL) l GROUP BY r.SK_ID_CURR, l.v
UNION ALL
SELECT SK_ID_CURR, 'PREV_NAME_SELLER_INDUSTRY_nan_MEAN', avg(CASE WHEN NAME_SELLER_INDUSTRY IS NULL THEN 1.0 ELSE 0.0 END) FROM p GROUP BY SK_ID_CURR
UNION ALL
SELECT r.SK_ID_CURR, 'PREV_NAME_YIELD_GROUP_' || l.v || '_MEAN', avg(CASE WHEN r.NAME_YIELD_GROUP = l.v THEN 1.0 ELSE 0.0 END) FROM p r CROSS JOIN (SELECT DISTINCT NAME_YIELD_GROUP AS v FROM p WHERE NAME_YIELD_GROUP IS NOT NULL) l GROUP BY r.SK_ID_CURR, l.v
UNION ALL
SELECT SK_ID_CURR, 'PREV_NAME_YIELD_GROUP_nan_MEAN', avg(CASE WHEN NAME_YIELD_GROUP IS NULL THEN 1.0 ELSE 0.0 END) FROM p GROUP BY SK_ID_CURR
UNION ALL
SELECT r.SK_ID_CURR, 'PREV_PRODUCT_COMBINATION_' || l.v || '_MEAN', avg(CASE WHEN r.PRODUCT_COMBINATION = l.v THEN 1.0 ELSE 0.0 END) FROM p r CROSS JOIN (SELECT DISTINCT PRODUCT_COMBINATION AS v FROM p WHERE PRODUCT_COMBINATION IS NOT NULL) l GROUP BY r.SK_ID_CURR, l.v
UNION ALL
SELECT SK_ID_CURR, 'PREV_PRODUCT_COMBINATION_nan_MEAN', avg(CASE WHEN PRODUCT_COMBINATION IS NULL THEN 1.0 ELSE 0.0 END) FROM p GROUP BY SK_ID_CURR
UNION ALL
SELECT SK_ID_CURR, 'APPROVED_AMT_ANNUITY_MIN' AS feature, CASE WHEN isnan(min(AMT_ANNUITY::DOUBLE) FILTER (WHERE NAME_CONTRACT_STATUS = 'Approved')) THEN NULL ELSE min(AMT_ANNUITY::DOUBLE) FILTER (WHERE NAME_CONTRACT_STATUS = 'Approved') END AS value FROM p GROUP BY SK_ID_CURR
UNION ALL
SELECT SK_ID_CURR, 'APPROVED_AMT_ANNUITY_MAX' AS feature, CASE WHEN isnan(max(AMT_ANNUITY::DOUBLE) FILTER (WHERE NAME_CONTRACT_STATUS = 'Approved')) THEN NULL ELSE max(AMT_ANNUITY::DOUBLE) FILTER (WHERE NAME_CONTRACT_STATUS = 'Approved') END AS value FROM p GROUP BY SK_ID_CURR
UNION ALL
SELECT SK_ID_CURR, 'APPROVED_AMT_ANNUITY_MEAN' AS feature, CASE WHEN isnan(avg(AMT_ANNUITY::DOUBLE) FILTER (WHERE NAME_CONTRACT_STATUS = 'Approved')) THEN NULL ELSE avg(AMT_ANNUITY::DOUBLE) FILTER (WHERE NAME_CONTRACT_STATUS = 'Approved') END AS value FROM p GROUP BY SK_ID_CURR
UNION ALL
SELECT SK_ID_CURR, 'APPROVED_AMT_APPLICATION_MIN' AS feature, CASE WHEN isnan(min(AMT_APPLICATION::DOUBLE) FILTER (WHERE NAME_CONTRACT_STATUS = 'Approved')) THEN NULL ELSE min(AMT_APPLICATION::DOUBLE) FILTER (WHERE NAME_CONTRACT_STATUS = 'Approved') END AS value FROM p GROUP BY SK_ID_CURR
UNION ALL
SELECT SK_ID_CURR, 'APPROVED_AMT_APPLICATION_MAX' AS feature, CASE WHEN isnan(max(AMT_APPLICATION::DOUBLE) FILTER (WHERE NAME_CONTRACT_STATUS = 'Approved')) THEN NULL ELSE max(AMT_APPLICATION::DOUBLE) FILTER (WHERE NAME_CONTRACT_STATUS = 'Approved') END AS value FROM p GROUP BY SK_ID_CURR
UNION ALL
SELECT SK_ID_CURR, 'APPROVED_AMT_APPLICATION_MEAN' AS feature, CASE WHEN isnan(avg(AMT_APPLICATION::DOUBLE) FILTER (WHERE NAME_CONTRACT_STATUS = 'Approved')) THEN NULL ELSE avg(AMT_APPLICATION::DOUBLE) FILTER (WHERE NAME_CONTRACT_STATUS = 'Approved') END AS value FROM p GROUP BY SK_ID_CURR
UNION ALL
SELECT SK_ID_CURR, 'APPROVED_AMT_CREDIT_MIN' AS feature, CASE WHEN isnan(min(AMT_CREDIT::DOUBLE) FILTER (WHERE NAME_CONTRACT_STATUS = 'Approved')) THEN NULL ELSE min(AMT_CREDIT::DOUBLE) FILTER (WHERE NAME_CONTRACT_STATUS = 'Approved') END AS value FROM p GROUP BY SK_ID_CURR
UNION ALL
SELECT SK_ID_CURR, 'APPROVED_AMT_CREDIT_MAX' AS feature, CASE WHEN isnan(max(AMT_CREDIT::DOUBLE) FILTER (WHERE NAME_CONTRACT_STATUS = 'Approved')) THEN NULL ELSE max(AMT_CREDIT::DOUBLE) FILTER (WHERE NAME_CONTRACT_STATUS = 'Approved') END AS value FROM p GROUP BY SK_ID_CURR
UNION ALL
SELECT SK_ID_CURR, 'APPROVED_AMT_CREDIT_MEAN' AS feature, CASE WHEN isnan(avg(AMT_CREDIT::DOUBLE) FILTER (WHERE NAME_CONTRACT_STATUS = 'Approved')) THEN NULL ELSE avg(AMT_CREDIT::DOUBLE) FILTER (WHERE NAME_CONTRACT_STATUS = 'Approved') END AS value FROM p GROUP BY SK_ID_CURR
UNION ALL
SELECT SK_ID_CURR, 'APPROVED_APP_CREDIT_PERC_MIN' AS feature, CASE WHEN isnan(min(APP_CREDIT_PERC::DOUBLE) FILTER (WHERE NAME_CONTRACT_STATUS = 'Approved')) THEN NULL ELSE min(APP_CREDIT_PERC::DOUBLE) FILTER (WHERE NAME_CONTRACT_STATUS = 'Approved') END AS value FROM p GROUP BY SK_ID_CURR
UNION ALL
SELECT SK_ID_CURR, 'APPROVED_APP_CREDIT_PERC_MAX' AS feature, CASE WHEN isnan(max(APP_CREDIT_PERC::DOUBLE) FILTER (WHERE NAME_CONTRACT_STATUS = 'Approved')) THEN NULL ELSE max(APP_CREDIT_PERC::DOUBLE) FILTER (WHERE NAME_CONTRACT_STATUS = 'Approved') END AS value FROM p GROUP BY SK_ID_CURR
UNION ALL
SELECT SK_ID_CURR, 'APPROVED_APP_CREDIT_PERC_MEAN' AS feature, CASE WHEN isnan(avg(APP_CREDIT_PERC::DOUBLE) FILTER (WHERE NAME_CONTRACT_STATUS = 'Approved')) THEN NULL ELSE avg(APP_CREDIT_PERC::DOUBLE) FILTER (WHERE NAME_CONTRACT_STATUS = 'Approved') END AS value FROM p GROUP BY SK_ID_CURR
UNION ALL
SELECT SK_ID_CURR, 'APPROVED_APP_CREDIT_PERC_VAR' AS feature, CASE WHEN isnan(var_samp(APP_CREDIT_PERC::DOUBLE) FILTER (WHERE NAME_CONTRACT_STATUS = 'Approved')) THEN NULL ELSE var_samp(APP_CREDIT_PERC::DOUBLE) FILTER (WHERE NAME_CONTRACT_STATUS = 'Approved') END AS value FROM p GROUP BY SK_ID_CURR
UNION ALL
SELECT SK_ID_CURR, 'APPROVED_AMT_DOWN_PAYMENT_MIN' AS feature, CASE WHEN isnan(min(AMT_DOWN_PAYMENT::DOUBLE) FILTER (WHERE NAME_CONTRACT_STATUS = 'Approved')) THEN NULL ELSE min(AMT_DOWN_PAYMENT::DOUBLE) FILTER (WHERE NAME_CONTRACT_STATUS = 'Approved') END AS value FROM p GROUP BY SK_ID_CURR
UNION ALL
SELECT SK_ID_CURR, 'APPROVED_AMT_DOWN_PAYMENT_MAX' AS feature, CASE WHEN isnan(max(AMT_DOWN_PAYMENT::DOUBLE) FILTER (WHERE NAME_CONTRACT_STATUS = 'Approved')) THEN NULL ELSE max(AMT_DOWN_PAYMENT::DOUBLE) FILTER (WHERE NAME_CONTRACT_STATUS = 'Approved') END AS value FROM p GROUP BY SK_ID_CURR
UNION ALL
SELECT SK_ID_CURR, 'APPROVED_AMT_DOWN_PAYMENT_MEAN' AS feature, CASE WHEN isnan(avg(AMT_DOWN_PAYMENT::DOUBLE) FILTER (WHERE NAME_CONTRACT_STATUS = 'Approved')) THEN NULL ELSE avg(AMT_DOWN_PAYMENT::DOUBLE) FILTER (WHERE NAME_CONTRACT_STATUS = 'Approved') END AS value FROM p GROUP BY SK_ID_CURR
UNION ALL
SELECT SK_ID_CURR, 'APPROVED_AMT_GOODS_PRICE_MIN' AS feature, CASE WHEN isnan(min(AMT_GOODS_PRICE::DOUBLE) FILTER (WHERE NAME_CONTRACT_STATUS = 'Approved')) THEN NULL ELSE min(AMT_GOODS_PRICE::DOUBLE) FILTER (WHERE NAME_CONTRACT_STATUS = 'Approved') END AS value FROM p GROUP BY SK_ID_CURR
UNION ALL
SELECT SK_ID_CURR, 'APPROVED_AMT_GOODS_PRICE_MAX' AS feature, CASE WHEN isnan(max(AMT_GOODS_PRICE::DOUBLE) FILTER (WHERE NAME_CONTRACT_STATUS = 'Approved')) THEN NULL ELSE max(AMT_GOODS_PRICE::DOUBLE) FILTER (WHERE NAME_CONTRACT_STATUS = 'Approved') END AS value FROM p GROUP BY SK_ID_CURR
UNION ALL
SELECT SK_ID_CURR, 'APPROVED_AMT_GOODS_PRICE_MEAN' AS feature, CASE WHEN isnan(avg(AMT_GOODS_PRICE::DOUBLE) FILTER (WHERE NAME_CONTRACT_STATUS = 'Approved')) THEN NULL ELSE avg(AMT_GOODS_PRICE::DOUBLE) FILTER (WHERE NAME_CONTRACT_STATUS = 'Approved') END AS value FROM p GROUP BY SK_ID_CURR
UNION ALL
SELECT SK_ID_CURR, 'APPROVED_HOUR_APPR_PROCESS_START_MIN' AS feature, CASE WHEN isnan(min(HOUR_APPR_PROCESS_START::DOUBLE) FILTER (WHERE NAME_CONTRACT_STATUS = 'Approved')) THEN NULL ELSE min(HOUR_APPR_PROCESS_START::DOUBLE) FILTER (WHERE NAME_CONTRACT_STATUS = 'Approved') END AS value FROM p GROUP BY SK_ID_CURR
UNION ALL
SELECT SK_ID_CURR, 'APPROVED_HOUR_APPR_PROCESS_START_MAX' AS feature, CASE WHEN isnan(max(HOUR_APPR_PROCESS_START::DOUBLE) FILTER (WHERE NAME_CONTRACT_STATUS = 'Approved')) THEN NULL ELSE max(HOUR_APPR_PROCESS_START::DOUBLE) FILTER (WHERE NAME_CONTRACT_STATUS = 'Approved') END AS value FROM p GROUP BY SK_ID_CURR
UNION ALL
SELECT SK_ID_CURR, 'APPROVED_HOUR_APPR_PROCESS_START_MEAN' AS feature, CASE WHEN isnan(avg(HOUR_APPR_PROCESS_START::DOUBLE) FILTER (WHERE NAME_CONTRACT_STATUS = 'Approved')) THEN NULL ELSE avg(HOUR_APPR_PROCESS_START::DOUBLE) FILTER (WHERE NAME_CONTRACT_STATUS = 'Approved') END AS value FROM p GROUP BY SK_ID_CURR
UNION ALL
SELECT SK_ID_CURR, 'APPROVED_RATE_DOWN_PAYMENT_MIN' AS feature, CASE WHEN isnan(min(RATE_DOWN_PAYMENT::DOUBLE) FILTER (WHERE NAME_CONTRACT_STATUS = 'Approved')) THEN NULL ELSE min(RATE_DOWN_PAYMENT::DOUBLE) FILTER (WHERE NAME_CONTRACT_STATUS = 'Approved') END AS value FROM p GROUP BY SK_ID_CURR
UNION ALL
SELECT SK_ID_CURR, 'APPROVED_RATE_DOWN_PAYMENT_MAX' AS feature, CASE WHEN isnan(max(RATE_DOWN_PAYMENT::DOUBLE) FILTER (WHERE NAME_CONTRACT_STATUS = 'Approved')) THEN NULL ELSE max(RATE_DOWN_PAYMENT::DOUBLE) FILTER (WHERE NAME_CONTRACT_STATUS = 'Approved') END AS value FROM p GROUP BY SK_ID_CURR
UNION ALL
SELECT SK_ID_CURR, 'APPROVED_RATE_DOWN_PAYMENT_MEAN' AS feature, CASE WHEN isnan(avg(RATE_DOWN_PAYMENT::DOUBLE) FILTER (WHERE NAME_CONTRACT_STATUS = 'Approved')) THEN NULL ELSE avg(RATE_DOWN_PAYMENT::DOUBLE) FILTER (WHERE NAME_CONTRACT_STATUS = 'Approved') END AS value FROM p GROUP BY SK_ID_CURR
UNION ALL
SELECT SK_ID_CURR, 'APPROVED_DAYS_DECISION_MIN' AS feature, CASE WHEN isnan(min(DAYS_DECISION::DOUBLE) FILTER (WHERE NAME_CONTRACT_STATUS = 'Approved')) THEN NULL ELSE min(DAYS_DECISION::DOUBLE) FILTER (WHERE NAME_CONTRACT_STATUS = 'Approved') END AS value FROM p GROUP BY SK_ID_CURR
UNION ALL
SELECT SK_ID_CURR, 'APPROVED_DAYS_DECISION_MAX' AS feature, CASE WHEN isnan(max(DAYS_DECISION::DOUBLE) FILTER (WHERE NAME_CONTRACT_STATUS = 'Approved')) THEN NULL ELSE max(DAYS_DECISION::DOUBLE) FILTER (WHERE NAME_CONTRACT_STATUS = 'Approved') END AS value FROM p GROUP BY SK_ID_CURR
UNION ALL
SELECT SK_ID_CURR, 'APPROVED_DAYS_DECISION_MEAN' AS feature, CASE WHEN isnan(avg(DAYS_DECISION::DOUBLE) FILTER (WHERE NAME_CONTRACT_STATUS = 'Approved')) THEN NULL ELSE avg(DAYS_DECISION::DOUBLE) FILTER (WHERE NAME_CONTRACT_STATUS = 'Approved') END AS value FROM p GROUP BY SK_ID_CURR
UNION ALL
SELECT SK_ID_CURR, 'APPROVED_CNT_PAYMENT_MEAN' AS feature, CASE WHEN isnan(avg(CNT_PAYMENT::DOUBLE) FILTER (WHERE NAME_CONTRACT_STATUS = 'Approved')) THEN NULL ELSE avg(CNT_PAYMENT::DOUBLE) FILTER (WHERE NAME_CONTRACT_STATUS = 'Approved') END AS value FROM p GROUP BY SK_ID_CURR
UNION ALL
SELECT SK_ID_CURR, 'APPROVED_CNT_PAYMENT_SUM' AS feature, CASE WHEN count(*) FILTER (WHERE NAME_CONTRACT_STATUS = 'Approved') > 0 THEN CASE WHEN isnan(sum(CNT_PAYMENT::DOUBLE) FILTER (WHERE NAME_CONTRACT_STATUS = 'Approved')) THEN NULL ELSE coalesce(sum(CNT_PAYMENT::DOUBLE) FILTER (WHERE NAME_CONTRACT_STATUS = 'Approved'), 0.0) END END AS value FROM p GROUP BY SK_ID_CURR
UNION ALL
SELECT SK_ID_CURR, 'REFUSED_AMT_ANNUITY_MIN' AS feature, CASE WHEN isnan(min(AMT_ANNUITY::DOUBLE) FILTER (WHERE NAME_CONTRACT_STATUS = 'Refused')) THEN NULL ELSE min(AMT_ANNUITY::DOUBLE) FILTER (WHERE NAME_CONTRACT_STATUS = 'Refused') END AS value FROM p GROUP BY SK_ID_CURR
UNION ALL
SELECT SK_ID_CURR, 'REFUSED_AMT_ANNUITY_MAX' AS feature, CASE WHEN isnan(max(AMT_ANNUITY::DOUBLE) FILTER (WHERE NAME_CONTRACT_STATUS = 'Refused')) THEN NULL ELSE max(AMT_ANNUITY::DOUBLE) FILTER (WHERE NAME_CONTRACT_STATUS = 'Refused') END AS value FROM p GROUP BY SK_ID_CURR
UNION ALL
SELECT SK_ID_CURR, 'REFUSED_AMT_ANNUITY_MEAN' AS feature, CASE WHEN isnan(avg(AMT_ANNUITY::DOUBLE) FILTER (WHERE NAME_CONTRACT_STATUS = 'Refused')) THEN NULL ELSE avg(AMT_ANNUITY::DOUBLE) FILTER (WHERE NAME_CONTRACT_STATUS = 'Refused') END AS value FROM p GROUP BY SK_ID_CURR
UNION ALL
SELECT SK_ID_CURR, 'REFUSED_AMT_APPLICATION_MIN' AS feature, CASE WHEN isnan(min(AMT_APPLICATION::DOUBLE) FILTER (WHERE NAME_CONTRACT_STATUS = 'Refused')) THEN NULL ELSE min(AMT_APPLICATION::DOUBLE) FILTER (WHERE NAME_CONTRACT_STATUS = 'Refused') END AS value FROM p GROUP BY SK_ID_CURR
UNION ALL
SELECT SK_ID_CURR, 'REFUSED_AMT_APPLICATION_MAX' AS feature, CASE WHEN isnan(max(AMT_APPLICATION::DOUBLE) FILTER (WHERE NAME_CONTRACT_STATUS = 'Refused')) THEN NULL ELSE max(AMT_APPLICATION::DOUBLE) FILTER (WHERE NAME_CONTRACT_STATUS = 'Refused') END AS value FROM p GROUP BY SK_ID_CURR
UNION ALL
SELECT SK_ID_CURR, 'REFUSED_AMT_APPLICATION_MEAN' AS feature, CASE WHEN isnan(avg(AMT_APPLICATION::DOUBLE) FILTER (WHERE NAME_CONTRACT_STATUS = 'Refused')) THEN NULL ELSE avg(AMT_APPLICATION::DOUBLE) FILTER (WHERE NAME_CONTRACT_STATUS = 'Refused') END AS value FROM p GROUP BY SK_ID_CURR
UNION ALL
SELECT SK_ID_CURR, 'REFUSED_AMT_CREDIT_MIN' AS feature, CASE WHEN isnan(min(AMT_CREDIT::DOUBLE) FILTER (WHERE NAME_CONTRACT_STATUS = 'Refused')) THEN NULL ELSE min(AMT_CREDIT::DOUBLE) FILTER (WHERE NAME_CONTRACT_STATUS = 'Refused') END AS value FROM p GROUP BY SK_ID_CURR
UNION ALL
SELECT SK_ID_CURR, 'REFUSED_AMT_CREDIT_MAX' AS feature, CASE WHEN isnan(max(AMT_CREDIT::DOUBLE) FILTER (WHERE NAME_CONTRACT_STATUS = 'Refused')) THEN NULL ELSE max(AMT_CREDIT::DOUBLE) FILTER (WHERE NAME_CONTRACT_STATUS = 'Refused') END AS value FROM p GROUP BY SK_ID_CURR
UNION ALL
SELECT SK_ID_CURR, 'REFUSED_AMT_CREDIT_MEAN' AS feature, CASE WHEN isnan(avg(AMT_CREDIT::DOUBLE) FILTER (WHERE NAME_CONTRACT_STATUS = 'Refused')) THEN NULL ELSE avg(AMT_CREDIT::DOUBLE) FILTER (WHERE NAME_CONTRACT_STATUS = 'Refused') END AS value FROM p GROUP BY SK_ID_CURR
UNION ALL
SELECT SK_ID_CURR, 'REFUSED_APP_CREDIT_PERC_MIN' AS feature, CASE WHEN isnan(min(APP_CREDIT_PERC::DOUBLE) FILTER (WHERE NAME_CONTRACT_STATUS = 'Refused')) THEN NULL ELSE min(APP_CREDIT_PERC::DOUBLE) FILTER (WHERE NAME_CONTRACT_STATUS = 'Refused') END AS value FROM p GROUP BY SK_ID_CURR
UNION ALL
SELECT SK_ID_CURR, 'REFUSED_APP_CREDIT_PERC_MAX' AS feature, CASE WHEN isnan(max(APP_CREDIT_PERC::DOUBLE) FILTER (WHERE NAME_CONTRACT_STATUS = 'Refused')) THEN NULL ELSE max(APP_CREDIT_PERC::DOUBLE) FILTER (WHERE NAME_CONTRACT_STATUS = 'Refused') END AS value FROM p GROUP BY SK_ID_CURR
UNION ALL
SELECT SK_ID_CURR, 'REFUSED_APP_CREDIT_PERC_MEAN' AS feature, CASE WHEN isnan(avg(APP_CREDIT_PERC::DOUBLE) FILTER (WHERE NAME_CONTRACT_STATUS = 'Refused')) THEN NULL ELSE avg(APP_CREDIT_PERC::DOUBLE) FILTER (WHERE NAME_CONTRACT_STATUS = 'Refused') END AS value FROM p GROUP BY SK_ID_CURR
UNION ALL
SELECT SK_ID_CURR, 'REFUSED_APP_CREDIT_PERC_VAR' AS feature, CASE WHEN isnan(var_samp(APP_CREDIT_PERC::DOUBLE) FILTER (WHERE NAME_CONTRACT_STATUS = 'Refused')) THEN NULL ELSE var_samp(APP_CREDIT_PERC::DOUBLE) FILTER (WHERE NAME_CONTRACT_STATUS = 'Refused') END AS value FROM p GROUP BY SK_ID_CURR
UNION ALL
SELECT SK_ID_CURR, 'REFUSED_AMT_DOWN_PAYMENT_MIN' AS feature, CASE WHEN isnan(min(AMT_DOWN_PAYMENT::DOUBLE) FILTER (WHERE NAME_CONTRACT_STATUS = 'Refused')) THEN NULL ELSE min(AMT_DOWN_PAYMENT::DOUBLE) FILTER (WHERE NAME_CONTRACT_STATUS = 'Refused') END AS value FROM p GROUP BY SK_ID_CURR
UNION ALL
SELECT SK_ID_CURR, 'REFUSED_AMT_DOWN_PAYMENT_MAX' AS feature, CASE WHEN isnan(max(AMT_DOWN_PAYMENT::DOUBLE) FILTER (WHERE NAME_CONTRACT_STATUS = 'Refused')) THEN NULL ELSE max(AMT_DOWN_PAYMENT::DOUBLE) FILTER (WHERE NAME_CONTRACT_STATUS = 'Refused') END AS value FROM p GROUP BY SK_ID_CURR
UNION ALL
SELECT SK_ID_CURR, 'REFUSED_AMT_DOWN_PAYMENT_MEAN' AS feature, CASE WHEN isnan(avg(AMT_DOWN_PAYMENT::DOUBLE) FILTER (WHERE NAME_CONTRACT_STATUS = 'Refused')) THEN NULL ELSE avg(AMT_DOWN_PAYMENT::DOUBLE) FILTER (WHERE NAME_CONTRACT_STATUS = 'Refused') END AS value FROM p GROUP BY SK_ID_CURR
UNION ALL
SELECT SK_ID_CURR, 'REFUSED_AMT_GOODS_PRICE_MIN' AS feature, CASE WHEN isnan(min(AMT_GOODS_PRICE::DOUBLE) FILTER (WHERE NAME_CONTRACT_STATUS = 'Refused')) THEN NULL ELSE min(AMT_GOODS_PRICE::DOUBLE) FILTER (WHERE NAME_CONTRACT_STATUS = 'Refused') END AS value FROM p GROUP BY SK_ID_CURR
UNION ALL
SELECT SK_ID_CURR, 'REFUSED_AMT_GOODS_PRICE_MAX' AS feature, CASE WHEN isnan(max(AMT_GOODS_PRICE::DOUBLE) FILTER (WHERE NAME_CONTRACT_STATUS = 'Refused')) THEN NULL ELSE max(AMT_GOODS_PRICE::DOUBLE) FILTER (WHERE NAME_CONTRACT_STATUS = 'Refused') END AS value FROM p GROUP BY SK_ID_CURR
UNION ALL
SELECT SK_ID_CURR, 'REFUSED_AMT_GOODS_PRICE_MEAN' AS feature, CASE WHEN isnan(avg(AMT_GOODS_PRICE::DOUBLE) FILTER (WHERE NAME_CONTRACT_STATUS = 'Refused')) THEN NULL ELSE avg(AMT_GOODS_PRICE::DOUBLE) FILTER (WHERE NAME_CONTRACT_STATUS = 'Refused') END AS value FROM p GROUP BY SK_ID_CURR
UNION ALL
SELECT SK_ID_CURR, 'REFUSED_HOUR_APPR_PROCESS_START_MIN' AS feature, CASE WHEN isnan(min(HOUR_APPR_PROCESS_START::DOUBLE) FILTER (WHERE NAME_CONTRACT_STATUS = 'Refused')) THEN NULL ELSE min(HOUR_APPR_PROCESS_START::DOUBLE) FILTER (WHERE NAME_CONTRACT_STATUS = 'Refused') END AS value FROM p GROUP BY SK_ID_CURR
UNION ALL
SELECT SK_ID_CURR, 'REFUSED_HOUR_APPR_PROCESS_START_MAX' AS feature, CASE WHEN isnan(max(HOUR_APPR_PROCESS_START::DOUBLE) FILTER (WHERE NAME_CONTRACT_STATUS = 'Refused')) THEN NULL ELSE max(HOUR_APPR_PROCESS_START::DOUBLE) FILTER (WHERE NAME_CONTRACT_STATUS = 'Refused') END AS value FROM p GROUP BY SK_ID_CURR
UNION ALL
SELECT SK_ID_CURR, 'REFUSED_HOUR_APPR_PROCESS_START_MEAN' AS feature, CASE WHEN isnan(avg(HOUR_APPR_PROCESS_START::DOUBLE) FILTER (WHERE NAME_CONTRACT_STATUS = 'Refused')) THEN NULL ELSE avg(HOUR_APPR_PROCESS_START::DOUBLE) FILTER (WHERE NAME_CONTRACT_STATUS = 'Refused') END AS value FROM p GROUP BY SK_ID_CURR
UNION ALL
SELECT SK_ID_CURR, 'REFUSED_RATE_DOWN_PAYMENT_MIN' AS feature, CASE WHEN isnan(min(RATE_DOWN_PAYMENT::DOUBLE) FILTER (WHERE NAME_CONTRACT_STATUS = 'Refused')) THEN NULL ELSE min(RATE_DOWN_PAYMENT::DOUBLE) FILTER (WHERE NAME_CONTRACT_STATUS = 'Refused') END AS value FROM p GROUP BY SK_ID_CURR
UNION ALL
SELECT SK_ID_CURR, 'REFUSED_RATE_DOWN_PAYMENT_MAX' AS feature, CASE WHEN isnan(max(RATE_DOWN_PAYMENT::DOUBLE) FILTER (WHERE NAME_CONTRACT_STATUS = 'Refused')) THEN NULL ELSE max(RATE_DOWN_PAYMENT::DOUBLE) FILTER (WHERE NAME_CONTRACT_STATUS = 'Refused') END AS value FROM p GROUP BY SK_ID_CURR
UNION ALL
SELECT SK_ID_CURR, 'REFUSED_RATE_DOWN_PAYMENT_MEAN' AS feature, CASE WHEN isnan(avg(RATE_DOWN_PAYMENT::DOUBLE) FILTER (WHERE NAME_CONTRACT_STATUS = 'Refused')) THEN NULL ELSE avg(RATE_DOWN_PAYMENT::DOUBLE) FILTER (WHERE NAME_CONTRACT_STATUS = 'Refused') END AS value FROM p GROUP BY SK_ID_CURR
UNION ALL
SELECT SK_ID_CURR, 'REFUSED_DAYS_DECISION_MIN' AS feature, CASE WHEN isnan(min(DAYS_DECISION::DOUBLE) FILTER (WHERE NAME_CONTRACT_STATUS = 'Refused')) THEN NULL ELSE min(DAYS_DECISION::DOUBLE) FILTER (WHERE NAME_CONTRACT_STATUS = 'Refused') END AS value FROM p GROUP BY SK_ID_CURR
UNION ALL
SELECT SK_ID_CURR, 'REFUSED_DAYS_DECISION_MAX' AS feature, CASE WHEN isnan(max(DAYS_DECISION::DOUBLE) FILTER (WHERE NAME_CONTRACT_STATUS = 'Refused')) THEN NULL ELSE max(DAYS_DECISION::DOUBLE) FILTER (WHERE NAME_CONTRACT_STATUS = 'Refused') END AS value FROM p GROUP BY SK_ID_CURR
UNION ALL
SELECT SK_ID_CURR, 'REFUSED_DAYS_DECISION_MEAN' AS feature, CASE WHEN isnan(avg(DAYS_DECISION::DOUBLE) FILTER (WHERE NAME_CONTRACT_STATUS = 'Refused')) THEN NULL ELSE avg(DAYS_DECISION::DOUBLE) FILTER (WHERE NAME_CONTRACT_STATUS = 'Refused') END AS value FROM p GROUP BY SK_ID_CURR
UNION ALL
SELECT SK_ID_CURR, 'REFUSED_CNT_PAYMENT_MEAN' AS feature, CASE WHEN isnan(avg(CNT_PAYMENT::DOUBLE) FILTER (WHERE NAME_CONTRACT_STATUS = 'Refused')) THEN NULL ELSE avg(CNT_PAYMENT::DOUBLE) FILTER (WHERE NAME_CONTRACT_STATUS = 'Refused') END AS value FROM p GROUP BY SK_ID_CURR
UNION ALL
SELECT SK_ID_CURR, 'REFUSED_CNT_PAYMENT_SUM' AS feature, CASE WHEN count(*) FILTER (WHERE NAME_CONTRACT_STATUS = 'Refused') > 0 THEN CASE WHEN isnan(sum(CNT_PAYMENT::DOUBLE) FILTER (WHERE NAME_CONTRACT_STATUS = 'Refused')) THEN NULL ELSE coalesce(sum(CNT_PAYMENT::DOUBLE) FILTER (WHERE NAME_CONTRACT_STATUS = 'Refused'), 0.0) END END AS value FROM p GROUP BY SK_ID_CURR
