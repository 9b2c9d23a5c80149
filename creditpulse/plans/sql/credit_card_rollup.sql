-- Card statements per applicant: min, max, mean, sum and sample variance of every statement column and status
-- indicator (sums over no value are 0, NaN results null), plus the statement count.
WITH s AS (SELECT DISTINCT NAME_CONTRACT_STATUS AS v FROM credit_card_balance WHERE NAME_CONTRACT_STATUS IS NOT NULL)
SELECT SK_ID_CURR, 'CC_MONTHS_BALANCE_MIN' AS feature, CASE WHEN isnan(min(MONTHS_BALANCE::DOUBLE)) THEN NULL ELSE min(MONTHS_BALANCE::DOUBLE) END AS value FROM credit_card_balance GROUP BY SK_ID_CURR
UNION ALL
SELECT SK_ID_CURR, 'CC_MONTHS_BALANCE_MAX' AS feature, CASE WHEN isnan(max(MONTHS_BALANCE::DOUBLE)) THEN NULL ELSE max(MONTHS_BALANCE::DOUBLE) END AS value FROM credit_card_balance GROUP BY SK_ID_CURR
UNION ALL
SELECT SK_ID_CURR, 'CC_MONTHS_BALANCE_MEAN' AS feature, CASE WHEN isnan(avg(MONTHS_BALANCE::DOUBLE)) THEN NULL ELSE avg(MONTHS_BALANCE::DOUBLE) END AS value FROM credit_card_balance GROUP BY SK_ID_CURR
UNION ALL
SELECT SK_ID_CURR, 'CC_MONTHS_BALANCE_SUM' AS feature, CASE WHEN isnan(sum(MONTHS_BALANCE::DOUBLE)) THEN NULL ELSE coalesce(sum(MONTHS_BALANCE::DOUBLE), 0.0) END AS value FROM credit_card_balance GROUP BY SK_ID_CURR
UNION ALL
SELECT SK_ID_CURR, 'CC_MONTHS_BALANCE_VAR' AS feature, CASE WHEN isnan(var_samp(MONTHS_BALANCE::DOUBLE)) THEN NULL ELSE var_samp(MONTHS_BALANCE::DOUBLE) END AS value FROM credit_card_balance GROUP BY SK_ID_CURR
UNION ALL
SELECT SK_ID_CURR, 'CC_AMT_BALANCE_MIN' AS feature, CASE WHEN isnan(min(AMT_BALANCE::DOUBLE)) THEN NULL ELSE min(AMT_BALANCE::DOUBLE) END AS value FROM credit_card_balance GROUP BY SK_ID_CURR
UNION ALL
SELECT SK_ID_CURR, 'CC_AMT_BALANCE_MAX' AS feature, CASE WHEN isnan(max(AMT_BALANCE::DOUBLE)) THEN NULL ELSE max(AMT_BALANCE::DOUBLE) END AS value FROM credit_card_balance GROUP BY SK_ID_CURR
UNION ALL
SELECT SK_ID_CURR, 'CC_AMT_BALANCE_MEAN' AS feature, CASE WHEN isnan(avg(AMT_BALANCE::DOUBLE)) THEN NULL ELSE avg(AMT_BALANCE::DOUBLE) END AS value FROM credit_card_balance GROUP BY SK_ID_CURR
UNION ALL
SELECT SK_ID_CURR, 'CC_AMT_BALANCE_SUM' AS feature, CASE WHEN isnan(sum(AMT_BALANCE::DOUBLE)) THEN NULL ELSE coalesce(sum(AMT_BALANCE::DOUBLE), 0.0) END AS value FROM credit_card_balance GROUP BY SK_ID_CURR
UNION ALL
SELECT SK_ID_CURR, 'CC_AMT_BALANCE_VAR' AS feature, CASE WHEN isnan(var_samp(AMT_BALANCE::DOUBLE)) THEN NULL ELSE var_samp(AMT_BALANCE::DOUBLE) END AS value FROM credit_card_balance GROUP BY SK_ID_CURR
UNION ALL
SELECT SK_ID_CURR, 'CC_AMT_CREDIT_LIMIT_ACTUAL_MIN' AS feature, CASE WHEN isnan(min(AMT_CREDIT_LIMIT_ACTUAL::DOUBLE)) THEN NULL ELSE min(AMT_CREDIT_LIMIT_ACTUAL::DOUBLE) END AS value FROM credit_card_balance GROUP BY SK_ID_CURR
UNION ALL
SELECT SK_ID_CURR, 'CC_AMT_CREDIT_LIMIT_ACTUAL_MAX' AS feature, CASE WHEN isnan(max(AMT_CREDIT_LIMIT_ACTUAL::DOUBLE)) THEN NULL ELSE max(AMT_CREDIT_LIMIT_ACTUAL::DOUBLE) END AS value FROM credit_card_balance GROUP BY SK_ID_CURR
UNION ALL
SELECT SK_ID_CURR, 'CC_AMT_CREDIT_LIMIT_ACTUAL_MEAN' AS feature, CASE WHEN isnan(avg(AMT_CREDIT_LIMIT_ACTUAL::DOUBLE)) THEN NULL ELSE avg(AMT_CREDIT_LIMIT_ACTUAL::DOUBLE) END AS value FROM credit_card_balance GROUP BY SK_ID_CURR
UNION ALL
SELECT SK_ID_CURR, 'CC_AMT_CREDIT_LIMIT_ACTUAL_SUM' AS feature, CASE WHEN isnan(sum(AMT_CREDIT_LIMIT_ACTUAL::DOUBLE)) THEN NULL ELSE coalesce(sum(AMT_CREDIT_LIMIT_ACTUAL::DOUBLE), 0.0) END AS value FROM credit_card_balance GROUP BY SK_ID_CURR
UNION ALL
SELECT SK_ID_CURR, 'CC_AMT_CREDIT_LIMIT_ACTUAL_VAR' AS feature, CASE WHEN isnan(var_samp(AMT_CREDIT_LIMIT_ACTUAL::DOUBLE)) THEN NULL ELSE var_samp(AMT_CREDIT_LIMIT_ACTUAL::DOUBLE) END AS value FROM credit_card_balance GROUP BY SK_ID_CURR
UNION ALL
SELECT SK_ID_CURR, 'CC_AMT_DRAWINGS_ATM_CURRENT_MIN' AS feature, CASE WHEN isnan(min(AMT_DRAWINGS_ATM_CURRENT::DOUBLE)) THEN NULL ELSE min(AMT_DRAWINGS_ATM_CURRENT::DOUBLE) END AS value FROM credit_card_balance GROUP BY SK_ID_CURR
UNION ALL
SELECT SK_ID_CURR, 'CC_AMT_DRAWINGS_ATM_CURRENT_MAX' AS feature, CASE WHEN isnan(max(AMT_DRAWINGS_ATM_CURRENT::DOUBLE)) THEN NULL ELSE max(AMT_DRAWINGS_ATM_CURRENT::DOUBLE) END AS value FROM credit_card_balance GROUP BY SK_ID_CURR
UNION ALL
SELECT SK_ID_CURR, 'CC_AMT_DRAWINGS_ATM_CURRENT_MEAN' AS feature, CASE WHEN isnan(avg(AMT_DRAWINGS_ATM_CURRENT::DOUBLE)) THEN NULL ELSE avg(AMT_DRAWINGS_ATM_CURRENT::DOUBLE) END AS value FROM credit_card_balance GROUP BY SK_ID_CURR
UNION ALL
SELECT SK_ID_CURR, 'CC_AMT_DRAWINGS_ATM_CURRENT_SUM' AS feature, CASE WHEN isnan(sum(AMT_DRAWINGS_ATM_CURRENT::DOUBLE)) THEN NULL ELSE coalesce(sum(AMT_DRAWINGS_ATM_CURRENT::DOUBLE), 0.0) END AS value FROM credit_card_balance GROUP BY SK_ID_CURR
UNION ALL
SELECT SK_ID_CURR, 'CC_AMT_DRAWINGS_ATM_CURRENT_VAR' AS feature, CASE WHEN isnan(var_samp(AMT_DRAWINGS_ATM_CURRENT::DOUBLE)) THEN NULL ELSE var_samp(AMT_DRAWINGS_ATM_CURRENT::DOUBLE) END AS value FROM credit_card_balance GROUP BY SK_ID_CURR
UNION ALL
SELECT SK_ID_CURR, 'CC_AMT_DRAWINGS_CURRENT_MIN' AS feature, CASE WHEN isnan(min(AMT_DRAWINGS_CURRENT::DOUBLE)) THEN NULL ELSE min(AMT_DRAWINGS_CURRENT::DOUBLE) END AS value FROM credit_card_balance GROUP BY SK_ID_CURR
UNION ALL
SELECT SK_ID_CURR, 'CC_AMT_DRAWINGS_CURRENT_MAX' AS feature, CASE WHEN isnan(max(AMT_DRAWINGS_CURRENT::DOUBLE)) THEN NULL ELSE max(AMT_DRAWINGS_CURRENT::DOUBLE) END AS value FROM credit_card_balance GROUP BY SK_ID_CURR
UNION ALL
SELECT SK_ID_CURR, 'CC_AMT_DRAWINGS_CURRENT_MEAN' AS feature, CASE WHEN isnan(avg(AMT_DRAWINGS_CURRENT::DOUBLE)) THEN NULL ELSE avg(AMT_DRAWINGS_CURRENT::DOUBLE) END AS value FROM credit_card_balance GROUP BY SK_ID_CURR
UNION ALL
SELECT SK_ID_CURR, 'CC_AMT_DRAWINGS_CURRENT_SUM' AS feature, CASE WHEN isnan(sum(AMT_DRAWINGS_CURRENT::DOUBLE)) THEN NULL ELSE coalesce(sum(AMT_DRAWINGS_CURRENT::DOUBLE), 0.0) END AS value FROM credit_card_balance GROUP BY SK_ID_CURR
UNION ALL
SELECT SK_ID_CURR, 'CC_AMT_DRAWINGS_CURRENT_VAR' AS feature, CASE WHEN isnan(var_samp(AMT_DRAWINGS_CURRENT::DOUBLE)) THEN NULL ELSE var_samp(AMT_DRAWINGS_CURRENT::DOUBLE) END AS value FROM credit_card_balance GROUP BY SK_ID_CURR
UNION ALL
SELECT SK_ID_CURR, 'CC_AMT_DRAWINGS_OTHER_CURRENT_MIN' AS feature, CASE WHEN isnan(min(AMT_DRAWINGS_OTHER_CURRENT::DOUBLE)) THEN NULL ELSE min(AMT_DRAWINGS_OTHER_CURRENT::DOUBLE) END AS value FROM credit_card_balance GROUP BY SK_ID_CURR
UNION ALL
SELECT SK_ID_CURR, 'CC_AMT_DRAWINGS_OTHER_CURRENT_MAX' AS feature, CASE WHEN isnan(max(AMT_DRAWINGS_OTHER_CURRENT::DOUBLE)) THEN NULL ELSE max(AMT_DRAWINGS_OTHER_CURRENT::DOUBLE) END AS value FROM credit_card_balance GROUP BY SK_ID_CURR
UNION ALL
SELECT SK_ID_CURR, 'CC_AMT_DRAWINGS_OTHER_CURRENT_MEAN' AS feature, CASE WHEN isnan(avg(AMT_DRAWINGS_OTHER_CURRENT::DOUBLE)) THEN NULL ELSE avg(AMT_DRAWINGS_OTHER_CURRENT::DOUBLE) END AS value FROM credit_card_balance GROUP BY SK_ID_CURR
UNION ALL
SELECT SK_ID_CURR, 'CC_AMT_DRAWINGS_OTHER_CURRENT_SUM' AS feature, CASE WHEN isnan(sum(AMT_DRAWINGS_OTHER_CURRENT::DOUBLE)) THEN NULL ELSE coalesce(sum(AMT_DRAWINGS_OTHER_CURRENT::DOUBLE), 0.0) END AS value FROM credit_card_balance GROUP BY SK_ID_CURR
UNION ALL
SELECT SK_ID_CURR, 'CC_AMT_DRAWINGS_OTHER_CURRENT_VAR' AS feature, CASE WHEN isnan(var_samp(AMT_DRAWINGS_OTHER_CURRENT::DOUBLE)) THEN NULL ELSE var_samp(AMT_DRAWINGS_OTHER_CURRENT::DOUBLE) END AS value FROM credit_card_balance GROUP BY SK_ID_CURR
UNION ALL
SELECT SK_ID_CURR, 'CC_AMT_DRAWINGS_POS_CURRENT_MIN' AS feature, CASE WHEN isnan(min(AMT_DRAWINGS_POS_CURRENT::DOUBLE)) THEN NULL ELSE min(AMT_DRAWINGS_POS_CURRENT::DOUBLE) END AS value FROM credit_card_balance GROUP BY SK_ID_CURR
UNION ALL
SELECT SK_ID_CURR, 'CC_AMT_DRAWINGS_POS_CURRENT_MAX' AS feature, CASE WHEN isnan(max(AMT_DRAWINGS_POS_CURRENT::DOUBLE)) THEN NULL ELSE max(AMT_DRAWINGS_POS_CURRENT::DOUBLE) END AS value FROM credit_card_balance GROUP BY SK_ID_CURR
UNION ALL
SELECT SK_ID_CURR, 'CC_AMT_DRAWINGS_POS_CURRENT_MEAN' AS feature, CASE WHEN isnan(avg(AMT_DRAWINGS_POS_CURRENT::DOUBLE)) THEN NULL ELSE avg(AMT_DRAWINGS_POS_CURRENT::DOUBLE) END AS value FROM credit_card_balance GROUP BY SK_ID_CURR
UNION ALL
SELECT SK_ID_CURR, 'CC_AMT_DRAWINGS_POS_CURRENT_SUM' AS feature, CASE WHEN isnan(sum(AMT_DRAWINGS_POS_CURRENT::DOUBLE)) THEN NULL ELSE coalesce(sum(AMT_DRAWINGS_POS_CURRENT::DOUBLE), 0.0) END AS value FROM credit_card_balance GROUP BY SK_ID_CURR
UNION ALL
SELECT SK_ID_CURR, 'CC_AMT_DRAWINGS_POS_CURRENT_VAR' AS feature, CASE WHEN isnan(var_samp(AMT_DRAWINGS_POS_CURRENT::DOUBLE)) THEN NULL ELSE var_samp(AMT_DRAWINGS_POS_CURRENT::DOUBLE) END AS value FROM credit_card_balance GROUP BY SK_ID_CURR
UNION ALL
SELECT SK_ID_CURR, 'CC_AMT_INST_MIN_REGULARITY_MIN' AS feature, CASE WHEN isnan(min(AMT_INST_MIN_REGULARITY::DOUBLE)) THEN NULL ELSE min(AMT_INST_MIN_REGULARITY::DOUBLE) END AS value FROM credit_card_balance GROUP BY SK_ID_CURR
UNION ALL
SELECT SK_ID_CURR, 'CC_AMT_INST_MIN_REGULARITY_MAX' AS feature, CASE WHEN isnan(max(AMT_INST_MIN_REGULARITY::DOUBLE)) THEN NULL ELSE max(AMT_INST_MIN_REGULARITY::DOUBLE) END AS value FROM credit_card_balance GROUP BY SK_ID_CURR
UNION ALL
SELECT SK_ID_CURR, 'CC_AMT_INST_MIN_REGULARITY_MEAN' AS feature, CASE WHEN isnan(avg(AMT_INST_MIN_REGULARITY::DOUBLE)) THEN NULL ELSE avg(AMT_INST_MIN_REGULARITY::DOUBLE) END AS value FROM credit_card_balance GROUP BY SK_ID_CURR
UNION ALL
SELECT SK_ID_CURR, 'CC_AMT_INST_MIN_REGULARITY_SUM' AS feature, CASE WHEN isnan(sum(AMT_INST_MIN_REGULARITY::DOUBLE)) THEN NULL ELSE coalesce(sum(AMT_INST_MIN_REGULARITY::DOUBLE), 0.0) END AS value FROM credit_card_balance GROUP BY SK_ID_CURR
UNION ALL
SELECT SK_ID_CURR, 'CC_AMT_INST_MIN_REGULARITY_VAR' AS feature, CASE WHEN isnan(var_samp(AMT_INST_MIN_REGULARITY::DOUBLE)) THEN NULL ELSE var_samp(AMT_INST_MIN_REGULARITY::DOUBLE) END AS value FROM credit_card_balance GROUP BY SK_ID_CURR
UNION ALL
SELECT SK_ID_CURR, 'CC_AMT_PAYMENT_CURRENT_MIN' AS feature, CASE WHEN isnan(min(AMT_PAYMENT_CURRENT::DOUBLE)) THEN NULL ELSE min(AMT_PAYMENT_CURRENT::DOUBLE) END AS value FROM credit_card_balance GROUP BY SK_ID_CURR
UNION ALL
SELECT SK_ID_CURR, 'CC_AMT_PAYMENT_CURRENT_MAX' AS feature, CASE WHEN isnan(max(AMT_PAYMENT_CURRENT::DOUBLE)) THEN NULL ELSE max(AMT_PAYMENT_CURRENT::DOUBLE) END AS value FROM credit_card_balance GROUP BY SK_ID_CURR
UNION ALL
SELECT SK_ID_CURR, 'CC_AMT_PAYMENT_CURRENT_MEAN' AS feature, CASE WHEN isnan(avg(AMT_PAYMENT_CURRENT::DOUBLE)) THEN NULL ELSE avg(AMT_PAYMENT_CURRENT::DOUBLE) END AS value FROM credit_card_balance GROUP BY SK_ID_CURR
UNION ALL
SELECT SK_ID_CURR, 'CC_AMT_PAYMENT_CURRENT_SUM' AS feature, CASE WHEN isnan(sum(AMT_PAYMENT_CURRENT::DOUBLE)) THEN NULL ELSE coalesce(sum(AMT_PAYMENT_CURRENT::DOUBLE), 0.0) END AS value FROM credit_card_balance GROUP BY SK_ID_CURR
UNION ALL
SELECT SK_ID_CURR, 'CC_AMT_PAYMENT_CURRENT_VAR' AS feature, CASE WHEN isnan(var_samp(AMT_PAYMENT_CURRENT::DOUBLE)) THEN NULL ELSE var_samp(AMT_PAYMENT_CURRENT::DOUBLE) END AS value FROM credit_card_balance GROUP BY SK_ID_CURR
UNION ALL
SELECT SK_ID_CURR, 'CC_AMT_PAYMENT_TOTAL_CURRENT_MIN' AS feature, CASE WHEN isnan(min(AMT_PAYMENT_TOTAL_CURRENT::DOUBLE)) THEN NULL ELSE min(AMT_PAYMENT_TOTAL_CURRENT::DOUBLE) END AS value FROM credit_card_balance GROUP BY SK_ID_CURR
UNION ALL
SELECT SK_ID_CURR, 'CC_AMT_PAYMENT_TOTAL_CURRENT_MAX' AS feature, CASE WHEN isnan(max(AMT_PAYMENT_TOTAL_CURRENT::DOUBLE)) THEN NULL ELSE max(AMT_PAYMENT_TOTAL_CURRENT::DOUBLE) END AS value FROM credit_card_balance GROUP BY SK_ID_CURR
UNION ALL
SELECT SK_ID_CURR, 'CC_AMT_PAYMENT_TOTAL_CURRENT_MEAN' AS feature, CASE WHEN isnan(avg(AMT_PAYMENT_TOTAL_CURRENT::DOUBLE)) THEN NULL ELSE avg(AMT_PAYMENT_TOTAL_CURRENT::DOUBLE) END AS value FROM credit_card_balance GROUP BY SK_ID_CURR
UNION ALL
SELECT SK_ID_CURR, 'CC_AMT_PAYMENT_TOTAL_CURRENT_SUM' AS feature, CASE WHEN isnan(sum(AMT_PAYMENT_TOTAL_CURRENT::DOUBLE)) THEN NULL ELSE coalesce(sum(AMT_PAYMENT_TOTAL_CURRENT::DOUBLE), 0.0) END AS value FROM credit_card_balance GROUP BY SK_ID_CURR
UNION ALL
SELECT SK_ID_CURR, 'CC_AMT_PAYMENT_TOTAL_CURRENT_VAR' AS feature, CASE WHEN isnan(var_samp(AMT_PAYMENT_TOTAL_CURRENT::DOUBLE)) THEN NULL ELSE var_samp(AMT_PAYMENT_TOTAL_CURRENT::DOUBLE) END AS value FROM credit_card_balance GROUP BY SK_ID_CURR
UNION ALL
SELECT SK_ID_CURR, 'CC_AMT_RECEIVABLE_PRINCIPAL_MIN' AS feature, CASE WHEN isnan(min(AMT_RECEIVABLE_PRINCIPAL::DOUBLE)) THEN NULL ELSE min(AMT_RECEIVABLE_PRINCIPAL::DOUBLE) END AS value FROM credit_card_balance GROUP BY SK_ID_CURR
UNION ALL
SELECT SK_ID_CURR, 'CC_AMT_RECEIVABLE_PRINCIPAL_MAX' AS feature, CASE WHEN isnan(max(AMT_RECEIVABLE_PRINCIPAL::DOUBLE)) THEN NULL ELSE max(AMT_RECEIVABLE_PRINCIPAL::DOUBLE) END AS value FROM credit_card_balance GROUP BY SK_ID_CURR
UNION ALL
SELECT SK_ID_CURR, 'CC_AMT_RECEIVABLE_PRINCIPAL_MEAN' AS feature, CASE WHEN isnan(avg(AMT_RECEIVABLE_PRINCIPAL::DOUBLE)) THEN NULL ELSE avg(AMT_RECEIVABLE_PRINCIPAL::DOUBLE) END AS value FROM credit_card_balance GROUP BY SK_ID_CURR
UNION ALL
SELECT SK_ID_CURR, 'CC_AMT_RECEIVABLE_PRINCIPAL_SUM' AS feature, CASE WHEN isnan(sum(AMT_RECEIVABLE_PRINCIPAL::DOUBLE)) THEN NULL ELSE coalesce(sum(AMT_RECEIVABLE_PRINCIPAL::DOUBLE), 0.0) END AS value FROM credit_card_balance GROUP BY SK_ID_CURR
UNION ALL
SELECT SK_ID_CURR, 'CC_AMT_RECEIVABLE_PRINCIPAL_VAR' AS feature, CASE WHEN isnan(var_samp(AMT_RECEIVABLE_PRINCIPAL::DOUBLE)) THEN NULL ELSE var_samp(AMT_RECEIVABLE_PRINCIPAL::DOUBLE) END AS value FROM credit_card_balance GROUP BY SK_ID_CURR
UNION ALL
SELECT SK_ID_CURR, 'CC_AMT_RECIVABLE_MIN' AS feature, CASE WHEN isnan(min(AMT_RECIVABLE::DOUBLE)) THEN NULL ELSE min(AMT_RECIVABLE::DOUBLE) END AS value FROM credit_card_balance GROUP BY SK_ID_CURR
UNION ALL
SELECT SK_ID_CURR, 'CC_AMT_RECIVABLE_MAX' AS feature, CASE WHEN isnan(max(AMT_RECIVABLE::DOUBLE)) THEN NULL ELSE max(AMT_RECIVABLE::DOUBLE) END AS value FROM credit_card_balance GROUP BY SK_ID_CURR
UNION ALL
SELECT SK_ID_CURR, 'CC_AMT_RECIVABLE_MEAN' AS feature, CASE WHEN isnan(avg(AMT_RECIVABLE::DOUBLE)) THEN NULL ELSE avg(AMT_RECIVABLE::DOUBLE) END AS value FROM credit_card_balance GROUP BY SK_ID_CURR
UNION ALL
SELECT SK_ID_CURR, 'CC_AMT_RECIVABLE_SUM' AS feature, CASE WHEN isnan(sum(AMT_RECIVABLE::DOUBLE)) THEN NULL ELSE coalesce(sum(AMT_RECIVABLE::DOUBLE), 0.0) END AS value FROM credit_card_balance GROUP BY SK_ID_CURR
UNION ALL
SELECT SK_ID_CURR, 'CC_AMT_RECIVABLE_VAR' AS feature, CASE WHEN isnan(var_samp(AMT_RECIVABLE::DOUBLE)) THEN NULL ELSE var_samp(AMT_RECIVABLE::DOUBLE) END AS value FROM credit_card_balance GROUP BY SK_ID_CURR
UNION ALL
SELECT SK_ID_CURR, 'CC_AMT_TOTAL_RECEIVABLE_MIN' AS feature, CASE WHEN isnan(min(AMT_TOTAL_RECEIVABLE::DOUBLE)) THEN NULL ELSE min(AMT_TOTAL_RECEIVABLE::DOUBLE) END AS value FROM credit_card_balance GROUP BY SK_ID_CURR
UNION ALL
SELECT SK_ID_CURR, 'CC_AMT_TOTAL_RECEIVABLE_MAX' AS feature, CASE WHEN isnan(max(AMT_TOTAL_RECEIVABLE::DOUBLE)) THEN NULL ELSE max(AMT_TOTAL_RECEIVABLE::DOUBLE) END AS value FROM credit_card_balance GROUP BY SK_ID_CURR
UNION ALL
SELECT SK_ID_CURR, 'CC_AMT_TOTAL_RECEIVABLE_MEAN' AS feature, CASE WHEN isnan(avg(AMT_TOTAL_RECEIVABLE::DOUBLE)) THEN NULL ELSE avg(AMT_TOTAL_RECEIVABLE::DOUBLE) END AS value FROM credit_card_balance GROUP BY SK_ID_CURR
UNION ALL
SELECT SK_ID_CURR, 'CC_AMT_TOTAL_RECEIVABLE_SUM' AS feature, CASE WHEN isnan(sum(AMT_TOTAL_RECEIVABLE::DOUBLE)) THEN NULL ELSE coalesce(sum(AMT_TOTAL_RECEIVABLE::DOUBLE), 0.0) END AS value FROM credit_card_balance GROUP BY SK_ID_CURR
UNION ALL
SELECT SK_ID_CURR, 'CC_AMT_TOTAL_RECEIVABLE_VAR' AS feature, CASE WHEN isnan(var_samp(AMT_TOTAL_RECEIVABLE::DOUBLE)) THEN NULL ELSE var_samp(AMT_TOTAL_RECEIVABLE::DOUBLE) END AS value FROM credit_card_balance GROUP BY SK_ID_CURR
UNION ALL
SELECT SK_ID_CURR, 'CC_CNT_DRAWINGS_ATM_CURRENT_MIN' AS feature, CASE WHEN isnan(min(CNT_DRAWINGS_ATM_CURRENT::DOUBLE)) THEN NULL ELSE min(CNT_DRAWINGS_ATM_CURRENT::DOUBLE) END AS value FROM credit_card_balance GROUP BY SK_ID_CURR
UNION ALL
SELECT SK_ID_CURR, 'CC_CNT_DRAWINGS_ATM_CURRENT_MAX' AS feature, CASE WHEN isnan(max(CNT_DRAWINGS_ATM_CURRENT::DOUBLE)) THEN NULL ELSE max(CNT_DRAWINGS_ATM_CURRENT::DOUBLE) END AS value FROM credit_card_balance GROUP BY SK_ID_CURR
UNION ALL
SELECT SK_ID_CURR, 'CC_CNT_DRAWINGS_ATM_CURRENT_MEAN' AS feature, CASE WHEN isnan(avg(CNT_DRAWINGS_ATM_CURRENT::DOUBLE)) THEN NULL ELSE avg(CNT_DRAWINGS_ATM_CURRENT::DOUBLE) END AS value FROM credit_card_balance GROUP BY SK_ID_CURR
UNION ALL
SELECT SK_ID_CURR, 'CC_CNT_DRAWINGS_ATM_CURRENT_SUM' AS feature, CASE WHEN isnan(sum(CNT_DRAWINGS_ATM_CURRENT::DOUBLE)) THEN NULL ELSE coalesce(sum(CNT_DRAWINGS_ATM_CURRENT::DOUBLE), 0.0) END AS value FROM credit_card_balance GROUP BY SK_ID_CURR
UNION ALL
SELECT SK_ID_CURR, 'CC_CNT_DRAWINGS_ATM_CURRENT_VAR' AS feature, CASE WHEN isnan(var_samp(CNT_DRAWINGS_ATM_CURRENT::DOUBLE)) THEN NULL ELSE var_samp(CNT_DRAWINGS_ATM_CURRENT::DOUBLE) END AS value FROM credit_card_balance GROUP BY SK_ID_CURR
UNION ALL
SELECT SK_ID_CURR, 'CC_CNT_DRAWINGS_CURRENT_MIN' AS feature, CASE WHEN isnan(min(CNT_DRAWINGS_CURRENT::DOUBLE)) THEN NULL ELSE min(CNT_DRAWINGS_CURRENT::DOUBLE) END AS value FROM credit_card_balance GROUP BY SK_ID_CURR
UNION ALL
SELECT SK_ID_CURR, 'CC_CNT_DRAWINGS_CURRENT_MAX' AS feature, CASE WHEN isnan(max(CNT_DRAWINGS_CURRENT::DOUBLE)) THEN NULL ELSE max(CNT_DRAWINGS_CURRENT::DOUBLE) END AS value FROM credit_card_balance GROUP BY SK_ID_CURR
UNION ALL
SELECT SK_ID_CURR, 'CC_CNT_DRAWINGS_CURRENT_MEAN' AS feature, CASE WHEN isnan(avg(CNT_DRAWINGS_CURRENT::DOUBLE)) THEN NULL ELSE avg(CNT_DRAWINGS_CURRENT::DOUBLE) END AS value FROM credit_card_balance GROUP BY SK_ID_CURR
UNION ALL
SELECT SK_ID_CURR, 'CC_CNT_DRAWINGS_CURRENT_SUM' AS feature, CASE WHEN isnan(sum(CNT_DRAWINGS_CURRENT::DOUBLE)) THEN NULL ELSE coalesce(sum(CNT_DRAWINGS_CURRENT::DOUBLE), 0.0) END AS value FROM credit_card_balance GROUP BY SK_ID_CURR
UNION ALL
SELECT SK_ID_CURR, 'CC_CNT_DRAWINGS_CURRENT_VAR' AS feature, CASE WHEN isnan(var_samp(CNT_DRAWINGS_CURRENT::DOUBLE)) THEN NULL ELSE var_samp(CNT_DRAWINGS_CURRENT::DOUBLE) END AS value FROM credit_card_balance GROUP BY SK_ID_CURR
UNION ALL
SELECT SK_ID_CURR, 'CC_CNT_DRAWINGS_OTHER_CURRENT_MIN' AS feature, CASE WHEN isnan(min(CNT_DRAWINGS_OTHER_CURRENT::DOUBLE)) THEN NULL ELSE min(CNT_DRAWINGS_OTHER_CURRENT::DOUBLE) END AS value FROM credit_card_balance GROUP BY SK_ID_CURR
UNION ALL
SELECT SK_ID_CURR, 'CC_CNT_DRAWINGS_OTHER_CURRENT_MAX' AS feature, CASE WHEN isnan(max(CNT_DRAWINGS_OTHER_CURRENT::DOUBLE)) THEN NULL ELSE max(CNT_DRAWINGS_OTHER_CURRENT::DOUBLE) END AS value FROM credit_card_balance GROUP BY SK_ID_CURR
UNION ALL
SELECT SK_ID_CURR, 'CC_CNT_DRAWINGS_OTHER_CURRENT_MEAN' AS feature, CASE WHEN isnan(avg(CNT_DRAWINGS_OTHER_CURRENT::DOUBLE)) THEN NULL ELSE avg(CNT_DRAWINGS_OTHER_CURRENT::DOUBLE) END AS value FROM credit_card_balance GROUP BY SK_ID_CURR
UNION ALL
SELECT SK_ID_CURR, 'CC_CNT_DRAWINGS_OTHER_CURRENT_SUM' AS feature, CASE WHEN isnan(sum(CNT_DRAWINGS_OTHER_CURRENT::DOUBLE)) THEN NULL ELSE coalesce(sum(CNT_DRAWINGS_OTHER_CURRENT::DOUBLE), 0.0) END AS value FROM credit_card_balance GROUP BY SK_ID_CURR
UNION ALL
SELECT SK_ID_CURR, 'CC_CNT_DRAWINGS_OTHER_CURRENT_VAR' AS feature, CASE WHEN isnan(var_samp(CNT_DRAWINGS_OTHER_CURRENT::DOUBLE)) THEN NULL ELSE var_samp(CNT_DRAWINGS_OTHER_CURRENT::DOUBLE) END AS value FROM credit_card_balance GROUP BY SK_ID_CURR
UNION ALL
SELECT SK_ID_CURR, 'CC_CNT_DRAWINGS_POS_CURRENT_MIN' AS feature, CASE WHEN isnan(min(CNT_DRAWINGS_POS_CURRENT::DOUBLE)) THEN NULL ELSE min(CNT_DRAWINGS_POS_CURRENT::DOUBLE) END AS value FROM credit_card_balance GROUP BY SK_ID_CURR
UNION ALL
SELECT SK_ID_CURR, 'CC_CNT_DRAWINGS_POS_CURRENT_MAX' AS feature, CASE WHEN isnan(max(CNT_DRAWINGS_POS_CURRENT::DOUBLE)) THEN NULL ELSE max(CNT_DRAWINGS_POS_CURRENT::DOUBLE) END AS value FROM credit_card_balance GROUP BY SK_ID_CURR
UNION ALL
SELECT SK_ID_CURR, 'CC_CNT_DRAWINGS_POS_CURRENT_MEAN' AS feature, CASE WHEN isnan(avg(CNT_DRAWINGS_POS_CURRENT::DOUBLE)) THEN NULL ELSE avg(CNT_DRAWINGS_POS_CURRENT::DOUBLE) END AS value FROM credit_card_balance GROUP BY SK_ID_CURR
UNION ALL
SELECT SK_ID_CURR, 'CC_CNT_DRAWINGS_POS_CURRENT_SUM' AS feature, CASE WHEN isnan(sum(CNT_DRAWINGS_POS_CURRENT::DOUBLE)) THEN NULL ELSE coalesce(sum(CNT_DRAWINGS_POS_CURRENT::DOUBLE), 0.0) END AS value FROM credit_card_balance GROUP BY SK_ID_CURR
UNION ALL
SELECT SK_ID_CURR, 'CC_CNT_DRAWINGS_POS_CURRENT_VAR' AS feature, CASE WHEN isnan(var_samp(CNT_DRAWINGS_POS_CURRENT::DOUBLE)) THEN NULL ELSE var_samp(CNT_DRAWINGS_POS_CURRENT::DOUBLE) END AS value FROM credit_card_balance GROUP BY SK_ID_CURR
UNION ALL
SELECT SK_ID_CURR, 'CC_CNT_INSTALMENT_MATURE_CUM_MIN' AS feature, CASE WHEN isnan(min(CNT_INSTALMENT_MATURE_CUM::DOUBLE)) THEN NULL ELSE min(CNT_INSTALMENT_MATURE_CUM::DOUBLE) END AS value FROM credit_card_balance GROUP BY SK_ID_CURR
UNION ALL
SELECT SK_ID_CURR, 'CC_CNT_INSTALMENT_MATURE_CUM_MAX' AS feature, CASE WHEN isnan(max(CNT_INSTALMENT_MATURE_CUM::DOUBLE)) THEN NULL ELSE max(CNT_INSTALMENT_MATURE_CUM::DOUBLE) END AS value FROM credit_card_balance GROUP BY SK_ID_CURR
UNION ALL
SELECT SK_ID_CURR, 'CC_CNT_INSTALMENT_MATURE_CUM_MEAN' AS feature, CASE WHEN isnan(avg(CNT_INSTALMENT_MATURE_CUM::DOUBLE)) THEN NULL ELSE avg(CNT_INSTALMENT_MATURE_CUM::DOUBLE) END AS value FROM credit_card_balance GROUP BY SK_ID_CURR
UNION ALL
SELECT SK_ID_CURR, 'CC_CNT_INSTALMENT_MATURE_CUM_SUM' AS feature, CASE WHEN isnan(sum(CNT_INSTALMENT_MATURE_CUM::DOUBLE)) THEN NULL ELSE coalesce(sum(CNT_INSTALMENT_MATURE_CUM::DOUBLE), 0.0) END AS value FROM credit_card_balance GROUP BY SK_ID_CURR
UNION ALL
SELECT SK_ID_CURR, 'CC_CNT_INSTALMENT_MATURE_CUM_VAR' AS feature, CASE WHEN isnan(var_samp(CNT_INSTALMENT_MATURE_CUM::DOUBLE)) THEN NULL ELSE var_samp(CNT_INSTALMENT_MATURE_CUM::DOUBLE) END AS value FROM credit_card_balance GROUP BY SK_ID_CURR
UNION ALL
SELECT SK_ID_CURR, 'CC_SK_DPD_MIN' AS feature, CASE WHEN isnan(min(SK_DPD::DOUBLE)) THEN NULL ELSE min(SK_DPD::DOUBLE) END AS value FROM credit_card_balance GROUP BY SK_ID_CURR
UNION ALL
SELECT SK_ID_CURR, 'CC_SK_DPD_MAX' AS feature, CASE WHEN isnan(max(SK_DPD::DOUBLE)) THEN NULL ELSE max(SK_DPD::DOUBLE) END AS value FROM credit_card_balance GROUP BY SK_ID_CURR
UNION ALL
SELECT SK_ID_CURR, 'CC_SK_DPD_MEAN' AS feature, CASE WHEN isnan(avg(SK_DPD::DOUBLE)) THEN NULL ELSE avg(SK_DPD::DOUBLE) END AS value FROM credit_card_balance GROUP BY SK_ID_CURR
UNION ALL
SELECT SK_ID_CURR, 'CC_SK_DPD_SUM' AS feature, CASE WHEN isnan(sum(SK_DPD::DOUBLE)) THEN NULL ELSE coalesce(sum(SK_DPD::DOUBLE), 0.0) END AS value FROM credit_card_balance GROUP BY SK_ID_CURR
UNION ALL
SELECT SK_ID_CURR, 'CC_SK_DPD_VAR' AS feature, CASE WHEN isnan(var_samp(SK_DPD::DOUBLE)) THEN NULL ELSE var_samp(SK_DPD::DOUBLE) END AS value FROM credit_card_balance GROUP BY SK_ID_CURR
UNION ALL
SELECT SK_ID_CURR, 'CC_SK_DPD_DEF_MIN' AS feature, CASE WHEN isnan(min(SK_DPD_DEF::DOUBLE)) THEN NULL ELSE min(SK_DPD_DEF::DOUBLE) END AS value FROM credit_card_balance GROUP BY SK_ID_CURR
UNION ALL
SELECT SK_ID_CURR, 'CC_SK_DPD_DEF_MAX' AS feature, CASE WHEN isnan(max(SK_DPD_DEF::DOUBLE)) THEN NULL ELSE max(SK_DPD_DEF::DOUBLE) END AS value FROM credit_card_balance GROUP BY SK_ID_CURR
UNION ALL
SELECT SK_ID_CURR, 'CC_SK_DPD_DEF_MEAN' AS feature, CASE WHEN isnan(avg(SK_DPD_DEF::DOUBLE)) THEN NULL ELSE avg(SK_DPD_DEF::DOUBLE) END AS value FROM credit_card_balance GROUP BY SK_ID_CURR
UNION ALL
SELECT SK_ID_CURR, 'CC_SK_DPD_DEF_SUM' AS feature, CASE WHEN isnan(sum(SK_DPD_DEF::DOUBLE)) THEN NULL ELSE coalesce(sum(SK_DPD_DEF::DOUBLE), 0.0) END AS value FROM credit_card_balance GROUP BY SK_ID_CURR
UNION ALL
SELECT SK_ID_CURR, 'CC_SK_DPD_DEF_VAR' AS feature, CASE WHEN isnan(var_samp(SK_DPD_DEF::DOUBLE)) THEN NULL ELSE var_samp(SK_DPD_DEF::DOUBLE) END AS value FROM credit_card_balance GROUP BY SK_ID_CURR
UNION ALL
SELECT r.SK_ID_CURR, 'CC_NAME_CONTRACT_STATUS_' || s.v || '_MIN', CASE WHEN isnan(min(CASE WHEN r.NAME_CONTRACT_STATUS = s.v THEN 1.0 ELSE 0.0 END)) THEN NULL ELSE min(CASE WHEN r.NAME_CONTRACT_STATUS = s.v THEN 1.0 ELSE 0.0 END) END FROM credit_card_balance r CROSS JOIN s GROUP BY r.SK_ID_CURR, s.v
UNION ALL
SELECT SK_ID_CURR, 'CC_NAME_CONTRACT_STATUS_nan_MIN', CASE WHEN isnan(min(CASE WHEN NAME_CONTRACT_STATUS IS NULL THEN 1.0 ELSE 0.0 END)) THEN NULL ELSE min(CASE WHEN NAME_CONTRACT_STATUS IS NULL THEN 1.0 ELSE 0.0 END) END FROM credit_card_balance GROUP BY SK_ID_CURR
UNION ALL
SELECT r.SK_ID_CURR, 'CC_NAME_CONTRACT_STATUS_' || s.v || '_MAX', CASE WHEN isnan(max(CASE WHEN r.NAME_CONTRACT_STATUS = s.v THEN 1.0 ELSE 0.0 END)) THEN NULL ELSE max(CASE WHEN r.NAME_CONTRACT_STATUS = s.v THEN 1.0 ELSE 0.0 END) END FROM credit_card_balance r CROSS JOIN s GROUP BY r.SK_ID_CURR, s.v
UNION ALL
SELECT SK_ID_CURR, 'CC_NAME_CONTRACT_STATUS_nan_MAX', CASE WHEN isnan(max(CASE WHEN NAME_CONTRACT_STATUS IS NULL THEN 1.0 ELSE 0.0 END)) THEN NULL ELSE max(CASE WHEN NAME_CONTRACT_STATUS IS NULL THEN 1.0 ELSE 0.0 END) END FROM credit_card_balance GROUP BY SK_ID_CURR
UNION ALL
SELECT r.SK_ID_CURR, 'CC_NAME_CONTRACT_STATUS_' || s.v || '_MEAN', CASE WHEN isnan(avg(CASE WHEN r.NAME_CONTRACT_STATUS = s.v THEN 1.0 ELSE 0.0 END)) THEN NULL ELSE avg(CASE WHEN r.NAME_CONTRACT_STATUS = s.v THEN 1.0 ELSE 0.0 END) END FROM credit_card_balance r CROSS JOIN s GROUP BY r.SK_ID_CURR, s.v
UNION ALL
SELECT SK_ID_CURR, 'CC_NAME_CONTRACT_STATUS_nan_MEAN', CASE WHEN isnan(avg(CASE WHEN NAME_CONTRACT_STATUS IS NULL THEN 1.0 ELSE 0.0 END)) THEN NULL ELSE avg(CASE WHEN NAME_CONTRACT_STATUS IS NULL THEN 1.0 ELSE 0.0 END) END FROM credit_card_balance GROUP BY SK_ID_CURR
UNION ALL
SELECT r.SK_ID_CURR, 'CC_NAME_CONTRACT_STATUS_' || s.v || '_SUM', CASE WHEN isnan(sum(CASE WHEN r.NAME_CONTRACT_STATUS = s.v THEN 1.0 ELSE 0.0 END)) THEN NULL ELSE coalesce(sum(CASE WHEN r.NAME_CONTRACT_STATUS = s.v THEN 1.0 ELSE 0.0 END), 0.0) END FROM credit_card_balance r CROSS JOIN s GROUP BY r.SK_ID_CURR, s.v
UNION ALL
SELECT SK_ID_CURR, 'CC_NAME_CONTRACT_STATUS_nan_SUM', CASE WHEN isnan(sum(CASE WHEN NAME_CONTRACT_STATUS IS NULL THEN 1.0 ELSE 0.0 END)) THEN NULL ELSE coalesce(sum(CASE WHEN NAME_CONTRACT_STATUS IS NULL THEN 1.0 ELSE 0.0 END), 0.0) END FROM credit_card_balance GROUP BY SK_ID_CURR
UNION ALL
SELECT r.SK_ID_CURR, 'CC_NAME_CONTRACT_STATUS_' || s.v || '_VAR', CASE WHEN isnan(var_samp(CASE WHEN r.NAME_CONTRACT_STATUS = s.v THEN 1.0 ELSE 0.0 END)) THEN NULL ELSE var_samp(CASE WHEN r.NAME_CONTRACT_STATUS = s.v THEN 1.0 ELSE 0.0 END) END FROM credit_card_balance r CROSS JOIN s GROUP BY r.SK_ID_CURR, s.v
UNION ALL
SELECT SK_ID_CURR, 'CC_NAME_CONTRACT_STATUS_nan_VAR', CASE WHEN isnan(var_samp(CASE WHEN NAME_CONTRACT_STATUS IS NULL THEN 1.0 ELSE 0.0 END)) THEN NULL ELSE var_samp(CASE WHEN NAME_CONTRACT_STATUS IS NULL THEN 1.0 ELSE 0.0 END) END FROM credit_card_balance GROUP BY SK_ID_CURR
UNION ALL
SELECT SK_ID_CURR, 'CC_COUNT', count(*)::DOUBLE FROM credit_card_balance GROUP BY SK_ID_CURR
