-- Instalment payments rolled up per applicant (sums over no value are 0, NaN results null).
WITH g AS (
  SELECT SK_ID_CURR, NUM_INSTALMENT_VERSION, AMT_INSTALMENT, AMT_PAYMENT, DAYS_ENTRY_PAYMENT,
         CASE WHEN AMT_PAYMENT IS NULL OR AMT_INSTALMENT IS NULL THEN NULL
              WHEN AMT_INSTALMENT <> 0 THEN AMT_PAYMENT / AMT_INSTALMENT
              WHEN AMT_PAYMENT > 0 THEN 'inf'::DOUBLE
              WHEN AMT_PAYMENT < 0 THEN '-inf'::DOUBLE END AS PAYMENT_PERC,
         AMT_INSTALMENT - AMT_PAYMENT AS PAYMENT_DIFF,
         CASE WHEN DAYS_ENTRY_PAYMENT - DAYS_INSTALMENT > 0 THEN DAYS_ENTRY_PAYMENT - DAYS_INSTALMENT ELSE 0.0 END AS DPD,
         CASE WHEN DAYS_INSTALMENT - DAYS_ENTRY_PAYMENT > 0 THEN DAYS_INSTALMENT - DAYS_ENTRY_PAYMENT ELSE 0.0 END AS DBD
  FROM installments_payments
)
SELECT
  SK_ID_CURR,
  CAST(count(DISTINCT NUM_INSTALMENT_VERSION) AS BIGINT) AS INSTAL_NUM_INSTALMENT_VERSION_NUNIQUE,
  CASE WHEN isnan(max(DPD)) THEN NULL ELSE max(DPD) END AS INSTAL_DPD_MAX,
  CASE WHEN isnan(avg(DPD)) THEN NULL ELSE avg(DPD) END AS INSTAL_DPD_MEAN,
  CASE WHEN isnan(sum(DPD)) THEN NULL ELSE coalesce(sum(DPD), 0.0) END AS INSTAL_DPD_SUM,
  CASE WHEN isnan(max(DBD)) THEN NULL ELSE max(DBD) END AS INSTAL_DBD_MAX,
  CASE WHEN isnan(avg(DBD)) THEN NULL ELSE avg(DBD) END AS INSTAL_DBD_MEAN,
  CASE WHEN isnan(sum(DBD)) THEN NULL ELSE coalesce(sum(DBD), 0.0) END AS INSTAL_DBD_SUM,
  CASE WHEN isnan(max(PAYMENT_PERC)) THEN NULL ELSE max(PAYMENT_PERC) END AS INSTAL_PAYMENT_PERC_MAX,
  CASE WHEN isnan(avg(PAYMENT_PERC)) THEN NULL ELSE avg(PAYMENT_PERC) END AS INSTAL_PAYMENT_PERC_MEAN,
  CASE WHEN isnan(sum(PAYMENT_PERC)) THEN NULL ELSE coalesce(sum(PAYMENT_PERC), 0.0) END AS INSTAL_PAYMENT_PERC_SUM,
  CASE WHEN isnan(var_samp(PAYMENT_PERC)) THEN NULL ELSE var_samp(PAYMENT_PERC) END AS INSTAL_PAYMENT_PERC_VAR,
  CASE WHEN isnan(max(PAYMENT_DIFF)) THEN NULL ELSE max(PAYMENT_DIFF) END AS INSTAL_PAYMENT_DIFF_MAX,
  CASE WHEN isnan(avg(PAYMENT_DIFF)) THEN NULL ELSE avg(PAYMENT_DIFF) END AS INSTAL_PAYMENT_DIFF_MEAN,
  CASE WHEN isnan(sum(PAYMENT_DIFF)) THEN NULL ELSE coalesce(sum(PAYMENT_DIFF), 0.0) END AS INSTAL_PAYMENT_DIFF_SUM,
  CASE WHEN isnan(var_samp(PAYMENT_DIFF)) THEN NULL ELSE var_samp(PAYMENT_DIFF) END AS INSTAL_PAYMENT_DIFF_VAR,
  CASE WHEN isnan(max(AMT_INSTALMENT)) THEN NULL ELSE max(AMT_INSTALMENT) END AS INSTAL_AMT_INSTALMENT_MAX,
  CASE WHEN isnan(avg(AMT_INSTALMENT)) THEN NULL ELSE avg(AMT_INSTALMENT) END AS INSTAL_AMT_INSTALMENT_MEAN,
  CASE WHEN isnan(sum(AMT_INSTALMENT)) THEN NULL ELSE coalesce(sum(AMT_INSTALMENT), 0.0) END AS INSTAL_AMT_INSTALMENT_SUM,
  CASE WHEN isnan(min(AMT_PAYMENT)) THEN NULL ELSE min(AMT_PAYMENT) END AS INSTAL_AMT_PAYMENT_MIN,
  CASE WHEN isnan(max(AMT_PAYMENT)) THEN NULL ELSE max(AMT_PAYMENT) END AS INSTAL_AMT_PAYMENT_MAX,
  CASE WHEN isnan(avg(AMT_PAYMENT)) THEN NULL ELSE avg(AMT_PAYMENT) END AS INSTAL_AMT_PAYMENT_MEAN,
  CASE WHEN isnan(sum(AMT_PAYMENT)) THEN NULL ELSE coalesce(sum(AMT_PAYMENT), 0.0) END AS INSTAL_AMT_PAYMENT_SUM,
  CASE WHEN isnan(max(DAYS_ENTRY_PAYMENT)) THEN NULL ELSE max(DAYS_ENTRY_PAYMENT) END AS INSTAL_DAYS_ENTRY_PAYMENT_MAX,
  CASE WHEN isnan(avg(DAYS_ENTRY_PAYMENT)) THEN NULL ELSE avg(DAYS_ENTRY_PAYMENT) END AS INSTAL_DAYS_ENTRY_PAYMENT_MEAN,
  CASE WHEN isnan(sum(DAYS_ENTRY_PAYMENT)) THEN NULL ELSE coalesce(sum(DAYS_ENTRY_PAYMENT), 0.0) END AS INSTAL_DAYS_ENTRY_PAYMENT_SUM,
  CAST(count(*) AS BIGINT) AS INSTAL_COUNT
FROM g
GROUP BY SK_ID_CURR
