-- Application ratio features and income with infinities nulled and values clipped to [-1e10, 1e10].
WITH a AS (
  SELECT SK_ID_CURR, CODE_GENDER, DAYS_EMPLOYED, DAYS_BIRTH, AMT_INCOME_TOTAL, AMT_CREDIT, CNT_FAM_MEMBERS, AMT_ANNUITY FROM application_train WHERE CODE_GENDER IS DISTINCT FROM 'XNA'
  UNION ALL
  SELECT SK_ID_CURR, CODE_GENDER, DAYS_EMPLOYED, DAYS_BIRTH, AMT_INCOME_TOTAL, AMT_CREDIT, CNT_FAM_MEMBERS, AMT_ANNUITY FROM application_test WHERE CODE_GENDER IS DISTINCT FROM 'XNA'
)
SELECT SK_ID_CURR, 'DAYS_EMPLOYED_PERC' AS feature, CASE WHEN (CASE WHEN (CASE WHEN DAYS_EMPLOYED = 365243 THEN NULL ELSE DAYS_EMPLOYED END) IS NULL OR (DAYS_BIRTH) IS NULL THEN NULL WHEN (DAYS_BIRTH) <> 0 THEN (CASE WHEN DAYS_EMPLOYED = 365243 THEN NULL ELSE DAYS_EMPLOYED END)::DOUBLE / (DAYS_BIRTH) WHEN (CASE WHEN DAYS_EMPLOYED = 365243 THEN NULL ELSE DAYS_EMPLOYED END) > 0 THEN 'inf'::DOUBLE WHEN (CASE WHEN DAYS_EMPLOYED = 365243 THEN NULL ELSE DAYS_EMPLOYED END) < 0 THEN '-inf'::DOUBLE END) IS NULL OR isinf((CASE WHEN (CASE WHEN DAYS_EMPLOYED = 365243 THEN NULL ELSE DAYS_EMPLOYED END) IS NULL OR (DAYS_BIRTH) IS NULL THEN NULL WHEN (DAYS_BIRTH) <> 0 THEN (CASE WHEN DAYS_EMPLOYED = 365243 THEN NULL ELSE DAYS_EMPLOYED END)::DOUBLE / (DAYS_BIRTH) WHEN (CASE WHEN DAYS_EMPLOYED = 365243 THEN NULL ELSE DAYS_EMPLOYED END) > 0 THEN 'inf'::DOUBLE WHEN (CASE WHEN DAYS_EMPLOYED = 365243 THEN NULL ELSE DAYS_EMPLOYED END) < 0 THEN '-inf'::DOUBLE END)::DOUBLE) THEN NULL WHEN (CASE WHEN (CASE WHEN DAYS_EMPLOYED = 365243 THEN NULL ELSE DAYS_EMPLOYED END) IS NULL OR (DAYS_BIRTH) IS NULL THEN NULL WHEN (DAYS_BIRTH) <> 0 THEN (CASE WHEN DAYS_EMPLOYED = 365243 THEN NULL ELSE DAYS_EMPLOYED END)::DOUBLE / (DAYS_BIRTH) WHEN (CASE WHEN DAYS_EMPLOYED = 365243 THEN NULL ELSE DAYS_EMPLOYED END) > 0 THEN 'inf'::DOUBLE WHEN (CASE WHEN DAYS_EMPLOYED = 365243 THEN NULL ELSE DAYS_EMPLOYED END) < 0 THEN '-inf'::DOUBLE END) < -1e10 THEN -1e10 WHEN (CASE WHEN (CASE WHEN DAYS_EMPLOYED = 365243 THEN NULL ELSE DAYS_EMPLOYED END) IS NULL OR (DAYS_BIRTH) IS NULL THEN NULL WHEN (DAYS_BIRTH) <> 0 THEN (CASE WHEN DAYS_EMPLOYED = 365243 THEN NULL ELSE DAYS_EMPLOYED END)::DOUBLE / (DAYS_BIRTH) WHEN (CASE WHEN DAYS_EMPLOYED = 365243 THEN NULL ELSE DAYS_EMPLOYED END) > 0 THEN 'inf'::DOUBLE WHEN (CASE WHEN DAYS_EMPLOYED = 365243 THEN NULL ELSE DAYS_EMPLOYED END) < 0 THEN '-inf'::DOUBLE END) > 1e10 THEN 1e10 ELSE (CASE WHEN (CASE WHEN DAYS_EMPLOYED = 365243 THEN NULL ELSE DAYS_EMPLOYED END) IS NULL OR (DAYS_BIRTH) IS NULL THEN NULL WHEN (DAYS_BIRTH) <> 0 THEN (CASE WHEN DAYS_EMPLOYED = 365243 THEN NULL ELSE DAYS_EMPLOYED END)::DOUBLE / (DAYS_BIRTH) WHEN (CASE WHEN DAYS_EMPLOYED = 365243 THEN NULL ELSE DAYS_EMPLOYED END) > 0 THEN 'inf'::DOUBLE WHEN (CASE WHEN DAYS_EMPLOYED = 365243 THEN NULL ELSE DAYS_EMPLOYED END) < 0 THEN '-inf'::DOUBLE END)::DOUBLE END AS value FROM a
UNION ALL
SELECT SK_ID_CURR, 'INCOME_CREDIT_PERC' AS feature, CASE WHEN (CASE WHEN (AMT_INCOME_TOTAL) IS NULL OR (AMT_CREDIT) IS NULL THEN NULL WHEN (AMT_CREDIT) <> 0 THEN (AMT_INCOME_TOTAL)::DOUBLE / (AMT_CREDIT) WHEN (AMT_INCOME_TOTAL) > 0 THEN 'inf'::DOUBLE WHEN (AMT_INCOME_TOTAL) < 0 THEN '-inf'::DOUBLE END) IS NULL OR isinf((CASE WHEN (AMT_INCOME_TOTAL) IS NULL OR (AMT_CREDIT) IS NULL THEN NULL WHEN (AMT_CREDIT) <> 0 THEN (AMT_INCOME_TOTAL)::DOUBLE / (AMT_CREDIT) WHEN (AMT_INCOME_TOTAL) > 0 THEN 'inf'::DOUBLE WHEN (AMT_INCOME_TOTAL) < 0 THEN '-inf'::DOUBLE END)::DOUBLE) THEN NULL WHEN (CASE WHEN (AMT_INCOME_TOTAL) IS NULL OR (AMT_CREDIT) IS NULL THEN NULL WHEN (AMT_CREDIT) <> 0 THEN (AMT_INCOME_TOTAL)::DOUBLE / (AMT_CREDIT) WHEN (AMT_INCOME_TOTAL) > 0 THEN 'inf'::DOUBLE WHEN (AMT_INCOME_TOTAL) < 0 THEN '-inf'::DOUBLE END) < -1e10 THEN -1e10 WHEN (CASE WHEN (AMT_INCOME_TOTAL) IS NULL OR (AMT_CREDIT) IS NULL THEN NULL WHEN (AMT_CREDIT) <> 0 THEN (AMT_INCOME_TOTAL)::DOUBLE / (AMT_CREDIT) WHEN (AMT_INCOME_TOTAL) > 0 THEN 'inf'::DOUBLE WHEN (AMT_INCOME_TOTAL) < 0 THEN '-inf'::DOUBLE END) > 1e10 THEN 1e10 ELSE (CASE WHEN (AMT_INCOME_TOTAL) IS NULL OR (AMT_CREDIT) IS NULL THEN NULL WHEN (AMT_CREDIT) <> 0 THEN (AMT_INCOME_TOTAL)::DOUBLE / (AMT_CREDIT) WHEN (AMT_INCOME_TOTAL) > 0 THEN 'inf'::DOUBLE WHEN (AMT_INCOME_TOTAL) < 0 THEN '-inf'::DOUBLE END)::DOUBLE END AS value FROM a
UNION ALL
SELECT SK_ID_CURR, 'INCOME_PER_PERSON' AS feature, CASE WHEN (CASE WHEN (AMT_INCOME_TOTAL) IS NULL OR (CNT_FAM_MEMBERS) IS NULL THEN NULL WHEN (CNT_FAM_MEMBERS) <> 0 THEN (AMT_INCOME_TOTAL)::DOUBLE / (CNT_FAM_MEMBERS) WHEN (AMT_INCOME_TOTAL) > 0 THEN 'inf'::DOUBLE WHEN (AMT_INCOME_TOTAL) < 0 THEN '-inf'::DOUBLE END) IS NULL OR isinf((CASE WHEN (AMT_INCOME_TOTAL) IS NULL OR (CNT_FAM_MEMBERS) IS NULL THEN NULL WHEN (CNT_FAM_MEMBERS) <> 0 THEN (AMT_INCOME_TOTAL)::DOUBLE / (CNT_FAM_MEMBERS) WHEN (AMT_INCOME_TOTAL) > 0 THEN 'inf'::DOUBLE WHEN (AMT_INCOME_TOTAL) < 0 THEN '-inf'::DOUBLE END)::DOUBLE) THEN NULL WHEN (CASE WHEN (AMT_INCOME_TOTAL) IS NULL OR (CNT_FAM_MEMBERS) IS NULL THEN NULL WHEN (CNT_FAM_MEMBERS) <> 0 THEN (AMT_INCOME_TOTAL)::DOUBLE / (CNT_FAM_MEMBERS) WHEN (AMT_INCOME_TOTAL) > 0 THEN 'inf'::DOUBLE WHEN (AMT_INCOME_TOTAL) < 0 THEN '-inf'::DOUBLE END) < -1e10 THEN -1e10 WHEN (CASE WHEN (AMT_INCOME_TOTAL) IS NULL OR (CNT_FAM_MEMBERS) IS NULL THEN NULL WHEN (CNT_FAM_MEMBERS) <> 0 THEN (AMT_INCOME_TOTAL)::DOUBLE / (CNT_FAM_MEMBERS) WHEN (AMT_INCOME_TOTAL) > 0 THEN 'inf'::DOUBLE WHEN (AMT_INCOME_TOTAL) < 0 THEN '-inf'::DOUBLE END) > 1e10 THEN 1e10 ELSE (CASE WHEN (AMT_INCOME_TOTAL) IS NULL OR (CNT_FAM_MEMBERS) IS NULL THEN NULL WHEN (CNT_FAM_MEMBERS) <> 0 THEN (AMT_INCOME_TOTAL)::DOUBLE / (CNT_FAM_MEMBERS) WHEN (AMT_INCOME_TOTAL) > 0 THEN 'inf'::DOUBLE WHEN (AMT_INCOME_TOTAL) < 0 THEN '-inf'::DOUBLE END)::DOUBLE END AS value FROM a
UNION ALL
SELECT SK_ID_CURR, 'ANNUITY_INCOME_PERC' AS feature, CASE WHEN (CASE WHEN (AMT_ANNUITY) IS NULL OR (AMT_INCOME_TOTAL) IS NULL THEN NULL WHEN (AMT_INCOME_TOTAL) <> 0 THEN (AMT_ANNUITY)::DOUBLE / (AMT_INCOME_TOTAL) WHEN (AMT_ANNUITY) > 0 THEN 'inf'::DOUBLE WHEN (AMT_ANNUITY) < 0 THEN '-inf'::DOUBLE END) IS NULL OR isinf((CASE WHEN (AMT_ANNUITY) IS NULL OR (AMT_INCOME_TOTAL) IS NULL THEN NULL WHEN (AMT_INCOME_TOTAL) <> 0 THEN (AMT_ANNUITY)::DOUBLE / (AMT_INCOME_TOTAL) WHEN (AMT_ANNUITY) > 0 THEN 'inf'::DOUBLE WHEN (AMT_ANNUITY) < 0 THEN '-inf'::DOUBLE END)::DOUBLE) THEN NULL WHEN (CASE WHEN (AMT_ANNUITY) IS NULL OR (AMT_INCOME_TOTAL) IS NULL THEN NULL WHEN (AMT_INCOME_TOTAL) <> 0 THEN (AMT_ANNUITY)::DOUBLE / (AMT_INCOME_TOTAL) WHEN (AMT_ANNUITY) > 0 THEN 'inf'::DOUBLE WHEN (AMT_ANNUITY) < 0 THEN '-inf'::DOUBLE END) < -1e10 THEN -1e10 WHEN (CASE WHEN (AMT_ANNUITY) IS NULL OR (AMT_INCOME_TOTAL) IS NULL THEN NULL WHEN (AMT_INCOME_TOTAL) <> 0 THEN (AMT_ANNUITY)::DOUBLE / (AMT_INCOME_TOTAL) WHEN (AMT_ANNUITY) > 0 THEN 'inf'::DOUBLE WHEN (AMT_ANNUITY) < 0 THEN '-inf'::DOUBLE END) > 1e10 THEN 1e10 ELSE (CASE WHEN (AMT_ANNUITY) IS NULL OR (AMT_INCOME_TOTAL) IS NULL THEN NULL WHEN (AMT_INCOME_TOTAL) <> 0 THEN (AMT_ANNUITY)::DOUBLE / (AMT_INCOME_TOTAL) WHEN (AMT_ANNUITY) > 0 THEN 'inf'::DOUBLE WHEN (AMT_ANNUITY) < 0 THEN '-inf'::DOUBLE END)::DOUBLE END AS value FROM a
UNION ALL
SELECT SK_ID_CURR, 'PAYMENT_RATE' AS feature, CASE WHEN (CASE WHEN (AMT_ANNUITY) IS NULL OR (AMT_CREDIT) IS NULL THEN NULL WHEN (AMT_CREDIT) <> 0 THEN (AMT_ANNUITY)::DOUBLE / (AMT_CREDIT) WHEN (AMT_ANNUITY) > 0 THEN 'inf'::DOUBLE WHEN (AMT_ANNUITY) < 0 THEN '-inf'::DOUBLE END) IS NULL OR isinf((CASE WHEN (AMT_ANNUITY) IS NULL OR (AMT_CREDIT) IS NULL THEN NULL WHEN (AMT_CREDIT) <> 0 THEN (AMT_ANNUITY)::DOUBLE / (AMT_CREDIT) WHEN (AMT_ANNUITY) > 0 THEN 'inf'::DOUBLE WHEN (AMT_ANNUITY) < 0 THEN '-inf'::DOUBLE END)::DOUBLE) THEN NULL WHEN (CASE WHEN (AMT_ANNUITY) IS NULL OR (AMT_CREDIT) IS NULL THEN NULL WHEN (AMT_CREDIT) <> 0 THEN (AMT_ANNUITY)::DOUBLE / (AMT_CREDIT) WHEN (AMT_ANNUITY) > 0 THEN 'inf'::DOUBLE WHEN (AMT_ANNUITY) < 0 THEN '-inf'::DOUBLE END) < -1e10 THEN -1e10 WHEN (CASE WHEN (AMT_ANNUITY) IS NULL OR (AMT_CREDIT) IS NULL THEN NULL WHEN (AMT_CREDIT) <> 0 THEN (AMT_ANNUITY)::DOUBLE / (AMT_CREDIT) WHEN (AMT_ANNUITY) > 0 THEN 'inf'::DOUBLE WHEN (AMT_ANNUITY) < 0 THEN '-inf'::DOUBLE END) > 1e10 THEN 1e10 ELSE (CASE WHEN (AMT_ANNUITY) IS NULL OR (AMT_CREDIT) IS NULL THEN NULL WHEN (AMT_CREDIT) <> 0 THEN (AMT_ANNUITY)::DOUBLE / (AMT_CREDIT) WHEN (AMT_ANNUITY) > 0 THEN 'inf'::DOUBLE WHEN (AMT_ANNUITY) < 0 THEN '-inf'::DOUBLE END)::DOUBLE END AS value FROM a
UNION ALL
SELECT SK_ID_CURR, 'AMT_INCOME_TOTAL', CASE WHEN (AMT_INCOME_TOTAL) IS NULL OR isinf((AMT_INCOME_TOTAL)::DOUBLE) THEN NULL WHEN (AMT_INCOME_TOTAL) < -1e10 THEN -1e10 WHEN (AMT_INCOME_TOTAL) > 1e10 THEN 1e10 ELSE (AMT_INCOME_TOTAL)::DOUBLE END FROM a
