-- Columns standardised with the labelled applications' mean and population deviation.
SELECT SK_ID_CURR, 'AMT_INCOME_TOTAL' AS feature,
       CASE WHEN AMT_INCOME_TOTAL IS NULL THEN NULL
            WHEN (SELECT stddev_pop(AMT_INCOME_TOTAL::DOUBLE) FROM application_train) = 0 THEN 0.0
            ELSE (AMT_INCOME_TOTAL - (SELECT avg(AMT_INCOME_TOTAL::DOUBLE) FROM application_train)) / (SELECT stddev_pop(AMT_INCOME_TOTAL::DOUBLE) FROM application_train) END AS value
FROM application_train
UNION ALL
SELECT SK_ID_CURR, 'AMT_CREDIT' AS feature,
       CASE WHEN AMT_CREDIT IS NULL THEN NULL
            WHEN (SELECT stddev_pop(AMT_CREDIT::DOUBLE) FROM application_train) = 0 THEN 0.0
            ELSE (AMT_CREDIT - (SELECT avg(AMT_CREDIT::DOUBLE) FROM application_train)) / (SELECT stddev_pop(AMT_CREDIT::DOUBLE) FROM application_train) END AS value
FROM application_train
UNION ALL
SELECT SK_ID_CURR, 'AMT_ANNUITY' AS feature,
       CASE WHEN AMT_ANNUITY IS NULL THEN NULL
            WHEN (SELECT stddev_pop(AMT_ANNUITY::DOUBLE) FROM application_train) = 0 THEN 0.0
            ELSE (AMT_ANNUITY - (SELECT avg(AMT_ANNUITY::DOUBLE) FROM application_train)) / (SELECT stddev_pop(AMT_ANNUITY::DOUBLE) FROM application_train) END AS value
FROM application_train
UNION ALL
SELECT SK_ID_CURR, 'DAYS_BIRTH' AS feature,
       CASE WHEN DAYS_BIRTH IS NULL THEN NULL
            WHEN (SELECT stddev_pop(DAYS_BIRTH::DOUBLE) FROM application_train) = 0 THEN 0.0
            ELSE (DAYS_BIRTH - (SELECT avg(DAYS_BIRTH::DOUBLE) FROM application_train)) / (SELECT stddev_pop(DAYS_BIRTH::DOUBLE) FROM application_train) END AS value
FROM application_train
UNION ALL
SELECT SK_ID_CURR, 'DAYS_REGISTRATION' AS feature,
       CASE WHEN DAYS_REGISTRATION IS NULL THEN NULL
            WHEN (SELECT stddev_pop(DAYS_REGISTRATION::DOUBLE) FROM application_train) = 0 THEN 0.0
            ELSE (DAYS_REGISTRATION - (SELECT avg(DAYS_REGISTRATION::DOUBLE) FROM application_train)) / (SELECT stddev_pop(DAYS_REGISTRATION::DOUBLE) FROM application_train) END AS value
FROM application_train
UNION ALL
SELECT SK_ID_CURR, 'EXT_SOURCE_2' AS feature,
       CASE WHEN EXT_SOURCE_2 IS NULL THEN NULL
            WHEN (SELECT stddev_pop(EXT_SOURCE_2::DOUBLE) FROM application_train) = 0 THEN 0.0
            ELSE (EXT_SOURCE_2 - (SELECT avg(EXT_SOURCE_2::DOUBLE) FROM application_train)) / (SELECT stddev_pop(EXT_SOURCE_2::DOUBLE) FROM application_train) END AS value
FROM application_train
UNION ALL
SELECT SK_ID_CURR, 'FLAG_DOCUMENT_2' AS feature,
       CASE WHEN FLAG_DOCUMENT_2 IS NULL THEN NULL
            WHEN (SELECT stddev_pop(FLAG_DOCUMENT_2::DOUBLE) FROM application_train) = 0 THEN 0.0
            ELSE (FLAG_DOCUMENT_2 - (SELECT avg(FLAG_DOCUMENT_2::DOUBLE) FROM application_train)) / (SELECT stddev_pop(FLAG_DOCUMENT_2::DOUBLE) FROM application_train) END AS value
FROM application_train
