-- Nulls filled with the labelled applications' column means, for labelled and unlabelled rows.
WITH a AS (
  SELECT SK_ID_CURR, AMT_ANNUITY, AMT_GOODS_PRICE, OWN_CAR_AGE, CNT_FAM_MEMBERS, EXT_SOURCE_1, EXT_SOURCE_2, EXT_SOURCE_3 FROM application_train
  UNION ALL
  SELECT SK_ID_CURR, AMT_ANNUITY, AMT_GOODS_PRICE, OWN_CAR_AGE, CNT_FAM_MEMBERS, EXT_SOURCE_1, EXT_SOURCE_2, EXT_SOURCE_3 FROM application_test
)
SELECT SK_ID_CURR, 'AMT_ANNUITY' AS feature, coalesce(AMT_ANNUITY::DOUBLE, (SELECT coalesce(avg(AMT_ANNUITY), 0.0) FROM application_train)) AS value FROM a
UNION ALL
SELECT SK_ID_CURR, 'AMT_GOODS_PRICE' AS feature, coalesce(AMT_GOODS_PRICE::DOUBLE, (SELECT coalesce(avg(AMT_GOODS_PRICE), 0.0) FROM application_train)) AS value FROM a
UNION ALL
SELECT SK_ID_CURR, 'OWN_CAR_AGE' AS feature, coalesce(OWN_CAR_AGE::DOUBLE, (SELECT coalesce(avg(OWN_CAR_AGE), 0.0) FROM application_train)) AS value FROM a
UNION ALL
SELECT SK_ID_CURR, 'CNT_FAM_MEMBERS' AS feature, coalesce(CNT_FAM_MEMBERS::DOUBLE, (SELECT coalesce(avg(CNT_FAM_MEMBERS), 0.0) FROM application_train)) AS value FROM a
UNION ALL
SELECT SK_ID_CURR, 'EXT_SOURCE_1' AS feature, coalesce(EXT_SOURCE_1::DOUBLE, (SELECT coalesce(avg(EXT_SOURCE_1), 0.0) FROM application_train)) AS value FROM a
UNION ALL
SELECT SK_ID_CURR, 'EXT_SOURCE_2' AS feature, coalesce(EXT_SOURCE_2::DOUBLE, (SELECT coalesce(avg(EXT_SOURCE_2), 0.0) FROM application_train)) AS value FROM a
UNION ALL
SELECT SK_ID_CURR, 'EXT_SOURCE_3' AS feature, coalesce(EXT_SOURCE_3::DOUBLE, (SELECT coalesce(avg(EXT_SOURCE_3), 0.0) FROM application_train)) AS value FROM a
