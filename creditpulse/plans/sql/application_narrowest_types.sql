-- Narrowest type whose range strictly contains each numeric column's observed minimum and maximum.
SELECT 'SK_ID_CURR' AS "column", 'bigint' AS type_in, CASE WHEN min(SK_ID_CURR) IS NULL THEN 'bigint' WHEN -128 < min(SK_ID_CURR) AND max(SK_ID_CURR) < 127 THEN 'tinyint' WHEN -32768 < min(SK_ID_CURR) AND max(SK_ID_CURR) < 32767 THEN 'smallint' WHEN -2147483648 < min(SK_ID_CURR) AND max(SK_ID_CURR) < 2147483647 THEN 'int' ELSE 'bigint' END AS type_out, min(SK_ID_CURR)::DOUBLE AS min_value, max(SK_ID_CURR)::DOUBLE AS max_value FROM application_train
UNION ALL
SELECT 'TARGET' AS "column", 'int' AS type_in, CASE WHEN min(TARGET) IS NULL THEN 'int' WHEN -128 < min(TARGET) AND max(TARGET) < 127 THEN 'tinyint' WHEN -32768 < min(TARGET) AND max(TARGET) < 32767 THEN 'smallint' WHEN -2147483648 < min(TARGET) AND max(TARGET) < 2147483647 THEN 'int' ELSE 'bigint' END AS type_out, min(TARGET)::DOUBLE AS min_value, max(TARGET)::DOUBLE AS max_value FROM application_train
UNION ALL
SELECT 'CNT_CHILDREN' AS "column", 'bigint' AS type_in, CASE WHEN min(CNT_CHILDREN) IS NULL THEN 'bigint' WHEN -128 < min(CNT_CHILDREN) AND max(CNT_CHILDREN) < 127 THEN 'tinyint' WHEN -32768 < min(CNT_CHILDREN) AND max(CNT_CHILDREN) < 32767 THEN 'smallint' WHEN -2147483648 < min(CNT_CHILDREN) AND max(CNT_CHILDREN) < 2147483647 THEN 'int' ELSE 'bigint' END AS type_out, min(CNT_CHILDREN)::DOUBLE AS min_value, max(CNT_CHILDREN)::DOUBLE AS max_value FROM application_train
UNION ALL
SELECT 'AMT_INCOME_TOTAL' AS "column", 'double' AS type_in, CASE WHEN min(AMT_INCOME_TOTAL) IS NULL THEN 'double' WHEN -3.4028235e38 < min(AMT_INCOME_TOTAL) AND max(AMT_INCOME_TOTAL) < 3.4028235e38 THEN 'float' ELSE 'double' END AS type_out, min(AMT_INCOME_TOTAL)::DOUBLE AS min_value, max(AMT_INCOME_TOTAL)::DOUBLE AS max_value FROM application_train
UNION ALL
SELECT 'AMT_CREDIT' AS "column", 'double' AS type_in, CASE WHEN min(AMT_CREDIT) IS NULL THEN 'double' WHEN -3.4028235e38 < min(AMT_CREDIT) AND max(AMT_CREDIT) < 3.4028235e38 THEN 'float' ELSE 'double' END AS type_out, min(AMT_CREDIT)::DOUBLE AS min_value, max(AMT_CREDIT)::DOUBLE AS max_value FROM application_train
UNION ALL
SELECT 'AMT_ANNUITY' AS "column", 'double' AS type_in, CASE WHEN min(AMT_ANNUITY) IS NULL THEN 'double' WHEN -3.4028235e38 < min(AMT_ANNUITY) AND max(AMT_ANNUITY) < 3.4028235e38 THEN 'float' ELSE 'double' END AS type_out, min(AMT_ANNUITY)::DOUBLE AS min_value, max(AMT_ANNUITY)::DOUBLE AS max_value FROM application_train
UNION ALL
SELECT 'AMT_GOODS_PRICE' AS "column", 'double' AS type_in, CASE WHEN min(AMT_GOODS_PRICE) IS NULL THEN 'double' WHEN -3.4028235e38 < min(AMT_GOODS_PRICE) AND max(AMT_GOODS_PRICE) < 3.4028235e38 THEN 'float' ELSE 'double' END AS type_out, min(AMT_GOODS_PRICE)::DOUBLE AS min_value, max(AMT_GOODS_PRICE)::DOUBLE AS max_value FROM application_train
UNION ALL
SELECT 'REGION_POPULATION_RELATIVE' AS "column", 'double' AS type_in, CASE WHEN min(REGION_POPULATION_RELATIVE) IS NULL THEN 'double' WHEN -3.4028235e38 < min(REGION_POPULATION_RELATIVE) AND max(REGION_POPULATION_RELATIVE) < 3.4028235e38 THEN 'float' ELSE 'double' END AS type_out, min(REGION_POPULATION_RELATIVE)::DOUBLE AS min_value, max(REGION_POPULATION_RELATIVE)::DOUBLE AS max_value FROM application_train
UNION ALL
SELECT 'DAYS_BIRTH' AS "column", 'bigint' AS type_in, CASE WHEN min(DAYS_BIRTH) IS NULL THEN 'bigint' WHEN -128 < min(DAYS_BIRTH) AND max(DAYS_BIRTH) < 127 THEN 'tinyint' WHEN -32768 < min(DAYS_BIRTH) AND max(DAYS_BIRTH) < 32767 THEN 'smallint' WHEN -2147483648 < min(DAYS_BIRTH) AND max(DAYS_BIRTH) < 2147483647 THEN 'int' ELSE 'bigint' END AS type_out, min(DAYS_BIRTH)::DOUBLE AS min_value, max(DAYS_BIRTH)::DOUBLE AS max_value FROM application_train
UNION ALL
SELECT 'DAYS_EMPLOYED' AS "column", 'bigint' AS type_in, CASE WHEN min(DAYS_EMPLOYED) IS NULL THEN 'bigint' WHEN -128 < min(DAYS_EMPLOYED) AND max(DAYS_EMPLOYED) < 127 THEN 'tinyint' WHEN -32768 < min(DAYS_EMPLOYED) AND max(DAYS_EMPLOYED) < 32767 THEN 'smallint' WHEN -2147483648 < min(DAYS_EMPLOYED) AND max(DAYS_EMPLOYED) < 2147483647 THEN 'int' ELSE 'bigint' END AS type_out, min(DAYS_EMPLOYED)::DOUBLE AS min_value, max(DAYS_EMPLOYED)::DOUBLE AS max_value FROM application_train
UNION ALL
SELECT 'DAYS_REGISTRATION' AS "column", 'double' AS type_in, CASE WHEN min(DAYS_REGISTRATION) IS NULL THEN 'double' WHEN -3.4028235e38 < min(DAYS_REGISTRATION) AND max(DAYS_REGISTRATION) < 3.4028235e38 THEN 'float' ELSE 'double' END AS type_out, min(DAYS_REGISTRATION)::DOUBLE AS min_value, max(DAYS_REGISTRATION)::DOUBLE AS max_value FROM application_train
UNION ALL
SELECT 'DAYS_ID_PUBLISH' AS "column", 'bigint' AS type_in, CASE WHEN min(DAYS_ID_PUBLISH) IS NULL THEN 'bigint' WHEN -128 < min(DAYS_ID_PUBLISH) AND max(DAYS_ID_PUBLISH) < 127 THEN 'tinyint' WHEN -32768 < min(DAYS_ID_PUBLISH) AND max(DAYS_ID_PUBLISH) < 32767 THEN 'smallint' WHEN -2147483648 < min(DAYS_ID_PUBLISH) AND max(DAYS_ID_PUBLISH) < 2147483647 THEN 'int' ELSE 'bigint' END AS type_out, min(DAYS_ID_PUBLISH)::DOUBLE AS min_value, max(DAYS_ID_PUBLISH)::DOUBLE AS max_value FROM application_train
UNION ALL
SELECT 'OWN_CAR_AGE' AS "column", 'double' AS type_in, CASE WHEN min(OWN_CAR_AGE) IS NULL THEN 'double' WHEN -3.4028235e38 < min(OWN_CAR_AGE) AND max(OWN_CAR_AGE) < 3.4028235e38 THEN 'float' ELSE 'double' END AS type_out, min(OWN_CAR_AGE)::DOUBLE AS min_value, max(OWN_CAR_AGE)::DOUBLE AS max_value FROM application_train
UNION ALL
SELECT 'FLAG_MOBIL' AS "column", 'bigint' AS type_in, CASE WHEN min(FLAG_MOBIL) IS NULL THEN 'bigint' WHEN -128 < min(FLAG_MOBIL) AND max(FLAG_MOBIL) < 127 THEN 'tinyint' WHEN -32768 < min(FLAG_MOBIL) AND max(FLAG_MOBIL) < 32767 THEN 'smallint' WHEN -2147483648 < min(FLAG_MOBIL) AND max(FLAG_MOBIL) < 2147483647 THEN 'int' ELSE 'bigint' END AS type_out, min(FLAG_MOBIL)::DOUBLE AS min_value, max(FLAG_MOBIL)::DOUBLE AS max_value FROM application_train
UNION ALL
SELECT 'FLAG_EMP_PHONE' AS "column", 'bigint' AS type_in, CASE WHEN min(FLAG_EMP_PHONE) IS NULL THEN 'bigint' WHEN -128 < min(FLAG_EMP_PHONE) AND max(FLAG_EMP_PHONE) < 127 THEN 'tinyint' WHEN -32768 < min(FLAG_EMP_PHONE) AND max(FLAG_EMP_PHONE) < 32767 THEN 'smallint' WHEN -2147483648 < min(FLAG_EMP_PHONE) AND max(FLAG_EMP_PHONE) < 2147483647 THEN 'int' ELSE 'bigint' END AS type_out, min(FLAG_EMP_PHONE)::DOUBLE AS min_value, max(FLAG_EMP_PHONE)::DOUBLE AS max_value FROM application_train
UNION ALL
SELECT 'FLAG_WORK_PHONE' AS "column", 'bigint' AS type_in, CASE WHEN min(FLAG_WORK_PHONE) IS NULL THEN 'bigint' WHEN -128 < min(FLAG_WORK_PHONE) AND max(FLAG_WORK_PHONE) < 127 THEN 'tinyint' WHEN -32768 < min(FLAG_WORK_PHONE) AND max(FLAG_WORK_PHONE) < 32767 THEN 'smallint' WHEN -2147483648 < min(FLAG_WORK_PHONE) AND max(FLAG_WORK_PHONE) < 2147483647 THEN 'int' ELSE 'bigint' END AS type_out, min(FLAG_WORK_PHONE)::DOUBLE AS min_value, max(FLAG_WORK_PHONE)::DOUBLE AS max_value FROM application_train
UNION ALL
SELECT 'FLAG_CONT_MOBILE' AS "column", 'bigint' AS type_in, CASE WHEN min(FLAG_CONT_MOBILE) IS NULL THEN 'bigint' WHEN -128 < min(FLAG_CONT_MOBILE) AND max(FLAG_CONT_MOBILE) < 127 THEN 'tinyint' WHEN -32768 < min(FLAG_CONT_MOBILE) AND max(FLAG_CONT_MOBILE) < 32767 THEN 'smallint' WHEN -2147483648 < min(FLAG_CONT_MOBILE) AND max(FLAG_CONT_MOBILE) < 2147483647 THEN 'int' ELSE 'bigint' END AS type_out, min(FLAG_CONT_MOBILE)::DOUBLE AS min_value, max(FLAG_CONT_MOBILE)::DOUBLE AS max_value FROM application_train
UNION ALL
SELECT 'FLAG_PHONE' AS "column", 'bigint' AS type_in, CASE WHEN min(FLAG_PHONE) IS NULL THEN 'bigint' WHEN -128 < min(FLAG_PHONE) AND max(FLAG_PHONE) < 127 THEN 'tinyint' WHEN -32768 < min(FLAG_PHONE) AND max(FLAG_PHONE) < 32767 THEN 'smallint' WHEN -2147483648 < min(FLAG_PHONE) AND max(FLAG_PHONE) < 2147483647 THEN 'int' ELSE 'bigint' END AS type_out, min(FLAG_PHONE)::DOUBLE AS min_value, max(FLAG_PHONE)::DOUBLE AS max_value FROM application_train
UNION ALL
SELECT 'FLAG_EMAIL' AS "column", 'bigint' AS type_in, CASE WHEN min(FLAG_EMAIL) IS NULL THEN 'bigint' WHEN -128 < min(FLAG_EMAIL) AND max(FLAG_EMAIL) < 127 THEN 'tinyint' WHEN -32768 < min(FLAG_EMAIL) AND max(FLAG_EMAIL) < 32767 THEN 'smallint' WHEN -2147483648 < min(FLAG_EMAIL) AND max(FLAG_EMAIL) < 2147483647 THEN 'int' ELSE 'bigint' END AS type_out, min(FLAG_EMAIL)::DOUBLE AS min_value, max(FLAG_EMAIL)::DOUBLE AS max_value FROM application_train
UNION ALL
SELECT 'CNT_FAM_MEMBERS' AS "column", 'double' AS type_in, CASE WHEN min(CNT_FAM_MEMBERS) IS NULL THEN 'double' WHEN -3.4028235e38 < min(CNT_FAM_MEMBERS) AND max(CNT_FAM_MEMBERS) < 3.4028235e38 THEN 'float' ELSE 'double' END AS type_out, min(CNT_FAM_MEMBERS)::DOUBLE AS min_value, max(CNT_FAM_MEMBERS)::DOUBLE AS max_value FROM application_train
UNION ALL
SELECT 'REGION_RATING_CLIENT' AS "column", 'bigint' AS type_in, CASE WHEN min(REGION_RATING_CLIENT) IS NULL THEN 'bigint' WHEN -128 < min(REGION_RATING_CLIENT) AND max(REGION_RATING_CLIENT) < 127 THEN 'tinyint' WHEN -32768 < min(REGION_RATING_CLIENT) AND max(REGION_RATING_CLIENT) < 32767 THEN 'smallint' WHEN -2147483648 < min(REGION_RATING_CLIENT) AND max(REGION_RATING_CLIENT) < 2147483647 THEN 'int' ELSE 'bigint' END AS type_out, min(REGION_RATING_CLIENT)::DOUBLE AS min_value, max(REGION_RATING_CLIENT)::DOUBLE AS max_value FROM application_train
UNION ALL
SELECT 'REGION_RATING_CLIENT_W_CITY' AS "column", 'bigint' AS type_in, CASE WHEN min(REGION_RATING_CLIENT_W_CITY) IS NULL THEN 'bigint' WHEN -128 < min(REGION_RATING_CLIENT_W_CITY) AND max(REGION_RATING_CLIENT_W_CITY) < 127 THEN 'tinyint' WHEN -32768 < min(REGION_RATING_CLIENT_W_CITY) AND max(REGION_RATING_CLIENT_W_CITY) < 32767 THEN 'smallint' WHEN -2147483648 < min(REGION_RATING_CLIENT_W_CITY) AND max(REGION_RATING_CLIENT_W_CITY) < 2147483647 THEN 'int' ELSE 'bigint' END AS type_out, min(REGION_RATING_CLIENT_W_CITY)::DOUBLE AS min_value, max(REGION_RATING_CLIENT_W_CITY)::DOUBLE AS max_value FROM application_train
UNION ALL
SELECT 'HOUR_APPR_PROCESS_START' AS "column", 'bigint' AS type_in, CASE WHEN min(HOUR_APPR_PROCESS_START) IS NULL THEN 'bigint' WHEN -128 < min(HOUR_APPR_PROCESS_START) AND max(HOUR_APPR_PROCESS_START) < 127 THEN 'tinyint' WHEN -32768 < min(HOUR_APPR_PROCESS_START) AND max(HOUR_APPR_PROCESS_START) < 32767 THEN 'smallint' WHEN -2147483648 < min(HOUR_APPR_PROCESS_START) AND max(HOUR_APPR_PROCESS_START) < 2147483647 THEN 'int' ELSE 'bigint' END AS type_out, min(HOUR_APPR_PROCESS_START)::DOUBLE AS min_value, max(HOUR_APPR_PROCESS_START)::DOUBLE AS max_value FROM application_train
UNION ALL
SELECT 'REG_REGION_NOT_LIVE_REGION' AS "column", 'bigint' AS type_in, CASE WHEN min(REG_REGION_NOT_LIVE_REGION) IS NULL THEN 'bigint' WHEN -128 < min(REG_REGION_NOT_LIVE_REGION) AND max(REG_REGION_NOT_LIVE_REGION) < 127 THEN 'tinyint' WHEN -32768 < min(REG_REGION_NOT_LIVE_REGION) AND max(REG_REGION_NOT_LIVE_REGION) < 32767 THEN 'smallint' WHEN -2147483648 < min(REG_REGION_NOT_LIVE_REGION) AND max(REG_REGION_NOT_LIVE_REGION) < 2147483647 THEN 'int' ELSE 'bigint' END AS type_out, min(REG_REGION_NOT_LIVE_REGION)::DOUBLE AS min_value, max(REG_REGION_NOT_LIVE_REGION)::DOUBLE AS max_value FROM application_train
UNION ALL
SELECT 'REG_REGION_NOT_WORK_REGION' AS "column", 'bigint' AS type_in, CASE WHEN min(REG_REGION_NOT_WORK_REGION) IS NULL THEN 'bigint' WHEN -128 < min(REG_REGION_NOT_WORK_REGION) AND max(REG_REGION_NOT_WORK_REGION) < 127 THEN 'tinyint' WHEN -32768 < min(REG_REGION_NOT_WORK_REGION) AND max(REG_REGION_NOT_WORK_REGION) < 32767 THEN 'smallint' WHEN -2147483648 < min(REG_REGION_NOT_WORK_REGION) AND max(REG_REGION_NOT_WORK_REGION) < 2147483647 THEN 'int' ELSE 'bigint' END AS type_out, min(REG_REGION_NOT_WORK_REGION)::DOUBLE AS min_value, max(REG_REGION_NOT_WORK_REGION)::DOUBLE AS max_value FROM application_train
UNION ALL
SELECT 'LIVE_REGION_NOT_WORK_REGION' AS "column", 'bigint' AS type_in, CASE WHEN min(LIVE_REGION_NOT_WORK_REGION) IS NULL THEN 'bigint' WHEN -128 < min(LIVE_REGION_NOT_WORK_REGION) AND max(LIVE_REGION_NOT_WORK_REGION) < 127 THEN 'tinyint' WHEN -32768 < min(LIVE_REGION_NOT_WORK_REGION) AND max(LIVE_REGION_NOT_WORK_REGION) < 32767 THEN 'smallint' WHEN -2147483648 < min(LIVE_REGION_NOT_WORK_REGION) AND max(LIVE_REGION_NOT_WORK_REGION) < 2147483647 THEN 'int' ELSE 'bigint' END AS type_out, min(LIVE_REGION_NOT_WORK_REGION)::DOUBLE AS min_value, max(LIVE_REGION_NOT_WORK_REGION)::DOUBLE AS max_value FROM application_train
UNION ALL
SELECT 'REG_CITY_NOT_LIVE_CITY' AS "column", 'bigint' AS type_in, CASE WHEN min(REG_CITY_NOT_LIVE_CITY) IS NULL THEN 'bigint' WHEN -128 < min(REG_CITY_NOT_LIVE_CITY) AND max(REG_CITY_NOT_LIVE_CITY) < 127 THEN 'tinyint' WHEN -32768 < min(REG_CITY_NOT_LIVE_CITY) AND max(REG_CITY_NOT_LIVE_CITY) < 32767 THEN 'smallint' WHEN -2147483648 < min(REG_CITY_NOT_LIVE_CITY) AND max(REG_CITY_NOT_LIVE_CITY) < 2147483647 THEN 'int' ELSE 'bigint' END AS type_out, min(REG_CITY_NOT_LIVE_CITY)::DOUBLE AS min_value, max(REG_CITY_NOT_LIVE_CITY)::DOUBLE AS max_value FROM application_train
UNION ALL
SELECT 'REG_CITY_NOT_WORK_CITY' AS "column", 'bigint' AS type_in, CASE WHEN min(REG_CITY_NOT_WORK_CITY) IS NULL THEN 'bigint' WHEN -128 < min(REG_CITY_NOT_WORK_CITY) AND max(REG_CITY_NOT_WORK_CITY) < 127 THEN 'tinyint' WHEN -32768 < min(REG_CITY_NOT_WORK_CITY) AND max(REG_CITY_NOT_WORK_CITY) < 32767 THEN 'smallint' WHEN -2147483648 < min(REG_CITY_NOT_WORK_CITY) AND max(REG_CITY_NOT_WORK_CITY) < 2147483647 THEN 'int' ELSE 'bigint' END AS type_out, min(REG_CITY_NOT_WORK_CITY)::DOUBLE AS min_value, max(REG_CITY_NOT_WORK_CITY)::DOUBLE AS max_value FROM application_train
UNION ALL
SELECT 'LIVE_CITY_NOT_WORK_CITY' AS "column", 'bigint' AS type_in, CASE WHEN min(LIVE_CITY_NOT_WORK_CITY) IS NULL THEN 'bigint' WHEN -128 < min(LIVE_CITY_NOT_WORK_CITY) AND max(LIVE_CITY_NOT_WORK_CITY) < 127 THEN 'tinyint' WHEN -32768 < min(LIVE_CITY_NOT_WORK_CITY) AND max(LIVE_CITY_NOT_WORK_CITY) < 32767 THEN 'smallint' WHEN -2147483648 < min(LIVE_CITY_NOT_WORK_CITY) AND max(LIVE_CITY_NOT_WORK_CITY) < 2147483647 THEN 'int' ELSE 'bigint' END AS type_out, min(LIVE_CITY_NOT_WORK_CITY)::DOUBLE AS min_value, max(LIVE_CITY_NOT_WORK_CITY)::DOUBLE AS max_value FROM application_train
UNION ALL
SELECT 'EXT_SOURCE_1' AS "column", 'double' AS type_in, CASE WHEN min(EXT_SOURCE_1) IS NULL THEN 'double' WHEN -3.4028235e38 < min(EXT_SOURCE_1) AND max(EXT_SOURCE_1) < 3.4028235e38 THEN 'float' ELSE 'double' END AS type_out, min(EXT_SOURCE_1)::DOUBLE AS min_value, max(EXT_SOURCE_1)::DOUBLE AS max_value FROM application_train
UNION ALL
SELECT 'EXT_SOURCE_2' AS "column", 'double' AS type_in, CASE WHEN min(EXT_SOURCE_2) IS NULL THEN 'double' WHEN -3.4028235e38 < min(EXT_SOURCE_2) AND max(EXT_SOURCE_2) < 3.4028235e38 THEN 'float' ELSE 'double' END AS type_out, min(EXT_SOURCE_2)::DOUBLE AS min_value, max(EXT_SOURCE_2)::DOUBLE AS max_value FROM application_train
UNION ALL
SELECT 'EXT_SOURCE_3' AS "column", 'double' AS type_in, CASE WHEN min(EXT_SOURCE_3) IS NULL THEN 'double' WHEN -3.4028235e38 < min(EXT_SOURCE_3) AND max(EXT_SOURCE_3) < 3.4028235e38 THEN 'float' ELSE 'double' END AS type_out, min(EXT_SOURCE_3)::DOUBLE AS min_value, max(EXT_SOURCE_3)::DOUBLE AS max_value FROM application_train
UNION ALL
SELECT 'APARTMENTS_AVG' AS "column", 'double' AS type_in, CASE WHEN min(APARTMENTS_AVG) IS NULL THEN 'double' WHEN -3.4028235e38 < min(APARTMENTS_AVG) AND max(APARTMENTS_AVG) < 3.4028235e38 THEN 'float' ELSE 'double' END AS type_out, min(APARTMENTS_AVG)::DOUBLE AS min_value, max(APARTMENTS_AVG)::DOUBLE AS max_value FROM application_train
UNION ALL
SELECT 'BASEMENTAREA_AVG' AS "column", 'double' AS type_in, CASE WHEN min(BASEMENTAREA_AVG) IS NULL THEN 'double' WHEN -3.4028235e38 < min(BASEMENTAREA_AVG) AND max(BASEMENTAREA_AVG) < 3.4028235e38 THEN 'float' ELSE 'double' END AS type_out, min(BASEMENTAREA_AVG)::DOUBLE AS min_value, max(BASEMENTAREA_AVG)::DOUBLE AS max_value FROM application_train
UNION ALL
SELECT 'YEARS_BEGINEXPLUATATION_AVG' AS "column", 'double' AS type_in, CASE WHEN min(YEARS_BEGINEXPLUATATION_AVG) IS NULL THEN 'double' WHEN -3.4028235e38 < min(YEARS_BEGINEXPLUATATION_AVG) AND max(YEARS_BEGINEXPLUATATION_AVG) < 3.4028235e38 THEN 'float' ELSE 'double' END AS type_out, min(YEARS_BEGINEXPLUATATION_AVG)::DOUBLE AS min_value, max(YEARS_BEGINEXPLUATATION_AVG)::DOUBLE AS max_value FROM application_train
UNION ALL
SELECT 'YEARS_BUILD_AVG' AS "column", 'double' AS type_in, CASE WHEN min(YEARS_BUILD_AVG) IS NULL THEN 'double' WHEN -3.4028235e38 < min(YEARS_BUILD_AVG) AND max(YEARS_BUILD_AVG) < 3.4028235e38 THEN 'float' ELSE 'double' END AS type_out, min(YEARS_BUILD_AVG)::DOUBLE AS min_value, max(YEARS_BUILD_AVG)::DOUBLE AS max_value FROM application_train
UNION ALL
SELECT 'LIVINGAREA_AVG' AS "column", 'double' AS type_in, CASE WHEN min(LIVINGAREA_AVG) IS NULL THEN 'double' WHEN -3.4028235e38 < min(LIVINGAREA_AVG) AND max(LIVINGAREA_AVG) < 3.4028235e38 THEN 'float' ELSE 'double' END AS type_out, min(LIVINGAREA_AVG)::DOUBLE AS min_value, max(LIVINGAREA_AVG)::DOUBLE AS max_value FROM application_train
UNION ALL
SELECT 'TOTALAREA_MODE' AS "column", 'double' AS type_in, CASE WHEN min(TOTALAREA_MODE) IS NULL THEN 'double' WHEN -3.4028235e38 < min(TOTALAREA_MODE) AND max(TOTALAREA_MODE) < 3.4028235e38 THEN 'float' ELSE 'double' END AS type_out, min(TOTALAREA_MODE)::DOUBLE AS min_value, max(TOTALAREA_MODE)::DOUBLE AS max_value FROM application_train
UNION ALL
SELECT 'OBS_30_CNT_SOCIAL_CIRCLE' AS "column", 'double' AS type_in, CASE WHEN min(OBS_30_CNT_SOCIAL_CIRCLE) IS NULL THEN 'double' WHEN -3.4028235e38 < min(OBS_30_CNT_SOCIAL_CIRCLE) AND max(OBS_30_CNT_SOCIAL_CIRCLE) < 3.4028235e38 THEN 'float' ELSE 'double' END AS type_out, min(OBS_30_CNT_SOCIAL_CIRCLE)::DOUBLE AS min_value, max(OBS_30_CNT_SOCIAL_CIRCLE)::DOUBLE AS max_value FROM application_train
UNION ALL
SELECT 'DEF_30_CNT_SOCIAL_CIRCLE' AS "column", 'double' AS type_in, CASE WHEN min(DEF_30_CNT_SOCIAL_CIRCLE) IS NULL THEN 'double' WHEN -3.4028235e38 < min(DEF_30_CNT_SOCIAL_CIRCLE) AND max(DEF_30_CNT_SOCIAL_CIRCLE) < 3.4028235e38 THEN 'float' ELSE 'double' END AS type_out, min(DEF_30_CNT_SOCIAL_CIRCLE)::DOUBLE AS min_value, max(DEF_30_CNT_SOCIAL_CIRCLE)::DOUBLE AS max_value FROM application_train
UNION ALL
SELECT 'OBS_60_CNT_SOCIAL_CIRCLE' AS "column", 'double' AS type_in, CASE WHEN min(OBS_60_CNT_SOCIAL_CIRCLE) IS NULL THEN 'double' WHEN -3.4028235e38 < min(OBS_60_CNT_SOCIAL_CIRCLE) AND max(OBS_60_CNT_SOCIAL_CIRCLE) < 3.4028235e38 THEN 'float' ELSE 'double' END AS type_out, min(OBS_60_CNT_SOCIAL_CIRCLE)::DOUBLE AS min_value, max(OBS_60_CNT_SOCIAL_CIRCLE)::DOUBLE AS max_value FROM application_train
UNION ALL
SELECT 'DEF_60_CNT_SOCIAL_CIRCLE' AS "column", 'double' AS type_in, CASE WHEN min(DEF_60_CNT_SOCIAL_CIRCLE) IS NULL THEN 'double' WHEN -3.4028235e38 < min(DEF_60_CNT_SOCIAL_CIRCLE) AND max(DEF_60_CNT_SOCIAL_CIRCLE) < 3.4028235e38 THEN 'float' ELSE 'double' END AS type_out, min(DEF_60_CNT_SOCIAL_CIRCLE)::DOUBLE AS min_value, max(DEF_60_CNT_SOCIAL_CIRCLE)::DOUBLE AS max_value FROM application_train
UNION ALL
SELECT 'DAYS_LAST_PHONE_CHANGE' AS "column", 'double' AS type_in, CASE WHEN min(DAYS_LAST_PHONE_CHANGE) IS NULL THEN 'double' WHEN -3.4028235e38 < min(DAYS_LAST_PHONE_CHANGE) AND max(DAYS_LAST_PHONE_CHANGE) < 3.4028235e38 THEN 'float' ELSE 'double' END AS type_out, min(DAYS_LAST_PHONE_CHANGE)::DOUBLE AS min_value, max(DAYS_LAST_PHONE_CHANGE)::DOUBLE AS max_value FROM application_train
UNION ALL
SELECT 'FLAG_DOCUMENT_2' AS "column", 'bigint' AS type_in, CASE WHEN min(FLAG_DOCUMENT_2) IS NULL THEN 'bigint' WHEN -128 < min(FLAG_DOCUMENT_2) AND max(FLAG_DOCUMENT_2) < 127 THEN 'tinyint' WHEN -32768 < min(FLAG_DOCUMENT_2) AND max(FLAG_DOCUMENT_2) < 32767 THEN 'smallint' WHEN -2147483648 < min(FLAG_DOCUMENT_2) AND max(FLAG_DOCUMENT_2) < 2147483647 THEN 'int' ELSE 'bigint' END AS type_out, min(FLAG_DOCUMENT_2)::DOUBLE AS min_value, max(FLAG_DOCUMENT_2)::DOUBLE AS max_value FROM application_train
UNION ALL
SELECT 'FLAG_DOCUMENT_3' AS "column", 'bigint' AS type_in, CASE WHEN min(FLAG_DOCUMENT_3) IS NULL THEN 'bigint' WHEN -128 < min(FLAG_DOCUMENT_3) AND max(FLAG_DOCUMENT_3) < 127 THEN 'tinyint' WHEN -32768 < min(FLAG_DOCUMENT_3) AND max(FLAG_DOCUMENT_3) < 32767 THEN 'smallint' WHEN -2147483648 < min(FLAG_DOCUMENT_3) AND max(FLAG_DOCUMENT_3) < 2147483647 THEN 'int' ELSE 'bigint' END AS type_out, min(FLAG_DOCUMENT_3)::DOUBLE AS min_value, max(FLAG_DOCUMENT_3)::DOUBLE AS max_value FROM application_train
UNION ALL
SELECT 'FLAG_DOCUMENT_4' AS "column", 'bigint' AS type_in, CASE WHEN min(FLAG_DOCUMENT_4) IS NULL THEN 'bigint' WHEN -128 < min(FLAG_DOCUMENT_4) AND max(FLAG_DOCUMENT_4) < 127 THEN 'tinyint' WHEN -32768 < min(FLAG_DOCUMENT_4) AND max(FLAG_DOCUMENT_4) < 32767 THEN 'smallint' WHEN -2147483648 < min(FLAG_DOCUMENT_4) AND max(FLAG_DOCUMENT_4) < 2147483647 THEN 'int' ELSE 'bigint' END AS type_out, min(FLAG_DOCUMENT_4)::DOUBLE AS min_value, max(FLAG_DOCUMENT_4)::DOUBLE AS max_value FROM application_train
UNION ALL
SELECT 'FLAG_DOCUMENT_5' AS "column", 'bigint' AS type_in, CASE WHEN min(FLAG_DOCUMENT_5) IS NULL THEN 'bigint' WHEN -128 < min(FLAG_DOCUMENT_5) AND max(FLAG_DOCUMENT_5) < 127 THEN 'tinyint' WHEN -32768 < min(FLAG_DOCUMENT_5) AND max(FLAG_DOCUMENT_5) < 32767 THEN 'smallint' WHEN -2147483648 < min(FLAG_DOCUMENT_5) AND max(FLAG_DOCUMENT_5) < 2147483647 THEN 'int' ELSE 'bigint' END AS type_out, min(FLAG_DOCUMENT_5)::DOUBLE AS min_value, max(FLAG_DOCUMENT_5)::DOUBLE AS max_value FROM application_train
UNION ALL
SELECT 'FLAG_DOCUMENT_6' AS "column", 'bigint' AS type_in, CASE WHEN min(FLAG_DOCUMENT_6) IS NULL THEN 'bigint' WHEN -128 < min(FLAG_DOCUMENT_6) AND max(FLAG_DOCUMENT_6) < 127 THEN 'tinyint' WHEN -32768 < min(FLAG_DOCUMENT_6) AND max(FLAG_DOCUMENT_6) < 32767 THEN 'smallint' WHEN -2147483648 < min(FLAG_DOCUMENT_6) AND max(FLAG_DOCUMENT_6) < 2147483647 THEN 'int' ELSE 'bigint' END AS type_out, min(FLAG_DOCUMENT_6)::DOUBLE AS min_value, max(FLAG_DOCUMENT_6)::DOUBLE AS max_value FROM application_train
UNION ALL
SELECT 'FLAG_DOCUMENT_7' AS "column", 'bigint' AS type_in, CASE WHEN min(FLAG_DOCUMENT_7) IS NULL THEN 'bigint' WHEN -128 < min(FLAG_DOCUMENT_7) AND max(FLAG_DOCUMENT_7) < 127 THEN 'tinyint' WHEN -32768 < min(FLAG_DOCUMENT_7) AND max(FLAG_DOCUMENT_7) < 32767 THEN 'smallint' WHEN -2147483648 < min(FLAG_DOCUMENT_7) AND max(FLAG_DOCUMENT_7) < 2147483647 THEN 'int' ELSE 'bigint' END AS type_out, min(FLAG_DOCUMENT_7)::DOUBLE AS min_value, max(FLAG_DOCUMENT_7)::DOUBLE AS max_value FROM application_train
UNION ALL
SELECT 'FLAG_DOCUMENT_8' AS "column", 'bigint' AS type_in, CASE WHEN min(FLAG_DOCUMENT_8) IS NULL THEN 'bigint' WHEN -128 < min(FLAG_DOCUMENT_8) AND max(FLAG_DOCUMENT_8) < 127 THEN 'tinyint' WHEN -32768 < min(FLAG_DOCUMENT_8) AND max(FLAG_DOCUMENT_8) < 32767 THEN 'smallint' WHEN -2147483648 < min(FLAG_DOCUMENT_8) AND max(FLAG_DOCUMENT_8) < 2147483647 THEN 'int' ELSE 'bigint' END AS type_out, min(FLAG_DOCUMENT_8)::DOUBLE AS min_value, max(FLAG_DOCUMENT_8)::DOUBLE AS max_value FROM application_train
UNION ALL
SELECT 'AMT_REQ_CREDIT_BUREAU_HOUR' AS "column", 'double' AS type_in, CASE WHEN min(AMT_REQ_CREDIT_BUREAU_HOUR) IS NULL THEN 'double' WHEN -3.4028235e38 < min(AMT_REQ_CREDIT_BUREAU_HOUR) AND max(AMT_REQ_CREDIT_BUREAU_HOUR) < 3.4028235e38 THEN 'float' ELSE 'double' END AS type_out, min(AMT_REQ_CREDIT_BUREAU_HOUR)::DOUBLE AS min_value, max(AMT_REQ_CREDIT_BUREAU_HOUR)::DOUBLE AS max_value FROM application_train
UNION ALL
SELECT 'AMT_REQ_CREDIT_BUREAU_DAY' AS "column", 'double' AS type_in, CASE WHEN min(AMT_REQ_CREDIT_BUREAU_DAY) IS NULL THEN 'double' WHEN -3.4028235e38 < min(AMT_REQ_CREDIT_BUREAU_DAY) AND max(AMT_REQ_CREDIT_BUREAU_DAY) < 3.4028235e38 THEN 'float' ELSE 'double' END AS type_out, min(AMT_REQ_CREDIT_BUREAU_DAY)::DOUBLE AS min_value, max(AMT_REQ_CREDIT_BUREAU_DAY)::DOUBLE AS max_value FROM application_train
UNION ALL
SELECT 'AMT_REQ_CREDIT_BUREAU_WEEK' AS "column", 'double' AS type_in, CASE WHEN min(AMT_REQ_CREDIT_BUREAU_WEEK) IS NULL THEN 'double' WHEN -3.4028235e38 < min(AMT_REQ_CREDIT_BUREAU_WEEK) AND max(AMT_REQ_CREDIT_BUREAU_WEEK) < 3.4028235e38 THEN 'float' ELSE 'double' END AS type_out, min(AMT_REQ_CREDIT_BUREAU_WEEK)::DOUBLE AS min_value, max(AMT_REQ_CREDIT_BUREAU_WEEK)::DOUBLE AS max_value FROM application_train
UNION ALL
SELECT 'AMT_REQ_CREDIT_BUREAU_MON' AS "column", 'double' AS type_in, CASE WHEN min(AMT_REQ_CREDIT_BUREAU_MON) IS NULL THEN 'double' WHEN -3.4028235e38 < min(AMT_REQ_CREDIT_BUREAU_MON) AND max(AMT_REQ_CREDIT_BUREAU_MON) < 3.4028235e38 THEN 'float' ELSE 'double' END AS type_out, min(AMT_REQ_CREDIT_BUREAU_MON)::DOUBLE AS min_value, max(AMT_REQ_CREDIT_BUREAU_MON)::DOUBLE AS max_value FROM application_train
UNION ALL
SELECT 'AMT_REQ_CREDIT_BUREAU_QRT' AS "column", 'double' AS type_in, CASE WHEN min(AMT_REQ_CREDIT_BUREAU_QRT) IS NULL THEN 'double' WHEN -3.4028235e38 < min(AMT_REQ_CREDIT_BUREAU_QRT) AND max(AMT_REQ_CREDIT_BUREAU_QRT) < 3.4028235e38 THEN 'float' ELSE 'double' END AS type_out, min(AMT_REQ_CREDIT_BUREAU_QRT)::DOUBLE AS min_value, max(AMT_REQ_CREDIT_BUREAU_QRT)::DOUBLE AS max_value FROM application_train
UNION ALL
SELECT 'AMT_REQ_CREDIT_BUREAU_YEAR' AS "column", 'double' AS type_in, CASE WHEN min(AMT_REQ_CREDIT_BUREAU_YEAR) IS NULL THEN 'double' WHEN -3.4028235e38 < min(AMT_REQ_CREDIT_BUREAU_YEAR) AND max(AMT_REQ_CREDIT_BUREAU_YEAR) < 3.4028235e38 THEN 'float' ELSE 'double' END AS type_out, min(AMT_REQ_CREDIT_BUREAU_YEAR)::DOUBLE AS min_value, max(AMT_REQ_CREDIT_BUREAU_YEAR)::DOUBLE AS max_value FROM application_train
