-- Profile of every column of the labelled applications: rows, missing, distinct, and for numbers min, max, mean, sample std.
SELECT "column", kind, CAST(count AS BIGINT) AS count, CAST(missing AS BIGINT) AS missing, CAST("distinct" AS BIGINT) AS "distinct",
       min_value, max_value, mean, std
FROM (
SELECT 'SK_ID_CURR', 'numeric', count(*), count(*) - count(SK_ID_CURR), count(DISTINCT SK_ID_CURR), min(SK_ID_CURR)::DOUBLE, max(SK_ID_CURR)::DOUBLE, avg(SK_ID_CURR::DOUBLE), stddev_samp(SK_ID_CURR::DOUBLE) FROM application_train
UNION ALL
SELECT 'TARGET', 'numeric', count(*), count(*) - count(TARGET), count(DISTINCT TARGET), min(TARGET)::DOUBLE, max(TARGET)::DOUBLE, avg(TARGET::DOUBLE), stddev_samp(TARGET::DOUBLE) FROM application_train
UNION ALL
SELECT 'NAME_CONTRACT_TYPE' AS "column", 'categorical' AS kind, count(*) AS count, count(*) - count(NAME_CONTRACT_TYPE) AS missing, count(DISTINCT NAME_CONTRACT_TYPE) AS "distinct", NULL::DOUBLE AS min_value, NULL::DOUBLE AS max_value, NULL::DOUBLE AS mean, NULL::DOUBLE AS std FROM application_train
UNION ALL
SELECT 'CODE_GENDER' AS "column", 'categorical' AS kind, count(*) AS count, count(*) - count(CODE_GENDER) AS missing, count(DISTINCT CODE_GENDER) AS "distinct", NULL::DOUBLE AS min_value, NULL::DOUBLE AS max_value, NULL::DOUBLE AS mean, NULL::DOUBLE AS std FROM application_train
UNION ALL
SELECT 'FLAG_OWN_CAR' AS "column", 'categorical' AS kind, count(*) AS count, count(*) - count(FLAG_OWN_CAR) AS missing, count(DISTINCT FLAG_OWN_CAR) AS "distinct", NULL::DOUBLE AS min_value, NULL::DOUBLE AS max_value, NULL::DOUBLE AS mean, NULL::DOUBLE AS std FROM application_train
UNION ALL
SELECT 'FLAG_OWN_REALTY' AS "column", 'categorical' AS kind, count(*) AS count, count(*) - count(FLAG_OWN_REALTY) AS missing, count(DISTINCT FLAG_OWN_REALTY) AS "distinct", NULL::DOUBLE AS min_value, NULL::DOUBLE AS max_value, NULL::DOUBLE AS mean, NULL::DOUBLE AS std FROM application_train
UNION ALL
SELECT 'CNT_CHILDREN', 'numeric', count(*), count(*) - count(CNT_CHILDREN), count(DISTINCT CNT_CHILDREN), min(CNT_CHILDREN)::DOUBLE, max(CNT_CHILDREN)::DOUBLE, avg(CNT_CHILDREN::DOUBLE), stddev_samp(CNT_CHILDREN::DOUBLE) FROM application_train
UNION ALL
SELECT 'AMT_INCOME_TOTAL', 'numeric', count(*), count(*) - count(AMT_INCOME_TOTAL), count(DISTINCT AMT_INCOME_TOTAL), min(AMT_INCOME_TOTAL)::DOUBLE, max(AMT_INCOME_TOTAL)::DOUBLE, avg(AMT_INCOME_TOTAL::DOUBLE), stddev_samp(AMT_INCOME_TOTAL::DOUBLE) FROM application_train
UNION ALL
SELECT 'AMT_CREDIT', 'numeric', count(*), count(*) - count(AMT_CREDIT), count(DISTINCT AMT_CREDIT), min(AMT_CREDIT)::DOUBLE, max(AMT_CREDIT)::DOUBLE, avg(AMT_CREDIT::DOUBLE), stddev_samp(AMT_CREDIT::DOUBLE) FROM application_train
UNION ALL
SELECT 'AMT_ANNUITY', 'numeric', count(*), count(*) - count(AMT_ANNUITY), count(DISTINCT AMT_ANNUITY), min(AMT_ANNUITY)::DOUBLE, max(AMT_ANNUITY)::DOUBLE, avg(AMT_ANNUITY::DOUBLE), stddev_samp(AMT_ANNUITY::DOUBLE) FROM application_train
UNION ALL
SELECT 'AMT_GOODS_PRICE', 'numeric', count(*), count(*) - count(AMT_GOODS_PRICE), count(DISTINCT AMT_GOODS_PRICE), min(AMT_GOODS_PRICE)::DOUBLE, max(AMT_GOODS_PRICE)::DOUBLE, avg(AMT_GOODS_PRICE::DOUBLE), stddev_samp(AMT_GOODS_PRICE::DOUBLE) FROM application_train
UNION ALL
SELECT 'NAME_TYPE_SUITE' AS "column", 'categorical' AS kind, count(*) AS count, count(*) - count(NAME_TYPE_SUITE) AS missing, count(DISTINCT NAME_TYPE_SUITE) AS "distinct", NULL::DOUBLE AS min_value, NULL::DOUBLE AS max_value, NULL::DOUBLE AS mean, NULL::DOUBLE AS std FROM application_train
UNION ALL
SELECT 'NAME_INCOME_TYPE' AS "column", 'categorical' AS kind, count(*) AS count, count(*) - count(NAME_INCOME_TYPE) AS missing, count(DISTINCT NAME_INCOME_TYPE) AS "distinct", NULL::DOUBLE AS min_value, NULL::DOUBLE AS max_value, NULL::DOUBLE AS mean, NULL::DOUBLE AS std FROM application_train
UNION ALL
SELECT 'NAME_EDUCATION_TYPE' AS "column", 'categorical' AS kind, count(*) AS count, count(*) - count(NAME_EDUCATION_TYPE) AS missing, count(DISTINCT NAME_EDUCATION_TYPE) AS "distinct", NULL::DOUBLE AS min_value, NULL::DOUBLE AS max_value, NULL::DOUBLE AS mean, NULL::DOUBLE AS std FROM application_train
UNION ALL
SELECT 'NAME_FAMILY_STATUS' AS "column", 'categorical' AS kind, count(*) AS count, count(*) - count(NAME_FAMILY_STATUS) AS missing, count(DISTINCT NAME_FAMILY_STATUS) AS "distinct", NULL::DOUBLE AS min_value, NULL::DOUBLE AS max_value, NULL::DOUBLE AS mean, NULL::DOUBLE AS std FROM application_train
UNION ALL
SELECT 'NAME_HOUSING_TYPE' AS "column", 'categorical' AS kind, count(*) AS count, count(*) - count(NAME_HOUSING_TYPE) AS missing, count(DISTINCT NAME_HOUSING_TYPE) AS "distinct", NULL::DOUBLE AS min_value, NULL::DOUBLE AS max_value, NULL::DOUBLE AS mean, NULL::DOUBLE AS std FROM application_train
UNION ALL
SELECT 'REGION_POPULATION_RELATIVE', 'numeric', count(*), count(*) - count(REGION_POPULATION_RELATIVE), count(DISTINCT REGION_POPULATION_RELATIVE), min(REGION_POPULATION_RELATIVE)::DOUBLE, max(REGION_POPULATION_RELATIVE)::DOUBLE, avg(REGION_POPULATION_RELATIVE::DOUBLE), stddev_samp(REGION_POPULATION_RELATIVE::DOUBLE) FROM application_train
UNION ALL
SELECT 'DAYS_BIRTH', 'numeric', count(*), count(*) - count(DAYS_BIRTH), count(DISTINCT DAYS_BIRTH), min(DAYS_BIRTH)::DOUBLE, max(DAYS_BIRTH)::DOUBLE, avg(DAYS_BIRTH::DOUBLE), stddev_samp(DAYS_BIRTH::DOUBLE) FROM application_train
UNION ALL
SELECT 'DAYS_EMPLOYED', 'numeric', count(*), count(*) - count(DAYS_EMPLOYED), count(DISTINCT DAYS_EMPLOYED), min(DAYS_EMPLOYED)::DOUBLE, max(DAYS_EMPLOYED)::DOUBLE, avg(DAYS_EMPLOYED::DOUBLE), stddev_samp(DAYS_EMPLOYED::DOUBLE) FROM application_train
UNION ALL
SELECT 'DAYS_REGISTRATION', 'numeric', count(*), count(*) - count(DAYS_REGISTRATION), count(DISTINCT DAYS_REGISTRATION), min(DAYS_REGISTRATION)::DOUBLE, max(DAYS_REGISTRATION)::DOUBLE, avg(DAYS_REGISTRATION::DOUBLE), stddev_samp(DAYS_REGISTRATION::DOUBLE) FROM application_train
UNION ALL
SELECT 'DAYS_ID_PUBLISH', 'numeric', count(*), count(*) - count(DAYS_ID_PUBLISH), count(DISTINCT DAYS_ID_PUBLISH), min(DAYS_ID_PUBLISH)::DOUBLE, max(DAYS_ID_PUBLISH)::DOUBLE, avg(DAYS_ID_PUBLISH::DOUBLE), stddev_samp(DAYS_ID_PUBLISH::DOUBLE) FROM application_train
UNION ALL
SELECT 'OWN_CAR_AGE', 'numeric', count(*), count(*) - count(OWN_CAR_AGE), count(DISTINCT OWN_CAR_AGE), min(OWN_CAR_AGE)::DOUBLE, max(OWN_CAR_AGE)::DOUBLE, avg(OWN_CAR_AGE::DOUBLE), stddev_samp(OWN_CAR_AGE::DOUBLE) FROM application_train
UNION ALL
SELECT 'FLAG_MOBIL', 'numeric', count(*), count(*) - count(FLAG_MOBIL), count(DISTINCT FLAG_MOBIL), min(FLAG_MOBIL)::DOUBLE, max(FLAG_MOBIL)::DOUBLE, avg(FLAG_MOBIL::DOUBLE), stddev_samp(FLAG_MOBIL::DOUBLE) FROM application_train
UNION ALL
SELECT 'FLAG_EMP_PHONE', 'numeric', count(*), count(*) - count(FLAG_EMP_PHONE), count(DISTINCT FLAG_EMP_PHONE), min(FLAG_EMP_PHONE)::DOUBLE, max(FLAG_EMP_PHONE)::DOUBLE, avg(FLAG_EMP_PHONE::DOUBLE), stddev_samp(FLAG_EMP_PHONE::DOUBLE) FROM application_train
UNION ALL
SELECT 'FLAG_WORK_PHONE', 'numeric', count(*), count(*) - count(FLAG_WORK_PHONE), count(DISTINCT FLAG_WORK_PHONE), min(FLAG_WORK_PHONE)::DOUBLE, max(FLAG_WORK_PHONE)::DOUBLE, avg(FLAG_WORK_PHONE::DOUBLE), stddev_samp(FLAG_WORK_PHONE::DOUBLE) FROM application_train
UNION ALL
SELECT 'FLAG_CONT_MOBILE', 'numeric', count(*), count(*) - count(FLAG_CONT_MOBILE), count(DISTINCT FLAG_CONT_MOBILE), min(FLAG_CONT_MOBILE)::DOUBLE, max(FLAG_CONT_MOBILE)::DOUBLE, avg(FLAG_CONT_MOBILE::DOUBLE), stddev_samp(FLAG_CONT_MOBILE::DOUBLE) FROM application_train
UNION ALL
SELECT 'FLAG_PHONE', 'numeric', count(*), count(*) - count(FLAG_PHONE), count(DISTINCT FLAG_PHONE), min(FLAG_PHONE)::DOUBLE, max(FLAG_PHONE)::DOUBLE, avg(FLAG_PHONE::DOUBLE), stddev_samp(FLAG_PHONE::DOUBLE) FROM application_train
UNION ALL
SELECT 'FLAG_EMAIL', 'numeric', count(*), count(*) - count(FLAG_EMAIL), count(DISTINCT FLAG_EMAIL), min(FLAG_EMAIL)::DOUBLE, max(FLAG_EMAIL)::DOUBLE, avg(FLAG_EMAIL::DOUBLE), stddev_samp(FLAG_EMAIL::DOUBLE) FROM application_train
UNION ALL
SELECT 'OCCUPATION_TYPE' AS "column", 'categorical' AS kind, count(*) AS count, count(*) - count(OCCUPATION_TYPE) AS missing, count(DISTINCT OCCUPATION_TYPE) AS "distinct", NULL::DOUBLE AS min_value, NULL::DOUBLE AS max_value, NULL::DOUBLE AS mean, NULL::DOUBLE AS std FROM application_train
UNION ALL
SELECT 'CNT_FAM_MEMBERS', 'numeric', count(*), count(*) - count(CNT_FAM_MEMBERS), count(DISTINCT CNT_FAM_MEMBERS), min(CNT_FAM_MEMBERS)::DOUBLE, max(CNT_FAM_MEMBERS)::DOUBLE, avg(CNT_FAM_MEMBERS::DOUBLE), stddev_samp(CNT_FAM_MEMBERS::DOUBLE) FROM application_train
UNION ALL
SELECT 'REGION_RATING_CLIENT', 'numeric', count(*), count(*) - count(REGION_RATING_CLIENT), count(DISTINCT REGION_RATING_CLIENT), min(REGION_RATING_CLIENT)::DOUBLE, max(REGION_RATING_CLIENT)::DOUBLE, avg(REGION_RATING_CLIENT::DOUBLE), stddev_samp(REGION_RATING_CLIENT::DOUBLE) FROM application_train
UNION ALL
SELECT 'REGION_RATING_CLIENT_W_CITY', 'numeric', count(*), count(*) - count(REGION_RATING_CLIENT_W_CITY), count(DISTINCT REGION_RATING_CLIENT_W_CITY), min(REGION_RATING_CLIENT_W_CITY)::DOUBLE, max(REGION_RATING_CLIENT_W_CITY)::DOUBLE, avg(REGION_RATING_CLIENT_W_CITY::DOUBLE), stddev_samp(REGION_RATING_CLIENT_W_CITY::DOUBLE) FROM application_train
UNION ALL
SELECT 'WEEKDAY_APPR_PROCESS_START' AS "column", 'categorical' AS kind, count(*) AS count, count(*) - count(WEEKDAY_APPR_PROCESS_START) AS missing, count(DISTINCT WEEKDAY_APPR_PROCESS_START) AS "distinct", NULL::DOUBLE AS min_value, NULL::DOUBLE AS max_value, NULL::DOUBLE AS mean, NULL::DOUBLE AS std FROM application_train
UNION ALL
SELECT 'HOUR_APPR_PROCESS_START', 'numeric', count(*), count(*) - count(HOUR_APPR_PROCESS_START), count(DISTINCT HOUR_APPR_PROCESS_START), min(HOUR_APPR_PROCESS_START)::DOUBLE, max(HOUR_APPR_PROCESS_START)::DOUBLE, avg(HOUR_APPR_PROCESS_START::DOUBLE), stddev_samp(HOUR_APPR_PROCESS_START::DOUBLE) FROM application_train
UNION ALL
SELECT 'REG_REGION_NOT_LIVE_REGION', 'numeric', count(*), count(*) - count(REG_REGION_NOT_LIVE_REGION), count(DISTINCT REG_REGION_NOT_LIVE_REGION), min(REG_REGION_NOT_LIVE_REGION)::DOUBLE, max(REG_REGION_NOT_LIVE_REGION)::DOUBLE, avg(REG_REGION_NOT_LIVE_REGION::DOUBLE), stddev_samp(REG_REGION_NOT_LIVE_REGION::DOUBLE) FROM application_train
UNION ALL
SELECT 'REG_REGION_NOT_WORK_REGION', 'numeric', count(*), count(*) - count(REG_REGION_NOT_WORK_REGION), count(DISTINCT REG_REGION_NOT_WORK_REGION), min(REG_REGION_NOT_WORK_REGION)::DOUBLE, max(REG_REGION_NOT_WORK_REGION)::DOUBLE, avg(REG_REGION_NOT_WORK_REGION::DOUBLE), stddev_samp(REG_REGION_NOT_WORK_REGION::DOUBLE) FROM application_train
UNION ALL
SELECT 'LIVE_REGION_NOT_WORK_REGION', 'numeric', count(*), count(*) - count(LIVE_REGION_NOT_WORK_REGION), count(DISTINCT LIVE_REGION_NOT_WORK_REGION), min(LIVE_REGION_NOT_WORK_REGION)::DOUBLE, max(LIVE_REGION_NOT_WORK_REGION)::DOUBLE, avg(LIVE_REGION_NOT_WORK_REGION::DOUBLE), stddev_samp(LIVE_REGION_NOT_WORK_REGION::DOUBLE) FROM application_train
UNION ALL
SELECT 'REG_CITY_NOT_LIVE_CITY', 'numeric', count(*), count(*) - count(REG_CITY_NOT_LIVE_CITY), count(DISTINCT REG_CITY_NOT_LIVE_CITY), min(REG_CITY_NOT_LIVE_CITY)::DOUBLE, max(REG_CITY_NOT_LIVE_CITY)::DOUBLE, avg(REG_CITY_NOT_LIVE_CITY::DOUBLE), stddev_samp(REG_CITY_NOT_LIVE_CITY::DOUBLE) FROM application_train
UNION ALL
SELECT 'REG_CITY_NOT_WORK_CITY', 'numeric', count(*), count(*) - count(REG_CITY_NOT_WORK_CITY), count(DISTINCT REG_CITY_NOT_WORK_CITY), min(REG_CITY_NOT_WORK_CITY)::DOUBLE, max(REG_CITY_NOT_WORK_CITY)::DOUBLE, avg(REG_CITY_NOT_WORK_CITY::DOUBLE), stddev_samp(REG_CITY_NOT_WORK_CITY::DOUBLE) FROM application_train
UNION ALL
SELECT 'LIVE_CITY_NOT_WORK_CITY', 'numeric', count(*), count(*) - count(LIVE_CITY_NOT_WORK_CITY), count(DISTINCT LIVE_CITY_NOT_WORK_CITY), min(LIVE_CITY_NOT_WORK_CITY)::DOUBLE, max(LIVE_CITY_NOT_WORK_CITY)::DOUBLE, avg(LIVE_CITY_NOT_WORK_CITY::DOUBLE), stddev_samp(LIVE_CITY_NOT_WORK_CITY::DOUBLE) FROM application_train
UNION ALL
SELECT 'ORGANIZATION_TYPE' AS "column", 'categorical' AS kind, count(*) AS count, count(*) - count(ORGANIZATION_TYPE) AS missing, count(DISTINCT ORGANIZATION_TYPE) AS "distinct", NULL::DOUBLE AS min_value, NULL::DOUBLE AS max_value, NULL::DOUBLE AS mean, NULL::DOUBLE AS std FROM application_train
UNION ALL
SELECT 'EXT_SOURCE_1', 'numeric', count(*), count(*) - count(EXT_SOURCE_1), count(DISTINCT EXT_SOURCE_1), min(EXT_SOURCE_1)::DOUBLE, max(EXT_SOURCE_1)::DOUBLE, avg(EXT_SOURCE_1::DOUBLE), stddev_samp(EXT_SOURCE_1::DOUBLE) FROM application_train
UNION ALL
SELECT 'EXT_SOURCE_2', 'numeric', count(*), count(*) - count(EXT_SOURCE_2), count(DISTINCT EXT_SOURCE_2), min(EXT_SOURCE_2)::DOUBLE, max(EXT_SOURCE_2)::DOUBLE, avg(EXT_SOURCE_2::DOUBLE), stddev_samp(EXT_SOURCE_2::DOUBLE) FROM application_train
UNION ALL
SELECT 'EXT_SOURCE_3', 'numeric', count(*), count(*) - count(EXT_SOURCE_3), count(DISTINCT EXT_SOURCE_3), min(EXT_SOURCE_3)::DOUBLE, max(EXT_SOURCE_3)::DOUBLE, avg(EXT_SOURCE_3::DOUBLE), stddev_samp(EXT_SOURCE_3::DOUBLE) FROM application_train
UNION ALL
SELECT 'APARTMENTS_AVG', 'numeric', count(*), count(*) - count(APARTMENTS_AVG), count(DISTINCT APARTMENTS_AVG), min(APARTMENTS_AVG)::DOUBLE, max(APARTMENTS_AVG)::DOUBLE, avg(APARTMENTS_AVG::DOUBLE), stddev_samp(APARTMENTS_AVG::DOUBLE) FROM application_train
UNION ALL
SELECT 'BASEMENTAREA_AVG', 'numeric', count(*), count(*) - count(BASEMENTAREA_AVG), count(DISTINCT BASEMENTAREA_AVG), min(BASEMENTAREA_AVG)::DOUBLE, max(BASEMENTAREA_AVG)::DOUBLE, avg(BASEMENTAREA_AVG::DOUBLE), stddev_samp(BASEMENTAREA_AVG::DOUBLE) FROM application_train
UNION ALL
SELECT 'YEARS_BEGINEXPLUATATION_AVG', 'numeric', count(*), count(*) - count(YEARS_BEGINEXPLUATATION_AVG), count(DISTINCT YEARS_BEGINEXPLUATATION_AVG), min(YEARS_BEGINEXPLUATATION_AVG)::DOUBLE, max(YEARS_BEGINEXPLUATATION_AVG)::DOUBLE, avg(YEARS_BEGINEXPLUATATION_AVG::DOUBLE), stddev_samp(YEARS_BEGINEXPLUATATION_AVG::DOUBLE) FROM application_train
UNION ALL
SELECT 'YEARS_BUILD_AVG', 'numeric', count(*), count(*) - count(YEARS_BUILD_AVG), count(DISTINCT YEARS_BUILD_AVG), min(YEARS_BUILD_AVG)::DOUBLE, max(YEARS_BUILD_AVG)::DOUBLE, avg(YEARS_BUILD_AVG::DOUBLE), stddev_samp(YEARS_BUILD_AVG::DOUBLE) FROM application_train
UNION ALL
SELECT 'LIVINGAREA_AVG', 'numeric', count(*), count(*) - count(LIVINGAREA_AVG), count(DISTINCT LIVINGAREA_AVG), min(LIVINGAREA_AVG)::DOUBLE, max(LIVINGAREA_AVG)::DOUBLE, avg(LIVINGAREA_AVG::DOUBLE), stddev_samp(LIVINGAREA_AVG::DOUBLE) FROM application_train
UNION ALL
SELECT 'TOTALAREA_MODE', 'numeric', count(*), count(*) - count(TOTALAREA_MODE), count(DISTINCT TOTALAREA_MODE), min(TOTALAREA_MODE)::DOUBLE, max(TOTALAREA_MODE)::DOUBLE, avg(TOTALAREA_MODE::DOUBLE), stddev_samp(TOTALAREA_MODE::DOUBLE) FROM application_train
UNION ALL
SELECT 'HOUSETYPE_MODE' AS "column", 'categorical' AS kind, count(*) AS count, count(*) - count(HOUSETYPE_MODE) AS missing, count(DISTINCT HOUSETYPE_MODE) AS "distinct", NULL::DOUBLE AS min_value, NULL::DOUBLE AS max_value, NULL::DOUBLE AS mean, NULL::DOUBLE AS std FROM application_train
UNION ALL
SELECT 'WALLSMATERIAL_MODE' AS "column", 'categorical' AS kind, count(*) AS count, count(*) - count(WALLSMATERIAL_MODE) AS missing, count(DISTINCT WALLSMATERIAL_MODE) AS "distinct", NULL::DOUBLE AS min_value, NULL::DOUBLE AS max_value, NULL::DOUBLE AS mean, NULL::DOUBLE AS std FROM application_train
UNION ALL
SELECT 'EMERGENCYSTATE_MODE' AS "column", 'categorical' AS kind, count(*) AS count, count(*) - count(EMERGENCYSTATE_MODE) AS missing, count(DISTINCT EMERGENCYSTATE_MODE) AS "distinct", NULL::DOUBLE AS min_value, NULL::DOUBLE AS max_value, NULL::DOUBLE AS mean, NULL::DOUBLE AS std FROM application_train
UNION ALL
SELECT 'OBS_30_CNT_SOCIAL_CIRCLE', 'numeric', count(*), count(*) - count(OBS_30_CNT_SOCIAL_CIRCLE), count(DISTINCT OBS_30_CNT_SOCIAL_CIRCLE), min(OBS_30_CNT_SOCIAL_CIRCLE)::DOUBLE, max(OBS_30_CNT_SOCIAL_CIRCLE)::DOUBLE, avg(OBS_30_CNT_SOCIAL_CIRCLE::DOUBLE), stddev_samp(OBS_30_CNT_SOCIAL_CIRCLE::DOUBLE) FROM application_train
UNION ALL
SELECT 'DEF_30_CNT_SOCIAL_CIRCLE', 'numeric', count(*), count(*) - count(DEF_30_CNT_SOCIAL_CIRCLE), count(DISTINCT DEF_30_CNT_SOCIAL_CIRCLE), min(DEF_30_CNT_SOCIAL_CIRCLE)::DOUBLE, max(DEF_30_CNT_SOCIAL_CIRCLE)::DOUBLE, avg(DEF_30_CNT_SOCIAL_CIRCLE::DOUBLE), stddev_samp(DEF_30_CNT_SOCIAL_CIRCLE::DOUBLE) FROM application_train
UNION ALL
SELECT 'OBS_60_CNT_SOCIAL_CIRCLE', 'numeric', count(*), count(*) - count(OBS_60_CNT_SOCIAL_CIRCLE), count(DISTINCT OBS_60_CNT_SOCIAL_CIRCLE), min(OBS_60_CNT_SOCIAL_CIRCLE)::DOUBLE, max(OBS_60_CNT_SOCIAL_CIRCLE)::DOUBLE, avg(OBS_60_CNT_SOCIAL_CIRCLE::DOUBLE), stddev_samp(OBS_60_CNT_SOCIAL_CIRCLE::DOUBLE) FROM application_train
UNION ALL
SELECT 'DEF_60_CNT_SOCIAL_CIRCLE', 'numeric', count(*), count(*) - count(DEF_60_CNT_SOCIAL_CIRCLE), count(DISTINCT DEF_60_CNT_SOCIAL_CIRCLE), min(DEF_60_CNT_SOCIAL_CIRCLE)::DOUBLE, max(DEF_60_CNT_SOCIAL_CIRCLE)::DOUBLE, avg(DEF_60_CNT_SOCIAL_CIRCLE::DOUBLE), stddev_samp(DEF_60_CNT_SOCIAL_CIRCLE::DOUBLE) FROM application_train
UNION ALL
SELECT 'DAYS_LAST_PHONE_CHANGE', 'numeric', count(*), count(*) - count(DAYS_LAST_PHONE_CHANGE), count(DISTINCT DAYS_LAST_PHONE_CHANGE), min(DAYS_LAST_PHONE_CHANGE)::DOUBLE, max(DAYS_LAST_PHONE_CHANGE)::DOUBLE, avg(DAYS_LAST_PHONE_CHANGE::DOUBLE), stddev_samp(DAYS_LAST_PHONE_CHANGE::DOUBLE) FROM application_train
UNION ALL
SELECT 'FLAG_DOCUMENT_2', 'numeric', count(*), count(*) - count(FLAG_DOCUMENT_2), count(DISTINCT FLAG_DOCUMENT_2), min(FLAG_DOCUMENT_2)::DOUBLE, max(FLAG_DOCUMENT_2)::DOUBLE, avg(FLAG_DOCUMENT_2::DOUBLE), stddev_samp(FLAG_DOCUMENT_2::DOUBLE) FROM application_train
UNION ALL
SELECT 'FLAG_DOCUMENT_3', 'numeric', count(*), count(*) - count(FLAG_DOCUMENT_3), count(DISTINCT FLAG_DOCUMENT_3), min(FLAG_DOCUMENT_3)::DOUBLE, max(FLAG_DOCUMENT_3)::DOUBLE, avg(FLAG_DOCUMENT_3::DOUBLE), stddev_samp(FLAG_DOCUMENT_3::DOUBLE) FROM application_train
UNION ALL
SELECT 'FLAG_DOCUMENT_4', 'numeric', count(*), count(*) - count(FLAG_DOCUMENT_4), count(DISTINCT FLAG_DOCUMENT_4), min(FLAG_DOCUMENT_4)::DOUBLE, max(FLAG_DOCUMENT_4)::DOUBLE, avg(FLAG_DOCUMENT_4::DOUBLE), stddev_samp(FLAG_DOCUMENT_4::DOUBLE) FROM application_train
UNION ALL
SELECT 'FLAG_DOCUMENT_5', 'numeric', count(*), count(*) - count(FLAG_DOCUMENT_5), count(DISTINCT FLAG_DOCUMENT_5), min(FLAG_DOCUMENT_5)::DOUBLE, max(FLAG_DOCUMENT_5)::DOUBLE, avg(FLAG_DOCUMENT_5::DOUBLE), stddev_samp(FLAG_DOCUMENT_5::DOUBLE) FROM application_train
UNION ALL
SELECT 'FLAG_DOCUMENT_6', 'numeric', count(*), count(*) - count(FLAG_DOCUMENT_6), count(DISTINCT FLAG_DOCUMENT_6), min(FLAG_DOCUMENT_6)::DOUBLE, max(FLAG_DOCUMENT_6)::DOUBLE, avg(FLAG_DOCUMENT_6::DOUBLE), stddev_samp(FLAG_DOCUMENT_6::DOUBLE) FROM application_train
UNION ALL
SELECT 'FLAG_DOCUMENT_7', 'numeric', count(*), count(*) - count(FLAG_DOCUMENT_7), count(DISTINCT FLAG_DOCUMENT_7), min(FLAG_DOCUMENT_7)::DOUBLE, max(FLAG_DOCUMENT_7)::DOUBLE, avg(FLAG_DOCUMENT_7::DOUBLE), stddev_samp(FLAG_DOCUMENT_7::DOUBLE) FROM application_train
UNION ALL
SELECT 'FLAG_DOCUMENT_8', 'numeric', count(*), count(*) - count(FLAG_DOCUMENT_8), count(DISTINCT FLAG_DOCUMENT_8), min(FLAG_DOCUMENT_8)::DOUBLE, max(FLAG_DOCUMENT_8)::DOUBLE, avg(FLAG_DOCUMENT_8::DOUBLE), stddev_samp(FLAG_DOCUMENT_8::DOUBLE) FROM application_train
UNION ALL
SELECT 'AMT_REQ_CREDIT_BUREAU_HOUR', 'numeric', count(*), count(*) - count(AMT_REQ_CREDIT_BUREAU_HOUR), count(DISTINCT AMT_REQ_CREDIT_BUREAU_HOUR), min(AMT_REQ_CREDIT_BUREAU_HOUR)::DOUBLE, max(AMT_REQ_CREDIT_BUREAU_HOUR)::DOUBLE, avg(AMT_REQ_CREDIT_BUREAU_HOUR::DOUBLE), stddev_samp(AMT_REQ_CREDIT_BUREAU_HOUR::DOUBLE) FROM application_train
UNION ALL
SELECT 'AMT_REQ_CREDIT_BUREAU_DAY', 'numeric', count(*), count(*) - count(AMT_REQ_CREDIT_BUREAU_DAY), count(DISTINCT AMT_REQ_CREDIT_BUREAU_DAY), min(AMT_REQ_CREDIT_BUREAU_DAY)::DOUBLE, max(AMT_REQ_CREDIT_BUREAU_DAY)::DOUBLE, avg(AMT_REQ_CREDIT_BUREAU_DAY::DOUBLE), stddev_samp(AMT_REQ_CREDIT_BUREAU_DAY::DOUBLE) FROM application_train
UNION ALL
SELECT 'AMT_REQ_CREDIT_BUREAU_WEEK', 'numeric', count(*), count(*) - count(AMT_REQ_CREDIT_BUREAU_WEEK), count(DISTINCT AMT_REQ_CREDIT_BUREAU_WEEK), min(AMT_REQ_CREDIT_BUREAU_WEEK)::DOUBLE, max(AMT_REQ_CREDIT_BUREAU_WEEK)::DOUBLE, avg(AMT_REQ_CREDIT_BUREAU_WEEK::DOUBLE), stddev_samp(AMT_REQ_CREDIT_BUREAU_WEEK::DOUBLE) FROM application_train
UNION ALL
SELECT 'AMT_REQ_CREDIT_BUREAU_MON', 'numeric', count(*), count(*) - count(AMT_REQ_CREDIT_BUREAU_MON), count(DISTINCT AMT_REQ_CREDIT_BUREAU_MON), min(AMT_REQ_CREDIT_BUREAU_MON)::DOUBLE, max(AMT_REQ_CREDIT_BUREAU_MON)::DOUBLE, avg(AMT_REQ_CREDIT_BUREAU_MON::DOUBLE), stddev_samp(AMT_REQ_CREDIT_BUREAU_MON::DOUBLE) FROM application_train
UNION ALL
SELECT 'AMT_REQ_CREDIT_BUREAU_QRT', 'numeric', count(*), count(*) - count(AMT_REQ_CREDIT_BUREAU_QRT), count(DISTINCT AMT_REQ_CREDIT_BUREAU_QRT), min(AMT_REQ_CREDIT_BUREAU_QRT)::DOUBLE, max(AMT_REQ_CREDIT_BUREAU_QRT)::DOUBLE, avg(AMT_REQ_CREDIT_BUREAU_QRT::DOUBLE), stddev_samp(AMT_REQ_CREDIT_BUREAU_QRT::DOUBLE) FROM application_train
UNION ALL
SELECT 'AMT_REQ_CREDIT_BUREAU_YEAR', 'numeric', count(*), count(*) - count(AMT_REQ_CREDIT_BUREAU_YEAR), count(DISTINCT AMT_REQ_CREDIT_BUREAU_YEAR), min(AMT_REQ_CREDIT_BUREAU_YEAR)::DOUBLE, max(AMT_REQ_CREDIT_BUREAU_YEAR)::DOUBLE, avg(AMT_REQ_CREDIT_BUREAU_YEAR::DOUBLE), stddev_samp(AMT_REQ_CREDIT_BUREAU_YEAR::DOUBLE) FROM application_train
) AS u("column", kind, count, missing, "distinct", min_value, max_value, mean, std)
