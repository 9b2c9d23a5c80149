-- Jensen-Shannon distance (natural log) of value shares, labelled vs unlabelled applications.
WITH v AS (
  SELECT 'NAME_CONTRACT_TYPE' AS feature, CAST(NAME_CONTRACT_TYPE AS VARCHAR) AS v, 0 AS side FROM application_train WHERE NAME_CONTRACT_TYPE IS NOT NULL
  UNION ALL SELECT 'NAME_CONTRACT_TYPE', CAST(NAME_CONTRACT_TYPE AS VARCHAR), 1 FROM application_test WHERE NAME_CONTRACT_TYPE IS NOT NULL
  UNION ALL
  SELECT 'CODE_GENDER' AS feature, CAST(CODE_GENDER AS VARCHAR) AS v, 0 AS side FROM application_train WHERE CODE_GENDER IS NOT NULL
  UNION ALL SELECT 'CODE_GENDER', CAST(CODE_GENDER AS VARCHAR), 1 FROM application_test WHERE CODE_GENDER IS NOT NULL
  UNION ALL
  SELECT 'NAME_INCOME_TYPE' AS feature, CAST(NAME_INCOME_TYPE AS VARCHAR) AS v, 0 AS side FROM application_train WHERE NAME_INCOME_TYPE IS NOT NULL
  UNION ALL SELECT 'NAME_INCOME_TYPE', CAST(NAME_INCOME_TYPE AS VARCHAR), 1 FROM application_test WHERE NAME_INCOME_TYPE IS NOT NULL
  UNION ALL
  SELECT 'NAME_EDUCATION_TYPE' AS feature, CAST(NAME_EDUCATION_TYPE AS VARCHAR) AS v, 0 AS side FROM application_train WHERE NAME_EDUCATION_TYPE IS NOT NULL
  UNION ALL SELECT 'NAME_EDUCATION_TYPE', CAST(NAME_EDUCATION_TYPE AS VARCHAR), 1 FROM application_test WHERE NAME_EDUCATION_TYPE IS NOT NULL
  UNION ALL
  SELECT 'NAME_FAMILY_STATUS' AS feature, CAST(NAME_FAMILY_STATUS AS VARCHAR) AS v, 0 AS side FROM application_train WHERE NAME_FAMILY_STATUS IS NOT NULL
  UNION ALL SELECT 'NAME_FAMILY_STATUS', CAST(NAME_FAMILY_STATUS AS VARCHAR), 1 FROM application_test WHERE NAME_FAMILY_STATUS IS NOT NULL
  UNION ALL
  SELECT 'OCCUPATION_TYPE' AS feature, CAST(OCCUPATION_TYPE AS VARCHAR) AS v, 0 AS side FROM application_train WHERE OCCUPATION_TYPE IS NOT NULL
  UNION ALL SELECT 'OCCUPATION_TYPE', CAST(OCCUPATION_TYPE AS VARCHAR), 1 FROM application_test WHERE OCCUPATION_TYPE IS NOT NULL
  UNION ALL
  SELECT 'ORGANIZATION_TYPE' AS feature, CAST(ORGANIZATION_TYPE AS VARCHAR) AS v, 0 AS side FROM application_train WHERE ORGANIZATION_TYPE IS NOT NULL
  UNION ALL SELECT 'ORGANIZATION_TYPE', CAST(ORGANIZATION_TYPE AS VARCHAR), 1 FROM application_test WHERE ORGANIZATION_TYPE IS NOT NULL
  UNION ALL
  SELECT 'WEEKDAY_APPR_PROCESS_START' AS feature, CAST(WEEKDAY_APPR_PROCESS_START AS VARCHAR) AS v, 0 AS side FROM application_train WHERE WEEKDAY_APPR_PROCESS_START IS NOT NULL
  UNION ALL SELECT 'WEEKDAY_APPR_PROCESS_START', CAST(WEEKDAY_APPR_PROCESS_START AS VARCHAR), 1 FROM application_test WHERE WEEKDAY_APPR_PROCESS_START IS NOT NULL
  UNION ALL
  SELECT 'FLAG_OWN_CAR' AS feature, CAST(FLAG_OWN_CAR AS VARCHAR) AS v, 0 AS side FROM application_train WHERE FLAG_OWN_CAR IS NOT NULL
  UNION ALL SELECT 'FLAG_OWN_CAR', CAST(FLAG_OWN_CAR AS VARCHAR), 1 FROM application_test WHERE FLAG_OWN_CAR IS NOT NULL
  UNION ALL
  SELECT 'FLAG_OWN_REALTY' AS feature, CAST(FLAG_OWN_REALTY AS VARCHAR) AS v, 0 AS side FROM application_train WHERE FLAG_OWN_REALTY IS NOT NULL
  UNION ALL SELECT 'FLAG_OWN_REALTY', CAST(FLAG_OWN_REALTY AS VARCHAR), 1 FROM application_test WHERE FLAG_OWN_REALTY IS NOT NULL
  UNION ALL
  SELECT 'FLAG_PHONE' AS feature, CAST(FLAG_PHONE AS VARCHAR) AS v, 0 AS side FROM application_train WHERE FLAG_PHONE IS NOT NULL
  UNION ALL SELECT 'FLAG_PHONE', CAST(FLAG_PHONE AS VARCHAR), 1 FROM application_test WHERE FLAG_PHONE IS NOT NULL
  UNION ALL
  SELECT 'FLAG_EMAIL' AS feature, CAST(FLAG_EMAIL AS VARCHAR) AS v, 0 AS side FROM application_train WHERE FLAG_EMAIL IS NOT NULL
  UNION ALL SELECT 'FLAG_EMAIL', CAST(FLAG_EMAIL AS VARCHAR), 1 FROM application_test WHERE FLAG_EMAIL IS NOT NULL
  UNION ALL
  SELECT 'FLAG_WORK_PHONE' AS feature, CAST(FLAG_WORK_PHONE AS VARCHAR) AS v, 0 AS side FROM application_train WHERE FLAG_WORK_PHONE IS NOT NULL
  UNION ALL SELECT 'FLAG_WORK_PHONE', CAST(FLAG_WORK_PHONE AS VARCHAR), 1 FROM application_test WHERE FLAG_WORK_PHONE IS NOT NULL
  UNION ALL
  SELECT 'REG_CITY_NOT_WORK_CITY' AS feature, CAST(REG_CITY_NOT_WORK_CITY AS VARCHAR) AS v, 0 AS side FROM application_train WHERE REG_CITY_NOT_WORK_CITY IS NOT NULL
  UNION ALL SELECT 'REG_CITY_NOT_WORK_CITY', CAST(REG_CITY_NOT_WORK_CITY AS VARCHAR), 1 FROM application_test WHERE REG_CITY_NOT_WORK_CITY IS NOT NULL
),
c AS (SELECT feature, v, count(*) FILTER (WHERE side = 0) AS r, count(*) FILTER (WHERE side = 1) AS k
       FROM v GROUP BY feature, v),
t AS (SELECT feature, sum(r) AS n_ref, sum(k) AS n_cur FROM c GROUP BY feature),
p AS (SELECT c.feature, r::DOUBLE / n_ref AS p, k::DOUBLE / n_cur AS q FROM c JOIN t USING (feature)),
d AS (
  SELECT feature,
         sqrt(greatest(sum(CASE WHEN p > 0 THEN p * ln(p / ((p + q) / 2)) ELSE 0 END
                           + CASE WHEN q > 0 THEN q * ln(q / ((p + q) / 2)) ELSE 0 END) / 2, 0)) AS score
  FROM p GROUP BY feature
)
SELECT t.feature, CAST(n_ref AS BIGINT) AS n_ref, CAST(n_cur AS BIGINT) AS n_cur, score, score >= 0.1 AS drifted
FROM t JOIN d USING (feature)
