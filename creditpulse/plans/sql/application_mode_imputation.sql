-- Nulls of category columns filled with the most frequent value (ties: smallest in code-point order).
SELECT SK_ID_CURR, 'CODE_GENDER' AS feature,
       coalesce(CODE_GENDER, (SELECT CODE_GENDER FROM application_train WHERE CODE_GENDER IS NOT NULL GROUP BY CODE_GENDER ORDER BY count(*) DESC, CODE_GENDER ASC LIMIT 1)) AS value
FROM application_train
UNION ALL
SELECT SK_ID_CURR, 'NAME_TYPE_SUITE' AS feature,
       coalesce(NAME_TYPE_SUITE, (SELECT NAME_TYPE_SUITE FROM application_train WHERE NAME_TYPE_SUITE IS NOT NULL GROUP BY NAME_TYPE_SUITE ORDER BY count(*) DESC, NAME_TYPE_SUITE ASC LIMIT 1)) AS value
FROM application_train
UNION ALL
SELECT SK_ID_CURR, 'OCCUPATION_TYPE' AS feature,
       coalesce(OCCUPATION_TYPE, (SELECT OCCUPATION_TYPE FROM application_train WHERE OCCUPATION_TYPE IS NOT NULL GROUP BY OCCUPATION_TYPE ORDER BY count(*) DESC, OCCUPATION_TYPE ASC LIMIT 1)) AS value
FROM application_train
UNION ALL
SELECT SK_ID_CURR, 'WALLSMATERIAL_MODE' AS feature,
       coalesce(WALLSMATERIAL_MODE, (SELECT WALLSMATERIAL_MODE FROM application_train WHERE WALLSMATERIAL_MODE IS NOT NULL GROUP BY WALLSMATERIAL_MODE ORDER BY count(*) DESC, WALLSMATERIAL_MODE ASC LIMIT 1)) AS value
FROM application_train
