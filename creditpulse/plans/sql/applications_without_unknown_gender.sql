-- Applications of both tables except those whose gender is exactly 'XNA' (null kept).
SELECT SK_ID_CURR, CODE_GENDER FROM application_train WHERE CODE_GENDER IS DISTINCT FROM 'XNA'
UNION ALL
SELECT SK_ID_CURR, CODE_GENDER FROM application_test WHERE CODE_GENDER IS DISTINCT FROM 'XNA'
