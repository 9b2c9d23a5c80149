-- Bureau string columns as 0/1 indicators: one per value seen in the table, plus one for null.
WITH b AS (SELECT SK_ID_BUREAU, CREDIT_ACTIVE, CREDIT_CURRENCY, CREDIT_TYPE FROM bureau),
levels AS (
  SELECT DISTINCT 'CREDIT_ACTIVE' AS c, CREDIT_ACTIVE AS v FROM b WHERE CREDIT_ACTIVE IS NOT NULL
  UNION ALL SELECT DISTINCT 'CREDIT_CURRENCY', CREDIT_CURRENCY FROM b WHERE CREDIT_CURRENCY IS NOT NULL
  UNION ALL SELECT DISTINCT 'CREDIT_TYPE', CREDIT_TYPE FROM b WHERE CREDIT_TYPE IS NOT NULL
),
cells AS (
  SELECT SK_ID_BUREAU, 'CREDIT_ACTIVE' AS c, CREDIT_ACTIVE AS x FROM b
  UNION ALL SELECT SK_ID_BUREAU, 'CREDIT_CURRENCY', CREDIT_CURRENCY FROM b
  UNION ALL SELECT SK_ID_BUREAU, 'CREDIT_TYPE', CREDIT_TYPE FROM b
)
SELECT cells.SK_ID_BUREAU, levels.c || '_' || levels.v AS feature,
       CAST(CASE WHEN cells.x = levels.v THEN 1 ELSE 0 END AS INTEGER) AS value
FROM cells JOIN levels ON cells.c = levels.c
UNION ALL
SELECT SK_ID_BUREAU, c || '_nan', CAST(CASE WHEN x IS NULL THEN 1 ELSE 0 END AS INTEGER) FROM cells
