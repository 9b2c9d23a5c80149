-- External scores filled from the five nearest labelled applications (brute-force search over all pairs).
WITH t AS (SELECT SK_ID_CURR, EXT_SOURCE_1, EXT_SOURCE_2, EXT_SOURCE_3 FROM application_train),
pairs AS (
  SELECT 'EXT_SOURCE_1' AS feature, a.SK_ID_CURR, b.SK_ID_CURR AS donor, b.EXT_SOURCE_1 AS y,
         sqrt(3.0 / (CASE WHEN a.EXT_SOURCE_2 IS NOT NULL AND b.EXT_SOURCE_2 IS NOT NULL THEN 1 ELSE 0 END + CASE WHEN a.EXT_SOURCE_3 IS NOT NULL AND b.EXT_SOURCE_3 IS NOT NULL THEN 1 ELSE 0 END) * (CASE WHEN a.EXT_SOURCE_2 IS NOT NULL AND b.EXT_SOURCE_2 IS NOT NULL THEN (a.EXT_SOURCE_2 - b.EXT_SOURCE_2) * (a.EXT_SOURCE_2 - b.EXT_SOURCE_2) ELSE 0 END + CASE WHEN a.EXT_SOURCE_3 IS NOT NULL AND b.EXT_SOURCE_3 IS NOT NULL THEN (a.EXT_SOURCE_3 - b.EXT_SOURCE_3) * (a.EXT_SOURCE_3 - b.EXT_SOURCE_3) ELSE 0 END)) AS dist
  FROM t a JOIN t b ON a.EXT_SOURCE_1 IS NULL AND b.EXT_SOURCE_1 IS NOT NULL AND (CASE WHEN a.EXT_SOURCE_2 IS NOT NULL AND b.EXT_SOURCE_2 IS NOT NULL THEN 1 ELSE 0 END + CASE WHEN a.EXT_SOURCE_3 IS NOT NULL AND b.EXT_SOURCE_3 IS NOT NULL THEN 1 ELSE 0 END) > 0
  UNION ALL
  SELECT 'EXT_SOURCE_2' AS feature, a.SK_ID_CURR, b.SK_ID_CURR AS donor, b.EXT_SOURCE_2 AS y,
         sqrt(3.0 / (CASE WHEN a.EXT_SOURCE_1 IS NOT NULL AND b.EXT_SOURCE_1 IS NOT NULL THEN 1 ELSE 0 END + CASE WHEN a.EXT_SOURCE_3 IS NOT NULL AND b.EXT_SOURCE_3 IS NOT NULL THEN 1 ELSE 0 END) * (CASE WHEN a.EXT_SOURCE_1 IS NOT NULL AND b.EXT_SOURCE_1 IS NOT NULL THEN (a.EXT_SOURCE_1 - b.EXT_SOURCE_1) * (a.EXT_SOURCE_1 - b.EXT_SOURCE_1) ELSE 0 END + CASE WHEN a.EXT_SOURCE_3 IS NOT NULL AND b.EXT_SOURCE_3 IS NOT NULL THEN (a.EXT_SOURCE_3 - b.EXT_SOURCE_3) * (a.EXT_SOURCE_3 - b.EXT_SOURCE_3) ELSE 0 END)) AS dist
  FROM t a JOIN t b ON a.EXT_SOURCE_2 IS NULL AND b.EXT_SOURCE_2 IS NOT NULL AND (CASE WHEN a.EXT_SOURCE_1 IS NOT NULL AND b.EXT_SOURCE_1 IS NOT NULL THEN 1 ELSE 0 END + CASE WHEN a.EXT_SOURCE_3 IS NOT NULL AND b.EXT_SOURCE_3 IS NOT NULL THEN 1 ELSE 0 END) > 0
  UNION ALL
  SELECT 'EXT_SOURCE_3' AS feature, a.SK_ID_CURR, b.SK_ID_CURR AS donor, b.EXT_SOURCE_3 AS y,
         sqrt(3.0 / (CASE WHEN a.EXT_SOURCE_1 IS NOT NULL AND b.EXT_SOURCE_1 IS NOT NULL THEN 1 ELSE 0 END + CASE WHEN a.EXT_SOURCE_2 IS NOT NULL AND b.EXT_SOURCE_2 IS NOT NULL THEN 1 ELSE 0 END) * (CASE WHEN a.EXT_SOURCE_1 IS NOT NULL AND b.EXT_SOURCE_1 IS NOT NULL THEN (a.EXT_SOURCE_1 - b.EXT_SOURCE_1) * (a.EXT_SOURCE_1 - b.EXT_SOURCE_1) ELSE 0 END + CASE WHEN a.EXT_SOURCE_2 IS NOT NULL AND b.EXT_SOURCE_2 IS NOT NULL THEN (a.EXT_SOURCE_2 - b.EXT_SOURCE_2) * (a.EXT_SOURCE_2 - b.EXT_SOURCE_2) ELSE 0 END)) AS dist
  FROM t a JOIN t b ON a.EXT_SOURCE_3 IS NULL AND b.EXT_SOURCE_3 IS NOT NULL AND (CASE WHEN a.EXT_SOURCE_1 IS NOT NULL AND b.EXT_SOURCE_1 IS NOT NULL THEN 1 ELSE 0 END + CASE WHEN a.EXT_SOURCE_2 IS NOT NULL AND b.EXT_SOURCE_2 IS NOT NULL THEN 1 ELSE 0 END) > 0
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY feature, SK_ID_CURR ORDER BY dist, donor) AS r FROM pairs
),
near AS (SELECT feature, SK_ID_CURR, avg(y) AS value FROM ranked WHERE r <= 5 GROUP BY feature, SK_ID_CURR)
SELECT SK_ID_CURR, 'EXT_SOURCE_1' AS feature, EXT_SOURCE_1 AS value FROM t WHERE EXT_SOURCE_1 IS NOT NULL
UNION ALL
SELECT SK_ID_CURR, 'EXT_SOURCE_2' AS feature, EXT_SOURCE_2 AS value FROM t WHERE EXT_SOURCE_2 IS NOT NULL
UNION ALL
SELECT SK_ID_CURR, 'EXT_SOURCE_3' AS feature, EXT_SOURCE_3 AS value FROM t WHERE EXT_SOURCE_3 IS NOT NULL
UNION ALL
SELECT t.SK_ID_CURR, 'EXT_SOURCE_1', coalesce(n.value, (SELECT avg(EXT_SOURCE_1) FROM t)) FROM t LEFT JOIN near n ON n.SK_ID_CURR = t.SK_ID_CURR AND n.feature = 'EXT_SOURCE_1' WHERE t.EXT_SOURCE_1 IS NULL
UNION ALL
SELECT t.SK_ID_CURR, 'EXT_SOURCE_2', coalesce(n.value, (SELECT avg(EXT_SOURCE_2) FROM t)) FROM t LEFT JOIN near n ON n.SK_ID_CURR = t.SK_ID_CURR AND n.feature = 'EXT_SOURCE_2' WHERE t.EXT_SOURCE_2 IS NULL
UNION ALL
SELECT t.SK_ID_CURR, 'EXT_SOURCE_3', coalesce(n.value, (SELECT avg(EXT_SOURCE_3) FROM t)) FROM t LEFT JOIN near n ON n.SK_ID_CURR = t.SK_ID_CURR AND n.feature = 'EXT_SOURCE_3' WHERE t.EXT_SOURCE_3 IS NULL
