-- Business cost of the external-score rule: 10 per missed default, 1 per refused good applicant.
WITH p AS (
  SELECT TARGET AS label, CASE WHEN EXT_SOURCE_2 < 0.35 THEN 1 ELSE 0 END AS prediction
  FROM application_train
), c AS (
  SELECT count(*) FILTER (WHERE label = 1 AND prediction = 0) AS fn,
         count(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp,
         count(*) AS n
  FROM p
)
SELECT CAST(fn AS BIGINT) AS fn, CAST(fp AS BIGINT) AS fp,
       10.0 * fn + 1.0 * fp AS cost,
       CASE WHEN n > 0 THEN (10.0 * fn + 1.0 * fp) / n END AS cost_per_row
FROM c
