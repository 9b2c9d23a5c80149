-- Confusion counts of the external-score rule (EXT_SOURCE_2 < 0.35 flags a default).
WITH p AS (
  SELECT TARGET AS label, CASE WHEN EXT_SOURCE_2 < 0.35 THEN 1 ELSE 0 END AS prediction
  FROM application_train
)
SELECT
  CAST(count(*) FILTER (WHERE label = 1 AND prediction = 1) AS BIGINT) AS tp,
  CAST(count(*) FILTER (WHERE label = 0 AND prediction = 1) AS BIGINT) AS fp,
  CAST(count(*) FILTER (WHERE label = 1 AND prediction = 0) AS BIGINT) AS fn,
  CAST(count(*) FILTER (WHERE label = 0 AND prediction = 0) AS BIGINT) AS tn
FROM p
