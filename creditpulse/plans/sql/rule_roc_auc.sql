-- Area under the ROC curve (ties count one half) of the rule's score and of its hard predictions.
WITH p AS (
  SELECT TARGET AS label,
         CASE WHEN EXT_SOURCE_2 < 0.35 THEN 1 ELSE 0 END::DOUBLE AS prediction,
         coalesce(1 - EXT_SOURCE_2, 0.5) AS score
  FROM application_train
), s AS (
  SELECT 'score' AS input, score AS s, label FROM p
  UNION ALL
  SELECT 'prediction', prediction, label FROM p
), c AS (
  SELECT input, s, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
  FROM s WHERE label IS NOT NULL GROUP BY input, s
), r AS (
  SELECT *, coalesce(sum(neg) OVER (PARTITION BY input ORDER BY s ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below
  FROM c
)
SELECT input,
       CASE WHEN sum(pos) > 0 AND sum(neg) > 0
            THEN sum(pos * (below + 0.5 * neg)) / (sum(pos)::DOUBLE * sum(neg)) END AS auc
FROM r GROUP BY input
