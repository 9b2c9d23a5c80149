-- Per-class, macro and support-weighted precision / recall / F1 of the external-score rule.
WITH p AS (
  SELECT TARGET AS label, CASE WHEN EXT_SOURCE_2 < 0.35 THEN 1 ELSE 0 END AS prediction
  FROM application_train
), c AS (
  SELECT count(*) FILTER (WHERE label = 1 AND prediction = 1)::DOUBLE AS tp,
         count(*) FILTER (WHERE label = 0 AND prediction = 1)::DOUBLE AS fp,
         count(*) FILTER (WHERE label = 1 AND prediction = 0)::DOUBLE AS fn,
         count(*) FILTER (WHERE label = 0 AND prediction = 0)::DOUBLE AS tn
  FROM p
), k AS (
  SELECT '0' AS label, tn AS hit, fn AS wrong, fp AS missed, tp + fp + fn + tn AS total FROM c
  UNION ALL
  SELECT '1', tp, fp, fn, tp + fp + fn + tn FROM c
), m AS (
  SELECT label, total, hit + missed AS support,
         CASE WHEN hit + wrong = 0 THEN 0.0 ELSE hit / (hit + wrong) END AS precision,
         CASE WHEN hit + missed = 0 THEN 0.0 ELSE hit / (hit + missed) END AS recall
  FROM k
), f AS (
  SELECT *, CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1
  FROM m
)
SELECT label, precision, recall, f1, CAST(support AS BIGINT) AS support FROM f
UNION ALL
SELECT 'macro', avg(precision), avg(recall), avg(f1), CAST(max(total) AS BIGINT) FROM f
UNION ALL
SELECT 'weighted',
       CASE WHEN max(total) = 0 THEN 0.0 ELSE sum(precision * support) / max(total) END,
       CASE WHEN max(total) = 0 THEN 0.0 ELSE sum(recall * support) / max(total) END,
       CASE WHEN max(total) = 0 THEN 0.0 ELSE sum(f1 * support) / max(total) END,
       CAST(max(total) AS BIGINT)
FROM f
