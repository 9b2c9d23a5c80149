-- F-beta of the default class for the external-score rule, beta in {2, 0.7}.
WITH p AS (
  SELECT TARGET AS label, CASE WHEN EXT_SOURCE_2 < 0.35 THEN 1 ELSE 0 END AS prediction
  FROM application_train
), c AS (
  SELECT count(*) FILTER (WHERE label = 1 AND prediction = 1)::DOUBLE AS tp,
         count(*) FILTER (WHERE label = 0 AND prediction = 1)::DOUBLE AS fp,
         count(*) FILTER (WHERE label = 1 AND prediction = 0)::DOUBLE AS fn
  FROM p
), b AS (SELECT * FROM (VALUES (2.0::DOUBLE), (0.7::DOUBLE)) t(beta))
SELECT beta,
       CASE WHEN (1 + beta * beta) * tp + beta * beta * fn + fp = 0 THEN 0.0
            ELSE (1 + beta * beta) * tp / ((1 + beta * beta) * tp + beta * beta * fn + fp) END AS fbeta
FROM b, c
