-- Normed first Wasserstein distance of each continuous application column, labelled vs unlabelled.
WITH v AS (
  SELECT feature, value, 0 AS side FROM (UNPIVOT (SELECT AMT_INCOME_TOTAL::DOUBLE AS AMT_INCOME_TOTAL, AMT_CREDIT::DOUBLE AS AMT_CREDIT, AMT_ANNUITY::DOUBLE AS AMT_ANNUITY, AMT_GOODS_PRICE::DOUBLE AS AMT_GOODS_PRICE, DAYS_BIRTH::DOUBLE AS DAYS_BIRTH, DAYS_REGISTRATION::DOUBLE AS DAYS_REGISTRATION, REGION_POPULATION_RELATIVE::DOUBLE AS REGION_POPULATION_RELATIVE, EXT_SOURCE_1::DOUBLE AS EXT_SOURCE_1, EXT_SOURCE_2::DOUBLE AS EXT_SOURCE_2, EXT_SOURCE_3::DOUBLE AS EXT_SOURCE_3 FROM application_train) ON AMT_INCOME_TOTAL, AMT_CREDIT, AMT_ANNUITY, AMT_GOODS_PRICE, DAYS_BIRTH, DAYS_REGISTRATION, REGION_POPULATION_RELATIVE, EXT_SOURCE_1, EXT_SOURCE_2, EXT_SOURCE_3 INTO NAME feature VALUE value)
  UNION ALL
  SELECT feature, value, 1 AS side FROM (UNPIVOT (SELECT AMT_INCOME_TOTAL::DOUBLE AS AMT_INCOME_TOTAL, AMT_CREDIT::DOUBLE AS AMT_CREDIT, AMT_ANNUITY::DOUBLE AS AMT_ANNUITY, AMT_GOODS_PRICE::DOUBLE AS AMT_GOODS_PRICE, DAYS_BIRTH::DOUBLE AS DAYS_BIRTH, DAYS_REGISTRATION::DOUBLE AS DAYS_REGISTRATION, REGION_POPULATION_RELATIVE::DOUBLE AS REGION_POPULATION_RELATIVE, EXT_SOURCE_1::DOUBLE AS EXT_SOURCE_1, EXT_SOURCE_2::DOUBLE AS EXT_SOURCE_2, EXT_SOURCE_3::DOUBLE AS EXT_SOURCE_3 FROM application_test) ON AMT_INCOME_TOTAL, AMT_CREDIT, AMT_ANNUITY, AMT_GOODS_PRICE, DAYS_BIRTH, DAYS_REGISTRATION, REGION_POPULATION_RELATIVE, EXT_SOURCE_1, EXT_SOURCE_2, EXT_SOURCE_3 INTO NAME feature VALUE value)
), c AS (
  SELECT feature, value, count(*) FILTER (WHERE side = 0) AS r, count(*) FILTER (WHERE side = 1) AS k
  FROM v GROUP BY feature, value
), t AS (
  SELECT feature, sum(r) AS n_ref, sum(k) AS n_cur FROM c GROUP BY feature
), cdf AS (
  SELECT c.feature, value,
         sum(r) OVER w / t.n_ref AS f_ref, sum(k) OVER w / t.n_cur AS f_cur,
         coalesce(lead(value) OVER (PARTITION BY c.feature ORDER BY value) - value, 0) AS gap
  FROM c JOIN t USING (feature)
  WINDOW w AS (PARTITION BY c.feature ORDER BY value ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), s AS (
  SELECT feature, stddev_pop(value) AS sd FROM v WHERE side = 0 GROUP BY feature
)
SELECT t.feature, CAST(t.n_ref AS BIGINT) AS n_ref, CAST(t.n_cur AS BIGINT) AS n_cur,
       sum(abs(f_ref - f_cur) * gap) / greatest(coalesce(max(s.sd), 0), 0.001) AS score,
       sum(abs(f_ref - f_cur) * gap) / greatest(coalesce(max(s.sd), 0), 0.001) >= 0.1 AS drifted
FROM cdf JOIN t USING (feature) LEFT JOIN s USING (feature)
GROUP BY t.feature, t.n_ref, t.n_cur
