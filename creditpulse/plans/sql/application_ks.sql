-- Two-sample Kolmogorov-Smirnov statistic and asymptotic p-value per continuous application column.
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
  SELECT c.feature, sum(r) OVER w / t.n_ref AS f_ref, sum(k) OVER w / t.n_cur AS f_cur
  FROM c JOIN t USING (feature)
  WINDOW w AS (PARTITION BY c.feature ORDER BY value ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), d AS (
  SELECT t.feature, t.n_ref, t.n_cur, max(abs(f_ref - f_cur)) AS statistic,
         max(abs(f_ref - f_cur)) * sqrt(t.n_ref * t.n_cur / (t.n_ref + t.n_cur)) AS z
  FROM cdf JOIN t USING (feature) GROUP BY t.feature, t.n_ref, t.n_cur
), p AS (
  SELECT feature,
         CASE WHEN z <= 0 THEN 1.0
              WHEN z < 1.18 THEN 1 - sqrt(2 * pi()) / z * sum(exp(-((2 * i - 1) * (2 * i - 1)) * pi() * pi() / (8 * z * z)))
              ELSE 2 * sum(CASE WHEN i % 2 = 1 THEN 1 ELSE -1 END * exp(-2 * i * i * z * z)) END AS raw
  FROM d, range(1, 200) s(i) GROUP BY feature, z
)
SELECT d.feature, CAST(n_ref AS BIGINT) AS n_ref, CAST(n_cur AS BIGINT) AS n_cur, statistic,
       least(1.0, greatest(0.0, raw)) AS score, least(1.0, greatest(0.0, raw)) <= 0.05 AS drifted
FROM d JOIN p USING (feature)
