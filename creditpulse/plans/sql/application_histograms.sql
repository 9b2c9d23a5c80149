-- Ten shared equal-width bins per continuous application column, with both tables' counts.
WITH v AS (
  SELECT feature, value, 0 AS side FROM (UNPIVOT (SELECT AMT_INCOME_TOTAL::DOUBLE AS AMT_INCOME_TOTAL, AMT_CREDIT::DOUBLE AS AMT_CREDIT, AMT_ANNUITY::DOUBLE AS AMT_ANNUITY, AMT_GOODS_PRICE::DOUBLE AS AMT_GOODS_PRICE, DAYS_BIRTH::DOUBLE AS DAYS_BIRTH, DAYS_REGISTRATION::DOUBLE AS DAYS_REGISTRATION, REGION_POPULATION_RELATIVE::DOUBLE AS REGION_POPULATION_RELATIVE, EXT_SOURCE_1::DOUBLE AS EXT_SOURCE_1, EXT_SOURCE_2::DOUBLE AS EXT_SOURCE_2, EXT_SOURCE_3::DOUBLE AS EXT_SOURCE_3 FROM application_train) ON AMT_INCOME_TOTAL, AMT_CREDIT, AMT_ANNUITY, AMT_GOODS_PRICE, DAYS_BIRTH, DAYS_REGISTRATION, REGION_POPULATION_RELATIVE, EXT_SOURCE_1, EXT_SOURCE_2, EXT_SOURCE_3 INTO NAME feature VALUE value)
  UNION ALL
  SELECT feature, value, 1 AS side FROM (UNPIVOT (SELECT AMT_INCOME_TOTAL::DOUBLE AS AMT_INCOME_TOTAL, AMT_CREDIT::DOUBLE AS AMT_CREDIT, AMT_ANNUITY::DOUBLE AS AMT_ANNUITY, AMT_GOODS_PRICE::DOUBLE AS AMT_GOODS_PRICE, DAYS_BIRTH::DOUBLE AS DAYS_BIRTH, DAYS_REGISTRATION::DOUBLE AS DAYS_REGISTRATION, REGION_POPULATION_RELATIVE::DOUBLE AS REGION_POPULATION_RELATIVE, EXT_SOURCE_1::DOUBLE AS EXT_SOURCE_1, EXT_SOURCE_2::DOUBLE AS EXT_SOURCE_2, EXT_SOURCE_3::DOUBLE AS EXT_SOURCE_3 FROM application_test) ON AMT_INCOME_TOTAL, AMT_CREDIT, AMT_ANNUITY, AMT_GOODS_PRICE, DAYS_BIRTH, DAYS_REGISTRATION, REGION_POPULATION_RELATIVE, EXT_SOURCE_1, EXT_SOURCE_2, EXT_SOURCE_3 INTO NAME feature VALUE value)
), b AS (
  SELECT feature, min(value) AS lo, max(value) AS hi FROM v GROUP BY feature
), bins AS (
  SELECT feature, lo, hi, CASE WHEN hi > lo THEN 10 ELSE 1 END AS nb FROM b
), grid AS (
  SELECT feature, lo, hi, nb, CAST(i AS INTEGER) AS bin FROM bins, range(0, 10) t(i) WHERE i < nb
), counted AS (
  SELECT v.feature,
         CASE WHEN bins.hi <= bins.lo THEN 0
              ELSE least(CAST(floor((value - bins.lo) / ((bins.hi - bins.lo) / bins.nb)) AS INTEGER), 9) END AS bin,
         count(*) FILTER (WHERE side = 0) AS n_ref, count(*) FILTER (WHERE side = 1) AS n_cur
  FROM v JOIN bins USING (feature) GROUP BY ALL
)
SELECT grid.feature, grid.bin,
       grid.lo + grid.bin * ((grid.hi - grid.lo) / grid.nb) AS lower,
       CASE WHEN grid.bin = grid.nb - 1 THEN grid.hi ELSE grid.lo + (grid.bin + 1) * ((grid.hi - grid.lo) / grid.nb) END AS upper,
       CAST(coalesce(n_ref, 0) AS BIGINT) AS n_ref, CAST(coalesce(n_cur, 0) AS BIGINT) AS n_cur
FROM grid LEFT JOIN counted USING (feature, bin)
