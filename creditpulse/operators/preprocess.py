"""Fitted preprocessing: mean imputation, standard scaling, category modes.

Statistics are fitted by one distributed aggregation (over a long
``(key, feature, value)`` table or a wide frame) and kept as small per-feature
tables that can be saved beside a model and reused at scoring time, so the
serving path never refits on the rows it scores.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditpulse.functions.columns import col
from creditpulse.operators.clean import LOWER_BOUND, UPPER_BOUND, clean_infinity


# --------------------------------------------------------------------------- wide-column fits

def fit_means(df: DataFrame, columns: list[str]) -> dict[str, float | None]:
    """Mean of the non-null values of each column (one aggregation)."""
    row = df.agg(*[F.avg(col(c).cast("double")).alias(f"m{i}") for i, c in enumerate(columns)]).first()
    return {c: row[f"m{i}"] for i, c in enumerate(columns)}


def impute_with(df: DataFrame, fills: dict, missing_default=0.0) -> DataFrame:
    """Replace nulls by the fitted value; a column with no fit uses ``missing_default``."""
    out = []
    for f in df.schema.fields:
        if f.name in fills:
            fill = fills[f.name]
            fill = missing_default if fill is None else fill
            out.append(F.coalesce(col(f.name), F.lit(fill)).alias(f.name))
        else:
            out.append(col(f.name))
    return df.select(*out)


def fit_scaler(df: DataFrame, columns: list[str]) -> dict[str, tuple[float | None, float | None]]:
    """Mean and population standard deviation of each column's non-null values."""
    row = df.agg(*[F.avg(col(c).cast("double")).alias(f"m{i}") for i, c in enumerate(columns)],
                 *[F.stddev_pop(col(c).cast("double")).alias(f"s{i}") for i, c in enumerate(columns)]).first()
    return {c: (row[f"m{i}"], row[f"s{i}"]) for i, c in enumerate(columns)}


def scale_expression(c: F.Column, mean: float | None, std: float | None) -> F.Column:
    """``(x - mean) / std``; 0 when the deviation is 0 or unknown; nulls stay null."""
    if mean is None or std is None or std == 0:
        return F.when(c.isNotNull(), F.lit(0.0))
    return (c.cast("double") - F.lit(mean)) / F.lit(std)


def fit_modes(df: DataFrame, columns: list[str]) -> dict[str, str | None]:
    """Most frequent non-null value per column; ties go to the smallest value.

    One pass: unpivot, count per (column, value), then pick per column with
    ``min_by`` over ``(-count, value)``.
    """
    pairs = F.array(*[F.struct(F.lit(c).alias("c"), col(c).cast("string").alias("v")) for c in columns])
    counts = (df.select(F.inline(pairs)).where(F.col("v").isNotNull())
              .groupBy("c", "v").agg(F.count(F.lit(1)).alias("n")))
    modes = counts.groupBy("c").agg(F.min_by("v", F.struct((-F.col("n")).alias("k"), F.col("v"))).alias("mode"))
    found = {r["c"]: r["mode"] for r in modes.collect()}
    return {c: found.get(c) for c in columns}


# --------------------------------------------------------------------------- long-table model

class FeatureStandardizer:
    """Clean, mean-impute and standardise features held in long form.

    ``fit`` runs one ``groupBy(feature)`` over the cleaned values: mean ``m``
    of the non-null values and the population deviation of the imputed
    column. ``transform`` replaces infinities by null, clips to the bounds,
    fills nulls with ``m`` and returns ``(x - m) / s``; a feature with
    ``s = 0`` or no value at all becomes 0. The fitted table has one row per
    feature, so joining it back is a broadcast of a bounded table.
    """

    def __init__(self, stats: dict[str, tuple[float | None, float | None]],
                 lower: float = LOWER_BOUND, upper: float = UPPER_BOUND):
        self.stats = stats
        self.lower, self.upper = lower, upper

    @classmethod
    def fit(cls, long: DataFrame, feature: str = "feature", value: str = "value",
            lower: float = LOWER_BOUND, upper: float = UPPER_BOUND) -> FeatureStandardizer:
        cleaned = long.select(col(feature).alias("f"), clean_infinity(col(value), lower, upper).alias("x"))
        # Filling with the mean adds no squared deviation, so the deviation of
        # the imputed column follows from one stable pass over the values.
        stats = cleaned.groupBy("f").agg(
            F.avg("x").alias("m"),
            (F.stddev_pop("x") * F.sqrt(F.count("x") / F.count(F.lit(1)))).alias("s"))
        return cls({r["f"]: (r["m"], r["s"]) for r in stats.collect()}, lower, upper)

    def stats_frame(self, spark: SparkSession) -> DataFrame:
        rows = [(f, m, s) for f, (m, s) in self.stats.items()]
        return spark.createDataFrame(rows, "feature STRING, mean DOUBLE, std DOUBLE")

    def transform_long(self, long: DataFrame, feature: str = "feature", value: str = "value") -> DataFrame:
        """Same rows, ``value`` replaced by the standardised value."""
        stats = F.broadcast(self.stats_frame(long.sparkSession)
                            .withColumnRenamed("feature", "_f"))
        x = clean_infinity(col(value), self.lower, self.upper)
        filled = F.coalesce(x, F.col("mean"))
        scaled = (F.when(F.col("mean").isNull() | F.col("std").isNull() | (F.col("std") == 0), F.lit(0.0))
                  .otherwise((filled - F.col("mean")) / F.col("std")))
        joined = long.join(stats, col(feature) == F.col("_f"), "left")
        return joined.select(*[scaled.alias(value) if c == value else col(c) for c in long.columns])

    def expression(self, name: str, c: F.Column) -> F.Column:
        """Standardised value of one wide column (absent features give 0)."""
        mean, std = self.stats.get(name, (None, None))
        if mean is None or std is None or std == 0:
            return F.lit(0.0)
        x = clean_infinity(c, self.lower, self.upper)
        return (F.coalesce(x, F.lit(mean)) - F.lit(mean)) / F.lit(std)

    def save(self, spark: SparkSession, path: str, overwrite: bool = False) -> None:
        """Write the fitted statistics as a small Parquet table (any Hadoop path)."""
        bounds = F.struct(F.lit(self.lower).alias("lower"), F.lit(self.upper).alias("upper"))
        (self.stats_frame(spark).withColumn("bounds", bounds)
         .coalesce(1).write.mode("overwrite" if overwrite else "errorifexists").parquet(path))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> FeatureStandardizer:
        rows = spark.read.parquet(path).collect()
        lower = rows[0]["bounds"]["lower"] if rows else LOWER_BOUND
        upper = rows[0]["bounds"]["upper"] if rows else UPPER_BOUND
        return cls({r["feature"]: (r["mean"], r["std"]) for r in rows}, lower, upper)
