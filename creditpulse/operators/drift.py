"""Distribution drift between a reference and a current sample.

Every test starts from one shared table of value counts: both samples are
unpivoted to ``(feature, value)`` rows, nulls (and NaN / infinities) are
dropped, and a single ``groupBy(feature, value)`` counts each value on both
sides. Partial aggregation shrinks the data before the shuffle, so the raw
rows are read once whatever the number of tests.

- Wasserstein and Kolmogorov-Smirnov need cumulative shares in value order;
  these come from :func:`running_totals`, a distributed scan, so a
  high-cardinality feature is never sorted by a single task.
- Jensen-Shannon, chi-square and the two-proportion z-test need only the
  counts and per-feature totals.
- p-values are computed on the per-feature summary rows (one row per
  feature) by the functions in :mod:`creditpulse.functions.stats`.

The selection rule mirrors a common drift-report default: large reference
samples use distances (Wasserstein for continuous, Jensen-Shannon for
discrete features), small ones use statistical tests.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditpulse.functions.columns import col
from creditpulse.functions.stats import chi_square_p_udf, kolmogorov_p_udf, normal_two_sided_p_udf
from creditpulse.operators.ordered import running_totals
from creditpulse.session import materialize

REFERENCE, CURRENT = 0, 1
NUMERIC, CATEGORICAL = "numeric", "categorical"


@dataclass(frozen=True)
class DriftThresholds:
    """Score thresholds per test (distances: drift at >=; p-values: below)."""

    wasserstein: float = 0.1
    jensen_shannon: float = 0.1
    ks: float = 0.05
    chi_square: float = 0.05
    z_test: float = 0.05
    large_sample: int = 1000  # reference values above this use distances
    max_discrete: int = 5  # distinct values at or below this count as discrete
    binary: int = 2  # distinct values at or below this use the z-test

    def of(self, test: str) -> float:
        return getattr(self, test)


DEFAULT_THRESHOLDS = DriftThresholds()


# --------------------------------------------------------------------------- inputs

def column_kinds(df: DataFrame) -> dict[str, str]:
    """Each column's kind: strings are categorical, all others numeric."""
    return {f.name: CATEGORICAL if f.dataType.simpleString() == "string" else NUMERIC for f in df.schema}


def values_long(df: DataFrame, columns: list[str], side: int,
                kinds: dict[str, str] | None = None) -> DataFrame:
    """Unpivot wide columns into ``(feature, kind, num, txt, side)`` rows.

    String columns are categorical (``txt``); every other column is numeric
    (``num``). Nulls, NaN and infinities are dropped.
    """
    kinds = dict(kinds or {})
    structs = []
    for c in columns:
        is_text = df.schema[c].dataType.simpleString() == "string"
        kind = kinds.get(c, CATEGORICAL if is_text else NUMERIC)
        num = F.lit(None).cast("double") if is_text else col(c).cast("double")
        txt = col(c) if is_text else F.lit(None).cast("string")
        structs.append(F.struct(F.lit(c).alias("feature"), F.lit(kind).alias("kind"),
                                num.alias("num"), txt.alias("txt")))
    long = df.select(F.inline(F.array(*structs)))
    return _valid(long).withColumn("side", F.lit(side))


def long_values(df: DataFrame, side: int, feature: str = "feature", value: str = "value") -> DataFrame:
    """Long ``(feature, value)`` rows of numeric features as drift input."""
    long = df.select(col(feature).alias("feature"), F.lit(NUMERIC).alias("kind"),
                     col(value).cast("double").alias("num"), F.lit(None).cast("string").alias("txt"))
    return _valid(long).withColumn("side", F.lit(side))


def _valid(long: DataFrame) -> DataFrame:
    num_ok = F.col("num").isNotNull() & ~F.isnan("num") & (F.abs("num") != F.lit(float("inf")))
    return long.where(num_ok | F.col("txt").isNotNull())


def value_counts(long: DataFrame) -> DataFrame:
    """``(feature, kind, num, txt, n_ref, n_cur)``: one row per distinct value."""
    return (long.groupBy("feature", "kind", "num", "txt")
            .agg(F.count_if(F.col("side") == REFERENCE).alias("n_ref"),
                 F.count_if(F.col("side") == CURRENT).alias("n_cur")))


def feature_totals(counts: DataFrame, kinds: dict[str, str] | None = None) -> DataFrame:
    """Per feature: value counts on each side and distinct values over both.

    With ``kinds`` (feature to kind) those features have a row even without any value.
    """
    totals = (counts.groupBy("feature", "kind")
              .agg(F.sum("n_ref").alias("n_ref"), F.sum("n_cur").alias("n_cur"),
                   F.count(F.lit(1)).alias("distinct")))
    if kinds is None:
        return totals
    listed = counts.sparkSession.createDataFrame(list(kinds.items()), "feature string, kind string")
    return listed.join(totals.drop("kind"), "feature", "left").fillna(0, ["n_ref", "n_cur", "distinct"])


# --------------------------------------------------------------------------- tests

def cumulative_shares(counts: DataFrame, totals: DataFrame) -> DataFrame:
    """Per numeric feature and value: both empirical CDFs and the gap to the next value."""
    numeric = counts.where(F.col("num").isNotNull()).select("feature", "num", "n_ref", "n_cur")
    scanned = running_totals(numeric, ["feature"], ["num"], ["n_ref", "n_cur"], next_of="num")
    t = totals.select("feature", F.col("n_ref").alias("tot_ref"), F.col("n_cur").alias("tot_cur"))
    return (scanned.join(t, "feature")
            .select("feature", "num",
                    F.try_divide(F.col("cum_n_ref"), F.col("tot_ref")).alias("F_ref"),
                    F.try_divide(F.col("cum_n_cur"), F.col("tot_cur")).alias("F_cur"),
                    F.coalesce(F.col("next_num") - F.col("num"), F.lit(0.0)).alias("gap")))


def reference_std(counts: DataFrame) -> DataFrame:
    """Population standard deviation of the reference values, from the counts.

    Two passes over the (small) count table: mean first, then squared
    deviations, which stays accurate for large values.
    """
    ref = counts.where(F.col("num").isNotNull() & (F.col("n_ref") > 0))
    means = ref.groupBy("feature").agg((F.sum(F.col("n_ref") * F.col("num")) / F.sum("n_ref")).alias("mean"),
                                       F.sum("n_ref").alias("n"))
    dev = (ref.join(means, "feature")
           .groupBy("feature")
           .agg(F.sqrt(F.sum(F.col("n_ref") * (F.col("num") - F.col("mean")) ** 2) / F.first("n")).alias("std")))
    return dev


def wasserstein(counts: DataFrame, totals: DataFrame, cdf: DataFrame | None = None) -> DataFrame:
    """Normed first Wasserstein distance: ``W / max(std_pop(reference), 0.001)``."""
    cdf = cdf if cdf is not None else cumulative_shares(counts, totals)
    w = cdf.groupBy("feature").agg(F.sum(F.abs(F.col("F_ref") - F.col("F_cur")) * F.col("gap")).alias("w"))
    std = reference_std(counts)
    return (w.join(std, "feature", "left")
            .select("feature", (F.col("w") / F.greatest(F.coalesce(F.col("std"), F.lit(0.0)), F.lit(0.001)))
                    .alias("score"), F.lit(None).cast("double").alias("statistic")))


def kolmogorov_smirnov(counts: DataFrame, totals: DataFrame, cdf: DataFrame | None = None) -> DataFrame:
    """Two-sample KS statistic ``D`` and its asymptotic two-sided p-value."""
    cdf = cdf if cdf is not None else cumulative_shares(counts, totals)
    d = cdf.groupBy("feature").agg(F.max(F.abs(F.col("F_ref") - F.col("F_cur"))).alias("statistic"))
    n, m = F.col("n_ref").cast("double"), F.col("n_cur").cast("double")
    z = F.when((n > 0) & (m > 0), F.col("statistic") * F.sqrt(n * m / (n + m)))
    return (d.join(totals.select("feature", "n_ref", "n_cur"), "feature")
            .select("feature", "statistic", kolmogorov_p_udf(z).alias("score")))


def jensen_shannon(counts: DataFrame, totals: DataFrame) -> DataFrame:
    """Jensen-Shannon distance of the value shares (natural logarithm)."""
    t = totals.select("feature", F.col("n_ref").alias("tot_ref"), F.col("n_cur").alias("tot_cur"))
    p = F.try_divide(F.col("n_ref"), F.col("tot_ref"))
    q = F.try_divide(F.col("n_cur"), F.col("tot_cur"))
    m = (p + q) / 2
    term = (F.when(p > 0, p * F.log(p / m)).otherwise(0.0)
            + F.when(q > 0, q * F.log(q / m)).otherwise(0.0))
    return (counts.join(t, "feature").groupBy("feature")
            .agg(F.sqrt(F.greatest(F.sum(term) / 2, F.lit(0.0))).alias("score"))
            .withColumn("statistic", F.lit(None).cast("double")))


def chi_square(counts: DataFrame, totals: DataFrame) -> DataFrame:
    """Goodness of fit of current counts to rescaled reference counts."""
    t = totals.select("feature", F.col("n_ref").alias("tot_ref"), F.col("n_cur").alias("tot_cur"), "distinct")
    expected = F.try_divide(F.col("n_ref").cast("double") * F.col("tot_cur"), F.col("tot_ref"))
    observed = F.col("n_cur").cast("double")
    term = (F.when(expected > 0, (observed - expected) ** 2 / expected)
            .when(observed > 0, F.lit(float("inf"))).otherwise(0.0))
    stats = counts.join(t, "feature").groupBy("feature").agg(F.sum(term).alias("statistic"),
                                                             F.first("distinct").alias("k"))
    p = F.when(F.col("k") <= 1, F.lit(1.0)).otherwise(
        chi_square_p_udf(F.col("statistic"), (F.col("k") - 1).cast("double")))
    return stats.select("feature", "statistic", p.alias("score"))


def z_test(counts: DataFrame, totals: DataFrame) -> DataFrame:
    """Pooled two-proportion z-test on the share of the smallest value."""
    smallest = counts.groupBy("feature").agg(
        F.min_by(F.struct("n_ref", "n_cur"), F.struct("num", "txt")).alias("v"))
    t = totals.select("feature", F.col("n_ref").alias("tot_ref"), F.col("n_cur").alias("tot_cur"))
    n, m = F.col("tot_ref").cast("double"), F.col("tot_cur").cast("double")
    p1 = F.try_divide(F.col("v.n_ref"), n)
    p2 = F.try_divide(F.col("v.n_cur"), m)
    pooled = (F.col("v.n_ref") + F.col("v.n_cur")) / (n + m)
    stat = F.when((pooled <= 0) | (pooled >= 1), F.lit(0.0)).when((n > 0) & (m > 0),
        F.abs(p1 - p2) / F.sqrt(pooled * (1 - pooled) * (1 / n + 1 / m)))
    scored = smallest.join(t, "feature").select("feature", stat.alias("statistic"), pooled.alias("_P"))
    score = F.when((F.col("_P") <= 0) | (F.col("_P") >= 1), F.lit(1.0)).otherwise(
        normal_two_sided_p_udf(F.col("statistic")))
    return scored.select("feature", "statistic", score.alias("score"))


TESTS = ("wasserstein", "jensen_shannon", "ks", "chi_square", "z_test")


def choose_test(th: DriftThresholds = DEFAULT_THRESHOLDS) -> F.Column:
    """Test per feature from its kind, reference size and distinct count."""
    numeric = F.col("kind") == NUMERIC
    many = F.col("distinct") > th.max_discrete
    large = F.col("n_ref") > th.large_sample
    return (F.when(large & numeric & many, "wasserstein")
            .when(large, "jensen_shannon")
            .when(numeric & many, "ks")
            .when(F.col("distinct") > th.binary, "chi_square")
            .otherwise("z_test"))


def drifted(test: F.Column, score: F.Column, threshold: F.Column) -> F.Column:
    return (F.when(test.isin("wasserstein", "jensen_shannon"), score >= threshold)
            .when(test == "ks", score <= threshold)
            .otherwise(score < threshold))


def threshold_of(test: F.Column, th: DriftThresholds = DEFAULT_THRESHOLDS) -> F.Column:
    out = F.lit(None).cast("double")
    for name in TESTS:
        out = F.when(test == name, F.lit(th.of(name))).otherwise(out)
    return out


def run_test(name: str, counts: DataFrame, totals: DataFrame, cdf: DataFrame | None = None) -> DataFrame:
    """``(feature, statistic, score)`` of one named test over all features."""
    if name == "wasserstein":
        return wasserstein(counts, totals, cdf)
    if name == "ks":
        return kolmogorov_smirnov(counts, totals, cdf)
    if name == "jensen_shannon":
        return jensen_shannon(counts, totals)
    if name == "chi_square":
        return chi_square(counts, totals)
    if name == "z_test":
        return z_test(counts, totals)
    raise ValueError(name)


def single_test(long: DataFrame, name: str, th: DriftThresholds = DEFAULT_THRESHOLDS,
                kinds: dict[str, str] | None = None) -> DataFrame:
    """One test over every feature of a long value table, with its verdict (null without values)."""
    counts = materialize(value_counts(long))
    totals = feature_totals(counts, kinds)
    scored = run_test(name, counts, totals)
    threshold = F.lit(th.of(name))
    return (totals.join(scored, "feature", "left")
            .select("feature", "n_ref", "n_cur", "statistic", "score",
                    drifted(F.lit(name), F.col("score"), threshold).alias("drifted")))


def drift_report(long: DataFrame, th: DriftThresholds = DEFAULT_THRESHOLDS,
                 kinds: dict[str, str] | None = None) -> DataFrame:
    """Per feature: ``kind, test, score, threshold, drifted`` plus sizes.

    The counts are checkpointed once; each test reads them and only the
    features assigned to it keep its score. Features named in ``kinds`` have a
    row even without any value; their score is null.
    """
    return _report(materialize(value_counts(long)), th, kinds)


def _report(counts: DataFrame, th: DriftThresholds, kinds: dict[str, str] | None,
            distance: Callable[[DataFrame, DataFrame], DataFrame] | None = None) -> DataFrame:
    """The report from value counts; ``distance`` replaces the Wasserstein distance of single values."""
    totals = materialize(feature_totals(counts, kinds).withColumn("test", choose_test(th)))
    chosen = {r["test"] for r in totals.select("test").distinct().collect()}
    cdf = None
    if "ks" in chosen or ("wasserstein" in chosen and distance is None):
        numeric = counts.join(totals.where(F.col("test").isin("wasserstein", "ks")).select("feature"), "feature")
        cdf = cumulative_shares(numeric, totals)
    parts = []
    for name in TESTS:
        if name not in chosen:
            continue
        features = totals.where(F.col("test") == name).select("feature")
        sub_counts = counts.join(features, "feature")
        if name == "wasserstein" and distance is not None:
            scored = distance(sub_counts, totals)
        else:
            scored = run_test(name, sub_counts, totals, cdf)
        parts.append(scored.join(features, "feature"))
    if not parts:
        return totals.select("feature", "kind", "test", "n_ref", "n_cur", *[
            F.lit(None).cast(t).alias(c) for c, t in [("statistic", "double"), ("score", "double"),
                                                      ("threshold", "double"), ("drifted", "boolean")]])
    scores = parts[0]
    for p in parts[1:]:
        scores = scores.unionByName(p)
    threshold = threshold_of(F.col("test"), th)
    return (totals.join(scores, "feature", "left")
            .select("feature", "kind", "test", "n_ref", "n_cur", "statistic", "score",
                    threshold.alias("threshold"),
                    drifted(F.col("test"), F.col("score"), threshold).alias("drifted")))


def dataset_drift(report: DataFrame, share: float = 0.5) -> DataFrame:
    """One row: features tested, number and share drifted, dataset verdict."""
    return (report.agg(F.count(F.lit(1)).alias("n_features"),
                       F.count_if(F.col("drifted")).alias("n_drifted"))
            .select("n_features", "n_drifted",
                    (F.col("n_drifted") / F.col("n_features")).alias("share"))
            .withColumn("dataset_drifted", F.coalesce(F.col("share") >= F.lit(share), F.lit(False))))


def histograms(long: DataFrame, bins: int = 10) -> DataFrame:
    """Shared equal-width bins per numeric feature with both sides' counts."""
    numeric = long.where(F.col("num").isNotNull())
    # One row per feature: broadcast, so that only counts per bin are shuffled.
    bounds = materialize(numeric.groupBy("feature").agg(F.min("num").alias("lo"), F.max("num").alias("hi")))
    nb = F.when(F.col("hi") > F.col("lo"), F.lit(bins)).otherwise(F.lit(1))
    width = (F.col("hi") - F.col("lo")) / nb
    raw_bin = F.floor((F.col("num") - F.col("lo")) / width).cast("int")
    bin_of = F.when(F.col("hi") <= F.col("lo"), F.lit(0)).otherwise(F.least(raw_bin, F.lit(bins - 1)))
    filled = (numeric.join(F.broadcast(bounds), "feature").withColumn("bin", bin_of).groupBy("feature", "bin")
              .agg(F.count_if(F.col("side") == REFERENCE).alias("n_ref"), F.count_if(F.col("side") == CURRENT).alias("n_cur")))
    grid = bounds.select("feature", "lo", "hi", F.explode(F.sequence(F.lit(0), nb - 1)).alias("bin"))
    lower = F.col("lo") + F.col("bin") * width
    upper = F.when(F.col("bin") == nb - 1, F.col("hi")).otherwise(F.col("lo") + (F.col("bin") + 1) * width)
    return (grid.join(filled, ["feature", "bin"], "left")
            .select("feature", F.col("bin").cast("int"), lower.alias("lower"), upper.alias("upper"),
                    F.coalesce("n_ref", F.lit(0)).cast("long").alias("n_ref"),
                    F.coalesce("n_cur", F.lit(0)).cast("long").alias("n_cur")))


# --------------------------------------------------------------------------- report from buckets

def value_buckets(long: DataFrame, resolution: int) -> DataFrame:
    """Value counts of buckets that are ``1 / resolution`` of their values wide; texts and 0 have their own.

    ``num`` and ``top`` are the least and greatest value. Sums and variances are kept
    with the counts, so areas between distributions don't depend on the width.
    """
    ref, cur = F.col("side") == REFERENCE, F.col("side") == CURRENT
    return (long.groupBy("feature", "kind", "txt", F.signum("num").alias("sign"),
                         F.floor(F.log(F.abs("num")) * resolution).alias("bucket"))
            .agg(F.count_if(ref).alias("n_ref"), F.count_if(cur).alias("n_cur"),
                 F.min("num").alias("num"), F.max("num").alias("top"),
                 F.coalesce(F.sum(F.when(ref, F.col("num"))), F.lit(0.0)).alias("sum_ref"),
                 F.coalesce(F.sum(F.when(cur, F.col("num"))), F.lit(0.0)).alias("sum_cur"),
                 F.coalesce(F.var_pop(F.when(ref, F.col("num"))), F.lit(0.0)).alias("var_ref"))
            .drop("sign", "bucket"))


def bucket_std(buckets: DataFrame) -> DataFrame:
    """Population standard deviation of the reference values, from buckets."""
    means = buckets.groupBy("feature").agg(F.try_divide(F.sum("sum_ref"), F.sum("n_ref")).alias("mean"))
    off = F.when(F.col("n_ref") > 0, F.col("sum_ref") / F.col("n_ref") - F.col("mean")).otherwise(0.0)
    return buckets.join(means, "feature").groupBy("feature").agg(
        F.sqrt(F.try_divide(F.sum(F.col("n_ref") * (F.col("var_ref") + off ** 2)), F.sum("n_ref"))).alias("std"))


def coarse_features(buckets: DataFrame, th: DriftThresholds, tolerance: float) -> list[str]:
    """Numeric features whose buckets are too coarse to choose their test or to keep its error within ``tolerance``.

    Inside a bucket both cumulative shares move by at most the bucket's own share. That bounds the error of the
    Kolmogorov-Smirnov statistic; twice that share times the bucket's width bounds what the distance can miss.
    """
    totals = buckets.groupBy("feature").agg(F.sum("n_ref").alias("all_ref"), F.sum("n_cur").alias("all_cur"))
    share = F.greatest(*[F.coalesce(F.try_divide(f"n_{side}", f"all_{side}"), F.lit(0.0)) for side in ("ref", "cur")])
    errors = buckets.where(F.col("num") < F.col("top")).join(totals, "feature").groupBy("feature").agg(
        F.max(share).alias("ks"), F.sum(2 * share * (F.col("top") - F.col("num"))).alias("area"),
        F.first("all_ref").alias("all_ref"))
    sizes = buckets.groupBy("feature").agg(F.count(F.lit(1)).alias("n"))
    distance = F.col("area") / F.greatest(F.coalesce("std", F.lit(0.0)), F.lit(0.001))
    error = F.when(F.col("all_ref") > th.large_sample, distance).otherwise(F.col("ks"))
    coarse = (errors.join(sizes, "feature").join(bucket_std(buckets), "feature")
              .where((F.col("n") <= th.max_discrete) | (error > tolerance)))
    return [r["feature"] for r in coarse.select("feature").collect()]


def bucket_wasserstein(buckets: DataFrame, totals: DataFrame) -> DataFrame:
    """Normed Wasserstein distance from buckets.

    The signed area between both cumulative distributions is exact from each bucket to
    the next. The distance is too small only by what cancels where they cross in a bucket.
    """
    t = totals.select("feature", F.col("n_ref").alias("tot_ref"), F.col("n_cur").alias("tot_cur"))
    scanned = running_totals(buckets.select("feature", "num", "top", "n_ref", "n_cur", "sum_ref", "sum_cur"),
                             ["feature"], ["num"], ["n_ref", "n_cur"], next_of="num")
    end = F.coalesce("next_num", "top")

    def area(side: str) -> F.Column:
        before = (F.col(f"cum_n_{side}") - F.col(f"n_{side}")) * (end - F.col("num"))
        return F.try_divide(before + F.col(f"n_{side}") * end - F.col(f"sum_{side}"), F.col(f"tot_{side}"))

    w = scanned.join(t, "feature").groupBy("feature").agg(F.sum(F.abs(area("ref") - area("cur"))).alias("w"))
    return w.join(bucket_std(buckets), "feature").select(
        "feature", (F.col("w") / F.greatest(F.coalesce("std", F.lit(0.0)), F.lit(0.001))).alias("score"),
        F.lit(None).cast("double").alias("statistic"))


def approx_drift_report(long: DataFrame, th: DriftThresholds = DEFAULT_THRESHOLDS, resolution: int = 4096,
                        kinds: dict[str, str] | None = None, tolerance: float = 0.01) -> DataFrame:
    """Drift report from one aggregation into narrow buckets instead of a count of every value.

    Categories and features of few values have a bucket for each value, so their scores
    are exact. Features so concentrated that their buckets can't vouch for an error of at
    most ``tolerance`` (see :func:`coarse_features`) are counted by value.
    """
    buckets = materialize(value_buckets(long, resolution))
    dense = coarse_features(buckets, th, tolerance)
    if not dense:
        return _report(buckets, th, kinds, bucket_wasserstein)
    others = {f: k for f, k in kinds.items() if f not in dense} if kinds else None
    rest = _report(buckets.filter(~F.col("feature").isin(dense)), th, others or None, bucket_wasserstein)
    return rest.unionByName(drift_report(long.filter(F.col("feature").isin(dense)), th))
