"""URL filter: rules for hosts and paths, and boosted trees for URLs without a rule.

The trees see lexical features only: lengths, depth, digits, entropy, parameters
and how common the host's suffix is. They are trained on labelled URLs; where no
other labels are given, the URLs that the rules judge serve as such.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Host and path prefix with its verdict; a rule holds for the host and all its subdomains.
RULES = (
    ("com/", "allow"),
    ("example.com/en/", "block"),
    ("www.example.com/en/", "allow"),
    ("net/es/", "block"),
    ("net/fr/", "block"),
)
FEATURES = ("url_length", "host_length", "path_length", "host_parts", "path_depth", "digit_share", "hyphens", "entropy",
            "parameters", "has_fragment", "suffix_urls")
#: Most distinct labelled URLs that the trees are trained on, chosen by hash.
TRAINING_URLS = 50_000
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_part(url: Column, group: int) -> Column:
    """Host (1) or path (2) of a URL; empty for a null URL or one without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))


def matching_rule(host: Column, path: Column, rules: tuple[tuple[str, str], ...] = RULES) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``; null if none fits."""
    found = []
    for rule, verdict in sorted(rules, key=lambda r: (-len(r[0]), r[0])):
        name, slash, prefix = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + prefix)
        found.append(F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.coalesce(*found)


def _count(text: Column, char: str) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(char)))


def _entropy(text: Column) -> Column:
    """Bits per character."""
    size = F.length(text)
    shares = F.transform(F.array_distinct(F.split(text, "")),
                         lambda c: (size - F.length(F.replace(text, c))) / size)
    return F.when(size > 0, -F.aggregate(F.filter(shares, lambda p: p > 0), F.lit(0.0),
                                         lambda total, p: total + p * F.log2(p))).otherwise(0.0)


def with_features(urls: DataFrame) -> DataFrame:
    """``urls`` (url, host, path, label: 1 allow, 0 block, null unknown) with the lexical features."""
    url, host, path = F.coalesce("url", F.lit("")), F.col("host"), F.col("path")
    query = F.regexp_extract(url, r"(?s)\?([^#]*)", 1)
    digits = F.length(url) - F.length(F.regexp_replace(url, "[0-9]", ""))
    rows = urls.withColumns({
        "suffix": F.substring_index(host, ".", -1),
        "url_length": F.length(url), "host_length": F.length(host), "path_length": F.length(path),
        "host_parts": _count(host, "."), "path_depth": _count(path, "/"),
        "digit_share": digits / F.greatest(F.length(url), F.lit(1)), "hyphens": _count(host, "-"),
        "entropy": _entropy(url), "has_fragment": F.contains(url, F.lit("#")).cast("int"),
        "parameters": F.when(query == "", 0).otherwise(_count(query, "&") + 1),
    })
    # One row per suffix, summed before it is dealt out, so a common suffix is no hot key. The order of magnitude tells
    # rare suffixes from common ones without naming the suffix, which would only repeat the rules.
    suffixes = rows.groupBy("suffix").agg(F.round(F.log10(F.count("*"))).alias("suffix_urls"))
    return rows.join(suffixes, "suffix", "left")


def judged_by_trees(urls: DataFrame, training_urls: int = TRAINING_URLS) -> DataFrame:
    """``urls`` with ``learned``, the trees' verdict for every row.

    Both kinds of label weigh the same. With labels of one kind only, that is the verdict; without any, it is allow.
    """
    vectors, rows = VectorAssembler(inputCols=list(FEATURES), outputCol="features"), with_features(urls)
    featured = vectors.transform(rows)
    # Equal URLs have equal features, so each counts once, however many rows it has.
    labelled = rows.filter(F.col("label").isNotNull()).select(
        *FEATURES, F.col("label").cast("double").alias("label"), F.xxhash64("url").alias("place")).distinct()
    sample = vectors.transform(labelled.orderBy("place", "label").limit(training_urls).repartition(8, "place")).cache()
    low, high, share = sample.agg(F.min("label"), F.max("label"), F.avg("label")).first()
    if low == high:
        learned = F.lit("block" if low == 0 else "allow")
        return featured.withColumn("learned", learned)
    trees = GBTClassifier(maxIter=10, maxDepth=4, seed=7, maxBins=32, predictionCol="allowed", weightCol="weight").fit(
        sample.withColumn("weight", F.when(F.col("label") == 1, 1 - share).otherwise(share)))
    sample.unpersist()
    return trees.transform(featured).withColumn("learned", F.when(F.col("allowed") == 1, "allow").otherwise("block"))


def filter_urls(pages: DataFrame, rules: tuple[tuple[str, str], ...] = RULES) -> DataFrame:
    """Verdict for each page's URL: that of the longest fitting rule, else that of the trees.

    Host letters A-Z count as lower case. A null URL, or one without ``://``, has
    an empty host and path and is judged by the trees. Repeated rows stay.
    """
    urls = (pages.select("page_id", "url")
            .withColumns({"host": F.translate(url_part(F.col("url"), 1), _UPPER, _LOWER),
                          "path": url_part(F.col("url"), 2)})
            .withColumn("found", matching_rule(F.col("host"), F.col("path"), rules))
            .withColumn("label", (F.col("found.verdict") == "allow").cast("int")))
    return judged_by_trees(urls).select(
        "page_id", "host", "path", F.col("found.rule").alias("rule"),
        F.coalesce("found.verdict", "learned").alias("verdict"))


def page_url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge the URL of every page."""
    return filter_urls(spark.read.parquet(f"{tables_dir}/pages.parquet"))
