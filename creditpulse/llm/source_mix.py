"""Mix the sources of a corpus to target weights.

The documents of each source are put in a random order and cut into blocks of
equally many words; a source gives as many blocks as its target asks for, going
through its documents again where the target exceeds its size. A splitting tree
deals the blocks to output shards: at each node the blocks of every source are
split by a multivariate hypergeometric draw, so each shard holds a random share
of each source and the quotas add up exactly. A shard is then shuffled by itself.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creditpulse.session import materialize

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
MOST_REPEATS = 3
BLOCK_WORDS = 16_384
SHARD_WORDS = 4_194_304
#: Documents whose running word count one task adds up.
SLICE_ROWS = 50_000
#: Levels of the tree after which its nodes are dealt out to more tasks.
DEAL_AFTER = 6


def _uniform(*parts: Column) -> Column:
    """A number from 0 to below 1 that depends on the given values only."""
    return F.shiftrightunsigned(F.xxhash64(*parts), 11) / float(2**53)


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_REPEATS) -> DataFrame:
    """``sizes`` (source, source_size: one row per source) with ``number`` and ``target``.

    Sources by code point, null last, get the weights in turn. Together they get as
    many words as all sources have; none gets more than ``most`` times its size, and
    the others share the rest by weight. That is target = min(most * size, x * weight)
    for the one x that makes the targets add up: the greatest of the x that result
    when sources are capped one after another, lowest size per weight first.
    """
    everything = Window.partitionBy()
    by_name = everything.orderBy(F.col("source").asc_nulls_last())
    before = everything.orderBy("ratio", "number").rowsBetween(Window.unboundedPreceding, -1)
    turn = F.element_at(F.array(*map(F.lit, weights)), (F.col("number") % len(weights) + 1).cast("int"))
    level = ((F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0)))
             / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))))
    return (sizes.withColumn("number", F.row_number().over(by_name) - 1)
            .withColumn("weight", turn).withColumn("cap", F.col("source_size") * most)
            .withColumn("ratio", F.col("cap") / F.col("weight")).withColumn("level", level)
            .withColumn("target", F.least(F.col("cap"), F.max("level").over(everything) * F.col("weight")))
            .select("source", "source_size", "number", F.col("target").cast("double").alias("target")))


def _running_words(rows: DataFrame) -> DataFrame:
    """``rows`` with ``before``, the words of the same source at lower places. Slices keep a large source in many tasks."""
    rows = rows.withColumn("slice", F.floor(F.col("place") * F.ceil(F.col("source_rows") / SLICE_ROWS)))
    earlier = Window.partitionBy("number").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = rows.groupBy("number", "slice").agg(F.sum("words").alias("slice_words")).select(
        "number", "slice", F.coalesce(F.sum("slice_words").over(earlier), F.lit(0)).alias("offset"))
    inside = Window.partitionBy("number", "slice").orderBy("place", "row")
    return rows.join(slices, ["number", "slice"]).withColumn(
        "before", F.col("offset") + F.sum("words").over(inside) - F.col("words")).drop("slice", "offset")


def _hypergeometric(population: Column, marked: Column, drawn: Column, *seed: Column) -> Column:
    """How many of ``marked`` are among ``drawn`` of ``population``, drawn at random.

    Goes through the counts within ten deviations of the mean, with the ratio of
    neighbouring probabilities, and keeps each with its share of the sum so far.
    """
    mean = drawn * marked / F.greatest(population, F.lit(1))
    reach = 10 * F.sqrt(mean * (1 - marked / F.greatest(population, F.lit(1)))) + 10
    low = F.greatest(F.lit(0), drawn + marked - population, F.floor(mean - reach))
    high = F.least(marked, drawn, F.ceil(mean + reach))

    def step(s: Column, k: Column) -> Column:
        total = s["total"] + s["weight"]
        ratio = ((marked - k) * (drawn - k)).cast("double") / ((k + 1) * F.greatest(
            population - marked - drawn + k + 1, F.lit(1)))
        return F.struct((s["weight"] * ratio).alias("weight"), total.alias("total"),
                        F.when(_uniform(*seed, k) * total < s["weight"], k).otherwise(s["pick"]).alias("pick"))

    start = F.struct(F.lit(1.0).alias("weight"), F.lit(0.0).alias("total"), low.cast("long").alias("pick"))
    return F.aggregate(F.sequence(low.cast("long"), high.cast("long")), start, step, lambda s: s["pick"])


def deal_blocks(quotas: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Which shard gets each block: number, block, shard. ``quotas`` has one row per source: number, blocks."""
    node = "struct<shard:bigint,shards:bigint,starts:array<bigint>,blocks:array<bigint>>"
    tree = quotas.agg(F.sort_array(F.collect_list(F.struct("number", "blocks"))).alias("all")).select(F.struct(
        F.lit(0), F.lit(shards), F.transform("all", lambda s: F.lit(0)), F.transform("all", lambda s: s["blocks"])
    ).cast(node).alias("n"))
    for level in range(math.ceil(math.log2(shards)) if shards > 1 else 0):
        blocks, parts = F.col("n.blocks"), F.floor(F.col("n.shards") / 2)
        total = F.aggregate(blocks, F.lit(0).cast("long"), lambda s, b: s + b)
        begin = F.struct(total.alias("population"), F.floor(total * parts / F.col("n.shards")).alias("drawn"),
                         F.array().cast("array<bigint>").alias("left"))

        def split(s: Column, b: Column) -> Column:
            count = _hypergeometric(s["population"], b, s["drawn"], F.lit(seed), F.col("n.shards"), F.col("n.shard"),
                                    F.size(s["left"]))
            # One array holds the count, so that it is computed once and used twice.
            return F.element_at(F.transform(F.array(count), lambda c: F.struct(
                (s["population"] - b).alias("population"), (s["drawn"] - c).alias("drawn"),
                F.array_append(s["left"], c).alias("left"))), 1)

        def halves(s: Column) -> Column:
            left = s["left"]
            return F.array(
                F.struct(F.col("n.shard"), parts, F.col("n.starts"), left).cast(node),
                F.struct(F.col("n.shard") + parts, F.col("n.shards") - parts,
                         F.zip_with(F.col("n.starts"), left, lambda a, c: a + c),
                         F.zip_with(blocks, left, lambda b, c: b - c)).cast(node))

        tree = tree.select(F.explode(F.when(F.col("n.shards") > 1, F.aggregate(blocks, begin, split, halves))
                                     .otherwise(F.array("n"))).alias("n"))
        if level % DEAL_AFTER == DEAL_AFTER - 1:
            tree = tree.repartition(F.col("n.shard"))
    ranges = tree.select(F.col("n.shard").alias("shard"), F.posexplode(F.arrays_zip("n.starts", "n.blocks")).alias(
        "number", "part")).filter(F.col("part.blocks") > 0)
    return ranges.select("number", "shard", F.explode(F.sequence(
        F.col("part.starts"), F.col("part.starts") + F.col("part.blocks") - 1)).alias("block"))


def plan_mix(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_REPEATS, seed: int = 0) -> DataFrame:
    """What the mix takes of each document: ``copies``, the shard of each in ``shards``, and the source's figures.

    One row per distinct document (``row``: hash of id, source and text), with the
    number of its repeated rows in ``rows``; these are taken together. Size counts
    words; a null or empty text has none and is never drawn. A source's taken words
    miss its target by less than half a document, and one document is then added or
    left out where that comes closer.
    """
    rows = (docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
                        .alias("size"), F.xxhash64("doc_id", "source", "text").alias("row"))
            .groupBy("row", "doc_id", "source", "size").agg(F.count("*").alias("rows"))
            .withColumn("words", F.col("size") * F.col("rows")))
    rows = materialize(rows.withColumn("place", _uniform(F.lit(seed), F.col("row"))))
    sizes = rows.groupBy("source").agg(F.sum("words").alias("source_size"), F.count("*").alias("source_rows"))
    targets = materialize(source_targets(sizes.drop("source_rows"), weights, most).join(
        sizes.select(F.col("source").alias("s"), "source_rows"), F.col("source").eqNullSafe(F.col("s"))).drop("s"))
    known = rows.join(targets.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s"))).drop("s")
    middle = F.col("before") + F.col("words") / 2
    drawn = materialize(_running_words(known).withColumn("copies", F.when(F.col("words") > 0, F.greatest(
        F.lit(0), F.least(F.lit(most), F.ceil((F.col("target") - middle) / F.col("source_size")))))
        .otherwise(0).cast("int")))

    missing = drawn.groupBy("number").agg((F.max("target") - F.sum(F.col("words") * F.col("copies"))).alias("missing"))
    change = F.when((F.col("missing") > 0) & (F.col("copies") < most), 1).when(
        (F.col("missing") < 0) & (F.col("copies") > 0), -1)
    left = F.abs(F.abs("missing") - F.col("words"))
    corrected = (drawn.join(missing, "number").filter(change.isNotNull() & (left < F.abs("missing")))
                 .groupBy("number").agg(F.min_by(F.struct("row", change.alias("change")),
                                                 F.struct(left, F.col("row"))).alias("best"))
                 .select("best.row", "best.change"))
    drawn = drawn.join(corrected, "row", "left").withColumn(
        "copies", F.col("copies") + F.coalesce("change", F.lit(0))).drop("change")

    last_block = F.greatest(F.ceil(F.col("target") / BLOCK_WORDS) - 1, F.lit(0))
    shards = max(1, math.ceil((targets.agg(F.sum("target")).first()[0] or 0) / SHARD_WORDS))
    dealt = deal_blocks(targets.select("number", (last_block + 1).alias("blocks")), shards, seed)
    copies = (drawn.filter(F.col("copies") > 0)
              .withColumn("copy", F.explode(F.sequence(F.lit(0), F.col("copies") - 1)))
              .select("row", "number", F.least(last_block, F.floor(
                  (middle + F.col("copy") * F.col("source_size")) / BLOCK_WORDS)).alias("block")))
    places = copies.join(dealt, ["number", "block"]).groupBy("row").agg(F.sort_array(F.collect_list("shard")).alias("shards"))
    return drawn.join(places, "row", "left").select(
        "row", "doc_id", "source", "rows", "size", "source_size", "target",
        F.coalesce("shards", F.array().cast("array<bigint>")).alias("shards")).withColumn("copies", F.size("shards"))


def mix_documents(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, seed: int = 0) -> DataFrame:
    """The mixed corpus: rows of ``docs``, repeated or left out, each shard together and in random order."""
    taken = plan_mix(docs, weights, seed=seed).filter(F.col("copies") > 0).select(F.col("row").alias("_row"), F.col("shards").alias("_shards"))
    return (docs.withColumn("_row", F.xxhash64("doc_id", "source", "text")).join(taken, "_row")
            .select("*", F.posexplode("_shards").alias("_copy", "_shard"))
            .repartition(F.col("_shard"))
            .sortWithinPartitions("_shard", F.xxhash64(F.lit(seed), "_row", "_copy"))
            .select(*docs.columns))


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that the mix takes of every document, with its source's size and target."""
    plan = plan_mix(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return plan.withColumn("repeated", F.explode(F.sequence(F.lit(1).cast("long"), F.col("rows")))).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "shards")
