"""From raw documents to token ids: drop poor texts and near duplicates, hide personal data, mix sources, encode."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditpulse.llm import byte_bpe, ngram_join, private_data, source_mix, text_quality
from creditpulse.session import fresh_output_dir

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality network does not reject."""
    network = text_quality.fit_document_quality(spark, tables_dir)
    return docs.filter(text_quality.quality_score(network, F.col("text")) >= 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return ngram_join.one_per_group(docs)


def hide_private_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    return private_data.without_private_data(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents repeated or left out so that the sources meet their target weights, in shuffled shards."""
    return source_mix.mix_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document, packed in 4 bytes each."""
    ids = byte_bpe.encode_text(spark, byte_bpe.default_rank_path(), F.col("text"))
    return docs.select("doc_id", "source", ids.alias("ids")).withColumn(
        "n_tokens", (F.octet_length("ids") / 4).cast("long"))


STAGES: list[tuple[str, Stage]] = [
    ("text_quality", keep_good_quality),
    ("near_duplicates", drop_near_duplicates),
    ("private_data", hide_private_data),
    ("source_mix", mix_sources),
    ("byte_bpe", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each one's result is written and read again by the next."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    folder = fresh_output_dir(spark, "corpus_pipeline")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
