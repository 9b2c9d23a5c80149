"""Scoring-request parsing and validation against the served feature schema.

A payload is a flat JSON object (or the same object as single-quoted dict
text). It is parsed once with ``from_json`` into ``map<string,string>``, which
keeps strings, lists and objects as text; numbers are re-read from the payload
text so they keep the digits that were sent. Each served field is then read
with built-in expressions: no Python runs per request.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditpulse.session import materialize, output_dir
from creditpulse.sources.tables import POSITION, read_table

PAYLOAD_ERROR = "payload"

# A decimal number with optional sign, fraction and exponent, spaces around allowed.
NUMBER_PATTERN = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def served_fields(spark: SparkSession, tables_dir: str) -> list[tuple[str, str]]:
    """``(field, type)`` of the served schema in serving order.

    The schema is a fixed, short list of field names; it is read on the
    driver because it decides the shape of every scoring plan.
    """
    schema = read_table(spark, tables_dir, "feature_schema", with_position=True)
    rows = schema.orderBy(POSITION).collect()
    return [(r["features"], r["type"]) for r in rows]


def parsed_payload(payload: Column) -> Column:
    """The payload as ``map<string,string>``; null when empty or not an object."""
    options = {"allowSingleQuotes": "true", "mode": "PERMISSIVE"}
    text = F.when(F.trim(payload) != "", payload)
    return F.from_json(text, "map<string,string>", options)


def written_number(payload: Column, field: str) -> Column:
    """The text of a bare JSON number sent for ``field``, exactly as written.

    ``from_json`` re-renders numbers (``1.50`` becomes ``1.5``); this reads
    the original token from the payload text, or null when the value is not
    a bare number.
    """
    pattern = (r"[\"']\Q" + field + r"\E[\"']\s*:\s*"
               r"(-?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*[,}]")
    found = F.regexp_extract(payload, pattern, 1)
    return F.when(found != "", found)


def number_of(raw: Column) -> Column:
    """``raw`` read as a decimal number, or null when it is not one."""
    return F.when(raw.rlike(NUMBER_PATTERN), F.trim(raw).try_cast("double"))


def distinct_requests(requests: DataFrame) -> DataFrame:
    """One row per request_id (repeats are byte-identical redeliveries)."""
    return requests.dropDuplicates(["request_id"])


def payload_fields(requests: DataFrame, fields: list[str]) -> DataFrame:
    """Per parseable request and served field: ``present, raw, number``."""
    parsed = (requests.select("request_id", "payload", parsed_payload(F.col("payload")).alias("m"))
              .where(F.col("m").isNotNull()))
    entries = F.array(*[F.struct(
        F.lit(f).alias("field"), F.map_contains_key("m", F.lit(f)).alias("present"),
        F.when(F.col("m")[F.lit(f)].isNotNull(),
               F.coalesce(written_number(F.col("payload"), f), F.col("m")[F.lit(f)])).alias("raw"))
        for f in fields])
    return (parsed.select("request_id", F.inline(entries))
            .withColumn("number", number_of(F.col("raw"))))


def with_validation(requests: DataFrame, fields: list[str]) -> DataFrame:
    """Add ``errors`` (failing fields in schema order, or ['payload']),
    ``valid`` and one ``number`` column per field (``_v0``, ``_v1``, ...)."""
    m = parsed_payload(F.col("payload"))
    staged = requests.withColumn("_m", m)
    values = [number_of(F.col("_m")[F.lit(f)]).alias(f"_v{i}") for i, f in enumerate(fields)]
    staged = staged.select("*", *values)
    failing = F.array(*[F.when(F.col(f"_v{i}").isNull(), F.lit(f)) for i, f in enumerate(fields)])
    errors = F.when(F.col("_m").isNull(), F.array(F.lit(PAYLOAD_ERROR))).otherwise(
        F.filter(failing, lambda x: x.isNotNull()))
    return (staged.withColumn("errors", errors)
            .withColumn("valid", F.size("errors") == 0)
            .drop("_m"))


def value_columns(fields: list[str]) -> list[str]:
    return [f"_v{i}" for i in range(len(fields))]


def parse_request_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per distinct parseable request and served field: what was sent and its number."""
    fields = [f for f, _ in served_fields(spark, tables_dir)]
    requests = distinct_requests(read_table(spark, tables_dir, "scoring_requests"))
    return payload_fields(requests, fields)


def validate_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per distinct request: ``valid`` and the failing fields; invalid ones are quarantined."""
    fields = [f for f, _ in served_fields(spark, tables_dir)]
    requests = distinct_requests(read_table(spark, tables_dir, "scoring_requests"))
    checked = materialize(with_validation(requests, fields).select("request_id", "sent_at", "channel", "payload",
                                                                   "valid", "errors"))
    path = output_dir(spark, "validate_requests", "quarantine")
    checked.where(~F.col("valid")).write.mode("overwrite").parquet(path)
    return checked.select("request_id", "valid", "errors")
