"""Personal data in texts: exact patterns, and terms that give a protected value away.

Addresses and numbers are found by pattern. Around them may stand a word (a name,
an account, a nickname) that points to the same person wherever it occurs. The
corpus tells which: for a protected value c with information IC(c) = log(N / df(c)),
a term t discloses the share PMI(c; t) / IC(c) of it. Terms that disclose more than
a threshold are generalised like the value, in every text and place where they occur.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditpulse.session import fresh_output_dir, materialize

#: Kinds in the order that breaks ties between spans with the same start.
KINDS = ("email", "ip", "card", "phone", "term")
#: Quantifiers are possessive and starts anchored to the start of a run, which finds the same and keeps long runs linear.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: A word, name or number of any length; combining marks belong to their letters.
WORD = r"[\p{L}\p{M}\p{N}]++"
#: A whole one within a piece of text that may begin and end inside others.
TERM = rf"(?<=[^\p{{L}}\p{{M}}\p{{N}}]){WORD}(?=[^\p{{L}}\p{{M}}\p{{N}}])"
#: Characters on each side of a protected value in which a term counts as standing next to it.
REACH = 80
#: Share of a value's information that a term may disclose, and different surroundings in which it must do so.
DISCLOSURE = 0.9
SUPPORT = 3
SPAN = "struct<start:int,end:int,kind:string,match:string>"


def find_all(text: Column, pattern: str, kind: str, wanted: Callable[[Column], Column] | None = None) -> Column:
    """All matches, or the wanted ones, with their places in code points, leftmost first, not overlapping.

    Spark returns matches without places; the pieces between them, which ``split``
    returns, have the lengths that are missing.
    """
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pairs = F.zip_with(matches, F.slice(F.split(text, pattern, -1), F.lit(1), F.size(matches)),
                       lambda match, gap: F.struct(match.alias("match"), F.length(gap).alias("gap")))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPAN}>").alias("spans"))

    def step(done: Column, pair: Column) -> Column:
        begin = done["at"] + pair["gap"]
        end = begin + F.length(pair["match"])
        spans = F.array_append(done["spans"], F.struct(
            begin.alias("start"), end.alias("end"), F.lit(kind).alias("kind"), pair["match"].alias("match")))
        if wanted is not None:
            spans = F.when(wanted(pair["match"]), spans).otherwise(done["spans"])
        return F.struct(end.alias("at"), spans.alias("spans"))

    return F.aggregate(pairs, start, step, lambda done: done["spans"])


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    def worth(place: Column) -> Column:
        digit = F.substring(digits, -place, F.lit(1)).cast("int")
        return F.when(place % 2 == 1, digit).otherwise(digit * 2 - F.when(digit > 4, 9).otherwise(0))

    places = F.sequence(F.lit(1), F.length(digits))
    return F.aggregate(places, F.lit(0), lambda total, place: total + worth(place)) % 10 == 0


def _validity(kind: str) -> Callable[[Column], Column]:
    """What a span of a kind has to fulfil beyond its pattern."""
    return lambda span: _valid(kind, span["match"])


def _valid(kind: str, match: Column) -> Column:
    if kind == "ip":
        part = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
        return match.rlike(rf"^{part}(?:\.{part}){{3}}$")
    digits = _digits(match)
    if kind == "card":
        return F.when(F.length(digits).between(14, 19), _passes_luhn(digits)).otherwise(False)
    return F.length(digits).between(10, 15) if kind == "phone" else F.lit(True)


def pattern_spans(text: Column) -> Column:
    """Spans of all valid addresses and numbers of a text, by kind and place."""
    none = F.array().cast(f"array<{SPAN}>")
    hint = {"email": "@", "phone": "+", "ip": "."}
    found = []
    for kind, pattern in PATTERNS.items():
        present = text.rlike(pattern) if kind == "card" else F.contains(text, F.lit(hint[kind])) & text.rlike(pattern)
        found.append(F.when(present, F.filter(find_all(text, pattern, kind), _validity(kind))).otherwise(none))
    return F.concat(*found)


def _distinct_terms(matches: Column) -> Column:
    return F.array_distinct(F.transform(F.array_distinct(matches), F.lower))


def _surroundings(text: Column, span: Column) -> Column:
    """The characters before and after a span, with the terms in them."""
    padded = F.concat(F.lit(" "), text, F.lit(" "))
    before = F.greatest(span["start"] + 1 - REACH, F.lit(0))
    sides = (F.substring(padded, before + 1, span["start"] + 2 - before),
             F.substring(padded, span["end"] + 1, F.lit(REACH)))
    terms = F.concat(*(F.regexp_extract_all(side, F.lit(TERM), F.lit(0)) for side in sides))
    value = F.when(span["kind"] == "email", F.lower(span["match"])).otherwise(_digits(span["match"]))
    return F.struct(F.concat(span["kind"], F.lit(":"), value).alias("value"),
                    F.xxhash64(*sides).alias("place"), _distinct_terms(terms).alias("terms"))


def _written(rows: DataFrame, name: str) -> DataFrame:
    """The rows, written, so that Spark knows their size and broadcasts them only when they are few."""
    path = fresh_output_dir(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def _words(texts: DataFrame) -> DataFrame:
    """``row`` and ``term``: every distinct term of every text."""
    return texts.select("row", F.explode(_distinct_terms(F.regexp_extract_all("text", F.lit(WORD), F.lit(0)))).alias("term"))


def disclosing_terms(found: DataFrame, texts: DataFrame, disclosure: float, support: int) -> DataFrame | None:
    """Distinct terms that disclose at least the given share of a value; None if there are none.

    Copies of a text give the same surroundings, which count once towards ``support``,
    so a group of copies does not turn the words around an address into names.
    """
    rows = found.select("row", F.explode("near").alias("near")).select("row", "near.value", "near.place", "near.terms")
    pairs = (rows.select("row", "value", "place", F.explode("terms").alias("term"))
             .groupBy("value", "term", "place", "row").agg(F.lit(1).alias("one"))
             .groupBy("value", "term").agg(F.countDistinct("place").alias("places"),
                                           F.countDistinct("row").alias("together"))
             .filter(F.col("places") >= support))
    pairs = _written(pairs, "terms_near_values")
    if pairs.isEmpty():
        return None
    terms = _words(texts).groupBy("term").agg(F.count("*").alias("term_texts"))
    values = rows.groupBy("value").agg(F.countDistinct("row").alias("value_texts"))
    information = F.log2(F.lit(float(texts.count())) / F.col("value_texts"))
    pmi = information + F.log2(F.col("together") / F.greatest("term_texts", "together"))
    disclosing = _written(pairs.join(terms, "term").join(values, "value").filter(
        (information > 0) & (pmi >= disclosure * information)).select("term").distinct(), "disclosing_terms")
    return None if disclosing.isEmpty() else disclosing


def term_spans(texts: DataFrame, terms: DataFrame) -> DataFrame:
    """``row`` and ``terms``, the spans of all the given terms, for each text that has any, near a value or not."""
    held = _written(_words(texts).join(terms, "term").groupBy("row").agg(F.collect_set("term").alias("held")), "held_terms")
    spans = find_all(F.col("text"), WORD, "term", lambda match: F.array_contains("held", F.lower(match)))
    return texts.join(held, "row").select("row", spans.alias("terms")).dropDuplicates(["row"])


def find_private(docs: DataFrame, disclosure: float = DISCLOSURE, support: int = SUPPORT) -> DataFrame:
    """``doc_id``, ``row`` (a hash of the text) and ``spans`` of personal data in every whole text.

    Spans are sorted by start, then kind; offsets are code points, ends exclusive. A
    null or empty text has none. Repeated rows stay.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn(
        "row", F.xxhash64("doc_id", "text"))
    found = materialize(texts.withColumn("base", pattern_spans(F.col("text"))).select(
        "doc_id", "row", "base", F.transform("base", lambda span: _surroundings(F.col("text"), span)).alias("near")))
    terms = disclosing_terms(found.filter(F.size("base") > 0), texts, disclosure, support)
    none = F.array().cast(f"array<{SPAN}>")
    if terms is None:
        added = found.withColumn("terms", none)
    else:
        added = found.join(term_spans(texts, terms), "row", "left").withColumn("terms", F.coalesce("terms", none))
    return added.select("doc_id", "row", in_order(F.concat("base", "terms")).alias("spans"))


def in_order(spans: Column) -> Column:
    """Spans by start, then by kind as listed."""
    kinds = F.array(*map(F.lit, KINDS))
    keyed = F.transform(spans, lambda s: F.struct(s["start"].alias("start"), F.array_position(kinds, s["kind"]).alias(
        "order"), s["end"].alias("end"), s["kind"].alias("kind")))
    return F.transform(F.array_sort(keyed), lambda s: F.struct(s["start"], s["end"], s["kind"]))


def redact(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in brackets; of overlapping spans the first names the kind."""
    begin = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def step(done: Column, span: Column) -> Column:
        kept = F.concat(F.substring(text, done["at"] + 1, span["start"] - done["at"]), F.lit("["), F.upper(span["kind"]),
                        F.lit("]"))
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"),
                        F.when(span["start"] >= done["at"], F.array_append(done["parts"], kept))
                        .otherwise(done["parts"]).alias("parts"))

    return F.when(F.size(spans) > 0, F.aggregate(spans, begin, step, lambda done: F.concat(
        F.array_join(done["parts"], ""), F.substring(text, done["at"] + 1, F.length(text))))).otherwise(text)


def without_private_data(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced; null texts stay null."""
    found = find_private(docs).filter(F.size("spans") > 0).select("row", "spans").dropDuplicates(["row"])
    keyed = docs.withColumn("_row", F.xxhash64("doc_id", F.coalesce("text", F.lit(""))))
    return keyed.join(found.select(F.col("row").alias("_row"), F.col("spans").alias("_spans")), "_row", "left").withColumn(
        "text", F.when(F.col("_spans").isNull(), F.col("text")).otherwise(redact(F.col("text"), F.col("_spans")))
    ).select(*docs.columns)


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _of_kind(kind: str) -> Callable[[Column], Column]:
    return lambda span: span["kind"] == kind


def document_private_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of personal data in every document by kind, with all spans."""
    found = find_private(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    counts = [F.size(F.filter("spans", _of_kind(kind))).cast("long").alias(f"n_{kind}")
              for kind in PATTERNS]
    base = F.filter("spans", lambda s: s["kind"] != "term")
    return found.select("doc_id", *counts, F.sha2(_listed(base).cast("binary"), 256).alias("base_sha256"),
                        _listed(F.col("spans")).alias("spans"))
