"""Per-applicant feature blocks rolled up from the credit history tables.

Each block is one scan and one ``groupBy(SK_ID_CURR).agg(...)`` of its
history table; segment features (active / closed credits, approved /
refused applications) are conditional aggregates in the same pass. The
bureau block is the only two-level roll-up: monthly balances are reduced per
bureau credit first, joined to the credits, then reduced per applicant.

All blocks return :class:`FeatureFrame` objects keyed by ``SK_ID_CURR``
(``SK_ID_BUREAU`` for the balance roll-up).
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditpulse.functions.columns import DAYS_SENTINEL, col, positive_or_zero, ratio, sentinel_to_null
from creditpulse.operators.aggregate import distinct_values, numeric_aggregates, share_aggregates
from creditpulse.operators.encode import (code_column, dummy_expressions, first_appearance_codes,
                                          numeric_columns, string_columns)
from creditpulse.operators.features import FeatureFrame, select_features
from creditpulse.sources.tables import POSITION, read_table

KEY = "SK_ID_CURR"
LABEL = "TARGET"

# A roll-up is the table's rows with their derived columns, and the named aggregates over them.
Rollup = tuple[DataFrame, list[tuple[str, F.Column]]]

# Application flags coded by first appearance instead of one-hot.
FLAG_COLUMNS = ["CODE_GENDER", "FLAG_OWN_CAR", "FLAG_OWN_REALTY"]

# Placeholder gender code removed from the applications.
UNKNOWN_GENDER = "XNA"

# Application ratio features: (name, numerator, denominator).
APPLICATION_RATIOS = [
    ("DAYS_EMPLOYED_PERC", "DAYS_EMPLOYED", "DAYS_BIRTH"),
    ("INCOME_CREDIT_PERC", "AMT_INCOME_TOTAL", "AMT_CREDIT"),
    ("INCOME_PER_PERSON", "AMT_INCOME_TOTAL", "CNT_FAM_MEMBERS"),
    ("ANNUITY_INCOME_PERC", "AMT_ANNUITY", "AMT_INCOME_TOTAL"),
    ("PAYMENT_RATE", "AMT_ANNUITY", "AMT_CREDIT"),
]

# Bureau credits: numeric statistics per applicant, overall and per segment.
BUREAU_NUMERIC = {
    "DAYS_CREDIT": ["min", "max", "mean", "var"],
    "DAYS_CREDIT_ENDDATE": ["min", "max", "mean"],
    "DAYS_CREDIT_UPDATE": ["mean"],
    "CREDIT_DAY_OVERDUE": ["max", "mean"],
    "AMT_CREDIT_MAX_OVERDUE": ["mean"],
    "AMT_CREDIT_SUM": ["max", "mean", "sum"],
    "AMT_CREDIT_SUM_DEBT": ["max", "mean", "sum"],
    "AMT_CREDIT_SUM_OVERDUE": ["mean"],
    "AMT_CREDIT_SUM_LIMIT": ["mean", "sum"],
    "AMT_ANNUITY": ["max", "mean"],
    "CNT_CREDIT_PROLONG": ["sum"],
    "MONTHS_BALANCE_MIN": ["min"],
    "MONTHS_BALANCE_MAX": ["max"],
    "MONTHS_BALANCE_SIZE": ["mean", "sum"],
}
BUREAU_CATEGORIES = ["CREDIT_ACTIVE", "CREDIT_CURRENCY", "CREDIT_TYPE"]
BUREAU_SEGMENTS = [("ACTIVE", "CREDIT_ACTIVE", "Active"), ("CLOSED", "CREDIT_ACTIVE", "Closed")]

# Previous applications: numeric statistics per applicant, overall and per segment.
PREVIOUS_NUMERIC = {
    "AMT_ANNUITY": ["min", "max", "mean"],
    "AMT_APPLICATION": ["min", "max", "mean"],
    "AMT_CREDIT": ["min", "max", "mean"],
    "APP_CREDIT_PERC": ["min", "max", "mean", "var"],
    "AMT_DOWN_PAYMENT": ["min", "max", "mean"],
    "AMT_GOODS_PRICE": ["min", "max", "mean"],
    "HOUR_APPR_PROCESS_START": ["min", "max", "mean"],
    "RATE_DOWN_PAYMENT": ["min", "max", "mean"],
    "DAYS_DECISION": ["min", "max", "mean"],
    "CNT_PAYMENT": ["mean", "sum"],
}
PREVIOUS_SEGMENTS = [("APPROVED", "NAME_CONTRACT_STATUS", "Approved"),
                     ("REFUSED", "NAME_CONTRACT_STATUS", "Refused")]
# Day offsets of previous applications that use the "no date" sentinel.
PREVIOUS_DAY_COLUMNS = ["DAYS_FIRST_DRAWING", "DAYS_FIRST_DUE", "DAYS_LAST_DUE_1ST_VERSION",
                        "DAYS_LAST_DUE", "DAYS_TERMINATION"]

POS_NUMERIC = {
    "MONTHS_BALANCE": ["max", "mean", "size"],
    "SK_DPD": ["max", "mean"],
    "SK_DPD_DEF": ["max", "mean"],
}

# Instalment payments: output columns in this order.
INSTALMENT_NUMERIC = {
    "NUM_INSTALMENT_VERSION": ["nunique"],
    "DPD": ["max", "mean", "sum"],
    "DBD": ["max", "mean", "sum"],
    "PAYMENT_PERC": ["max", "mean", "sum", "var"],
    "PAYMENT_DIFF": ["max", "mean", "sum", "var"],
    "AMT_INSTALMENT": ["max", "mean", "sum"],
    "AMT_PAYMENT": ["min", "max", "mean", "sum"],
    "DAYS_ENTRY_PAYMENT": ["max", "mean", "sum"],
}

CARD_STATS = ["min", "max", "mean", "sum", "var"]


# --------------------------------------------------------------------------- applications

def applications_union(spark: SparkSession, tables_dir: str, limit: int | None = None) -> DataFrame:
    """Labelled and unlabelled applications stacked by column name.

    Adds ``source`` ('train' / 'test'), ``index`` (0-based position within
    its own file) and keeps ``TARGET`` null for unlabelled rows.
    """
    train = read_table(spark, tables_dir, "application_train", with_position=True, limit=limit)
    test = read_table(spark, tables_dir, "application_test", with_position=True, limit=limit)
    train = train.withColumn("source", F.lit("train"))
    test = test.withColumn("source", F.lit("test"))
    return (train.unionByName(test, allowMissingColumns=True)
            .withColumnRenamed(POSITION, "index"))


def union_order() -> F.Column:
    """Row order of the union: train rows first, each file in file order."""
    return F.struct(F.when(F.col("source") == "train", 0).otherwise(1).alias("s"), F.col("index").alias("i"))


def exclude_unknown_gender(df: DataFrame) -> DataFrame:
    """Drop rows whose gender is exactly 'XNA'; a null gender is kept."""
    return df.filter(~col("CODE_GENDER").eqNullSafe(F.lit(UNKNOWN_GENDER)))


def application_features(spark: SparkSession, tables_dir: str, nan_as_category: bool = False,
                         limit: int | None = None) -> tuple[FeatureFrame, DataFrame]:
    """Numeric feature row per kept application.

    Returns the feature frame (keyed by SK_ID_CURR, carrying TARGET) and
    the kept applications (for callers that need other raw columns).
    """
    kept = exclude_unknown_gender(applications_union(spark, tables_dir, limit))
    skip = {KEY, LABEL, "source", "index"}
    categories = [c for c in string_columns(kept, skip) if c not in FLAG_COLUMNS]
    # One pass gives both the flag codes and the one-hot vocabularies.
    levels = first_appearance_codes(kept, FLAG_COLUMNS + categories, union_order())
    codes = {c: levels[c] for c in FLAG_COLUMNS}
    vocab = {c: sorted(levels[c]) for c in categories}

    named = []
    for field in kept.schema.fields:
        name = field.name
        if name in skip or name in categories:
            continue
        if name in FLAG_COLUMNS:
            named.append((name, code_column(name, codes[name]).cast("double")))
        elif name == "DAYS_EMPLOYED":
            named.append((name, sentinel_to_null(name, DAYS_SENTINEL).cast("double")))
        else:
            named.append((name, col(name).cast("double")))
    named.extend((n, e.cast("double")) for n, e in dummy_expressions(vocab, nan_as_category))
    days_employed = sentinel_to_null("DAYS_EMPLOYED", DAYS_SENTINEL)
    for name, num, den in APPLICATION_RATIOS:
        numerator = days_employed if num == "DAYS_EMPLOYED" else col(num)
        named.append((name, ratio(numerator, col(den))))
    frame = select_features(kept, [KEY, LABEL], named, "a")
    frame.keys, frame.carry = [KEY], [LABEL]
    return frame, kept


# --------------------------------------------------------------------------- bureau

def bureau_balance_rollup(balance: DataFrame, statuses: list[str]) -> FeatureFrame:
    """Per bureau credit: month range, number of months, share of each status."""
    named = numeric_aggregates({"MONTHS_BALANCE": ["min", "max", "size"]}, None)
    named += share_aggregates("STATUS", statuses, None, with_nan=True)
    internals = [f"bb{i:04d}" for i in range(len(named))]
    out = balance.groupBy("SK_ID_BUREAU").agg(*[e.alias(i) for (_, e), i in zip(named, internals)])
    return FeatureFrame(out, ["SK_ID_BUREAU"], [(n, i) for (n, _), i in zip(named, internals)])


def bureau_features(spark: SparkSession, tables_dir: str, limit: int | None = None) -> FeatureFrame:
    bureau = read_table(spark, tables_dir, "bureau", limit=limit)
    balance = read_table(spark, tables_dir, "bureau_balance", limit=limit)
    statuses = distinct_values(balance, ["STATUS"])["STATUS"]
    return credits_per_applicant(bureau, bureau_balance_rollup(balance, statuses))


def credits_per_applicant(bureau: DataFrame, rollup: FeatureFrame) -> FeatureFrame:
    """Bureau credits with the features of their monthly balances, reduced per applicant."""
    vocab = distinct_values(bureau, BUREAU_CATEGORIES)
    rows = bureau.join(rollup.df, "SK_ID_BUREAU", "left")
    refs = {name: internal for name, internal in rollup.features}

    named = numeric_aggregates(BUREAU_NUMERIC, "BURO", refs=refs)
    for column in BUREAU_CATEGORIES:
        named += share_aggregates(column, vocab[column], "BURO", with_nan=True)
    status_spec = {name: ["mean"] for name, _ in rollup.features if name.startswith("STATUS_")}
    named += numeric_aggregates(status_spec, "BURO", refs=refs)
    for prefix, column, value in BUREAU_SEGMENTS:
        named += numeric_aggregates(BUREAU_NUMERIC, prefix, col(column) == F.lit(value), refs=refs)
    return aggregate_rollup(rows, named, "b")


# --------------------------------------------------------------------------- previous applications

def previous_with_derived(previous: DataFrame) -> DataFrame:
    """Sentinel days nulled and APP_CREDIT_PERC added, per previous application."""
    derived = {c: sentinel_to_null(c, DAYS_SENTINEL) for c in PREVIOUS_DAY_COLUMNS}
    derived["APP_CREDIT_PERC"] = ratio("AMT_APPLICATION", "AMT_CREDIT")
    return previous.withColumns(derived)


def previous_application_features(spark: SparkSession, tables_dir: str,
                                  limit: int | None = None) -> FeatureFrame:
    return aggregate_rollup(*previous_rollup(read_table(spark, tables_dir, "previous_application", limit=limit)), "p")


def previous_rollup(previous: DataFrame) -> Rollup:
    previous = previous_with_derived(previous)
    categories = string_columns(previous)
    vocab = distinct_values(previous, categories)
    named = numeric_aggregates(PREVIOUS_NUMERIC, "PREV")
    for column in categories:
        named += share_aggregates(column, vocab[column], "PREV", with_nan=True)
    for prefix, column, value in PREVIOUS_SEGMENTS:
        named += numeric_aggregates(PREVIOUS_NUMERIC, prefix, col(column) == F.lit(value))
    return previous, named


# --------------------------------------------------------------------------- POS cash

def pos_cash_features(spark: SparkSession, tables_dir: str, limit: int | None = None) -> FeatureFrame:
    return aggregate_rollup(*pos_cash_rollup(read_table(spark, tables_dir, "pos_cash_balance", limit=limit)), "s")


def pos_cash_rollup(pos: DataFrame) -> Rollup:
    vocab = distinct_values(pos, ["NAME_CONTRACT_STATUS"])
    named = numeric_aggregates(POS_NUMERIC, "POS")
    named += share_aggregates("NAME_CONTRACT_STATUS", vocab["NAME_CONTRACT_STATUS"], "POS", with_nan=True)
    named.append(("POS_COUNT", F.count(F.lit(1))))
    return pos, named


# --------------------------------------------------------------------------- instalments

def installment_payment_gaps(payments: DataFrame) -> DataFrame:
    """Per payment row: paid share, shortfall, days past due, days before due."""
    late = col("DAYS_ENTRY_PAYMENT").cast("double") - col("DAYS_INSTALMENT").cast("double")
    early = col("DAYS_INSTALMENT").cast("double") - col("DAYS_ENTRY_PAYMENT").cast("double")
    return payments.withColumns({
        "PAYMENT_PERC": ratio("AMT_PAYMENT", "AMT_INSTALMENT"),
        "PAYMENT_DIFF": col("AMT_INSTALMENT").cast("double") - col("AMT_PAYMENT").cast("double"),
        "DPD": positive_or_zero(late),
        "DBD": positive_or_zero(early),
    })


def installment_features(spark: SparkSession, tables_dir: str, limit: int | None = None) -> FeatureFrame:
    return aggregate_rollup(*installment_rollup(read_table(spark, tables_dir, "installments_payments", limit=limit)), "i")


def installment_rollup(payments: DataFrame) -> Rollup:
    named = numeric_aggregates(INSTALMENT_NUMERIC, "INSTAL")
    named.append(("INSTAL_COUNT", F.count(F.lit(1))))
    return installment_payment_gaps(payments), named


# --------------------------------------------------------------------------- credit card

def credit_card_features(spark: SparkSession, tables_dir: str, limit: int | None = None) -> FeatureFrame:
    return aggregate_rollup(*credit_card_rollup(read_table(spark, tables_dir, "credit_card_balance", limit=limit)), "c")


def credit_card_rollup(cards: DataFrame) -> Rollup:
    vocab = distinct_values(cards, ["NAME_CONTRACT_STATUS"])
    dummies = dummy_expressions(vocab, with_nan=True)
    refs = {name: f"d{i:04d}" for i, (name, _) in enumerate(dummies)}
    columns = numeric_columns(cards, {KEY, "SK_ID_PREV"}) + [name for name, _ in dummies]
    cards = cards.select("*", *[e.alias(refs[n]) for n, e in dummies])
    named = numeric_aggregates({c: CARD_STATS for c in columns}, "CC", refs=refs)
    named.append(("CC_COUNT", F.count(F.lit(1))))
    return cards, named


# --------------------------------------------------------------------------- shared

def aggregate_rollup(rows: DataFrame, named: list, prefix: str, key: str = KEY) -> FeatureFrame:
    """One row per ``key``; ``prefix`` starts the internal column names."""
    internals = [f"{prefix}{i:04d}" for i in range(len(named))]
    out = rows.groupBy(key).agg(*[e.alias(i) for (_, e), i in zip(named, internals)])
    return FeatureFrame(out, [key], [(n, i) for (n, _), i in zip(named, internals)])


BLOCKS = [bureau_features, previous_application_features, pos_cash_features, installment_features,
          credit_card_features]


def history_blocks(spark: SparkSession, tables_dir: str, limit: int | None = None) -> list[FeatureFrame]:
    """The five history blocks, planned concurrently.

    Planning a block runs its small vocabulary job; the jobs are independent,
    so they are submitted from separate threads and overlap on the cluster.
    """
    with ThreadPoolExecutor(max_workers=len(BLOCKS)) as pool:
        return list(pool.map(lambda block: block(spark, tables_dir, limit), BLOCKS))


def credit_feature_table(spark: SparkSession, tables_dir: str, limit: int | None = None) -> FeatureFrame:
    """One wide row per kept application: application features left-joined
    to the five history blocks on SK_ID_CURR.

    Each block arrives hash-partitioned on SK_ID_CURR by its own aggregation,
    so the joins line up on that partitioning; AQE turns a join into a
    broadcast only when a block's runtime size allows it. A block's features
    pass the joins as one struct, so no join copies hundreds of columns one by one.
    """
    with ThreadPoolExecutor(max_workers=1) as pool:
        pending = pool.submit(application_features, spark, tables_dir, False, limit)
        blocks = history_blocks(spark, tables_dir, limit)
        apps, _ = pending.result()
    df, *packed = [frame.df.select(KEY, *frame.carry, F.struct(*[i for _, i in frame.features]).alias(f"block{n}"))
                   for n, frame in enumerate([apps, *blocks])]
    for block in packed:
        df = df.join(block, KEY, "left")
    features = [feature for frame in (apps, *blocks) for feature in frame.features]
    df = df.select(KEY, LABEL, *[f"block{n}.*" for n in range(len(blocks) + 1)])
    return FeatureFrame(df, [KEY], features, carry=[LABEL])
