"""Training examples from earlier loans: what was known on the day of the decision, and how the loan went."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditpulse.functions.columns import col
from creditpulse.operators.features import FeatureFrame
from creditpulse.plans import credit_features as cf
from creditpulse.plans.feature_jobs import write_wide
from creditpulse.session import materialize, output_dir
from creditpulse.sources.tables import read_table

LOAN, APPLICANT = "SK_ID_PREV", cf.KEY
DAYS_PER_MONTH = 30

# Per history table: its roll-up, the prefix of its internal columns, the column that tells when a row became known,
# and the columns that count from the day (or month) of the application and are to count from the decision instead.
_HISTORY = {
    "previous_application": (cf.previous_rollup, "p", "DAYS_DECISION", ["DAYS_DECISION"]),
    "installments_payments": (cf.installment_rollup, "i", "DAYS_ENTRY_PAYMENT", ["DAYS_INSTALMENT", "DAYS_ENTRY_PAYMENT"]),
    "pos_cash_balance": (cf.pos_cash_rollup, "s", "MONTHS_BALANCE", ["MONTHS_BALANCE"]),
    "credit_card_balance": (cf.credit_card_rollup, "c", "MONTHS_BALANCE", ["MONTHS_BALANCE"]),
}


def approved_loans(previous: DataFrame) -> DataFrame:
    """``loan, applicant, day, month``: one row per approved loan and when it was decided."""
    decided = previous.where(col("NAME_CONTRACT_STATUS") == "Approved").groupBy(col(LOAN).alias("loan")).agg(
        F.min(F.struct(col("DAYS_DECISION").alias("day"), col(APPLICANT).alias("applicant"))).alias("first"))
    return decided.select("loan", "first.applicant", "first.day",
                          F.floor(F.col("first.day") / DAYS_PER_MONTH).alias("month"))


def known_history(rows: DataFrame, loans: DataFrame, known: str, counted: list[str]) -> DataFrame:
    """The rows on the applicant's other loans that were known before each loan's decision.

    A row is repeated for every later loan of its applicant. ``counted`` columns are made relative to the decision.
    """
    at = F.col("month") if known == "MONTHS_BALANCE" else F.col("day")
    seen = rows.join(loans, (col(APPLICANT) == F.col("applicant")) & ~col(LOAN).eqNullSafe(F.col("loan"))
                     & (col(known) < at))
    return seen.withColumns({c: col(c) - at for c in counted})


def paid_late(payments: DataFrame, days: int) -> DataFrame:
    """``loan, late``: 1 if any instalment was paid more than ``days`` late; loans without any payment have no row."""
    overdue = col("DAYS_ENTRY_PAYMENT") - col("DAYS_INSTALMENT") > days
    return (payments.where(col("DAYS_ENTRY_PAYMENT").isNotNull()).groupBy(col(LOAN).alias("loan"))
            .agg(F.max(F.when(overdue, 1).otherwise(0)).alias("late")))


def loan_examples(tables: dict[str, DataFrame], late_days: int = 30) -> FeatureFrame:
    """One row per approved loan: ``late`` and the history features of its applicant before the decision.

    The features are those of the four roll-ups over whole tables, categories included. Where nothing was known, the
    features of that table are null.
    """
    loans = materialize(approved_loans(tables["previous_application"]))

    def block(name: str) -> FeatureFrame:
        rollup, prefix, known, counted = _HISTORY[name]
        rows, named = rollup(tables[name])
        return cf.aggregate_rollup(known_history(rows, loans, known, counted), named, prefix, "loan")

    # Each roll-up first looks up the categories of its table: small jobs that can run side by side.
    with ThreadPoolExecutor(max_workers=len(_HISTORY)) as pool:
        blocks = list(pool.map(block, _HISTORY))
    df = loans.join(paid_late(tables["installments_payments"], late_days), "loan", "left")
    for part in blocks:
        df = df.join(part.df, "loan", "left")
    features = [f for part in blocks for f in part.features]
    df = df.select(F.col("loan").alias(LOAN), F.col("applicant").alias(APPLICANT), "late", *[i for _, i in features])
    return FeatureFrame(df, [LOAN], features, [APPLICANT, "late"])


def historical_feature_build(spark: SparkSession, tables_dir: str, late_days: int = 30) -> DataFrame:
    """The training table of earlier loans, written with a column per feature and returned in long form."""
    frame = loan_examples({name: read_table(spark, tables_dir, name) for name in _HISTORY}, late_days)
    frame.df = materialize(frame.df)
    write_wide(frame, output_dir(spark, "historical_feature_build"), overwrite=True)
    return frame.to_long()
