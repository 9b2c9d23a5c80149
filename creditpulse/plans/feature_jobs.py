"""Table-level jobs over the credit source tables.

Each public function takes ``(spark, tables_dir)``, reads what it needs from
``tables_dir`` and returns a DataFrame; side outputs (fitted statistics,
feature tables) go under :func:`creditpulse.session.output_dir`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditpulse.functions.columns import col
from creditpulse.operators import clean, impute, knn, profile
from creditpulse.operators.aggregate import distinct_values
from creditpulse.operators.encode import OneHotVocabulary, dummy_expressions, factorize
from creditpulse.operators.features import FeatureFrame, to_long
from creditpulse.operators.preprocess import fit_means, fit_modes, fit_scaler, scale_expression
from creditpulse.plans import credit_features as cf
from creditpulse.plans import model_data
from creditpulse.session import materialize, output_dir
from creditpulse.sources.tables import read_table

KEY = cf.KEY

# Debug setting of the capped feature build: first rows per source table.
DEBUG_ROW_CAP = 50_000


def _long_with_target(frame: FeatureFrame) -> DataFrame:
    return frame.to_long().select(KEY, cf.LABEL, "feature", "value")


# --------------------------------------------------------------------------- row-level steps

def applications_union(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both application tables stacked by name, with source and file position."""
    union = cf.applications_union(spark, tables_dir)
    first = [KEY, "source", "index", cf.LABEL]
    return union.select(*first, *[c for c in union.columns if c not in first])


def exclude_unknown_gender(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applications without the 'XNA' gender placeholder (null gender kept)."""
    return cf.exclude_unknown_gender(cf.applications_union(spark, tables_dir)).select(KEY, "CODE_GENDER")


def factorize_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gender and ownership flags coded by first appearance, null as -1."""
    kept = cf.exclude_unknown_gender(cf.applications_union(spark, tables_dir))
    return factorize(kept, cf.FLAG_COLUMNS, cf.union_order()).select(KEY, *cf.FLAG_COLUMNS)


def days_sentinel_to_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Previous applications with the 'no date' sentinel nulled in five day columns."""
    previous = cf.previous_with_derived(read_table(spark, tables_dir, "previous_application"))
    return previous.select("SK_ID_PREV", *[col(c).cast("double").alias(c) for c in cf.PREVIOUS_DAY_COLUMNS])


def installment_payment_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per payment row: paid share, shortfall, days past due and before due."""
    rows = cf.installment_payment_gaps(read_table(spark, tables_dir, "installments_payments"))
    return rows.select("SK_ID_PREV", KEY, "NUM_INSTALMENT_NUMBER", "PAYMENT_PERC", "PAYMENT_DIFF", "DPD", "DBD")


def clean_infinity_clip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ratio features and income made finite: infinities to null, then clipped."""
    apps, _ = cf.application_features(spark, tables_dir)
    names = [n for n, _, _ in cf.APPLICATION_RATIOS] + ["AMT_INCOME_TOTAL"]
    picked = [(n, apps.internal(n)) for n in names]
    cleaned = apps.df.select(KEY, *[clean.clean_infinity(col(i)).alias(i) for _, i in picked])
    return to_long(cleaned, [KEY], picked)


def downcast_numeric_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Narrowest type per numeric column of the labelled applications."""
    train = read_table(spark, tables_dir, "application_train")
    plan = materialize(clean.downcast_plan(train))
    plan.write.mode("overwrite").parquet(output_dir(spark, "downcast_numeric_types", "types"))
    clean.apply_downcast(train, plan).write.mode("overwrite").parquet(
        output_dir(spark, "downcast_numeric_types", "application_train"))
    return plan


def one_hot_dummies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bureau string columns as 0/1 indicators, one per value plus one for null."""
    bureau = read_table(spark, tables_dir, "bureau")
    vocab = distinct_values(bureau, cf.BUREAU_CATEGORIES)
    named = dummy_expressions(vocab, with_nan=True)
    internals = [f"d{i:04d}" for i in range(len(named))]
    wide = bureau.select("SK_ID_BUREAU", *[e.alias(i) for (_, e), i in zip(named, internals)])
    return to_long(wide, ["SK_ID_BUREAU"], [(n, i) for (n, _), i in zip(named, internals)], "int")


# Columns encoded by the fitted one-hot job.
FITTED_ONE_HOT_COLUMNS = ["NAME_INCOME_TYPE", "OCCUPATION_TYPE", "ORGANIZATION_TYPE"]


def one_hot_fitted_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vocabulary learned on labelled applications, applied to unlabelled ones."""
    train = read_table(spark, tables_dir, "application_train")
    test = read_table(spark, tables_dir, "application_test")
    encoder = OneHotVocabulary.fit(train, FITTED_ONE_HOT_COLUMNS)
    encoder.save(spark, output_dir(spark, "one_hot_fitted_encode", "vocabulary"), overwrite=True)
    named = encoder.expressions()
    internals = [f"o{i:04d}" for i in range(len(named))]
    wide = test.select(KEY, *[e.alias(i) for (_, e), i in zip(named, internals)])
    return to_long(wide, [KEY], [(n, i) for (n, _), i in zip(named, internals)], "int")


# --------------------------------------------------------------------------- imputation and scaling

IMPUTE_MEAN_COLUMNS = ["AMT_ANNUITY", "AMT_GOODS_PRICE", "OWN_CAR_AGE", "CNT_FAM_MEMBERS",
                       "EXT_SOURCE_1", "EXT_SOURCE_2", "EXT_SOURCE_3"]
IMPUTE_MODE_COLUMNS = ["CODE_GENDER", "NAME_TYPE_SUITE", "OCCUPATION_TYPE", "WALLSMATERIAL_MODE"]
SCALE_COLUMNS = ["AMT_INCOME_TOTAL", "AMT_CREDIT", "AMT_ANNUITY", "DAYS_BIRTH", "DAYS_REGISTRATION",
                 "EXT_SOURCE_2", "FLAG_DOCUMENT_2"]


def _save_stats(spark: SparkSession, name: str, rows: list[tuple], schema: str) -> None:
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(output_dir(spark, name))


def impute_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nulls filled with the labelled applications' column means, for both tables."""
    train = read_table(spark, tables_dir, "application_train")
    test = read_table(spark, tables_dir, "application_test")
    means = fit_means(train, IMPUTE_MEAN_COLUMNS)
    _save_stats(spark, "impute_mean", [(c, m) for c, m in means.items()], "feature STRING, mean DOUBLE")
    both = train.select(KEY, *IMPUTE_MEAN_COLUMNS).unionByName(test.select(KEY, *IMPUTE_MEAN_COLUMNS))
    filled = both.select(KEY, *[F.coalesce(col(c).cast("double"), F.lit(0.0 if means[c] is None else means[c]))
                                .alias(c) for c in IMPUTE_MEAN_COLUMNS])
    return to_long(filled, [KEY], [(c, c) for c in IMPUTE_MEAN_COLUMNS])


def impute_mode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nulls of category columns filled with the most frequent value (ties: smallest)."""
    train = read_table(spark, tables_dir, "application_train")
    modes = fit_modes(train, IMPUTE_MODE_COLUMNS)
    _save_stats(spark, "impute_mode", [(c, m) for c, m in modes.items()], "feature STRING, mode STRING")
    filled = train.select(KEY, *[F.coalesce(col(c), F.lit(modes[c]).cast("string")).alias(c)
                                 for c in IMPUTE_MODE_COLUMNS])
    return to_long(filled, [KEY], [(c, c) for c in IMPUTE_MODE_COLUMNS], "string")


def standard_scale(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Columns standardised with the labelled applications' mean and population std."""
    train = read_table(spark, tables_dir, "application_train")
    stats = fit_scaler(train, SCALE_COLUMNS)
    _save_stats(spark, "standard_scale", [(c, m, s) for c, (m, s) in stats.items()],
                "feature STRING, mean DOUBLE, std DOUBLE")
    scaled = train.select(KEY, *[scale_expression(col(c), *stats[c]).alias(c) for c in SCALE_COLUMNS])
    return to_long(scaled, [KEY], [(c, c) for c in SCALE_COLUMNS])


# Application columns filled by the iterative imputer: incomplete ones and
# complete predictors.
ITERATIVE_COLUMNS = ["AMT_ANNUITY", "AMT_GOODS_PRICE", "OWN_CAR_AGE", "CNT_FAM_MEMBERS", "EXT_SOURCE_1",
                     "EXT_SOURCE_2", "EXT_SOURCE_3", "AMT_INCOME_TOTAL", "AMT_CREDIT", "DAYS_BIRTH",
                     "DAYS_REGISTRATION", "REGION_POPULATION_RELATIVE"]


def impute_iterative(spark: SparkSession, tables_dir: str, rounds: int = 10) -> DataFrame:
    """Nulls of numeric application columns filled by round-robin ridge regressions."""
    train = read_table(spark, tables_dir, "application_train")
    filled = impute.iterative_impute(train, KEY, ITERATIVE_COLUMNS, rounds)
    return to_long(filled, [KEY], [(c, c) for c in ITERATIVE_COLUMNS])


# External scores filled from their nearest neighbours.
KNN_COLUMNS = ["EXT_SOURCE_1", "EXT_SOURCE_2", "EXT_SOURCE_3"]


def impute_knn(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Missing external scores filled from the k most similar labelled applications."""
    train = read_table(spark, tables_dir, "application_train").select(KEY, *KNN_COLUMNS)
    return knn.knn_impute(train, KEY, KNN_COLUMNS, k)


# --------------------------------------------------------------------------- profiles

def column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact profile of every column of the labelled applications."""
    return profile.column_profile(read_table(spark, tables_dir, "application_train"))


def approx_column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch-based profile of the numeric columns of the instalment payments."""
    return profile.approx_column_profile(read_table(spark, tables_dir, "installments_payments"))


# --------------------------------------------------------------------------- feature blocks

def application_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Long-form numeric features of every kept application."""
    apps, _ = cf.application_features(spark, tables_dir)
    return _long_with_target(apps)


def bureau_balance_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Long-form month range, month count and status shares per bureau credit."""
    balance = read_table(spark, tables_dir, "bureau_balance")
    statuses = distinct_values(balance, ["STATUS"])["STATUS"]
    return cf.bureau_balance_rollup(balance, statuses).to_long()


def bureau_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Long-form bureau roll-up per applicant (overall, active, closed)."""
    return cf.bureau_features(spark, tables_dir).to_long()


def previous_application_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Long-form previous-application roll-up per applicant (overall, approved, refused)."""
    return cf.previous_application_features(spark, tables_dir).to_long()


def pos_cash_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Long-form instalment-loan snapshot roll-up per applicant."""
    return cf.pos_cash_features(spark, tables_dir).to_long()


def installment_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wide instalment-payment roll-up per applicant."""
    frame = cf.installment_features(spark, tables_dir)
    wide = frame.to_wide()
    return wide.select(KEY, *[F.col(n).cast("bigint" if n.endswith(("_NUNIQUE", "_COUNT")) else "double")
                              for n in frame.names])


def credit_card_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Long-form card statement roll-up per applicant."""
    return cf.credit_card_features(spark, tables_dir).to_long()


def write_wide(frame: FeatureFrame, path: str, overwrite: bool = False) -> None:
    """Write a feature frame wide (one column per feature, names verbatim).

    Names that differ only in case are distinct columns, so the write runs
    with case-sensitive resolution. With ``overwrite`` a rerun replaces the
    table; it is never appended to.
    """
    spark = frame.df.sparkSession
    previous = spark.conf.get("spark.sql.caseSensitive")
    spark.conf.set("spark.sql.caseSensitive", "true")
    try:
        frame.to_wide().write.mode("overwrite" if overwrite else "errorifexists").parquet(path)
    finally:
        spark.conf.set("spark.sql.caseSensitive", previous)


def credit_feature_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The full wide feature table, written, and returned in long form.

    The table comes from a reliable checkpoint (shared with the preprocessing
    and model jobs of the same session), so the write and the long output
    share one computation of the roll-ups.
    """
    frame = model_data.feature_table(spark, tables_dir)
    write_wide(frame, output_dir(spark, "credit_feature_build"), overwrite=True)
    return _long_with_target(frame)


def capped_feature_build(spark: SparkSession, tables_dir: str, row_cap: int = DEBUG_ROW_CAP) -> DataFrame:
    """The feature build over only the first ``row_cap`` rows of every source table."""
    frame = model_data.feature_table(spark, tables_dir, limit=row_cap)
    write_wide(frame, output_dir(spark, "capped_feature_build"), overwrite=True)
    return _long_with_target(frame)


def feature_schema_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Served field list as a typed record schema (position, field, type, Spark type)."""
    schema = read_table(spark, tables_dir, "feature_schema", with_position=True)
    spark_type = (F.when(F.col("type").startswith("int"), "bigint")
                  .when(F.col("type").startswith("float"), "double").otherwise("string"))
    return schema.select(F.col("_pos").cast("int").alias("position"), F.col("features").alias("field"),
                         "type", spark_type.alias("spark_type"))
