"""Drift of unlabelled against labelled applications on raw application columns.

The labelled applications are the reference sample and the unlabelled ones
the current sample; each job below reads both tables once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from creditpulse.operators import drift
from creditpulse.sources.tables import read_table

# Continuous application columns compared by distribution distance.
NUMERIC_COLUMNS = [
    "AMT_INCOME_TOTAL", "AMT_CREDIT", "AMT_ANNUITY", "AMT_GOODS_PRICE", "DAYS_BIRTH",
    "DAYS_REGISTRATION", "REGION_POPULATION_RELATIVE", "EXT_SOURCE_1", "EXT_SOURCE_2", "EXT_SOURCE_3",
]
# Category columns compared by value shares.
CATEGORY_COLUMNS = [
    "NAME_CONTRACT_TYPE", "CODE_GENDER", "NAME_INCOME_TYPE", "NAME_EDUCATION_TYPE",
    "NAME_FAMILY_STATUS", "OCCUPATION_TYPE", "ORGANIZATION_TYPE", "WEEKDAY_APPR_PROCESS_START",
]
# Two-valued application columns (Y/N flags and 0/1 indicators).
BINARY_COLUMNS = [
    "FLAG_OWN_CAR", "FLAG_OWN_REALTY", "FLAG_PHONE", "FLAG_EMAIL", "FLAG_WORK_PHONE", "REG_CITY_NOT_WORK_CITY",
]
REPORT_COLUMNS = NUMERIC_COLUMNS + CATEGORY_COLUMNS + BINARY_COLUMNS


def application_values(spark: SparkSession, tables_dir: str, columns: list[str]) -> DataFrame:
    """Long ``(feature, kind, num, txt, side)`` values of both application tables."""
    train = read_table(spark, tables_dir, "application_train").select(*columns)
    test = read_table(spark, tables_dir, "application_test").select(*columns)
    return (drift.values_long(train, columns, drift.REFERENCE)
            .unionByName(drift.values_long(test, columns, drift.CURRENT)))


def _kinds(spark: SparkSession, tables_dir: str, columns: list[str]) -> dict[str, str]:
    return drift.column_kinds(read_table(spark, tables_dir, "application_train").select(*columns))


def _single(spark: SparkSession, tables_dir: str, columns: list[str], test: str,
            with_statistic: bool) -> DataFrame:
    out = drift.single_test(application_values(spark, tables_dir, columns), test,
                            kinds=_kinds(spark, tables_dir, columns))
    cols = ["feature", "n_ref", "n_cur"] + (["statistic"] if with_statistic else []) + ["score", "drifted"]
    return out.select(*cols)


def wasserstein_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normed Wasserstein distance per continuous application column."""
    return _single(spark, tables_dir, NUMERIC_COLUMNS, "wasserstein", False)


def jensen_shannon_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Jensen-Shannon distance of category shares per discrete application column."""
    return _single(spark, tables_dir, CATEGORY_COLUMNS + BINARY_COLUMNS, "jensen_shannon", False)


def ks_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two-sample Kolmogorov-Smirnov test per continuous application column."""
    return _single(spark, tables_dir, NUMERIC_COLUMNS, "ks", True)


def chi_square_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chi-square goodness-of-fit test per category application column."""
    return _single(spark, tables_dir, CATEGORY_COLUMNS, "chi_square", True)


def z_test_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two-proportion z-test per two-valued application column."""
    return _single(spark, tables_dir, BINARY_COLUMNS, "z_test", True)


def drift_histograms(spark: SparkSession, tables_dir: str, bins: int = 10) -> DataFrame:
    """Side-by-side histograms of both samples on shared equal-width bins."""
    return drift.histograms(application_values(spark, tables_dir, NUMERIC_COLUMNS), bins)


def column_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test chosen per column, with score, threshold and verdict."""
    report = drift.drift_report(application_values(spark, tables_dir, REPORT_COLUMNS),
                                kinds=_kinds(spark, tables_dir, REPORT_COLUMNS))
    return report.select("feature", "kind", "test", "score", "threshold", "drifted")


def dataset_drift_summary(spark: SparkSession, tables_dir: str, share: float = 0.5) -> DataFrame:
    """Whether the unlabelled applications drift as a whole."""
    return drift.dataset_drift(column_drift_report(spark, tables_dir), share)


def approx_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The column report from compact summaries (narrow buckets), one aggregation pass."""
    report = drift.approx_drift_report(application_values(spark, tables_dir, REPORT_COLUMNS),
                                       kinds=_kinds(spark, tables_dir, REPORT_COLUMNS))
    return report.select("feature", "kind", "test", "score", "threshold", "drifted")
