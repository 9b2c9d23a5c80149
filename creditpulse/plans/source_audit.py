"""Audit of the source tables before a feature build."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditpulse.functions.columns import DAYS_SENTINEL, col
from creditpulse.plans.credit_features import APPLICATION_RATIOS, KEY, UNKNOWN_GENDER
from creditpulse.session import fresh_output_dir
from creditpulse.sources.tables import read_table

APPLICATIONS = ("application_train", "application_test")
#: The column that names the owner of a history row, and the tables that hold the owners.
OWNERS = {name: (KEY, APPLICATIONS) for name in ("bureau", "previous_application", "pos_cash_balance",
                                                 "installments_payments", "credit_card_balance")}
OWNERS["bureau_balance"] = ("SK_ID_BUREAU", ("bureau",))
#: Columns that features divide by.
DIVISORS = {name: sorted({divisor for _, _, divisor in APPLICATION_RATIOS}) for name in APPLICATIONS} | {
    "previous_application": ["AMT_CREDIT"], "installments_payments": ["AMT_INSTALMENT"]}


def value_checks(name: str, columns: list[str]) -> dict[str, Column]:
    """What is wrong with a row by its own values; nulls fail nothing."""
    checks = {}
    if name in APPLICATIONS or name == "previous_application":
        checks["no_date"] = reduce(or_, [F.coalesce(col(c) == DAYS_SENTINEL, F.lit(False))
                                         for c in columns if c.startswith("DAYS_")])
    if name in APPLICATIONS:
        checks["unknown_gender"] = col("CODE_GENDER") == UNKNOWN_GENDER
    if name in DIVISORS:
        checks["zero_divisor"] = reduce(or_, [F.coalesce(col(c) == 0, F.lit(False)) for c in DIVISORS[name]])
    return checks


def failing_rows(rows: DataFrame, name: str, owners: DataFrame | None) -> DataFrame:
    """The rows of a table that fail a check, once for each, with the name of the check."""
    checks = value_checks(name, rows.columns)
    copies = rows.groupBy(*[col(c) for c in rows.columns]).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    failing = copies.withColumn("check", F.explode(F.array_repeat(F.lit("repeated_row"), (F.col("_n") - 1).cast("int")))
                                ).drop("_n")
    if checks:
        failed = F.array_compact(F.array(*[F.when(wrong, check) for check, wrong in checks.items()]))
        failing = failing.unionByName(rows.withColumn("check", F.explode(failed)))
    if owners is not None:
        owner = owners.columns[0]
        lost = rows.where(col(owner).isNotNull()).join(owners.distinct(), owner, "left_anti")
        failing = failing.unionByName(lost.withColumn("check", F.lit("no_owner")))
    return failing


def source_quality_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``source_table, check, rows, failed`` for every table and check; the failing rows are written for review."""
    folder, found = fresh_output_dir(spark, "source_quality_audit"), []
    for name in (*APPLICATIONS, *OWNERS):
        rows, owners = read_table(spark, tables_dir, name), None
        if name in OWNERS:
            owner, tables = OWNERS[name]
            owners = reduce(DataFrame.union, [read_table(spark, tables_dir, t).select(owner) for t in tables])
        failing_rows(rows, name, owners).write.parquet(f"{folder}/{name}")
        failed = {r["check"]: r["count"] for r in spark.read.parquet(f"{folder}/{name}").groupBy("check").count().collect()}
        names = ["repeated_row", *(["no_owner"] if owners is not None else []), *value_checks(name, rows.columns)]
        total = rows.count()
        found += [(name, check, total, failed.get(check, 0)) for check in names]
    return spark.createDataFrame(found, "source_table STRING, check STRING, rows BIGINT, failed BIGINT")
