"""Laws of the stacked applications and of the capped feature build."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import functions as F

from creditpulse.operators.sampling import stratified_quotas
from creditpulse.plans import credit_features as cf
from creditpulse.plans import feature_jobs
from creditpulse.sources.tables import read_table


def test_union_keeps_every_row_with_its_file_position(spark, sf001):
    union = feature_jobs.applications_union(spark, sf001)
    n_train = read_table(spark, sf001, "application_train").count()
    n_test = read_table(spark, sf001, "application_test").count()
    assert union.count() == n_train + n_test
    assert union.select("source", "index").distinct().count() == n_train + n_test
    per_source = {r["source"]: (r["lo"], r["hi"]) for r in
                  union.groupBy("source").agg(F.min("index").alias("lo"), F.max("index").alias("hi")).collect()}
    assert per_source == {"train": (0, n_train - 1), "test": (0, n_test - 1)}
    assert union.where((F.col("source") == "test") & F.col("TARGET").isNotNull()).count() == 0


def test_cap_above_every_table_equals_the_full_build(spark, sf0001):
    full = cf.credit_feature_table(spark, sf0001)
    capped = cf.credit_feature_table(spark, sf0001, limit=10_000_000)
    a = full.to_long().select("SK_ID_CURR", "feature", "value")
    b = capped.to_long().select("SK_ID_CURR", "feature", "value")
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_cap_keeps_the_first_rows_of_a_table_of_many_files(spark, sf0001, tmp_path):
    whole = read_table(spark, sf0001, "bureau").orderBy("SK_ID_BUREAU")
    whole.repartitionByRange(5, "SK_ID_BUREAU").sortWithinPartitions("SK_ID_BUREAU").write.parquet(
        str(tmp_path / "bureau.parquet"))
    ids = [r[0] for r in whole.select("SK_ID_BUREAU").collect()]
    for cap in (0, 1, len(ids) // 2, len(ids), len(ids) + 1):
        first = read_table(spark, str(tmp_path), "bureau", limit=cap)
        assert first.columns == whole.columns
        assert sorted(r["SK_ID_BUREAU"] for r in first.collect()) == ids[:cap]
    # Files beyond the cap have no part in the scan.
    read = read_table(spark, str(tmp_path), "bureau", with_position=True, limit=1)
    assert read.rdd.getNumPartitions() <= 1 and [r["_pos"] for r in read.collect()] == [0]


def test_rows_beyond_the_cap_influence_nothing(spark, sf0001, tmp_path):
    pos = read_table(spark, sf0001, "pos_cash_balance", with_position=True)
    pos.where("_pos < 300").drop("_pos").coalesce(1).write.parquet(str(tmp_path / "pos_cash_balance.parquet"))
    capped, cut = cf.pos_cash_features(spark, sf0001, limit=300), cf.pos_cash_features(spark, str(tmp_path))
    assert capped.names == cut.names and cut.df.count() > 0
    assert sorted(map(str, capped.df.collect())) == sorted(map(str, cut.df.collect()))


def test_quotas_are_exact_and_within_one():
    counts = {0: 523, 1: 42}
    quotas = stratified_quotas(counts, Fraction("0.2"))
    assert sum(quotas.values()) == 113
    assert all(abs(q - Fraction("0.2") * counts[g]) < 1 for g, q in quotas.items())


def test_undeclared_application_columns_are_kept(spark, sf0001, tmp_path):
    for name in ("application_train", "application_test"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").selectExpr("*", "SK_ID_CURR % 3 AS FLAG_DOCUMENT_21").write.parquet(
            str(tmp_path / f"{name}.parquet"))
    table = cf.applications_union(spark, str(tmp_path))
    assert table.filter("FLAG_DOCUMENT_21 = SK_ID_CURR % 3").count() == table.count()
