"""The stored feature table, brought up to date with each monthly delivery of history rows.

Beside the table, the store keeps a state per history table (see :mod:`creditpulse.operators.states`). A refresh rolls
up the delivered rows only and merges them into the states; rows of earlier deliveries are not read again. Every
version is written to a folder of its own, whose last part names the deliveries that it contains. So a refresh that was
cut off leaves no trace in the table, and a delivery that comes twice is applied once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditpulse.functions.columns import POS_INF, col
from creditpulse.operators.encode import numeric_columns
from creditpulse.operators.features import FeatureFrame, to_long
from creditpulse.operators.states import RollupSpec, merged_state, rollup_state, state_features
from creditpulse.plans import credit_features as cf
from creditpulse.session import list_dir, next_numbered_dir, path_exists
from creditpulse.sources.tables import read_table

#: A value has changed when it differs by more than this share of the new one (or of 1, if that is more).
TOLERANCE = 1e-6
CHANGES = "SK_ID_CURR BIGINT, feature STRING, old_value DOUBLE, new_value DOUBLE"
DELIVERED = ("bureau_balance", "pos_cash_balance", "installments_payments", "credit_card_balance")

_FIXED_SPECS = {
    "bureau_balance": RollupSpec("SK_ID_BUREAU", None, {"MONTHS_BALANCE": ["min", "max", "size"]}, ("STATUS",)),
    "pos_cash_balance": RollupSpec(cf.KEY, "POS", cf.POS_NUMERIC, ("NAME_CONTRACT_STATUS",), count_name="POS_COUNT"),
    "installments_payments": RollupSpec(cf.KEY, "INSTAL", cf.INSTALMENT_NUMERIC, (), count_name="INSTAL_COUNT"),
}


def _spec(name: str, columns: list[str]) -> RollupSpec:
    """The roll-up of a table; of card statements every numeric column is kept."""
    if name != "credit_card_balance":
        return _FIXED_SPECS[name]
    return RollupSpec(cf.KEY, "CC", {c: cf.CARD_STATS for c in columns}, ("NAME_CONTRACT_STATUS",), tuple(cf.CARD_STATS),
                      "CC_COUNT")


def _state_of(name: str, rows: DataFrame) -> tuple[RollupSpec, DataFrame]:
    spec = _spec(name, [c for c in numeric_columns(rows, {cf.KEY, "SK_ID_PREV"})])
    return spec, rollup_state(cf.installment_payment_gaps(rows) if name == "installments_payments" else rows, spec)


def _stored_states(spark: SparkSession, version: str) -> dict[str, tuple[RollupSpec, DataFrame]]:
    found = {}
    for name in DELIVERED:
        state = spark.read.parquet(f"{version}/{name}")
        found[name] = _spec(name, [c[2:] for c in state.columns if c.startswith("s_")]), state
    return found


def _delivered_blocks(bureau: DataFrame, states: dict[str, tuple[RollupSpec, DataFrame]]) -> list[FeatureFrame]:
    """The feature blocks that monthly deliveries can change."""
    made = {name: state_features(state, spec, f"{name[0]}_") for name, (spec, state) in states.items()}
    return [cf.credits_per_applicant(bureau, made.pop("bureau_balance")), *made.values()]


def _write_version(spark: SparkSession, tables_dir: str, root: str, states: dict, deliveries: list[str]) -> str:
    """Write states, the feature table made from them and, last, the list of deliveries."""
    _, version = next_numbered_dir(spark, root, prefix="v")
    for name, (_, state) in states.items():
        state.write.parquet(f"{version}/{name}")
    stored = _stored_states(spark, version)
    apps, _ = cf.application_features(spark, tables_dir)
    bureau = read_table(spark, tables_dir, "bureau")
    blocks = _delivered_blocks(bureau, stored)
    df, features = apps.df, list(apps.features)
    for block in [*blocks, cf.previous_application_features(spark, tables_dir)]:
        df, features = df.join(block.df, cf.KEY, "left"), features + block.features
    df.write.parquet(f"{version}/features")
    spark.createDataFrame(features, "feature STRING, column STRING").coalesce(1).write.parquet(f"{version}/feature_names")
    spark.createDataFrame([(d,) for d in deliveries], "delivery STRING").coalesce(1).write.parquet(f"{version}/deliveries")
    return version


def latest_version(spark: SparkSession, root: str) -> str | None:
    """The newest complete version of the store."""
    done = [v for v in list_dir(spark, root) if path_exists(spark, f"{root}/{v}/deliveries/_SUCCESS")]
    return f"{root}/{max(done, key=lambda v: int(v[1:]))}" if done else None


def stored_features(spark: SparkSession, root: str) -> DataFrame:
    """The current feature table in long form: SK_ID_CURR, TARGET, feature, value."""
    version = latest_version(spark, root)
    names = [tuple(r) for r in spark.read.parquet(f"{version}/feature_names").collect()]
    return to_long(spark.read.parquet(f"{version}/features"), [cf.KEY, cf.LABEL], names)


def start_feature_store(spark: SparkSession, tables_dir: str, histories: dict[str, DataFrame], root: str,
                        delivery: str) -> str:
    """Build the feature table from a first delivery of the four monthly tables.

    Applications, bureau credits and previous applications are read from ``tables_dir``.
    """
    return _write_version(spark, tables_dir, root, {n: _state_of(n, histories[n]) for n in DELIVERED}, [delivery])


def refresh_feature_store(spark: SparkSession, tables_dir: str, histories: dict[str, DataFrame], root: str,
                          delivery: str) -> DataFrame:
    """Add a delivery to the stored table; return (and write) one row per feature value that changed.

    A feature that a table lacks counts as null there. A delivery that the table already contains changes nothing.
    """
    before = latest_version(spark, root)
    deliveries = [r["delivery"] for r in spark.read.parquet(f"{before}/deliveries").collect()]
    if delivery in deliveries:
        return spark.createDataFrame([], CHANGES)
    old, merged = _stored_states(spark, before), {}
    for name, (spec, state) in old.items():
        _, more = _state_of(name, histories[name])
        merged[name] = spec, merged_state(state, more, spec)
    after = _write_version(spark, tables_dir, root, merged, [*deliveries, delivery])
    changed = _changes(spark, before, after)
    changed.write.parquet(f"{after}/changes")
    return spark.read.schema(CHANGES).parquet(f"{after}/changes")


def _changes(spark: SparkSession, before: str, after: str) -> DataFrame:
    """Differing values of two versions of the table, compared side by side in one join."""
    sides = []
    for prefix, version in (("o", before), ("n", after)):
        names = {r["feature"]: r["column"] for r in spark.read.parquet(f"{version}/feature_names").collect()}
        columns = {f: f"{prefix}{i}" for i, f in enumerate(names)}
        sides.append((columns, spark.read.parquet(f"{version}/features").select(
            cf.KEY, *[col(names[f]).cast("double").alias(c) for f, c in columns.items()])))
    (old, left), (new, right) = sides
    none = F.lit(None).cast("double")
    values = F.array(*[F.struct(F.lit(f).alias("feature"), (F.col(old[f]) if f in old else none).alias("old_value"),
                                (F.col(new[f]) if f in new else none).alias("new_value")) for f in old | new])
    a, b = F.col("old_value"), F.col("new_value")
    infinite = (F.abs(a) == POS_INF) | (F.abs(b) == POS_INF)
    differs = (a != b) & (infinite | (F.abs(a - b) > TOLERANCE * F.greatest(F.lit(1.0), F.abs(b))))
    return left.join(right, cf.KEY, "full").select(cf.KEY, F.inline(values)).where(
        (a.isNull() != b.isNull()) | F.coalesce(differs, F.lit(False)))
