"""Feature frames: a keyed DataFrame plus the names of its feature columns.

Feature names come from the data (``ORGANIZATION_TYPE_Retail: type 4 ``,
``..._self-employed`` next to ``..._Self-employed``). Spark resolves column
names case-insensitively by default and treats dots as struct access, so the
frame stores every feature under a positional internal name and keeps the
verbatim name beside it. Long-form output attaches the verbatim names as
literals; wide output renames only at the very end.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditpulse.functions.columns import col


@dataclass
class FeatureFrame:
    """``df`` holds ``keys`` plus one internal column per feature."""

    df: DataFrame
    keys: list[str]
    features: list[tuple[str, str]] = field(default_factory=list)  # (name, internal column)
    carry: list[str] = field(default_factory=list)  # non-feature columns kept beside the keys

    @property
    def names(self) -> list[str]:
        return [name for name, _ in self.features]

    def internal(self, name: str) -> str:
        for feature, internal in self.features:
            if feature == name:
                return internal
        raise KeyError(name)

    def to_long(self, carry: list[str] | None = None, value_type: str = "double") -> DataFrame:
        """One row per key and feature: ``keys + carry + [feature, value]``."""
        ids = self.keys + [c for c in self.carry + list(carry or []) if c not in self.keys]
        return to_long(self.df, ids, self.features, value_type)

    def to_wide(self) -> DataFrame:
        """Keys plus one column per feature, named verbatim."""
        return self.df.select(*[col(k) for k in self.keys + self.carry],
                              *[col(internal).alias(name) for name, internal in self.features])


def to_long(df: DataFrame, id_cols: list[str], features: list[tuple[str, str]],
            value_type: str = "double") -> DataFrame:
    """Unpivot ``features`` (name, column) into ``feature``/``value`` rows.

    Uses ``inline(array(struct(...)))``: a single generator over each input
    row, planned as one narrow stage after whatever produced the frame.
    """
    if not features:
        schema = df.select(*[col(c) for c in id_cols]).schema
        spark = df.sparkSession
        return spark.createDataFrame([], schema.add("feature", "string").add("value", value_type))
    pairs = F.array(*[
        F.struct(F.lit(name).alias("feature"), col(internal).cast(value_type).alias("value"))
        for name, internal in features
    ])
    return df.select(*[col(c) for c in id_cols], F.inline(pairs))


def internal_names(prefix: str, count: int) -> list[str]:
    return [f"{prefix}{i:04d}" for i in range(count)]


def select_features(df: DataFrame, keys: list[str], named: list[tuple[str, Column]],
                    prefix: str) -> FeatureFrame:
    """Project ``keys`` plus named feature expressions into a FeatureFrame."""
    internals = internal_names(prefix, len(named))
    out = df.select(*[col(k) for k in keys],
                    *[expr.alias(internal) for (_, expr), internal in zip(named, internals)])
    return FeatureFrame(out, list(keys), [(name, internal) for (name, _), internal in zip(named, internals)])
