"""Group outcomes by counting, calibration against pooling by hand, and twins of features."""

from __future__ import annotations

import random

import numpy as np
import pytest
from creditpulse.plans.fairness import group_outcomes
from creditpulse.plans.feature_pruning import keep_first, redundant_feature_pruning


def test_group_outcomes_equal_counting(spark):
    draw = random.Random(4)
    rows = [(draw.random() < 0.3, draw.random() < 0.5, draw.choice(["F", "M", "f", None]), draw.choice([20, 30]))
            for _ in range(300)]
    data = spark.createDataFrame([(int(d), r, g, a) for d, r, g, a in rows], "label int, refused boolean, sex string, age long")
    found = {(r["attribute"], r["group"]): r for r in group_outcomes(data, ["sex", "age"]).collect()}
    assert set(found) == {("sex", g) for g in ("F", "M", "f", None)} | {("age", "20"), ("age", "30")}
    for (attribute, group), row in found.items():
        mine = [(d, r) for d, r, g, a in rows if (g if attribute == "sex" else str(a)) == group]
        assert row["applications"] == len(mine) and row["defaults"] == sum(d for d, _ in mine)
        assert row["refused"] == sum(r for _, r in mine)
        assert row["missed"] == sum(d and not r for d, r in mine)
        assert row["wrongly_refused"] == sum(r and not d for d, r in mine)
        size, name = min((-f["applications"], n or "￿") for (a, n), f in found.items() if a == attribute)
        largest = found[attribute, None if name == "￿" else name]
        assert row["approval_ratio"] == pytest.approx(
            (1 - row["refused"] / len(mine)) / (1 - largest["refused"] / largest["applications"]))


def test_nobody_accepted_in_the_largest_group(spark):
    data = spark.createDataFrame([(1, True, "a"), (0, True, "a"), (0, False, "b")], "label int, refused boolean, g string")
    assert {r["approval_ratio"] for r in group_outcomes(data, ["g"]).collect()} == {None}


def pooled(points: list[tuple[float, int]]) -> dict[float, float]:
    """Rate of each score: neighbours are pooled until the rates never fall."""
    blocks: list[list] = []
    for score in sorted({s for s, _ in points}):
        labels = [y for s, y in points if s == score]
        blocks.append([sum(labels), len(labels), [score]])
        while len(blocks) > 1 and blocks[-2][0] / blocks[-2][1] >= blocks[-1][0] / blocks[-1][1]:
            total, size, scores = blocks.pop()
            blocks[-1] = [blocks[-1][0] + total, blocks[-1][1] + size, blocks[-1][2] + scores]
    return {s: total / size for total, size, scores in blocks for s in scores}


def test_a_twin_is_kept_and_chains_are_not_followed():
    nan = np.nan
    r = np.array([[1, .96, .5, nan, -.97], [.96, 1, .96, nan, .1], [.5, .96, 1, nan, .2], [nan] * 5, [-.97, .1, .2, nan, 1]])
    assert keep_first(["a", "b", "c", "d", "a "], {"d"}, r, 0.95) == [
        ("a", True, None, None), ("a ", False, "a", -0.97), ("b", False, "a", 0.96), ("c", True, None, None),
        ("d", False, None, None)]


def test_pruned_features_of_the_small_tables(spark, sf0001):
    found = redundant_feature_pruning(spark, sf0001).collect()
    kept = {r["feature"] for r in found if r["kept"]}
    assert len({r["feature"] for r in found}) == len(found) and 0 < len(kept) < len(found)
    assert all(r["twin"] in kept and r["twin"] < r["feature"] and abs(r["r"]) >= 0.95 for r in found if r["twin"])
