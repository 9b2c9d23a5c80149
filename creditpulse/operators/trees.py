"""Many decision trees grown together on binned rows.

A forest, or all the forests of a parameter search, is one set of *bags* (the rows that a tree learns from) and
*growths* (the settings a tree is grown by). Whether a row is in a bag follows from arithmetic on its number, so no
copy of a row is stored per tree. The work is split by the number of rows at a node:

1. Nodes with more rows than one task should hold are split level by level: every partition counts its rows per
   (tree, node, feature, bin), Spark adds the counts, and the best split of each node returns to the driver.
2. The rows of every smaller node are sent to one task, which grows all that is below, for all growths of that bag.

Both ways choose splits by the same function from the same whole-number sums, so the trees do not depend on where
the border lies or how the rows are partitioned. Nodes are numbered as in a heap: 1 is the root, and 2i and 2i + 1
are the children of i.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_BINS = 32
GROUP_CELLS = 16_000_000  # feature values of the rows that one task takes over
PASS_CELLS = 8_000_000  # counters that one partition holds in a pass over the large nodes
BLOCK_CELLS = 2_000_000  # counters that a task fills at once while it grows small nodes
LAMBDA = 1.0  # ridge on the leaf values of boosted trees
GRADIENT_UNIT = 2.0 ** 20  # gradients are summed as whole numbers of this fraction, so order does not matter

NODE_SCHEMA = ("bag INT, growth INT, node BIGINT, feature INT, bin INT, threshold DOUBLE, cover DOUBLE, value DOUBLE, "
               "gain DOUBLE")


@dataclass(frozen=True)
class Growth:
    """How one tree is grown. ``impurity`` is gini, entropy or, for boosted trees, gradient."""

    max_depth: int = 15
    min_leaf: int = 4
    min_split: int = 10
    features: int | None = None  # features tried, drawn anew for every node; None: all
    features_per_tree: bool = False  # draw them once for the whole tree instead
    impurity: str = "gini"
    min_gain: float = 0.0
    class_weights: bool = False  # weigh the classes of each bag n / (2 x class count)
    left_out: tuple[int, ...] = ()  # features that are never split on


@dataclass(frozen=True)
class Draw:
    """Which rows a bag holds, and how often, from each row's label (0 or 1) and its random rank within the label.

    ``balanced`` bags hold the same number of rows of both labels: ``share`` of the rarer one. ``subsample`` bags hold
    ``share`` of each label. ``bootstrap`` bags hold every row a Poisson(1) number of times. With ``folds`` above 1,
    bag b leaves out the rows of fold b % folds, where a row's fold is its rank % folds.
    """

    kind: str
    counts: tuple[int, int]
    share: float = 1.0
    seed: int = 42
    folds: int = 1

    def _fold_counts(self, fold: int) -> list[int]:
        return [n - (n - fold + self.folds - 1) // self.folds if self.folds > 1 else n for n in self.counts]

    def quotas(self, bag: int) -> list[int]:
        """Rows of each label in a bag drawn without replacement."""
        counts = self._fold_counts(bag % self.folds)
        if self.kind == "balanced" and min(counts) > 0:
            counts = [min(counts)] * 2
        return [int(np.ceil(n * self.share)) for n in counts]

    def expected_rows(self, bag: int) -> int:
        return sum(self._fold_counts(bag % self.folds) if self.kind == "bootstrap" else self.quotas(bag))

    def times(self, bag: int, label: np.ndarray, rank: np.ndarray) -> np.ndarray:
        """How often the bag holds each row."""
        fold = bag % self.folds
        inside = rank % self.folds != fold if self.folds > 1 else np.ones(len(rank), bool)
        if self.kind == "bootstrap":
            uniform = _hash(_hash(rank * 2 + label, self.seed), bag) / 2.0 ** 64
            return np.where(inside, np.searchsorted(_POISSON, uniform, side="right"), 0)
        place = rank - (rank - fold + self.folds - 1) // self.folds if self.folds > 1 else rank
        out = np.zeros(len(rank), np.int64)
        for value, (n, quota) in enumerate(zip(self._fold_counts(fold), self.quotas(bag), strict=True)):
            if n == 0:
                continue
            # Ranks are in random order, so the places that a*i + b maps below the quota are a random set of that size.
            rng = np.random.default_rng([self.seed, bag, value])
            a = int(rng.integers(1, n + 1))
            while np.gcd(a, n) != 1:
                a = int(rng.integers(1, n + 1))
            mine = inside & (label == value)
            out[mine] = (place[mine] * a + int(rng.integers(n))) % n < quota
        return out


_POISSON = np.cumsum(np.exp(-1.0) / np.cumprod(np.concatenate([[1.0], np.arange(1.0, 12.0)])))


def _hash(values: np.ndarray, salt: int) -> np.ndarray:
    """Well-mixed unsigned 64-bit numbers (the finaliser of splitmix64)."""
    with np.errstate(over="ignore"):
        x = np.asarray(values).astype(np.uint64) + np.uint64((int(salt) * 0x9E3779B97F4A7C15 + 0x632BE59BD9B4E019) % 2**64)
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return x ^ (x >> np.uint64(31))


# --------------------------------------------------------------------------- binning

def bin_edges(df: DataFrame, features: str = "features", bins: int = MAX_BINS) -> list[np.ndarray]:
    """Ascending cut values of each element of an array column: its minimum and its quantiles."""
    shares = [i / bins for i in range(bins - 1)]
    cuts = (df.select(F.posexplode(features).alias("feature", "value")).groupBy("feature")
            .agg(F.percentile_approx("value", shares, 10_000).alias("cuts")).collect())
    found = {r["feature"]: np.unique(np.asarray(r["cuts"], float)) for r in cuts}
    return [found[i] for i in range(len(found))]


def _bins_of(edges: list[np.ndarray]) -> int:
    return max(2, 1 + max(len(e) for e in edges))


def to_bins(x: np.ndarray, edges: list[np.ndarray]) -> np.ndarray:
    """Bin of every value: the number of cuts below it, so that ``bin <= b`` means ``value <= cut b``."""
    return np.column_stack([np.searchsorted(e, x[:, i], side="left") for i, e in enumerate(edges)]).astype(np.uint8)


def binned_rows(df: DataFrame, edges: list[np.ndarray], carry: list[str]) -> DataFrame:
    """``carry`` columns and ``bins``, one byte per feature of the array column ``features``."""
    def convert(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            if len(pdf):
                bins = to_bins(np.stack(pdf.pop("features").to_numpy()), edges)
                yield pdf.assign(bins=[row.tobytes() for row in bins])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.select(*carry).schema)
    return df.select(*carry, "features").mapInPandas(convert, f"{schema}, bins BINARY")


def unpack(bins: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(bins), np.uint8).reshape(len(bins), -1)


# --------------------------------------------------------------------------- choosing splits

@dataclass
class _Open:
    """Nodes that may still be split: one array element per node."""

    growth: np.ndarray
    node: np.ndarray
    weight: np.ndarray  # class weights of the node's tree, one row per node

    def take(self, which: np.ndarray) -> _Open:
        return _Open(self.growth[which], self.node[which], self.weight[which])


def _depth(node: np.ndarray) -> np.ndarray:
    return np.frexp(node.astype(float))[1] - 1


def _mass(a: np.ndarray, b: np.ndarray, impurity: str) -> np.ndarray:
    """Impurity times weight of a set with class weights ``a`` and ``b``."""
    total = a + b
    if impurity == "gini":
        return 2 * a * b / np.maximum(total, 1e-300)
    return sum(sign * x * np.log(np.maximum(x, 1e-300)) for sign, x in ((1, total), (-1, a), (-1, b)))


def _gain(left: np.ndarray, total: np.ndarray, weight: np.ndarray, impurity: str) -> np.ndarray:
    right = total - left
    if impurity == "gradient":
        def score(s: np.ndarray) -> np.ndarray:
            return (s[..., 1] / GRADIENT_UNIT) ** 2 / (s[..., 2] / GRADIENT_UNIT + LAMBDA)
        return score(left) + score(right) - score(total)
    parts = [_mass(*np.moveaxis(s * weight, -1, 0), impurity) for s in (total, left, right)]
    return parts[0] - parts[1] - parts[2]


def _rows_of(stats: np.ndarray, growths: list[Growth]) -> np.ndarray:
    return stats[..., 0] if growths[0].impurity == "gradient" else stats.sum(-1)


def _candidates(growth: Growth, bag: int, node: np.ndarray, width: int, seed: int) -> np.ndarray:
    """Which features each node may be split on."""
    allowed = ~np.isin(np.arange(width), growth.left_out)
    if growth.features is None or growth.features >= allowed.sum():
        return np.tile(allowed, (len(node), 1))
    node = np.ones_like(node) if growth.features_per_tree else node
    key = _hash(_hash(node, seed)[:, None] + np.arange(width, dtype=np.uint64), bag)
    key[:, ~allowed] = np.iinfo(np.uint64).max
    return (key.argsort(1).argsort(1) < max(1, growth.features)) & allowed


def best_splits(hist: np.ndarray, nodes: _Open, growths: list[Growth], bag: int, seed: int,
                tried: np.ndarray | None = None) -> tuple[np.ndarray, ...]:
    """Feature (-1: stays a leaf), bin and gain of every node from its sums per (feature, bin).

    ``hist`` holds all features, or those that ``tried`` names for each node. The largest gain wins; ties go to the first
    feature, then the lowest bin.
    """
    slots, width, bins, _ = hist.shape
    left = hist.cumsum(2)[:, :, :-1]
    total = hist[:, :1].sum(2, keepdims=True)
    feature, cut, gain = np.full(slots, -1), np.zeros(slots, int), np.zeros(slots)
    for g in np.unique(nodes.growth):
        growth, mine = growths[g], np.flatnonzero(nodes.growth == g)
        rows_left, rows = _rows_of(left[mine], growths), _rows_of(total[mine], growths)
        ok = (rows_left >= growth.min_leaf) & (rows - rows_left >= growth.min_leaf)
        if tried is None:
            ok &= _candidates(growth, bag, nodes.node[mine], width, seed)[:, :, None]
        gains = _gain(left[mine], total[mine], nodes.weight[mine][:, None, None], growth.impurity)
        gains = np.where(ok, gains, -np.inf).reshape(len(mine), -1)
        at = gains.argmax(1)
        best = gains[np.arange(len(mine)), at]
        good = best > max(growth.min_gain, 1e-9)
        best_feature = at // (bins - 1) if tried is None else tried[mine, at // (bins - 1)]
        feature[mine] = np.where(good, best_feature, -1)
        cut[mine], gain[mine] = at % (bins - 1), np.where(good, best, 0.0)
    return feature, cut, gain


def _splittable(total: np.ndarray, nodes: _Open, growths: list[Growth]) -> np.ndarray:
    rows = _rows_of(total, growths)
    least = np.array([max(g.min_split, 2 * g.min_leaf, 2) for g in growths])[nodes.growth]
    deepest = np.array([g.max_depth for g in growths])[nodes.growth]
    mixed = np.ones(len(rows), bool) if growths[0].impurity == "gradient" else (total > 0).all(-1)
    return (rows >= least) & (_depth(nodes.node) < deepest) & mixed


def _class_weights(total: np.ndarray, growth: Growth) -> np.ndarray:
    if not growth.class_weights:
        return np.ones(total.shape[-1])
    return total.sum() / (2 * np.maximum(total, 1))


def _cover_and_value(total: np.ndarray, nodes: _Open, growths: list[Growth]) -> tuple[np.ndarray, np.ndarray]:
    if growths[0].impurity == "gradient":
        return total[:, 0], -total[:, 1] / (total[:, 2] + LAMBDA * GRADIENT_UNIT)
    weighted = total * nodes.weight
    cover = weighted.sum(1)
    return cover, weighted[:, 1] / np.maximum(cover, 1e-300)


# --------------------------------------------------------------------------- small nodes: one task each

def _histogram(bins: np.ndarray, slot: np.ndarray, stats: np.ndarray, slots: int, num_bins: int) -> np.ndarray:
    """Sums of ``stats`` per (slot, feature, bin)."""
    width = bins.shape[1]
    out = np.zeros((stats.shape[1], slots * width * num_bins))
    step = max(1, BLOCK_CELLS // width)
    for i in range(0, len(slot), step):
        cell = (slot[i:i + step, None] * width + np.arange(width)) * num_bins + bins[i:i + step]
        for k in range(stats.shape[1]):
            some = np.flatnonzero(stats[i:i + step, k])
            amount = stats[i + some, k]
            out[k] += np.bincount((cell if len(some) == len(cell) else cell[some]).ravel(),
                                  None if (amount == 1).all() else np.repeat(amount, width), out.shape[1])
    return np.moveaxis(out.reshape(-1, slots, width, num_bins), 0, -1)


def grow_in_task(bins: np.ndarray, stats: np.ndarray, start: _Open, growths: list[Growth], bag: int, seed: int,
                 num_bins: int) -> list[tuple[np.ndarray, ...]]:
    """All nodes from ``start`` downwards; every starting node holds all the given rows."""
    found = []
    together = max(1, GROUP_CELLS // max(1, bins.size))
    alike: dict[tuple, list[int]] = {}  # starting nodes whose growths draw their features alike
    for i, g in enumerate(start.growth):
        alike.setdefault((growths[g].features, growths[g].features_per_tree, growths[g].left_out), []).append(i)
    for part in [same[i:i + together] for same in alike.values() for i in range(0, len(same), together)]:
        nodes, drawing = start.take(np.array(part)), growths[start.growth[part[0]]]
        tried_of = min(drawing.features or bins.shape[1], bins.shape[1] - len(set(drawing.left_out)))
        row = np.tile(np.arange(len(bins)), len(nodes.node))
        slot = np.repeat(np.arange(len(nodes.node)), len(bins))
        while len(nodes.node):
            total = np.stack([np.bincount(slot, stats[row, k], len(nodes.node)) for k in range(stats.shape[1])], 1)
            feature, cut = np.full(len(nodes.node), -1), np.zeros(len(nodes.node), int)
            gain = np.zeros(len(nodes.node))
            open_slots = np.flatnonzero(_splittable(total, nodes, growths))
            number = np.full(len(nodes.node), -1)
            number[open_slots] = np.arange(len(open_slots))
            keep = number[slot] >= 0
            row, slot = row[keep], slot[keep]
            order = number[slot].argsort(kind="stable")
            row, slot = row[order], slot[order]
            block = max(1, BLOCK_CELLS // (max(1, tried_of) * num_bins))
            for b in range(0, len(open_slots), block):
                part = open_slots[b:b + block]
                lo, hi = np.searchsorted(number[slot], [b, b + len(part)])
                inside, here, tried = row[lo:hi], number[slot[lo:hi]] - b, None
                if 0 < tried_of < bins.shape[1]:  # only the features that a node may be split on are counted
                    tried = np.nonzero(_candidates(drawing, bag, nodes.node[part], bins.shape[1], seed))[1]
                    tried = tried.reshape(len(part), -1)
                seen = bins[inside] if tried is None else bins[inside[:, None], tried[here]]
                hist = _histogram(seen, here, stats[inside], len(part), num_bins)
                feature[part], cut[part], gain[part] = best_splits(hist, nodes.take(part), growths, bag, seed, tried)
            found.append((nodes.growth, nodes.node, feature, cut, *_cover_and_value(total, nodes, growths), gain))
            split = np.flatnonzero(feature >= 0)
            number = np.full(len(nodes.node), -1)
            number[split] = np.arange(len(split))
            keep = number[slot] >= 0
            row, slot = row[keep], slot[keep]
            goes_right = bins[row, feature[slot]] > cut[slot]
            parents = nodes.take(np.repeat(split, 2))
            nodes = _Open(parents.growth, parents.node * 2 + np.tile([0, 1], len(split)), parents.weight)
            slot = number[slot] * 2 + goes_right
    return found


# --------------------------------------------------------------------------- growing over a table

def _reached(bins: np.ndarray, splits: dict[int, tuple[int, int]]) -> np.ndarray:
    """The node that each row has reached below the splits made so far."""
    node = np.ones(len(bins), np.int64)
    for parent in sorted(splits):
        here = node == parent
        feature, cut = splits[parent]
        node[here] = parent * 2 + (bins[here, feature] > cut)
    return node


Stats = Callable[[np.ndarray, np.ndarray], np.ndarray]


def class_stats(label: np.ndarray, bins: np.ndarray) -> np.ndarray:
    """What a classification tree sums: rows of label 0 and of label 1."""
    return np.stack([label == 0, label == 1], 1).astype(float)


def grow_trees(rows: DataFrame, bags: dict[int, list[int]], growths: list[Growth], draw: Draw,
               edges: list[np.ndarray], stats: Stats = class_stats, group_cells: int = GROUP_CELLS) -> DataFrame:
    """Grow one tree for every bag and each of its growths; one result row per node (:data:`NODE_SCHEMA`).

    ``rows`` holds ``label`` (0 or 1), ``rank`` (0-based, in random order within the label) and ``bins``.
    A leaf has feature -1. ``value`` is the weighted share of label 1, or the leaf value of a boosted tree.
    """
    width, num_bins = len(edges), _bins_of(edges)
    limit = max(1, group_cells // width)
    rows = rows.select("label", "rank", "bins")
    small: list[tuple[int, list[int], int]] = []  # bag, growths, node
    large: list[tuple[int, int, int]] = []  # bag, growth, node
    for bag, wanted in bags.items():
        if draw.expected_rows(bag) <= limit:
            small.append((bag, wanted, 1))
        else:
            large += [(bag, g, 1) for g in wanted]
    splits: dict[tuple[int, int], dict[int, tuple[int, int]]] = {}
    weights: dict[tuple[int, int], np.ndarray] = {}
    done: list[tuple] = []
    while large:
        level, large = large, []
        for bag, growth, node, total, feature, cut, gain, left in _split_large(rows, level, growths, draw, stats, splits,
                                                                               weights, width, num_bins):
            at = _Open(np.array([growth]), np.array([node]), weights[bag, growth][None])
            cover, value = _cover_and_value(total[None], at, growths)
            threshold = float(edges[feature][cut]) if feature >= 0 else None
            done.append((bag, growth, node, feature, cut, threshold, float(cover[0]), float(value[0]), gain))
            if feature < 0:
                continue
            splits.setdefault((bag, growth), {})[node] = (feature, cut)
            for child, part in ((node * 2, left), (node * 2 + 1, total - left)):
                if _rows_of(part, growths) > limit:
                    large.append((bag, growth, child))
                else:
                    small.append((bag, [growth], child))
    nodes = _grow_small(rows, small, growths, draw, stats, splits, weights, edges)
    return nodes.unionByName(rows.sparkSession.createDataFrame(done, NODE_SCHEMA)) if done else nodes


def _split_large(rows: DataFrame, level: list[tuple[int, int, int]], growths: list[Growth], draw: Draw, stats: Stats,
                 splits: dict, weights: dict, width: int, num_bins: int) -> Iterator[tuple]:
    """Best split of every listed node from counts over the whole table, a bounded number of nodes a pass."""
    step = max(1, PASS_CELLS // (width * num_bins))
    kinds = 3 if growths[0].impurity == "gradient" else 2
    sums = [f"s{k}" for k in range(kinds)]
    for first in range(0, len(level), step):
        part = level[first:first + step]
        trees: dict[tuple[int, int], dict[int, int]] = {}
        for slot, (bag, growth, node) in enumerate(part):
            trees.setdefault((bag, growth), {})[node] = slot
        routes = {tree: splits.get(tree, {}) for tree in trees}

        def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            hist = np.zeros((len(part), width, num_bins, kinds))
            for pdf in batches:
                if pdf.empty:
                    continue
                label, rank, bins = pdf["label"].to_numpy(), pdf["rank"].to_numpy(), unpack(pdf["bins"])
                base = stats(label, bins)
                for (bag, growth), slots in trees.items():
                    times = draw.times(bag, label, rank)
                    reached = _reached(bins, routes[bag, growth])
                    for node, slot in slots.items():
                        here = np.flatnonzero((reached == node) & (times > 0))
                        hist[slot] += _histogram(bins[here], np.zeros(len(here), int), base[here] * times[here, None],
                                                 1, num_bins)[0]
            slot, feature, cut = np.nonzero(hist.any(-1))
            yield pd.DataFrame({"slot": slot, "feature": feature, "bin": cut}
                               | {s: hist[slot, feature, cut, k] for k, s in enumerate(sums)})

        cells = (rows.mapInPandas(count, "slot INT, feature INT, bin INT, " + ", ".join(f"{s} DOUBLE" for s in sums))
                 .groupBy("slot", "feature", "bin").agg(*[F.sum(s).alias(s) for s in sums]))
        known = {tree: weights[tree] for tree in trees if tree in weights}

        def choose(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
            bag, growth, node = part[key[0]]
            hist = np.zeros((1, width, num_bins, kinds))
            hist[0, pdf["feature"], pdf["bin"]] = pdf[sums].to_numpy()
            total = hist[0, 0].sum(0)
            weight = known.get((bag, growth))
            weight = _class_weights(total, growths[growth]) if weight is None else weight
            at = _Open(np.array([growth]), np.array([node]), weight[None])
            feature, cut, gain = [-1], [0], [0.0]
            if _splittable(total[None], at, growths)[0]:
                feature, cut, gain = best_splits(hist, at, growths, bag, draw.seed)
            left = hist[0, feature[0], :cut[0] + 1].sum(0) if feature[0] >= 0 else total
            return pd.DataFrame({"slot": [key[0]], "total": [total], "feature": [int(feature[0])], "bin": [int(cut[0])],
                                 "gain": [float(gain[0])], "left": [left], "weight": [weight]})

        chosen = cells.groupBy("slot").applyInPandas(
            choose, "slot INT, total ARRAY<DOUBLE>, feature INT, bin INT, gain DOUBLE, left ARRAY<DOUBLE>, "
                    "weight ARRAY<DOUBLE>")
        for r in chosen.collect():
            bag, growth, node = part[r["slot"]]
            weights[bag, growth] = np.array(r["weight"])
            yield bag, growth, node, np.array(r["total"]), r["feature"], r["bin"], r["gain"], np.array(r["left"])


def _grow_small(rows: DataFrame, small: list[tuple[int, list[int], int]], growths: list[Growth], draw: Draw,
                stats: Stats, splits: dict, weights: dict, edges: list[np.ndarray]) -> DataFrame:
    """Send the rows of every listed node to one task each and grow all that is below."""
    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            if pdf.empty:
                continue
            label, rank, bins = pdf["label"].to_numpy(), pdf["rank"].to_numpy(), unpack(pdf["bins"])
            base = stats(label, bins)
            out, held, drawn, tree, reached = [], 0, None, None, None
            for start, (bag, wanted, node) in enumerate(small):
                if bag != drawn:
                    times, drawn = draw.times(bag, label, rank), bag
                here = times > 0
                if node > 1:
                    if tree != (bag, wanted[0]):
                        tree = (bag, wanted[0])
                        reached = _reached(bins, splits[tree])
                    here &= reached == node
                here = np.flatnonzero(here)
                if len(here):
                    out.append((start, bins[here].tobytes(), (base[here] * times[here, None]).tobytes()))
                    held += len(here) * bins.shape[1]
                if held > BLOCK_CELLS * 8:
                    yield pd.DataFrame(out, columns=["start", "bins", "stats"])
                    out, held = [], 0
            if out:
                yield pd.DataFrame(out, columns=["start", "bins", "stats"])

    kinds = 3 if growths[0].impurity == "gradient" else 2
    num_bins = _bins_of(edges)
    cuts = np.full((len(edges), num_bins), np.nan)
    for i, e in enumerate(edges):
        cuts[i, :len(e)] = e

    def grow(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        bag, wanted, node = small[key[0]]
        own = np.frombuffer(b"".join(pdf["stats"]), float).reshape(-1, kinds)
        bins = np.frombuffer(b"".join(pdf["bins"]), np.uint8).reshape(len(own), -1)
        total = own.sum(0)
        weight = [weights[bag, g] if (bag, g) in weights else _class_weights(total, growths[g]) for g in wanted]
        start = _Open(np.array(wanted), np.full(len(wanted), node, np.int64), np.array(weight))
        found = grow_in_task(bins, own, start, growths, bag, draw.seed, num_bins)
        columns = [np.concatenate(c) for c in zip(*found, strict=True)]
        names = ["growth", "node", "feature", "bin", "cover", "value", "gain"]
        nodes = pd.DataFrame({"bag": bag} | dict(zip(names, columns, strict=True)))
        threshold = np.where(nodes["feature"] >= 0, cuts[nodes["feature"], nodes["bin"]], np.nan)
        nodes.insert(5, "threshold", pd.array(threshold, "Float64"))
        return nodes

    # The groups are few and small but costly, so they are dealt over all cores whatever their size.
    tasks = max(1, min(len(small), 4 * rows.sparkSession.sparkContext.defaultParallelism))
    sent = rows.mapInPandas(send, "start INT, bins BINARY, stats BINARY").repartition(tasks, "start")
    return sent.groupBy("start").applyInPandas(grow, NODE_SCHEMA)


# --------------------------------------------------------------------------- walking trees

@dataclass
class TreeTable:
    """Nodes of many trees in flat arrays; ``root`` holds each tree's first node. Leaves point to themselves."""

    root: np.ndarray
    child: np.ndarray  # left and right child of every node, one after the other
    feature: np.ndarray
    cut: np.ndarray  # a bin or a value, as the trees are walked with
    value: np.ndarray
    depth: int

    @classmethod
    def build(cls, nodes: pd.DataFrame, tree: list[str], cut: str) -> tuple[TreeTable, pd.DataFrame]:
        """The flat trees and the key of each, in the same order."""
        nodes = nodes.sort_values([*tree, "node"], ignore_index=True)
        node, feature = nodes["node"].to_numpy(), nodes["feature"].to_numpy()
        child = np.repeat(np.arange(len(nodes)), 2)
        # In this order, the nodes below a root come in pairs, in the order of their parents.
        child.reshape(-1, 2)[feature >= 0] = np.flatnonzero(node > 1).reshape(-1, 2)
        root = np.flatnonzero(node == 1)
        depth = int(_depth(node).max()) if len(node) else 0
        return (cls(root, child, np.maximum(feature, 0).astype(np.int64), nodes[cut].fillna(0).to_numpy(),
                    nodes["value"].to_numpy(), depth), nodes.loc[root, tree])

    def values(self, x: np.ndarray, trees: np.ndarray | None = None, depths: tuple[int, ...] = ()) -> list[np.ndarray]:
        """Values that the rows of ``x`` reach in each tree: one (row, tree) array per depth, or one at the leaves."""
        root = self.root if trees is None else self.root[trees]
        at = np.tile(root, (len(x), 1))
        cells, start = np.ascontiguousarray(x).ravel(), (np.arange(len(x)) * x.shape[1])[:, None]
        found = {}
        for depth in range(self.depth):
            if depth in depths:
                found[depth] = self.value.take(at)
            stays_left = cells.take(start + self.feature.take(at)) <= self.cut.take(at)
            at = self.child.take(2 * at + ~stays_left)
        leaves = self.value.take(at)
        return [found.get(d, leaves) for d in depths] if depths else [leaves]
