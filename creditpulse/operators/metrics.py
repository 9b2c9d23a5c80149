"""Binary classification metrics as DataFrame aggregations.

Class 1 (default) is the positive class. Every metric starts from one
aggregation of conditional counts, so evaluating a holdout of any size is a
single pass with partial aggregation; the area under the ROC curve counts
rows per distinct score and uses the distributed running totals of
:mod:`creditpulse.operators.ordered` instead of sorting all rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditpulse.functions.columns import col
from creditpulse.operators.ordered import running_totals


def confusion_matrix(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row: ``tp, fp, fn, tn``."""
    y, p = col(label), col(prediction)
    return df.agg(F.count_if((y == 1) & (p == 1)).alias("tp"),
                  F.count_if((y == 0) & (p == 1)).alias("fp"),
                  F.count_if((y == 1) & (p == 0)).alias("fn"),
                  F.count_if((y == 0) & (p == 0)).alias("tn"))


def _safe_div(a: F.Column, b: F.Column) -> F.Column:
    return F.when(b != 0, a / b).otherwise(F.lit(0.0))


def classification_report(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Precision, recall, F1 and support per class, macro and weighted."""
    cm = confusion_matrix(df, label, prediction)
    tp, fp, fn, tn = (F.col(c).cast("double") for c in ("tp", "fp", "fn", "tn"))
    rows = []
    per_class = {}
    for cls, (hit, wrong_pred, missed) in {"0": (tn, fn, fp), "1": (tp, fp, fn)}.items():
        precision = _safe_div(hit, hit + wrong_pred)
        recall = _safe_div(hit, hit + missed)
        f1 = _safe_div(2 * precision * recall, precision + recall)
        support = hit + missed
        per_class[cls] = (precision, recall, f1, support)
        rows.append(F.struct(F.lit(cls).alias("label"), precision.alias("precision"), recall.alias("recall"),
                             f1.alias("f1"), support.cast("long").alias("support")))
    total = tp + fp + fn + tn
    macro = [(per_class["0"][i] + per_class["1"][i]) / 2 for i in range(3)]
    weighted = [_safe_div(per_class["0"][i] * per_class["0"][3] + per_class["1"][i] * per_class["1"][3], total)
                for i in range(3)]
    for name, vals in (("macro", macro), ("weighted", weighted)):
        rows.append(F.struct(F.lit(name).alias("label"), vals[0].alias("precision"), vals[1].alias("recall"),
                             vals[2].alias("f1"), total.cast("long").alias("support")))
    return cm.select(F.inline(F.array(*rows)))


def fbeta_expression(beta: float, tp: F.Column, fp: F.Column, fn: F.Column) -> F.Column:
    b2 = float(beta) ** 2
    num = (1 + b2) * tp
    den = (1 + b2) * tp + b2 * fn + fp
    return F.when(den != 0, num / den).otherwise(F.lit(0.0))


def fbeta_scores(df: DataFrame, betas: tuple[float, ...] = (2.0, 0.7), label: str = "label",
                 prediction: str = "prediction") -> DataFrame:
    """F-beta of the positive class, one row per beta."""
    cm = confusion_matrix(df, label, prediction)
    tp, fp, fn = (F.col(c).cast("double") for c in ("tp", "fp", "fn"))
    rows = [F.struct(F.lit(float(b)).alias("beta"), fbeta_expression(b, tp, fp, fn).alias("fbeta")) for b in betas]
    return cm.select(F.inline(F.array(*rows)))


def roc_auc(df: DataFrame, label: str = "label", score: str = "score") -> DataFrame:
    """One row ``auc``: P(score of a positive > score of a negative), ties 1/2.

    Rows are reduced to counts per distinct score first; the number of
    negatives below each score comes from a distributed running total.
    Null when either class is absent.
    """
    counts = (df.where(col(label).isNotNull() & col(score).isNotNull())
              .groupBy(col(score).cast("double").alias("s"))
              .agg(F.count_if(col(label) == 1).alias("pos"), F.count_if(col(label) == 0).alias("neg")))
    scanned = running_totals(counts, [], ["s"], ["neg"])
    below = F.col("cum_neg") - F.col("neg")
    agg = scanned.agg(F.sum(F.col("pos") * (below + 0.5 * F.col("neg"))).alias("u"),
                      F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    return agg.select(F.when((F.col("P") > 0) & (F.col("N") > 0),
                             F.col("u") / (F.col("P").cast("double") * F.col("N"))).alias("auc"))


def business_cost(df: DataFrame, fn_cost: float = 10.0, fp_cost: float = 1.0, label: str = "label",
                  prediction: str = "prediction") -> DataFrame:
    """``fn_cost * FN + fp_cost * FP``, total and per row."""
    cm = confusion_matrix(df, label, prediction)
    rows = F.col("tp") + F.col("fp") + F.col("fn") + F.col("tn")
    cost = F.lit(float(fn_cost)) * F.col("fn") + F.lit(float(fp_cost)) * F.col("fp")
    return cm.select("fn", "fp", cost.alias("cost"),
                     F.when(rows > 0, cost / rows).alias("cost_per_row"))
