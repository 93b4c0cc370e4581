"""Exact precision-recall and ROC curves, ROC-AUC, average precision and threshold metrics.

Everything reads one *count curve*: per group (model version) and distinct
score s, the rows scoring exactly s (pos, neg) and the rows scoring at or above
s (tp, fp).  A global window ordered by score would send each group to one
task, so the cumulative counts are built as a two-level prefix sum:

1. distinct scores are aggregated per group (map-side combine);
2. each score gets an order-preserving bucket: a coarse bucket from
   approximate quantiles of the group's distinct scores (balanced), refined
   into equal-width sub-buckets of the coarse range (constant cost per row);
3. bucket totals, a table of at most groups x buckets rows, are prefix-summed
   and broadcast back;
4. a window inside each bucket finishes the cumulative sum.

Buckets affect only the balance of the work, never the answer: all counts are
integers, so the result equals a global sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FINE_BUCKETS = 16


def score_points(scored: DataFrame, group: str = "ModelVersion", score: str = "Score", label: str = "IsFraud") -> DataFrame:
    """Per group and distinct score: pos and neg."""
    return scored.groupBy(group, score).agg(
        F.sum(F.when(F.col(label) == 1, 1).otherwise(0)).cast("long").alias("pos"),
        F.sum(F.when(F.col(label) == 0, 1).otherwise(0)).cast("long").alias("neg"),
    )


def _bucketed(points: DataFrame, group: str, score: str, coarse: int | None, fine: int) -> DataFrame:
    from payrisk.operators.ranks import default_coarse

    coarse = coarse or default_coarse(points.sparkSession)
    fractions = [i / coarse for i in range(1, coarse)]
    accuracy = max(10_000, 50 * coarse)
    bounds = points.groupBy(group).agg(
        F.percentile_approx(score, fractions, accuracy).alias("_bounds"),
        F.min(score).alias("_smin"),
        F.max(score).alias("_smax"),
    )
    # bounds: one small row per group (coarse - 1 doubles), broadcast by construction
    p = points.join(F.broadcast(bounds), group)
    s = F.col(score)
    b1 = F.size(F.filter(F.col("_bounds"), lambda b: b < s))
    edges = F.concat(F.array(F.col("_smin")), F.col("_bounds"), F.array(F.col("_smax")))
    lo = F.element_at(edges, b1 + 1)
    hi = F.element_at(edges, b1 + 2)
    frac = F.when(hi > lo, (s - lo) / (hi - lo)).otherwise(F.lit(0.0))
    b2 = F.least(F.greatest(F.floor(frac * F.lit(fine)), F.lit(0)), F.lit(fine - 1))
    return p.withColumn("_bucket", (b1 * F.lit(fine) + b2).cast("long")).drop("_bounds", "_smin", "_smax")


def count_curve(
    scored: DataFrame,
    group: str = "ModelVersion",
    score: str = "Score",
    label: str = "IsFraud",
    coarse: int | None = None,
    fine: int = FINE_BUCKETS,
) -> DataFrame:
    """One row per group and distinct score: pos, neg, tp, fp, P, N."""
    points = _bucketed(score_points(scored, group, score, label), group, score, coarse, fine)
    per_bucket = points.groupBy(group, "_bucket").agg(F.sum("pos").alias("_b_pos"), F.sum("neg").alias("_b_neg"))
    higher = Window.partitionBy(group).orderBy(F.col("_bucket").desc()).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(group)
    offsets = per_bucket.select(
        group,
        "_bucket",
        F.coalesce(F.sum("_b_pos").over(higher), F.lit(0)).alias("_o_pos"),
        F.coalesce(F.sum("_b_neg").over(higher), F.lit(0)).alias("_o_neg"),
        F.sum("_b_pos").over(whole).alias("P"),
        F.sum("_b_neg").over(whole).alias("N"),
    )
    # offsets: at most groups x coarse x fine rows
    joined = points.join(F.broadcast(offsets), [group, "_bucket"])
    within = Window.partitionBy(group, "_bucket").orderBy(F.col(score).desc()).rowsBetween(Window.unboundedPreceding, 0)
    return joined.select(
        group,
        F.col(score).alias("threshold"),
        "pos",
        "neg",
        (F.col("_o_pos") + F.sum("pos").over(within)).cast("long").alias("tp"),
        (F.col("_o_neg") + F.sum("neg").over(within)).cast("long").alias("fp"),
        F.col("P").cast("long").alias("P"),
        F.col("N").cast("long").alias("N"),
    )


def _ratio(num: Column, den: Column) -> Column:
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def precision_recall_curve(curve: DataFrame, group: str = "ModelVersion") -> DataFrame:
    return curve.select(
        group,
        "threshold",
        "tp",
        "fp",
        _ratio(F.col("tp"), F.col("tp") + F.col("fp")).alias("precision"),
        _ratio(F.col("tp"), F.col("P")).alias("recall"),
    )


def roc_curve(curve: DataFrame, group: str = "ModelVersion") -> DataFrame:
    pts = curve.select(
        group,
        "threshold",
        _ratio(F.col("fp"), F.col("N")).alias("fpr"),
        _ratio(F.col("tp"), F.col("P")).alias("tpr"),
    )
    origin = curve.select(group).distinct().select(
        group, F.lit(float("inf")).alias("threshold"), F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr")
    )
    return pts.unionByName(origin)


def summary(curve: DataFrame, group: str = "ModelVersion") -> DataFrame:
    """Per group: rows, positives, negatives, ROC-AUC (ties half) and step-wise average precision."""
    auc_terms = F.col("neg").cast("decimal(19,0)") * (F.lit(2) * F.col("tp") - F.col("pos")).cast("decimal(18,0)")
    ap_terms = F.col("pos").cast("double") * F.col("tp").cast("double") / (F.col("tp") + F.col("fp")).cast("double")
    agg = curve.groupBy(group).agg(
        F.sum(F.col("pos") + F.col("neg")).cast("long").alias("rows"),
        F.first("P").alias("positives"),
        F.first("N").alias("negatives"),
        F.sum(auc_terms.cast("decimal(38,0)")).alias("_auc2"),
        F.sum(F.when(F.col("pos") > 0, ap_terms).otherwise(F.lit(0.0))).alias("_ap"),
    )
    return agg.select(
        group,
        "rows",
        "positives",
        "negatives",
        F.when(
            (F.col("positives") > 0) & (F.col("negatives") > 0),
            F.col("_auc2").cast("double") / (F.lit(2.0) * F.col("positives").cast("double") * F.col("negatives").cast("double")),
        ).alias("roc_auc"),
        F.when(F.col("positives") > 0, F.col("_ap") / F.col("positives").cast("double")).alias("average_precision"),
    )


def confusion_at(scored: DataFrame, threshold: float | Column, group: str = "ModelVersion", score: str = "Score", label: str = "IsFraud") -> DataFrame:
    """Per group: tp, fp, fn, tn when flagging score >= threshold, and the rates derived from them."""
    t = threshold if isinstance(threshold, Column) else F.lit(float(threshold))
    flagged = F.col(score) >= t
    pos = F.col(label) == 1
    agg = scored.groupBy(group).agg(
        F.count_if(flagged & pos).alias("tp"),
        F.count_if(flagged & ~pos).alias("fp"),
        F.count_if(~flagged & pos).alias("fn"),
        F.count_if(~flagged & ~pos).alias("tn"),
    )
    return with_rates(agg)


def with_rates(df: DataFrame, prefix: str = "", suffix: str = "") -> DataFrame:
    tp, fp, fn, tn = (F.col(c).cast("double") for c in ("tp", "fp", "fn", "tn"))

    def zdiv(a: Column, b: Column) -> Column:
        return F.when(b != 0, a / b).otherwise(F.lit(0.0))

    return (
        df.withColumn(f"{prefix}precision{suffix}", zdiv(tp, tp + fp))
        .withColumn(f"{prefix}recall{suffix}", zdiv(tp, tp + fn))
        .withColumn(f"{prefix}f1{suffix}", zdiv(F.lit(2.0) * tp, F.lit(2.0) * tp + fp + fn))
        .withColumn(f"{prefix}positive_rate{suffix}", zdiv(tp + fp, tp + fp + fn + tn))
    )


def metrics_at_threshold(scored: DataFrame, curve: DataFrame, threshold: float, group: str = "ModelVersion") -> DataFrame:
    conf = confusion_at(scored, threshold, group)
    conf = conf.select(
        group,
        "tp",
        "fp",
        "fn",
        "tn",
        F.col("precision").alias("precision_at_threshold"),
        F.col("recall").alias("recall_at_threshold"),
        F.col("f1").alias("f1_at_threshold"),
        F.col("positive_rate").alias("positive_rate_at_threshold"),
    )
    summ = summary(curve, group).select(group, "roc_auc", "average_precision")
    return conf.join(summ, group).select(
        group,
        "tp",
        "fp",
        "fn",
        "tn",
        "roc_auc",
        "average_precision",
        "precision_at_threshold",
        "recall_at_threshold",
        "f1_at_threshold",
        "positive_rate_at_threshold",
    )


def grid_index(score: Column, steps: int = 100) -> Column:
    """The largest k in 0..steps with k / steps <= score (k / steps in double), -1 below 0."""
    k = F.floor(score * F.lit(float(steps))).cast("long")
    k = F.when((k + 1).cast("double") / F.lit(float(steps)) <= score, k + 1).otherwise(k)
    k = F.when(k.cast("double") / F.lit(float(steps)) > score, k - 1).otherwise(k)
    return F.least(F.greatest(k, F.lit(-1)), F.lit(steps))


def metrics_grid(scored: DataFrame, group: str = "ModelVersion", score: str = "Score", label: str = "IsFraud", steps: int = 100) -> DataFrame:
    """Confusion counts and rates at every threshold k / steps, k = 0..steps.

    Each row lands in the grid cell of the highest threshold it reaches; the
    cells (at most steps + 2 per group) are then accumulated from the top with
    a window over that small table.
    """
    cells = scored.groupBy(group, grid_index(F.col(score), steps).alias("k")).agg(
        F.count_if(F.col(label) == 1).alias("_pos"), F.count_if(F.col(label) == 0).alias("_neg")
    )
    grid = cells.select(group).distinct().select(group, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(steps).cast("long"))).alias("k"))
    totals = cells.groupBy(group).agg(F.sum("_pos").alias("_P"), F.sum("_neg").alias("_N"))
    from_top = Window.partitionBy(group).orderBy(F.col("k").desc()).rowsBetween(Window.unboundedPreceding, 0)
    reach = grid.join(cells, [group, "k"], "left").select(
        group,
        "k",
        F.sum(F.coalesce(F.col("_pos"), F.lit(0))).over(from_top).alias("tp"),
        F.sum(F.coalesce(F.col("_neg"), F.lit(0))).over(from_top).alias("fp"),
    )
    out = reach.join(totals, group).select(
        group,
        (F.col("k").cast("double") / F.lit(float(steps))).alias("threshold"),
        F.col("tp").cast("long").alias("tp"),
        F.col("fp").cast("long").alias("fp"),
        (F.col("_P") - F.col("tp")).cast("long").alias("fn"),
        (F.col("_N") - F.col("fp")).cast("long").alias("tn"),
    )
    return with_rates(out).select(group, "threshold", "tp", "fp", "fn", "tn", "precision", "recall", "f1", "positive_rate")
