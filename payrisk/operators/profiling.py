"""Profiles of the transfer log and the ledger: sizes, rates, amounts, histograms, data quality.

All of these are aggregates with map-side combine; exact medians and top-k
use the bucketed rank operators in :mod:`payrisk.operators.ranks`.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payrisk import config
from payrisk.functions.scalars import amount_log1p, local_calendar, split_label
from payrisk.operators.history import amount_units
from payrisk.operators.ranks import exact_median


def _one_row_join(frames: list[DataFrame]) -> DataFrame:
    """Join one-row aggregates side by side (an equi-join on a constant key, broadcast)."""
    out = frames[0].withColumn("_one", F.lit(0))
    for f in frames[1:]:
        out = out.join(F.broadcast(f.withColumn("_one", F.lit(0))), "_one")
    return out.drop("_one")


def exact_mean(c: Column, amount_scale: int = 2) -> Column:
    """Mean of non-null amounts, summed exactly in whole cents (aggregate expression)."""
    return (F.sum(amount_units(c, amount_scale)).cast("double") / F.lit(float(10**amount_scale))) / F.count(c)


def class_distribution(transfers: DataFrame, label: str = "IsFraud") -> DataFrame:
    return transfers.groupBy(label).agg(F.count(F.lit(1)).cast("long").alias("n"))


def fraud_rate_by(transfers: DataFrame, field: str, name: str, time: str = "EventTime", label: str = "IsFraud") -> DataFrame:
    cal = local_calendar(F.col(time), transfers.schema[time].dataType)
    return (
        transfers.where(F.col(time).isNotNull())
        .groupBy(cal[field].alias(name))
        .agg(F.avg(F.col(label).cast("double")).alias("fraud_rate"))
    )


def amount_histogram_by_class(transfers: DataFrame, bins: int = config.HISTOGRAM_BINS, amount: str = "Amount", label: str = "IsFraud") -> DataFrame:
    """Density histogram of log(1 + amount) per class, each class over its own range; empty bins included."""
    v = transfers.select(F.col(label), amount_log1p(F.col(amount)).alias("_v")).where(F.col("_v").isNotNull())
    rng = v.groupBy(label).agg(F.min("_v").alias("_lo0"), F.max("_v").alias("_hi0"), F.count(F.lit(1)).alias("_nc"))
    same = F.col("_lo0") == F.col("_hi0")
    rng = rng.select(
        label,
        "_nc",
        F.when(same, F.col("_lo0") - 0.5).otherwise(F.col("_lo0")).alias("_lo"),
        F.when(same, F.col("_hi0") + 0.5).otherwise(F.col("_hi0")).alias("_hi"),
    ).withColumn("_w", (F.col("_hi") - F.col("_lo")) / F.lit(float(bins)))
    # rng: one row per class
    binned = v.join(F.broadcast(rng), label).select(
        label, F.least(F.floor((F.col("_v") - F.col("_lo")) / F.col("_w")), F.lit(bins - 1)).cast("int").alias("bin")
    )
    counts = binned.groupBy(label, "bin").agg(F.count(F.lit(1)).alias("n"))
    grid = rng.select(label, "_nc", "_lo", "_w", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    out = grid.join(counts, [label, "bin"], "left")
    n = F.coalesce(F.col("n"), F.lit(0)).cast("long")
    return out.select(
        label,
        F.col("bin").cast("int"),
        (F.col("_lo") + F.col("bin") * F.col("_w")).alias("lo"),
        (F.col("_lo") + (F.col("bin") + 1) * F.col("_w")).alias("hi"),
        n.alias("n"),
        (n / (F.col("_nc") * F.col("_w"))).alias("density"),
    )


def split_summary(transfers: DataFrame, periods: config.Periods = config.Periods(), time: str = "EventTime", label: str = "IsFraud") -> DataFrame:
    """Rows, frauds and rate for train, val and test; a split without rows still gets its row."""
    s = split_label(F.col(time), periods, transfers.schema[time].dataType)
    agg = transfers.groupBy(s.alias("split")).agg(F.count(F.lit(1)).alias("_rows"), F.sum(label).alias("_fraud"))
    names = transfers.sparkSession.createDataFrame([(x,) for x in config.MODEL_SPLITS], "split string")
    out = names.join(agg, "split", "left")
    rows = F.coalesce(F.col("_rows"), F.lit(0)).cast("long")
    fraud = F.coalesce(F.col("_fraud"), F.lit(0)).cast("long")
    return out.select("split", rows.alias("rows"), fraud.alias("fraud_count"), F.when(rows > 0, fraud / rows).alias("fraud_rate"))


def split_amount_summary(transfers: DataFrame, periods: config.Periods = config.Periods(), amount_scale: int = 2) -> DataFrame:
    s = split_label(F.col("EventTime"), periods, transfers.schema["EventTime"].dataType)
    df = transfers.withColumn("split", s)
    a = F.col("Amount")
    agg = df.groupBy("split").agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.sum("IsFraud").cast("long").alias("fraud_count"),
        F.avg(F.col("IsFraud").cast("double")).alias("fraud_rate"),
        exact_mean(a, amount_scale).alias("mean_amount"),
        exact_mean(F.when(F.col("IsFraud") == 1, a), amount_scale).alias("fraud_mean_amount"),
        exact_mean(F.when(F.col("IsFraud") == 0, a), amount_scale).alias("nonfraud_mean_amount"),
    )
    med = exact_median(df, "Amount", ["split"], "median_amount")
    return agg.join(med, "split", "left").select(
        "split", "rows", "fraud_count", "fraud_rate", "mean_amount", "median_amount", "fraud_mean_amount", "nonfraud_mean_amount"
    )


def top_merchant_types(ledger: DataFrame, k: int = config.TOP_K) -> DataFrame:
    """The k commonest non-null merchant types, ties to the smaller string (TakeOrderedAndProject)."""
    counts = ledger.where(F.col("MerchantType").isNotNull()).groupBy("MerchantType").agg(F.count(F.lit(1)).cast("long").alias("n"))
    top = counts.orderBy(F.col("n").desc(), F.col("MerchantType").asc()).limit(k)
    return top.select(
        # a window over the k rows left after the top-k, not over the ledger
        F.row_number().over(Window.orderBy(F.col("n").desc(), F.col("MerchantType").asc())).cast("int").alias("rank"),
        "MerchantType",
        "n",
    )


def eda_summary(transfers: DataFrame, ledger: DataFrame, k: int = config.TOP_K, amount_scale: int = 2) -> DataFrame:
    """One row: sizes, fraud count and rate, distinct parties, amount mean and exact median, class means, top types."""
    a = F.col("Amount")
    t = transfers.agg(
        F.count(F.lit(1)).cast("long").alias("p2p_rows"),
        F.sum("IsFraud").cast("long").alias("fraud_count"),
        F.avg(F.col("IsFraud").cast("double")).alias("fraud_rate"),
        F.count_distinct("UserID").cast("long").alias("unique_senders"),
        F.count_distinct("RecipientID").cast("long").alias("unique_recipients"),
        exact_mean(a, amount_scale).alias("mean_amount"),
        exact_mean(F.when(F.col("IsFraud") == 1, a), amount_scale).alias("fraud_mean_amount"),
        exact_mean(F.when(F.col("IsFraud") == 0, a), amount_scale).alias("nonfraud_mean_amount"),
    )
    med = exact_median(transfers, "Amount", None, "median_amount")
    l_rows = ledger.agg(F.count(F.lit(1)).cast("long").alias("trans_rows"))
    # at most k entries reach the map
    top = top_merchant_types(ledger, k).agg(
        F.map_from_entries(F.collect_list(F.struct("MerchantType", "n"))).alias("top_merchant_types")
    )
    row = _one_row_join([t, med, l_rows, top])
    return row.select(
        "p2p_rows",
        "trans_rows",
        "fraud_count",
        "fraud_rate",
        "unique_senders",
        "unique_recipients",
        "mean_amount",
        "median_amount",
        "fraud_mean_amount",
        "nonfraud_mean_amount",
        F.coalesce(F.col("top_merchant_types"), F.create_map().cast("map<string,bigint>")).alias("top_merchant_types"),
    )


def _checks(rows: list[tuple[str, Column]]) -> Column:
    return F.inline(F.array(*[F.struct(F.lit(n).alias("check_name"), c.cast("long").alias("n")) for n, c in rows]))


def log_quality_counts(raw_transfers: DataFrame, raw_ledger: DataFrame, late_hours: float = 24.0) -> DataFrame:
    """Per table and check, the number of rows with that defect (from the raw tables, NaN kept)."""
    a = F.col("Amount")
    late = (F.unix_micros(F.col("LoadedAt")) - F.unix_micros(F.col("EventTime"))) > F.lit(late_hours * 3_600_000_000.0)
    tcols = raw_transfers.columns
    t_aggs = [F.count(F.lit(1)).alias("rows"), F.count_distinct("TransferID").alias("_ids")]
    t_aggs += [F.count_if(F.col(c).isNull()).alias(f"null:{c}") for c in tcols]
    t_aggs += [
        F.count_if(F.isnan(a)).alias("nan_amount"),
        F.count_if(a == 0).alias("zero_amount"),
        F.count_if(a < 0).alias("negative_amount"),
        F.count_if(F.col("UserID").isNotNull() & F.col("RecipientID").isNotNull() & (F.col("UserID") == F.col("RecipientID"))).alias("self_transfer"),
        F.count_if(F.coalesce(late, F.lit(False))).alias("late_arrival"),
    ]
    t = raw_transfers.agg(*t_aggs)
    t_names = ["rows", "copies"] + [f"null:{c}" for c in tcols] + ["nan_amount", "zero_amount", "negative_amount", "self_transfer", "late_arrival"]
    t_vals = {n: F.col(f"`{n}`") for n in t_names if n != "copies"}
    t_vals["copies"] = F.col("rows") - F.col("_ids")
    t_out = t.select(F.lit("p2p_transfers").alias("table_name"), _checks([(n, t_vals[n]) for n in t_names]))

    lcols = raw_ledger.columns
    l_aggs = [F.count(F.lit(1)).alias("rows")]
    l_aggs += [F.count_if(F.col(c).isNull()).alias(f"null:{c}") for c in lcols]
    l_aggs += [F.count_if(F.isnan(a)).alias("nan_amount"), F.count_if(a == 0).alias("zero_amount"), F.count_if(a < 0).alias("negative_amount")]
    l = raw_ledger.agg(*l_aggs)
    distinct_rows = raw_ledger.distinct().agg(F.count(F.lit(1)).alias("_distinct"))
    l = _one_row_join([l, distinct_rows])
    l_names = ["rows", "copies"] + [f"null:{c}" for c in lcols] + ["nan_amount", "zero_amount", "negative_amount"]
    l_vals = {n: F.col(f"`{n}`") for n in l_names if n != "copies"}
    l_vals["copies"] = F.col("rows") - F.col("_distinct")
    l_out = l.select(F.lit("bank_transactions").alias("table_name"), _checks([(n, l_vals[n]) for n in l_names]))
    return t_out.unionByName(l_out)


def counterparty_counts(transfers: DataFrame, amount_scale: int = 2) -> DataFrame:
    """Per party: rows, amount and distinct counterparties sent and received."""
    unit = float(10**amount_scale)

    def side(party: str, other: str, n: str, amt: str, distinct: str) -> DataFrame:
        return (
            transfers.where(F.col(party).isNotNull())
            .groupBy(F.col(party).alias("party"))
            .agg(
                F.count(F.lit(1)).alias(n),
                (F.coalesce(F.sum(amount_units(F.col("Amount"), amount_scale)), F.lit(0)).cast("double") / F.lit(unit)).alias(amt),
                F.count_distinct(other).alias(distinct),
            )
        )

    sent = side("UserID", "RecipientID", "sent_n", "sent_amount", "distinct_recipients")
    recv = side("RecipientID", "UserID", "received_n", "received_amount", "distinct_senders")
    out = sent.join(recv, "party", "full")
    return out.select(
        "party",
        F.coalesce(F.col("sent_n"), F.lit(0)).cast("long").alias("sent_n"),
        F.coalesce(F.col("sent_amount"), F.lit(0.0)).alias("sent_amount"),
        F.coalesce(F.col("distinct_recipients"), F.lit(0)).cast("long").alias("distinct_recipients"),
        F.coalesce(F.col("received_n"), F.lit(0)).cast("long").alias("received_n"),
        F.coalesce(F.col("received_amount"), F.lit(0.0)).alias("received_amount"),
        F.coalesce(F.col("distinct_senders"), F.lit(0)).cast("long").alias("distinct_senders"),
    )


def approx_distinct_counterparties(transfers: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimates per party; partial sketches merge across tasks, so a hot party costs one sketch per task.

    A sketch grows with what it has seen, so the many parties with few
    counterparties take some bytes each, not the full size for the error.
    """
    size = min(21, max(4, math.ceil(2 * math.log2(1.04 / rsd))))

    def estimate(c: str) -> Column:
        return F.hll_sketch_estimate(F.hll_sketch_agg(c, size))

    sent = transfers.where(F.col("UserID").isNotNull()).groupBy(F.col("UserID").alias("party")).agg(
        estimate("RecipientID").alias("distinct_recipients")
    )
    recv = transfers.where(F.col("RecipientID").isNotNull()).groupBy(F.col("RecipientID").alias("party")).agg(
        estimate("UserID").alias("distinct_senders")
    )
    out = sent.join(recv, "party", "full")
    return out.select(
        "party",
        F.coalesce(F.col("distinct_recipients"), F.lit(0)).cast("long").alias("distinct_recipients"),
        F.coalesce(F.col("distinct_senders"), F.lit(0)).cast("long").alias("distinct_senders"),
    )


def approx_distinct_parties(transfers: DataFrame, rsd: float = 0.01) -> DataFrame:
    return transfers.agg(
        F.approx_count_distinct("UserID", rsd).cast("long").alias("unique_senders"),
        F.approx_count_distinct("RecipientID", rsd).cast("long").alias("unique_recipients"),
    )


QUANTILES = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)


def approx_amount_quantiles(transfers: DataFrame, qs=QUANTILES, accuracy: int = 10_000) -> DataFrame:
    """Greenwald-Khanna style sketch quantiles (rank error about 1 / accuracy)."""
    vals = transfers.where(F.col("Amount").isNotNull()).agg(F.percentile_approx("Amount", list(qs), accuracy).alias("_v"))
    return vals.select(F.inline(F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"), F.col("_v").alias("value"))))


def profile_coverage(transfers: DataFrame, profiled: DataFrame, periods: config.Periods = config.Periods()) -> DataFrame:
    """Per split: rows, and rows whose sender / recipient has a ledger profile."""
    s = split_label(F.col("EventTime"), periods, transfers.schema["EventTime"].dataType)
    p1 = profiled.select(F.col("UserID").alias("_su"), F.lit(1).alias("_sp"))
    p2 = profiled.select(F.col("UserID").alias("_ru"), F.lit(1).alias("_rp"))
    df = transfers.withColumn("split", s)
    df = df.join(p1, df["UserID"] == p1["_su"], "left").join(p2, df["RecipientID"] == p2["_ru"], "left")
    return df.groupBy("split").agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.count("_sp").cast("long").alias("sender_profiled"),
        F.count("_rp").cast("long").alias("recipient_profiled"),
    )
