"""Ledger profiles of customers and their joins onto transfers.

The profile is one snapshot per customer, taken over ledger rows strictly
before a cut-off (by default the end of warm-up).  It is aggregated before it
is joined, so each join is many-to-one on a table with one row per customer.
A written profile is broadcast if it has few rows. Otherwise adaptive execution
splits the hot collection account's partition on the transfer side (skew join),
so no broadcast is forced on a table that grows with customers.
"""

from __future__ import annotations

import datetime as dt
import re
import unicodedata

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrisk import config
from payrisk.functions.scalars import boundary_literal
from payrisk.operators.history import amount_units

PROFILE_COLUMNS = [
    "trans_count",
    "trans_amount_mean",
    "trans_amount_sum",
    "trans_unique_merchants",
    "trans_unique_merchant_types",
    "trans_success_rate",
]


def ledger_history(ledger: DataFrame, cutoff: dt.datetime = config.WARMUP_END, time: str = "EventTime") -> DataFrame:
    """Ledger rows strictly before the cut-off (null times excluded); pushed into the scan."""
    return ledger.where(F.col(time) < boundary_literal(cutoff, ledger.schema[time].dataType))


def user_profile(ledger: DataFrame, cutoff: dt.datetime = config.WARMUP_END, amount_scale: int = 2) -> DataFrame:
    """Per customer: rows, mean and total amount, distinct merchants and types, success rate.

    Merchants are counted apart from the rest: two distinct counts in one
    aggregation would make Spark shuffle several copies of each ledger row.
    """
    hist = ledger_history(ledger, cutoff)
    unit = float(10**amount_scale)
    cents = amount_units(F.col("Amount"), amount_scale)
    agg = hist.groupBy("UserID").agg(
        F.count(F.lit(1)).alias("trans_count"),
        F.sum(cents).alias("_cents"),
        F.count("Amount").alias("_n_amount"),
        F.count_distinct("MerchantType").alias("trans_unique_merchant_types"),
        F.avg(F.col("TransactionSuccessful").cast("int").cast("double")).alias("trans_success_rate"),
    )
    merchants = hist.groupBy(F.col("UserID").alias("_user")).agg(F.count_distinct("MerchantID").alias("trans_unique_merchants"))
    agg = agg.join(merchants, F.col("UserID").eqNullSafe(F.col("_user")))
    total = F.coalesce(F.col("_cents"), F.lit(0)).cast("double") / F.lit(unit)
    return agg.select(
        "UserID",
        F.col("trans_count").cast("long"),
        F.when(F.col("_n_amount") > 0, (F.col("_cents").cast("double") / F.lit(unit)) / F.col("_n_amount")).alias(
            "trans_amount_mean"
        ),
        total.alias("trans_amount_sum"),
        F.col("trans_unique_merchants").cast("long"),
        F.col("trans_unique_merchant_types").cast("long"),
        "trans_success_rate",
    )


def join_profile(transfers: DataFrame, profile: DataFrame, on: str, prefix: str) -> DataFrame:
    """Left-join the profile on ``on``; profile columns get ``prefix`` (so trans_count becomes <prefix>trans_count)."""
    renamed = profile.select(
        F.col("UserID").alias(f"_{prefix}key"), *[F.col(c).alias(f"{prefix}{c}") for c in PROFILE_COLUMNS]
    )
    return transfers.join(renamed, transfers[on] == renamed[f"_{prefix}key"], "left").drop(f"_{prefix}key")


def add_profiles(transfers: DataFrame, profile: DataFrame, sender: str = "UserID", recipient: str = "RecipientID") -> DataFrame:
    out = join_profile(transfers, profile, sender, "sender_trans_")
    return join_profile(out, profile, recipient, "recipient_trans_")


def user_amount_extremes(ledger: DataFrame, cutoff: dt.datetime = config.WARMUP_END) -> DataFrame:
    """Per customer before the cut-off: number of amounts, sample std, min and max."""
    hist = ledger_history(ledger, cutoff)
    return hist.groupBy("UserID").agg(
        F.count("Amount").cast("long").alias("n_amounts"),
        F.when(F.count("Amount") >= 2, F.stddev_samp("Amount")).alias("amount_std"),
        F.min("Amount").alias("amount_min"),
        F.max("Amount").alias("amount_max"),
    )


def user_merchant_type_profile(ledger: DataFrame, cutoff: dt.datetime = config.WARMUP_END, amount_scale: int = 2) -> DataFrame:
    """Per customer and merchant type before the cut-off: rows, share of the customer's typed rows, mean, total.

    The customer totals come from the per-(customer, type) table itself, which
    is small, instead of a second pass over the ledger.
    """
    hist = ledger_history(ledger, cutoff).where(F.col("MerchantType").isNotNull())
    unit = float(10**amount_scale)
    per_type = hist.groupBy("UserID", "MerchantType").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(amount_units(F.col("Amount"), amount_scale)).alias("_cents"),
        F.count("Amount").alias("_n_amount"),
    )
    totals = per_type.groupBy("UserID").agg(F.sum("n").alias("_user_n"))
    return per_type.join(totals, "UserID").select(
        "UserID",
        "MerchantType",
        F.col("n").cast("long"),
        (F.col("n") / F.col("_user_n")).alias("share"),
        F.when(F.col("_n_amount") > 0, (F.col("_cents").cast("double") / F.lit(unit)) / F.col("_n_amount")).alias("amount_mean"),
        (F.coalesce(F.col("_cents"), F.lit(0)).cast("double") / F.lit(unit)).alias("amount_sum"),
    )


def profiled_users(ledger: DataFrame, cutoff: dt.datetime = config.WARMUP_END) -> DataFrame:
    """Distinct customers with at least one ledger row before the cut-off."""
    return ledger_history(ledger, cutoff).select("UserID").where(F.col("UserID").isNotNull()).distinct()


def category_name(merchant_type: str) -> str:
    """A merchant category as part of a column name: ASCII letters and digits, words joined by underscores."""
    plain = unicodedata.normalize("NFD", merchant_type.lower()).encode("ascii", "ignore").decode()
    return "_".join(re.findall(r"[a-z0-9]+", plain))


def merchant_type_pivot(
    ledger: DataFrame, cutoff: dt.datetime = config.WARMUP_END, types: tuple[str, ...] = config.MERCHANT_TYPES, amount_scale: int = 2
) -> DataFrame:
    """Per customer before the cut-off: ledger rows and share of the amount in each category of `types`, as columns.

    Categories are compared exactly; all others, null too, go to the columns
    named other. Shares are null where the customer's amounts add up to 0. One
    aggregation with one pair of sums for each category.
    """
    hist = ledger_history(ledger, cutoff).where(F.col("UserID").isNotNull())
    kind = F.when(F.col("MerchantType").isin(*types), F.col("MerchantType"))
    names = {t: category_name(t) for t in types}
    tests = {name: F.coalesce(kind == t, F.lit(False)) for t, name in names.items()} | {"other": kind.isNull()}
    units = F.coalesce(amount_units(F.col("Amount"), amount_scale), F.lit(0))
    sums = [F.count_if(test).alias(f"n_{name}") for name, test in tests.items()]
    sums += [F.sum(F.when(test, units).otherwise(F.lit(0))).alias(f"_u_{name}") for name, test in tests.items()]
    found = hist.groupBy("UserID").agg(*sums, F.sum(units).alias("_all"))
    shares = [F.when(F.col("_all") != 0, F.col(f"_u_{name}") / F.col("_all")).alias(f"amount_share_{name}") for name in tests]
    return found.select("UserID", *[f"n_{name}" for name in tests], *shares)
