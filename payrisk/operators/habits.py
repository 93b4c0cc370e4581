"""How far card transactions depart from what their customers did before."""

from __future__ import annotations

import datetime as dt
import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from payrisk import config
from payrisk.functions.scalars import boundary_literal
from payrisk.operators.profile import ledger_history
from payrisk.operators.running import hot_keys, join_totals, running_totals
from payrisk.sources.steps import settle, spread


def key_medians(values: DataFrame, key: str, value: str, max_rows: int = config.MAX_GROUP_ROWS, name: str = "median") -> DataFrame:
    """Exact median per key of values that occur n times each; the mean of the middle two for an even count.

    `values` is a written table with one row per key and value. Hot keys are split by rows.
    """
    hot = hot_keys(values, [key], max_rows)
    totals = values.groupBy(key).agg(F.sum("n").alias("_all"))
    rows = join_totals(running_totals(values, [key], [value], ["n"], [], hot, max_rows), totals, [key], hot)

    def at(rank: str) -> Column:
        return F.max(F.when(F.expr(f"before_n <= {rank} and {rank} < before_n + n"), F.col(value)))

    return rows.groupBy(key).agg(((at("(_all - 1) div 2") + at("_all div 2")) / 2).alias(name))


@F.pandas_udf(StringType())
def _one_spelling(names: pd.Series) -> pd.Series:
    return names.map(lambda name: unicodedata.normalize("NFC", unicodedata.normalize("NFC", name).lower()).strip(), na_action="ignore")


def with_one_spelling(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Lower-case the columns, trim them and compose their letters. Every distinct name is converted once."""
    names = rows.select(F.explode(F.array(*columns)).alias("_name")).dropna().distinct()
    names = spread(settle(names.select("_name", _one_spelling("_name").alias("_as"))))
    for c in columns:
        rows = rows.join(names.withColumnsRenamed({"_name": c, "_as": f"_as_{c}"}), c, "left").drop(c).withColumnRenamed(f"_as_{c}", c)
    return rows


def unusual_transactions(ledger: DataFrame, cutoff: dt.datetime = config.WARMUP_END, max_rows: int = config.MAX_GROUP_ROWS) -> DataFrame:
    """Every ledger row from the cut-off on, compared with its customer's rows before it.

    amount_deviation is the distance of ln(1 + Amount) from the customer's
    median, in units of their median distance from it; only finite amounts above 0 count. It is
    null if either is missing or the unit is 0. new_country and
    new_merchant_type are 1 if the customer never had that value, in whatever
    letter case or spelling of accents, and null if it is null or the customer
    has no earlier rows. Rows without a time are left out.
    """
    amount = F.col("Amount")
    ledger = ledger.withColumn("_size", F.when((amount > 0) & (amount < float("inf")), F.log1p(amount)))
    ledger = with_one_spelling(ledger, ["Country", "MerchantType"])
    past = ledger_history(ledger, cutoff).where("UserID is not null")
    sizes = settle(past.where("_size is not null").groupBy("UserID", "_size").agg(F.count("*").alias("n")))
    hot = hot_keys(past, ["UserID"], max_rows)
    medians = settle(key_medians(sizes, "UserID", "_size", max_rows, "_middle"))
    away = join_totals(sizes, medians, ["UserID"], hot).select("UserID", F.abs(F.col("_size") - F.col("_middle")).alias("_away"), "n")
    away = settle(away.groupBy("UserID", "_away").agg(F.sum("n").alias("n")))
    units = key_medians(away, "UserID", "_away", max_rows, "_unit")
    # Countries and merchant categories are few, however many rows a customer has.
    seen = past.groupBy("UserID").agg(F.collect_set("Country").alias("_countries"), F.collect_set("MerchantType").alias("_types"))
    habits = settle(seen.join(medians, "UserID", "left").join(units, "UserID", "left"))

    later = ledger.where(F.col("EventTime") >= boundary_literal(cutoff, ledger.schema["EventTime"].dataType))
    rows = join_totals(later, habits, ["UserID"], hot_keys(later, ["UserID"], max_rows))
    return rows.select(
        "UserID", "EventTime", "CardID", "MerchantID", "Amount",
        F.when(F.col("_unit") != 0, (F.col("_size") - F.col("_middle")) / F.col("_unit")).alias("amount_deviation"),
        (~F.array_contains("_countries", F.col("Country"))).cast("int").alias("new_country"),
        (~F.array_contains("_types", F.col("MerchantType"))).cast("int").alias("new_merchant_type"),
    )
