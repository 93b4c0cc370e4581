"""Card spending of customers by their part in fraudulent transfers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payrisk import config
from payrisk.operators.history import amount_units
from payrisk.operators.ranks import exact_median
from payrisk.sources.steps import settle, spread


def fraud_roles(transfers: DataFrame, roles: config.TransferRoles = config.TransferRoles()) -> DataFrame:
    """(UserID, fraud_role): recipient for whoever received a fraudulent transfer, else sender for whoever sent one."""
    sides = F.array(
        F.struct(F.col(roles.sender).alias("UserID"), F.lit("sender").alias("fraud_role")),
        F.struct(F.col(roles.recipient).alias("UserID"), F.lit("recipient").alias("fraud_role")),
    )
    parties = transfers.where(F.col(roles.label) == 1).select(F.inline(sides)).where(F.col("UserID").isNotNull())
    return parties.groupBy("UserID").agg(F.min("fraud_role").alias("fraud_role"))


def spending_by_fraud_role(ledger: DataFrame, transfers: DataFrame, amount_scale: int = 2) -> DataFrame:
    """Per fraud role and merchant category: ledger rows, customers, share of the role's rows, and mean and exact median amount.

    Customers without a fraudulent transfer have the role none. A null category
    is one of its own; rows without an amount count as rows only. Rows are added
    up per customer first, so no role or category is gathered in one task.
    """
    rows = ledger.select("UserID", "MerchantType", "Amount").join(spread(settle(fraud_roles(transfers))), "UserID", "left")
    # Joins leave out null keys, so the category gets a key that is never null.
    category = F.when(F.col("MerchantType").isNull(), F.lit("-")).otherwise(F.concat(F.lit("+"), F.col("MerchantType")))
    rows = settle(rows.select("UserID", F.coalesce("fraud_role", F.lit("none")).alias("fraud_role"), category.alias("_category"), "Amount"))
    keys = ["fraud_role", "_category"]
    customers = rows.groupBy(*keys, "UserID").agg(
        F.count("*").alias("rows"), F.count("Amount").alias("amounts"), F.sum(amount_units(F.col("Amount"), amount_scale)).alias("units")
    )
    totals = customers.groupBy(*keys).agg(
        F.sum("rows").alias("rows"), F.count("*").alias("customers"), (F.sum("units") / F.lit(10**amount_scale) / F.sum("amounts")).alias("amount_mean")
    )
    # one row per role and category
    of_role = F.sum("rows").over(Window.partitionBy("fraud_role"))
    return totals.withColumn("row_share", F.col("rows") / of_role).join(exact_median(rows, "Amount", keys, "amount_median"), keys, "left").select(
        "fraud_role",
        F.when(F.col("_category") != "-", F.expr("substring(_category, 2)")).alias("MerchantType"),
        "rows", "customers", "row_share", "amount_mean", "amount_median",
    )
