"""Rings of parties that are connected through fraudulent transfers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrisk import config
from payrisk.operators.components import connected_components
from payrisk.operators.history import amount_units
from payrisk.sources.steps import settle


def fraud_rings(transfers: DataFrame, roles: config.TransferRoles = config.TransferRoles(), amount_scale: int = 2) -> DataFrame:
    """One row for every party of a fraudulent transfer, with its ring and the ring's size and money.

    A ring is named by its smallest id. Copies of a transfer count each time;
    transfers with a null id are left out; a missing amount adds nothing. A
    party that only paid itself is a ring of one.
    """
    fraud = transfers.where((F.col(roles.label) == 1) & F.col(roles.sender).isNotNull() & F.col(roles.recipient).isNotNull())
    links = fraud.select(F.col(roles.sender).alias("a"), F.col(roles.recipient).alias("b"))
    rings = connected_components(links).select(F.col("node").alias("party"), "component")
    # A transfer counts once for its ring, on its sender's row.
    sides = F.array(
        F.struct(F.col(roles.sender).alias("party"), F.lit(1).alias("sent"), amount_units(F.col(roles.amount), amount_scale).alias("units")),
        F.struct(F.col(roles.recipient).alias("party"), F.lit(0).alias("sent"), F.lit(None).cast("long").alias("units")),
    )
    parties = fraud.select(F.inline(sides)).groupBy("party")
    parties = parties.agg(F.sum("sent").alias("sent_n"), F.sum(1 - F.col("sent")).alias("received_n"), F.sum("units").alias("units"))
    parties = settle(parties.join(rings, "party", "left").select("*", F.coalesce("component", "party").alias("ring")))
    totals = parties.groupBy("ring").agg(
        F.count("*").alias("ring_parties"),
        F.sum("sent_n").alias("ring_transfers"),
        (F.coalesce(F.sum("units"), F.lit(0)).cast("double") / F.lit(float(10**amount_scale))).alias("ring_amount"),
    )
    return parties.join(totals, "ring").select("party", "ring", "ring_parties", "ring_transfers", "ring_amount", "sent_n", "received_n")
