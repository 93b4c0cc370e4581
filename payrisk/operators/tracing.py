"""Follow money from fraudulent transfers through later ones.

Transfer a passes money on to transfer b if a's recipient sends b soon after a
and b is not larger than a. The chains are followed breadth first: each step
finds all transfers that the last step's ones pass money on to.

Joining the incoming with the outgoing transfers of one account would make a row
for every pair, far too many for a collection account. A step asks instead, for
each outgoing transfer, for the smallest origin among the incoming ones that lie
in a stretch of time and are large enough. Time is cut into spans as long as the
limit, so the stretch is the start of one span and the end of the span before.
The incoming transfers of a span are numbered in time, and the numbers grouped
in blocks of 1, 2, 4, ...: any first r of them are at most log2(r) + 1 blocks. In
each block a running total in order of amount gives the answer. So the work grows
with n log n, and hot accounts are split as in :mod:`payrisk.operators.running`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payrisk import config
from payrisk.functions.scalars import MICROS_PER_HOUR, epoch_micros
from payrisk.operators.running import hot_keys, running_totals
from payrisk.sources.steps import settle, spread

SPAN = ["party", "span", "earlier"]
BLOCK = [*SPAN, "level", "block"]


def _usable(transfers: DataFrame, roles: config.TransferRoles) -> DataFrame:
    amount = F.col(roles.amount).cast("double")
    rows = transfers.select(
        F.col(roles.id).alias("id"),
        F.col(roles.sender).alias("source"),
        F.col(roles.recipient).alias("target"),
        epoch_micros(F.col(roles.time), transfers.schema[roles.time].dataType).alias("at"),
        F.when((amount > 0) & (amount < float("inf")), amount).alias("amount"),
        (F.col(roles.label) == 1).alias("fraud"),
    )
    return rows.dropna(subset=["id", "source", "target", "at", "amount"]).dropDuplicates(["id"])


def _placed(rows: DataFrame, party: str, origin: Column, shifts: list[tuple[bool, Column, Column, int]]) -> DataFrame:
    """One row for each shift: whether it belongs to the span before, its span, its place there and its turn among equal places."""
    places = [F.struct(F.lit(e).alias("earlier"), s.alias("span"), p.alias("place"), F.lit(t).alias("turn")) for e, s, p, t in shifts]
    return rows.select(F.col(party).alias("party"), "id", "amount", origin.alias("origin"), F.inline(F.array(*places)))


def passed_on(incoming: DataFrame, outgoing: DataFrame, micros: int, hot: bool, max_rows: int) -> DataFrame:
    """(id, fraud_id) of the outgoing transfers that continue an incoming one, with the smallest fraud_id that reaches them.

    incoming has id, target, at, amount and fraud_id; outgoing id, source, at and amount.
    """
    at, length = F.col("at"), F.lit(micros).cast("long")
    span = at - F.pmod(at, length)
    # ~fraud_id falls as fraud_id rises, so a maximum finds the smallest one. In the span before, time runs backwards.
    givers = _placed(incoming, "target", F.bitwise_not("fraud_id"), [(False, span, at, 1), (True, span, -at, 1)])
    # Equal times do not count, exactly `micros` earlier does.
    takers = _placed(outgoing, "source", F.lit(None).cast("long"), [(False, span, at, 0), (True, span - length, length - at, 2)])
    rows = givers.unionByName(takers).withColumn("gives", (F.col("turn") == 1).cast("int"))

    def totals(rows: DataFrame, keys: list[str], order: list[str], sums: list[str], latest: list[str]) -> DataFrame:
        return running_totals(rows, keys, order, sums, latest, hot_keys(rows, keys, max_rows) if hot else None, max_rows)

    rows = totals(rows, SPAN, ["place", "turn", "id"], ["gives"], []).withColumnRenamed("before_gives", "n")
    rows = settle(rows.where("gives = 1 or n > 0").select(*SPAN, "id", "amount", "origin", "gives", "n"))
    asked = rows.where("gives = 0")
    most = asked.groupBy(*SPAN).agg(F.max("n").alias("most"))
    levels = "sequence(0, cast(floor(log2({0})) as int))"
    # Number n lies in block n >> level; only every other block of a level is ever asked for.
    held = rows.where("gives = 1").join(most, SPAN).withColumn(
        "level",
        F.explode(F.expr(f"filter({levels.format('most')}, l -> shiftright(n, l) % 2 = 0 and shiftleft(shiftright(n, l) + 1, l) <= most)")),
    )
    held = held.withColumn("block", F.expr("shiftright(n, level)")).drop("most")
    asked = asked.withColumn("level", F.explode(F.expr(f"filter({levels.format('n')}, l -> shiftright(n, l) % 2 = 1)")))
    asked = asked.withColumn("block", F.expr("shiftright(n, level) - 1"))
    blocks = held.unionByName(asked).withColumns({"size": -F.col("amount"), "asks": 1 - F.col("gives")})
    found = totals(blocks, BLOCK, ["size", "asks", "id"], [], ["origin"]).where("asks = 1 and before_origin is not null")
    return found.groupBy("id").agg(F.bitwise_not(F.max("before_origin")).alias("fraud_id"))


def trace_money(
    transfers: DataFrame, hours: float = 24, roles: config.TransferRoles = config.TransferRoles(), max_rows: int = config.MAX_GROUP_ROWS
) -> DataFrame:
    """One row per transfer on a chain that starts at a fraudulent one: its id, fraud_id and step.

    Each transfer of a chain leaves the account that the one before paid, later
    than it but by at most `hours` (more than 0), and is not larger. step counts
    the transfers before it in its shortest chain; fraud_id is where that chain
    starts, the smallest id if several are as short. Copies of a transfer count
    once. Rows without id, time, sender or recipient, and amounts that are
    missing, infinite or not above 0, are left out.
    """
    log = settle(_usable(transfers, roles))
    parties = log.select(F.explode(F.array("source", "target")).alias("party"))
    hot = hot_keys(parties, ["party"], max_rows) is not None
    last = settle(log.where("fraud").select("id", "target", "at", "amount", F.col("id").alias("fraud_id"), F.lit(0).alias("step")))
    found, step = last, 0
    while not last.isEmpty():
        step += 1
        paid = spread(last.select(F.col("target").alias("source")).distinct())
        new = passed_on(last, log.join(paid, "source", "left_semi"), int(hours * MICROS_PER_HOUR), hot, max_rows)
        new = spread(settle(new.join(found.select("id"), "id", "left_anti")))
        last = settle(log.join(new, "id").select("id", "target", "at", "amount", "fraud_id", F.lit(step).alias("step")))
        found = found.unionByName(last)
    return found.select(F.col("id").alias(roles.id), "fraud_id", "step")
