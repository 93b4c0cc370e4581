"""What a party did in the hours or days before each transfer.

The total within a window is the difference of two running totals: one at the
transfer and one at the window's start. So the start of every window is added to
the log as a row of its own that counts nothing, and a single pass of running
totals (see :mod:`payrisk.operators.running`) answers all of them, for hot
accounts too. No row is joined with the rows of its window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payrisk import config
from payrisk.functions.scalars import MICROS_PER_HOUR, epoch_micros
from payrisk.operators.history import CENTS, MICROS, RID, amount_units, with_history_keys
from payrisk.operators.running import hot_keys, running_totals

WINDOWS = {"1h": 1, "24h": 24, "7d": 168}
SIDES = ("sender", "recipient")


def _hours(n: float) -> Column:
    return F.lit(int(n * MICROS_PER_HOUR)).cast("long")


def _money(units: Column, amount_scale: int) -> Column:
    return units.cast("double") / F.lit(float(10**amount_scale))


def window_features(
    transfers: DataFrame,
    windows: dict[str, float] = WINDOWS,
    roles: config.TransferRoles = config.TransferRoles(),
    max_rows: int = config.MAX_GROUP_ROWS,
    amount_scale: int = 2,
) -> DataFrame:
    """The ties columns of every transfer plus <side>_count_<w> and <side>_amount_sum_<w> for each side and window.

    windows maps a name to hours. Earlier rows in the history order count if
    they lie at most that long before the transfer; missing amounts add nothing.
    A null id makes its side's columns null, a null time all of them.
    """
    rows = with_history_keys(transfers, roles, amount_scale)
    marks = [F.struct(F.lit(None).cast("string").alias("window"), F.col(MICROS).alias("at"), F.lit(1).alias("one"), F.col(CENTS).alias("cents"))]
    marks += [F.struct(F.lit(w).alias("window"), (F.col(MICROS) - _hours(h)).alias("at"), F.lit(0).alias("one"), F.lit(None).cast("long").alias("cents")) for w, h in windows.items()]
    parties = [F.struct(F.lit(side).alias("side"), F.col(c).alias("party")) for side, c in zip(SIDES, (roles.sender, roles.recipient))]
    order = [roles.sender, roles.recipient, *roles.ties, RID]
    events = rows.select(*order, MICROS, CENTS, F.inline(F.array(*parties)))
    events = events.select(*order, "side", "party", F.inline(F.array(*marks))).withColumn("own", F.col("window").isNull().cast("int"))
    keys = ["side", "party"]
    totals = running_totals(events, keys, ["at", "own", *order, "window"], ["one", "cents"], [], hot_keys(events, keys, max_rows), max_rows)

    def within(side: str, window: str, total: str) -> Column:
        here = F.col("side") == side
        own, start = here & (F.col("own") == 1), here & (F.col("window") == window)
        known = F.max(own & F.col("party").isNotNull() & F.col("at").isNotNull())
        return F.when(known, F.sum(F.when(own, F.col(total)).when(start, -F.col(total))))

    out = []
    for side in SIDES:
        for w in windows:
            out.append(within(side, w, "before_one").cast("long").alias(f"{side}_count_{w}"))
            out.append(_money(within(side, w, "before_cents"), amount_scale).alias(f"{side}_amount_sum_{w}"))
    return totals.groupBy(*roles.ties, RID).agg(*out).drop(RID)


def recent_ledger_features(
    transfers: DataFrame,
    ledger: DataFrame,
    hours: float = 168,
    roles: config.TransferRoles = config.TransferRoles(),
    max_rows: int = config.MAX_GROUP_ROWS,
    amount_scale: int = 2,
) -> DataFrame:
    """The ties columns of every transfer plus what both parties' cards did in the `hours` before it.

    Ledger rows strictly before the transfer count, those exactly `hours` before
    it too; hours_since_ledger looks back without limit. Ledger rows without a
    time are left out. Nulls are treated as in window_features.
    """
    when = roles.time
    rows = with_history_keys(transfers, roles, amount_scale).select(*roles.ties, RID, MICROS, roles.sender, roles.recipient)
    asked = [
        F.struct(F.lit(side).alias("side"), F.col(c).alias("party"), (F.col(MICROS) - _hours(back)).alias("at"), F.lit(back > 0).alias("start"))
        for side, c in zip(SIDES, (roles.sender, roles.recipient))
        for back in (0, hours)
    ]
    lookups = rows.select(*roles.ties, RID, F.col(MICROS).alias("time"), F.inline(F.array(*asked)))
    log = ledger.where(F.col(when).isNotNull() & F.col("UserID").isNotNull()).select(
        F.col("UserID").alias("party"),
        epoch_micros(F.col(when), ledger.schema[when].dataType).alias("at"),
        F.lit(1).alias("one"),
        amount_units(F.col("Amount"), amount_scale).alias("cents"),
        F.coalesce(~F.col("TransactionSuccessful"), F.lit(False)).cast("int").alias("failed"),
    )
    events = lookups.unionByName(log.withColumn("last", F.col("at")), allowMissingColumns=True)
    events = events.withColumn("counts", F.coalesce("one", F.lit(0))).withColumn("place", F.monotonically_increasing_id())
    sums = ["one", "cents", "failed"]
    totals = running_totals(events, ["party"], ["at", "counts", "place"], sums, ["last"], hot_keys(events, ["party"], max_rows), max_rows)

    out = []
    for side in SIDES:
        here = F.col("side") == side
        known = F.max(here & F.col("party").isNotNull() & F.col("at").isNotNull())
        n, cents, failed = (F.when(known, F.sum(F.when(here, F.when(F.col("start"), -F.col(f"before_{c}")).otherwise(F.col(f"before_{c}"))))) for c in sums)
        last = F.max(F.when(here & ~F.col("start"), F.col("time") - F.col("before_last")))
        out += [
            n.cast("long").alias(f"{side}_ledger_count"),
            _money(cents, amount_scale).alias(f"{side}_ledger_amount_sum"),
            failed.cast("long").alias(f"{side}_ledger_failed"),
            F.when(known, last / F.lit(MICROS_PER_HOUR)).alias(f"{side}_hours_since_ledger"),
        ]
    return totals.where("counts = 0").groupBy(*roles.ties, RID).agg(*out).drop(RID)
