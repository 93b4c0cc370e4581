"""Past-only history of each transfer's sender and recipient.

Rows are ordered by time (nulls last), sender, recipient (code point order,
nulls last), transfer id and finally a row id that separates exact copies; the
same order serves every history column, so a copy that is "earlier" for the
sender is earlier for the recipient too.  Frames are ROWS frames over strictly
earlier rows, never RANGE frames, so rows at the same instant that sort earlier
still count as the past.

Three passes of running totals do the work, each of which splits hot keys by
rows (see :mod:`payrisk.operators.running`):

* the pair pass marks the first transfer of each directed sender-recipient pair;
* the sender pass and the recipient pass compute running count, amount total,
  mean, time since the previous transfer and distinct counterparties (a running
  total of the first-contact flag, so no distinct count over a window is needed).

Amount totals are summed as whole cents in 64-bit integers, which is exact, so
chunked and unchunked computations give identical doubles.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payrisk import config
from payrisk.functions.scalars import MICROS_PER_HOUR, epoch_micros
from payrisk.operators.running import CHUNK, hot_keys, running_totals, with_chunks

RID = "_rid"
MICROS = "_t"
CENTS = "_cents"
ONE = "_one"
FIRST_CONTACT = "first_contact"
# What is added up over the earlier rows of a party.
PARTY_SUMS = [ONE, CENTS, FIRST_CONTACT]


def history_order(roles: config.TransferRoles) -> list[str]:
    """Columns that order the log, each rising with nulls last."""
    return [MICROS, roles.sender, roles.recipient, *roles.ties, RID]


def amount_units(c: Column, scale: int = 2) -> Column:
    """An amount with ``scale`` decimals as a whole number of its smallest unit."""
    return F.round(c * F.lit(10**scale)).cast("long")


def with_history_keys(df: DataFrame, roles: config.TransferRoles = config.TransferRoles(), amount_scale: int = 2) -> DataFrame:
    """Add the helper columns the passes need: row id, epoch micros, amount in cents.

    An existing _rid column (a stable row id, e.g. assigned when a row was
    first staged) is kept; otherwise one is assigned from the scan.
    """
    dtype = df.schema[roles.time].dataType
    if RID not in df.columns:
        df = df.withColumn(RID, F.monotonically_increasing_id())
    return (
        df.withColumn(MICROS, epoch_micros(F.col(roles.time), dtype))
        .withColumn(CENTS, amount_units(F.col(roles.amount), amount_scale))
    )


def add_first_contact(df: DataFrame, roles: config.TransferRoles, hot_senders: DataFrame | None, max_rows: int) -> DataFrame:
    """first_contact = 1 on the first row of each directed (sender, recipient) pair, 0 otherwise or with a null id."""
    pair = [roles.sender, roles.recipient]
    # Only a hot sender can have a hot pair.
    hot = None if hot_senders is None else hot_keys(df.join(hot_senders, roles.sender, "left_semi"), pair, max_rows)
    out = running_totals(df, pair, history_order(roles), [ONE], [], hot, max_rows)
    known = F.col(roles.sender).isNotNull() & F.col(roles.recipient).isNotNull()
    return out.withColumn(FIRST_CONTACT, (known & (F.col(f"before_{ONE}") == 0)).cast("int")).drop(f"before_{ONE}")


def add_party_history(
    df: DataFrame, key: str, prefix: str, unique_name: str, roles: config.TransferRoles, hot: DataFrame | None, max_rows: int, amount_scale: int = 2
) -> DataFrame:
    """Running history of ``key`` over strictly earlier rows; df carries the first_contact flag."""
    totals = running_totals(df, [key], history_order(roles), PARTY_SUMS, [MICROS], hot, max_rows)
    return party_columns(totals, key, prefix, unique_name, roles, amount_scale)


def party_columns(
    totals: DataFrame, key: str, prefix: str, unique_name: str, roles: config.TransferRoles = config.TransferRoles(), amount_scale: int = 2
) -> DataFrame:
    """The history columns of ``key``, made from the before_ totals of its earlier rows, which are dropped."""
    key_ok = F.col(key).isNotNull()
    amount_ok = F.col(roles.amount).isNotNull()
    n = F.col(f"before_{ONE}")
    total = F.col(f"before_{CENTS}").cast("double") / F.lit(float(10**amount_scale))
    hours = (F.col(MICROS) - F.col(f"before_{MICROS}")) / F.lit(MICROS_PER_HOUR)
    out = (
        totals.withColumn(f"{prefix}_prev_count", F.when(key_ok, n).cast("long"))
        .withColumn(f"{prefix}_prev_amount_sum", F.when(key_ok & amount_ok, total))
        .withColumn(f"{prefix}_prev_amount_mean", F.when(key_ok & amount_ok & (n > 0), total / n))
        .withColumn(f"{prefix}_hours_since_prev", F.when(key_ok, hours))
        .withColumn(f"{prefix}_prev_unique_{unique_name}", F.when(key_ok, F.col(f"before_{FIRST_CONTACT}")).cast("long"))
    )
    return out.drop(*[f"before_{x}" for x in (*PARTY_SUMS, MICROS)])


SENDER_COLUMNS = [
    "sender_prev_count",
    "sender_prev_amount_sum",
    "sender_prev_amount_mean",
    "sender_hours_since_prev",
    "sender_prev_unique_recipients",
]
RECIPIENT_COLUMNS = [
    "recipient_prev_count",
    "recipient_prev_amount_sum",
    "recipient_prev_amount_mean",
    "recipient_hours_since_prev",
    "recipient_prev_unique_senders",
]


def add_history(
    df: DataFrame,
    roles: config.TransferRoles = config.TransferRoles(),
    max_rows: int = config.MAX_GROUP_ROWS,
    amount_scale: int = 2,
    sender: bool = True,
    recipient: bool = True,
) -> DataFrame:
    """Add first_contact and the sender and recipient history columns to a transfer log.

    The log keeps all its rows and columns; the helper columns _rid, _t and
    _cents are added and left for the caller to drop (see :func:`drop_helpers`).
    """
    out = with_history_keys(df, roles, amount_scale).withColumn(ONE, F.lit(1))
    hot = hot_keys(out, [roles.sender], max_rows)
    hot_recipients = hot_keys(out, [roles.recipient], max_rows) if recipient else None
    if hot is None:
        # One shuffle by sender serves both the pairs and the senders.
        out = with_chunks(out, [roles.sender], history_order(roles), None, max_rows).repartition(roles.sender, CHUNK)
    out = add_first_contact(out, roles, hot, max_rows)
    if sender:
        out = add_party_history(out, roles.sender, "sender", "recipients", roles, hot, max_rows, amount_scale)
    out = out.drop(CHUNK)
    if recipient:
        out = add_party_history(out, roles.recipient, "recipient", "senders", roles, hot_recipients, max_rows, amount_scale)
    return out.drop(ONE)


def drop_helpers(df: DataFrame) -> DataFrame:
    return df.drop(RID, MICROS, CENTS)


def party_history_snapshot(
    df: DataFrame,
    at: dt.datetime = config.WARMUP_END,
    roles: config.TransferRoles = config.TransferRoles(),
    amount_scale: int = 2,
) -> DataFrame:
    """Per party and role, the history accumulated strictly before ``at``.

    Plain aggregates with partial (map-side) aggregation, so a hot party costs
    one row per task before the shuffle.
    """
    from payrisk.functions.scalars import boundary_literal

    dtype = df.schema[roles.time].dataType
    before = df.where(F.col(roles.time) < boundary_literal(at, dtype))

    def side(party: str, other: str, role: str) -> DataFrame:
        return (
            before.where(F.col(party).isNotNull())
            .groupBy(F.col(party).alias("party"))
            .agg(
                F.count(F.lit(1)).alias("n"),
                F.sum(amount_units(F.col(roles.amount), amount_scale)).alias("_cents"),
                F.max(roles.time).alias("last_time"),
                F.count_distinct(F.col(other)).alias("counterparties"),
            )
            .select(
                "party",
                F.lit(role).alias("role"),
                "n",
                (F.coalesce(F.col("_cents"), F.lit(0)).cast("double") / F.lit(float(10**amount_scale))).alias("amount_sum"),
                "last_time",
                "counterparties",
            )
        )

    return side(roles.sender, roles.recipient, "sender").unionByName(side(roles.recipient, roles.sender, "recipient"))
