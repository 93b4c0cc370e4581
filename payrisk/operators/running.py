"""Totals over the earlier rows of a key, with hot keys split by rows.

A window partitioned by an account puts all of its rows into one task, and
adaptive execution cannot split it. So a key with more than ``max_rows`` rows is
cut into chunks of about that many rows, at places in the full row order that a
sample of its rows gives; a burst of rows at one instant is cut like any other.
Totals are taken inside each chunk and raised by those of the key's earlier
chunks. Rows with a null key are spread over many groups; what they get has no
meaning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payrisk.sources.steps import settle, spread

CHUNK = "_chunk"
BOUNDS = "_bounds"
SAMPLES = 16
NULL_GROUPS = 4096


def position(order: list[str]) -> Column:
    """A row's place as one comparable value: rising in each column, nulls last."""
    return F.struct(*[x for i, c in enumerate(order) for x in (F.col(c).isNull().alias(f"n{i}"), F.col(c).alias(f"v{i}"))])


def rank_in(bounds: Column, value: Column, strict: bool = False) -> Column:
    """How many of the sorted bounds are at most value (strict: below it), comparing about twice the square root of their number."""

    def reached(bound: Column) -> Column:
        return bound < value if strict else bound <= value

    n = F.size(bounds)
    step = F.greatest(F.ceil(F.sqrt(n)).cast("int"), F.lit(1))
    tops = F.when(n > 0, F.sequence(F.lit(0), n - 1, step)).otherwise(F.array().cast("array<int>"))
    first = F.greatest(F.size(F.filter(tops, lambda i: reached(F.get(bounds, i)))) - 1, F.lit(0)) * step
    # The one-element array makes Spark compute `first` once.
    return F.transform(F.array(first), lambda at: at + F.size(F.filter(F.slice(bounds, at + 1, step), reached)))[0]


def hot_keys(rows: DataFrame, keys: list[str], max_rows: int) -> DataFrame | None:
    """The keys with more than max_rows rows, or None without any; there are at most rows / max_rows."""
    known = rows.dropna(subset=keys)
    hot = settle(known.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > max_rows).select(*keys))
    return None if hot.isEmpty() else hot


def with_chunks(rows: DataFrame, keys: list[str], order: list[str], hot: DataFrame | None, max_rows: int) -> DataFrame:
    """Add _chunk, which never falls in the order of a key's rows, and _bounds, null unless the key is hot."""
    place = position(order)
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    scattered = F.lit(-1) - F.pmod(F.xxhash64(place), F.lit(NULL_GROUPS))
    if hot is None:
        return rows.withColumn(CHUNK, F.when(any_null, scattered).otherwise(F.lit(0)).cast("long"))
    every = max(1, max_rows // SAMPLES)
    stride = max(1, max_rows // every)
    sample = rows.join(spread(hot), keys, "left_semi").where(F.pmod(F.xxhash64(place), F.lit(every)) == 0)
    found = sample.groupBy(*keys).agg(F.sort_array(F.collect_list(place)).alias("_all"))
    picked = F.when(
        F.size("_all") > stride, F.transform(F.sequence(F.lit(stride), F.size("_all") - 1, F.lit(stride)), lambda i: F.get("_all", i))
    )
    bounds = spread(settle(found.select(*keys, F.coalesce(picked, F.slice("_all", 1, 0)).alias(BOUNDS))), f"size({BOUNDS})")
    chunk = F.when(any_null, scattered).when(F.col(BOUNDS).isNull(), F.lit(0)).otherwise(rank_in(F.col(BOUNDS), place))
    return rows.join(bounds, keys, "left").withColumn(CHUNK, chunk.cast("long"))


def running_totals(
    rows: DataFrame, keys: list[str], order: list[str], sums: list[str], latest: list[str], hot: DataFrame | None, max_rows: int
) -> DataFrame:
    """rows plus, over the strictly earlier rows of the same key, before_<c> for each column c.

    Columns of `sums` are added up (0 without earlier values), of those of
    `latest` the maximum is taken (null without any). order names columns that
    make every row's place unique; hot comes from hot_keys. Without hot keys, a
    _chunk that rows already have is used and kept, so that rows dealt by it are
    not shuffled again.
    """
    if hot is not None:
        rows = settle(rows)
    dealt = hot is None and CHUNK in rows.columns
    chunked = rows if dealt else with_chunks(rows, keys, order, hot, max_rows)
    inside = Window.partitionBy(*keys, CHUNK).orderBy(*[F.col(c).asc_nulls_last() for c in order])
    inside = inside.rowsBetween(Window.unboundedPreceding, -1)
    if hot is None:
        totals = {c: F.coalesce(F.sum(c).over(inside), F.lit(0)) for c in sums} | {c: F.max(c).over(inside) for c in latest}
        out = chunked.withColumns({f"before_{c}": v for c, v in totals.items()})
        return out if dealt else out.drop(CHUNK)
    per_chunk = chunked.where(F.col(BOUNDS).isNotNull()).groupBy(*keys, CHUNK)
    per_chunk = per_chunk.agg(*[F.sum(c).alias(c) for c in sums], *[F.max(c).alias(c) for c in latest])
    # one row per chunk of a hot key
    earlier = Window.partitionBy(*keys).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_chunk.select(
        *keys, CHUNK, *[F.sum(c).over(earlier).alias(f"_o_{c}") for c in sums], *[F.max(c).over(earlier).alias(f"_o_{c}") for c in latest]
    )
    joined = chunked.drop(BOUNDS).join(spread(settle(offsets)), [*keys, CHUNK], "left")
    totals = {c: F.coalesce(F.sum(c).over(inside), F.lit(0)) + F.coalesce(F.col(f"_o_{c}"), F.lit(0)) for c in sums}
    totals |= {c: F.greatest(F.max(c).over(inside), F.col(f"_o_{c}")) for c in latest}
    return joined.withColumns({f"before_{c}": v for c, v in totals.items()}).drop(CHUNK, *[f"_o_{c}" for c in [*sums, *latest]])


def join_totals(rows: DataFrame, totals: DataFrame, keys: list[str], hot: DataFrame | None) -> DataFrame:
    """Left-join a table with one row per key; rows of the keys in `hot` are not shuffled if those keys are few."""
    if hot is None:
        return rows.join(totals, keys, "left")
    few = spread(hot)
    cold = rows.join(few, keys, "left_anti").join(totals, keys, "left")
    return cold.unionByName(rows.join(few, keys, "left_semi").join(spread(settle(totals.join(few, keys, "left_semi"))), keys, "left"))
