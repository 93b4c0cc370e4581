"""Order-preserving buckets, exact global positions and exact medians without a single-task sort.

A value gets a bucket that never decreases as the value grows: a coarse bucket
from approximate quantiles of the values (balanced work), refined into
equal-width sub-buckets of the coarse range.  Bucket totals form a small table
(at most groups x coarse x fine rows) whose prefix sums give every bucket its
starting rank; a window inside each bucket finishes the job.  Ties always share
a bucket, so the answer is exactly that of a global sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payrisk.functions.scalars import epoch_micros
from payrisk.operators.running import rank_in

FINE = 16
BUCKET = "_bucket"


def default_coarse(spark) -> int:
    """Coarse buckets per group: one per shuffle partition, at least 16.

    A row's lookup costs about twice the square root of their number.
    """
    parts = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(16, parts)


def order_buckets(df: DataFrame, value: str, groups: list[str] | None = None, coarse: int | None = None, fine: int = FINE) -> DataFrame:
    """Add _bucket, monotone in ``value`` within each group; null values get the last bucket."""
    groups = groups or []
    coarse = coarse or default_coarse(df.sparkSession)
    fractions = [i / coarse for i in range(1, coarse)]
    accuracy = max(10_000, 50 * coarse)
    v = F.col(value).cast("double")
    stats = df.where(F.col(value).isNotNull()).groupBy(*groups).agg(
        F.percentile_approx(v, fractions, accuracy).alias("_bounds"), F.min(v).alias("_vmin"), F.max(v).alias("_vmax")
    )
    # one row per group holding coarse - 1 doubles: broadcast by construction
    if groups:
        joined = df.join(F.broadcast(stats), groups, "left")
    else:
        joined = df.withColumn("_one", F.lit(0)).join(F.broadcast(stats.withColumn("_one", F.lit(0))), "_one").drop("_one")
    joined = joined.withColumn("_coarse", rank_in(F.col("_bounds"), v, strict=True))
    b1 = F.col("_coarse")
    edges = F.concat(F.array(F.col("_vmin")), F.col("_bounds"), F.array(F.col("_vmax")))
    lo = F.element_at(edges, b1 + 1)
    hi = F.element_at(edges, b1 + 2)
    frac = F.when(hi > lo, (v - lo) / (hi - lo)).otherwise(F.lit(0.0))
    b2 = F.least(F.greatest(F.floor(frac * F.lit(fine)), F.lit(0)), F.lit(fine - 1))
    bucket = F.when(F.col(value).isNull(), F.lit(coarse * fine)).otherwise(b1 * F.lit(fine) + b2).cast("long")
    return joined.withColumn(BUCKET, bucket).drop("_bounds", "_vmin", "_vmax", "_coarse")


def bucket_offsets(bucketed: DataFrame, groups: list[str], weight: Column | None = None) -> DataFrame:
    """Per group and bucket: rows (or summed weight) in earlier buckets, and the group total."""
    w = weight if weight is not None else F.lit(1)
    per = bucketed.groupBy(*groups, BUCKET).agg(F.sum(w).cast("long").alias("_b_n"))
    spec = Window.partitionBy(*groups) if groups else Window.partitionBy(F.lit(0))
    earlier = spec.orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    return per.select(
        *groups,
        BUCKET,
        "_b_n",
        F.coalesce(F.sum("_b_n").over(earlier), F.lit(0)).alias("_o_n"),
        F.sum("_b_n").over(spec.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("_total"),
    )


def with_positions(df: DataFrame, time_col: str, order: list[Column], name: str = "position") -> DataFrame:
    """Number rows 1..n in ``order``, whose first key must be ``time_col`` ascending with nulls last."""
    micros = "_pos_t"
    b = order_buckets(df.withColumn(micros, epoch_micros(F.col(time_col), df.schema[time_col].dataType)), micros)
    offs = bucket_offsets(b, [])
    # offsets: one row per bucket, at most coarse x fine + 1 rows
    joined = b.join(F.broadcast(offs.select(BUCKET, "_o_n")), BUCKET)
    w = Window.partitionBy(BUCKET).orderBy(*order)
    return joined.withColumn(name, (F.col("_o_n") + F.row_number().over(w)).cast("long")).drop(BUCKET, "_o_n", micros)


def exact_median(df: DataFrame, value: str, groups: list[str] | None = None, name: str = "median") -> DataFrame:
    """Exact median of non-null ``value`` per group (mean of the two middle values for an even count)."""
    groups = groups or []
    counts = df.where(F.col(value).isNotNull()).groupBy(*groups, value).agg(F.count(F.lit(1)).alias("_m"))
    b = order_buckets(counts, value, groups)
    offs = bucket_offsets(b, groups, F.col("_m"))
    lo_rank = F.floor((F.col("_total") - 1) / 2).cast("long")
    hi_rank = F.floor(F.col("_total") / 2).cast("long")
    # only the (at most two) buckets holding the middle ranks are kept: two rows per group
    needed = offs.where(
        ((F.col("_o_n") <= lo_rank) & (lo_rank < F.col("_o_n") + F.col("_b_n")))
        | ((F.col("_o_n") <= hi_rank) & (hi_rank < F.col("_o_n") + F.col("_b_n")))
    ).select(*groups, BUCKET, "_o_n", lo_rank.alias("_lo"), hi_rank.alias("_hi"))
    mid = b.join(F.broadcast(needed), groups + [BUCKET])
    spec = Window.partitionBy(*groups, BUCKET).orderBy(value)
    cum = F.col("_o_n") + F.sum("_m").over(spec.rowsBetween(Window.unboundedPreceding, 0))
    start = cum - F.col("_m")
    mid = mid.withColumn("_end", cum).withColumn("_start", start)
    hit_lo = (F.col("_start") <= F.col("_lo")) & (F.col("_lo") < F.col("_end"))
    hit_hi = (F.col("_start") <= F.col("_hi")) & (F.col("_hi") < F.col("_end"))
    agg = mid.groupBy(*groups).agg(
        F.max(F.when(hit_lo, F.col(value))).alias("_vlo"), F.max(F.when(hit_hi, F.col(value))).alias("_vhi")
    )
    return agg.select(*groups, ((F.col("_vlo") + F.col("_vhi")) / F.lit(2.0)).alias(name))
