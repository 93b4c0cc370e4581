"""Splitting hot keys into chunks never changes a result, only where the work runs."""

import pytest
from pyspark.sql import functions as F

from payrisk.operators import curves, history, running
from payrisk.operators.ranks import exact_median
from payrisk.sources import tables

HISTORY_COLUMNS = ["first_contact", *history.SENDER_COLUMNS, *history.RECIPIENT_COLUMNS]


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.select(*cols).collect())


def test_history_with_tiny_row_budget_equals_unsplit(spark, odd_dir):
    t = tables.transfers(spark, odd_dir).withColumn("_rid", F.monotonically_increasing_id())
    t = t.cache()
    cols = ["_rid", *HISTORY_COLUMNS]
    whole = _rows(history.add_history(t, max_rows=10**9), cols)
    split = _rows(history.add_history(t, max_rows=7), cols)
    t.unpersist()
    assert whole == split


def test_a_burst_of_one_account_is_split_by_rows(spark):
    rows = spark.range(20_000).select(
        F.lit("hot").alias("party"), F.when(F.col("id") % 10 > 0, F.floor(F.col("id") / 4000)).alias("t"), F.col("id").alias("n"), F.lit(1).alias("one")
    )
    hot = running.hot_keys(rows, ["party"], 500)
    chunks = running.with_chunks(rows, ["party"], ["t", "n"], hot, 500).groupBy("_chunk").agg(F.count("*").alias("c"))
    assert chunks.agg(F.max("c")).first()[0] < 3 * 500
    total = running.running_totals(rows, ["party"], ["t", "n"], ["one"], ["n"], hot, 500)
    got = [r["before_one"] for r in total.orderBy(F.asc_nulls_last("t"), "n").collect()]
    assert got == list(range(20_000))


@pytest.mark.parametrize("size", [0, 1, 2, 10, 37])
def test_rank_in_counts_bounds(spark, size):
    bounds = F.array(*[F.lit(2 * i) for i in range(size)]).cast("array<long>")
    got = [r["r"] for r in spark.range(-2, 80).orderBy("id").select(running.rank_in(bounds, F.col("id")).alias("r")).collect()]
    assert got == [sum(2 * i <= v for i in range(size)) for v in range(-2, 80)]


def test_curve_with_few_buckets_equals_many(spark, tables_dir):
    scored = tables.scored_rows(tables.scores(spark, tables_dir))
    cols = ["ModelVersion", "threshold", "tp", "fp"]
    a = _rows(curves.count_curve(scored, coarse=2, fine=2), cols)
    b = _rows(curves.count_curve(scored, coarse=64, fine=256), cols)
    assert a == b


def test_exact_median_matches_pandas(spark):
    import pandas as pd

    values = [1.0, 2.0, 3.0, 10.0, 10.0, None, -4.5, 7.25]
    df = spark.createDataFrame([(v, "a" if i % 2 else "b") for i, v in enumerate(values)], "v double, g string")
    got = {r["g"]: r["m"] for r in exact_median(df, "v", ["g"], "m").collect()}
    pdf = pd.DataFrame({"v": values, "g": ["a" if i % 2 else "b" for i in range(len(values))]})
    want = pdf.groupby("g")["v"].median().to_dict()
    assert got == want
    overall = exact_median(df, "v", None, "m").first()["m"]
    assert overall == pd.Series(values).median()
