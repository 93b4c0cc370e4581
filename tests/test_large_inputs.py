"""Cases that only large logs meet: huge counts, many tasks per batch, tables stored as folders."""

import os

from pyspark.sql import functions as F

from payrisk.operators import history, profile, profiling
from payrisk.sources import tables
from payrisk.streaming.hourly import stream_hourly_fraud_counts


def test_stream_reads_a_table_stored_as_folder(spark, tables_dir, tmp_path):
    spark.read.parquet(os.path.join(tables_dir, "p2p_transfers.parquet")).repartition(3).write.parquet(str(tmp_path / "p2p_transfers.parquet"))
    got, want = (stream_hourly_fraud_counts(spark, d).collect() for d in (str(tmp_path), tables_dir))
    assert len(got) > 0 and sorted(map(str, got)) == sorted(map(str, want))


def _transfers(spark, n, sender, recipient):
    """n made-up transfers, one a second."""
    values = {"TransferID": F.col("id"), "EventTime": F.timestamp_seconds(F.col("id")), "UserID": sender, "RecipientID": recipient, "Amount": F.lit(1.0), "IsFraud": F.lit(0)}
    return spark.range(n).select(*[values.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in tables.TRANSFER_SCHEMA.fields])


def test_history_shuffles_the_log_once_for_each_role(spark, capsys):
    log = _transfers(spark, 500, F.col("id") % 7, F.col("id") % 11)
    history.add_history(log).explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 2


def test_sketches_of_small_parties_have_no_fixed_size(spark, capsys):
    # One party pays 20,000 others, each of which pays one or two back.
    hot = _transfers(spark, 20_000, F.lit("hot"), F.concat(F.lit("p"), F.col("id")))
    back = _transfers(spark, 30_000, F.concat(F.lit("p"), F.col("id") % 20_000), F.when(F.col("id") < 20_000, "hot").otherwise("other"))
    found = profiling.approx_distinct_counterparties(hot.union(back))
    found.explain()
    # Buffers in a hash aggregate are as large for one value as for a million.
    assert "approx_count_distinct" not in capsys.readouterr().out
    got = {r["party"]: (r["distinct_recipients"], r["distinct_senders"]) for r in found.collect()}
    assert len(got) == 20_002 and all(abs(x - 20_000) <= 1000 for x in got["hot"])
    assert got["other"][0] == 0 and abs(got["other"][1] - 10_000) <= 500
    assert all(got[f"p{i}"] == (1 + (i < 10_000), 1) for i in range(20_000))


def test_profile_does_not_copy_ledger_rows(spark, capsys):
    # made-up ledger: rows without a customer share one profile, and missing merchants are not counted
    rows = [(None, 1, "Fuel"), (None, 2, None), ("a", 1, "Fuel"), ("a", 1, "Books"), ("a", 3, "Fuel"), ("b", None, None)]
    ledger = spark.createDataFrame(rows, "UserID string, MerchantID long, MerchantType string")
    ledger = ledger.selectExpr("*", "timestamp'2021-01-01 00:00:00' EventTime", "1D Amount", "true TransactionSuccessful")
    found = profile.user_profile(ledger)
    found.explain()
    assert "Expand" not in capsys.readouterr().out
    got = {r["UserID"]: (r["trans_count"], r["trans_unique_merchants"], r["trans_unique_merchant_types"]) for r in found.collect()}
    assert got == {None: (2, 2, 1), "a": (3, 2, 2), "b": (1, 0, 0)}
