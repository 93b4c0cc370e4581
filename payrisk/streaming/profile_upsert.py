"""Maintaining the per-customer ledger profile by upserts as ledger rows arrive.

The profile table is versioned: batch b reads the latest version before b,
merges the batch's per-customer partial sums into it (new customers inserted,
existing ones updated, one row per customer) and writes version b.  Exact
distinct merchant and merchant-type counts need the pairs already seen, so
each batch also stages the (customer, merchant) and (customer, type) pairs that
are new as of that batch; only those raise the distinct counts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from payrisk import config
from payrisk.operators.history import amount_units
from payrisk.operators.profile import ledger_history
from payrisk.session import join_path, output_dir
from payrisk.sources.tables import LEDGER_SCHEMA
from payrisk.streaming.common import batch_path, read_batches, run_to_end, table_stream, write_batch

STATE_SCHEMA = StructType(
    [
        StructField("UserID", StringType()),
        StructField("n", LongType()),
        StructField("units", LongType()),
        StructField("n_amount", LongType()),
        StructField("ok_sum", LongType()),
        StructField("ok_n", LongType()),
        StructField("merchants", LongType()),
        StructField("types", LongType()),
    ]
)
SUMS = ["n", "units", "n_amount", "ok_sum", "ok_n", "merchants", "types"]


def _latest_state(spark: SparkSession, out: str, before: int) -> DataFrame:
    versions = read_batches(spark, join_path(out, "state"), STATE_SCHEMA, before=before)
    last = versions.agg(F.max("batch")).first()[0]
    if last is None:
        return spark.createDataFrame([], STATE_SCHEMA)
    return versions.where(F.col("batch") == last).drop("batch")


def _new_pairs(spark: SparkSession, out: str, rows: DataFrame, col: str, name: str, batch_id: int) -> DataFrame:
    schema = StructType([StructField("UserID", StringType()), StructField("value", StringType())])
    seen = read_batches(spark, join_path(out, name), schema, before=batch_id).drop("batch")
    pairs = rows.where(F.col(col).isNotNull()).select("UserID", F.col(col).cast("string").alias("value")).distinct()
    fresh = pairs.join(seen, ["UserID", "value"], "left_anti")
    write_batch(fresh, join_path(out, name), batch_id)
    return read_batches(spark, join_path(out, name), schema).where(F.col("batch") == batch_id).groupBy("UserID").agg(
        F.count(F.lit(1)).alias("_new")
    )


def process_batch(spark: SparkSession, out: str, batch: DataFrame, batch_id: int, cutoff: dt.datetime, amount_scale: int = 2) -> None:
    rows = ledger_history(batch.withColumn("Amount", F.when(~F.isnan("Amount"), F.col("Amount"))), cutoff)
    merchants = _new_pairs(spark, out, rows, "MerchantID", "merchant_pairs", batch_id)
    types = _new_pairs(spark, out, rows, "MerchantType", "type_pairs", batch_id)
    ok = F.col("TransactionSuccessful").cast("int")
    part = rows.groupBy("UserID").agg(
        F.count(F.lit(1)).alias("n"),
        F.coalesce(F.sum(amount_units(F.col("Amount"), amount_scale)), F.lit(0)).alias("units"),
        F.count("Amount").alias("n_amount"),
        F.coalesce(F.sum(ok), F.lit(0)).alias("ok_sum"),
        F.count(ok).alias("ok_n"),
    )
    part = (
        part.join(merchants.withColumnRenamed("_new", "merchants"), "UserID", "left")
        .join(types.withColumnRenamed("_new", "types"), "UserID", "left")
        .fillna(0, ["merchants", "types"])
    )
    prev = _latest_state(spark, out, batch_id)
    merged = prev.alias("p").join(part.alias("b"), "UserID", "full").select(
        "UserID", *[(F.coalesce(F.col(f"p.{c}"), F.lit(0)) + F.coalesce(F.col(f"b.{c}"), F.lit(0))).cast("long").alias(c) for c in SUMS]
    )
    merged.write.mode("overwrite").parquet(batch_path(join_path(out, "state"), batch_id))


def profile_table(state: DataFrame, amount_scale: int = 2) -> DataFrame:
    unit = float(10**amount_scale)
    return state.select(
        "UserID",
        F.col("n").alias("trans_count"),
        F.when(F.col("n_amount") > 0, (F.col("units").cast("double") / F.lit(unit)) / F.col("n_amount")).alias("trans_amount_mean"),
        (F.col("units").cast("double") / F.lit(unit)).alias("trans_amount_sum"),
        F.col("merchants").alias("trans_unique_merchants"),
        F.col("types").alias("trans_unique_merchant_types"),
        F.when(F.col("ok_n") > 0, F.col("ok_sum") / F.col("ok_n")).alias("trans_success_rate"),
    )


def upsert_stream(spark: SparkSession, source: DataFrame, out: str, cutoff: dt.datetime = config.WARMUP_END) -> DataFrame:
    run_to_end(source, lambda df, b: process_batch(spark, out, df, b, cutoff), join_path(out, "_checkpoint"))
    state = read_batches(spark, join_path(out, "state"), STATE_SCHEMA)
    last = state.agg(F.max("batch")).first()[0]
    return profile_table(state.where(F.col("batch") == last).drop("batch"))


def stream_profile_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = output_dir(spark, "stream_profile", tables_dir)
    return upsert_stream(spark, table_stream(spark, tables_dir, "bank_transactions", LEDGER_SCHEMA), out)
