"""Hourly transfer, fraud and amount counts as transfers arrive, late ones included.

A streaming aggregation over one-hour event-time windows.  No watermark is
set, because rows may arrive weeks late and must still count in their hour;
the state holds one entry per hour of the log's span, which does not grow with
the number of rows.  Each batch writes the complete current table, so the last
version is the final result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk.operators.history import amount_units
from payrisk.session import join_path, output_dir
from payrisk.sources.tables import TRANSFER_SCHEMA
from payrisk.streaming.common import table_stream


def hourly_counts(transfers: DataFrame, amount_scale: int = 2) -> DataFrame:
    a = F.when(~F.isnan("Amount"), F.col("Amount"))
    return (
        transfers.where(F.col("EventTime").isNotNull())
        .groupBy(F.window("EventTime", "1 hour").alias("w"))
        .agg(
            F.count(F.lit(1)).alias("transfers"),
            F.sum("IsFraud").alias("frauds"),
            F.sum(amount_units(a, amount_scale)).alias("_units"),
        )
        .select(
            F.col("w.start").alias("window_start"),
            F.col("transfers").cast("long"),
            F.coalesce(F.col("frauds"), F.lit(0)).cast("long").alias("frauds"),
            (F.coalesce(F.col("_units"), F.lit(0)).cast("double") / F.lit(float(10**amount_scale))).alias("amount_sum"),
        )
    )


def stream_hourly_fraud_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = output_dir(spark, "stream_hourly", tables_dir)
    source = table_stream(spark, tables_dir, "p2p_transfers", TRANSFER_SCHEMA)
    counts = hourly_counts(source)
    target = join_path(out, "hourly")

    def write(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(join_path(target, f"version={batch_id}"))

    writer = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(write)
        .option("checkpointLocation", join_path(out, "_checkpoint"))
        .trigger(availableNow=True)
    )
    writer.start().awaitTermination()
    latest = spark.read.parquet(target).agg(F.max("version")).first()[0]
    return spark.read.parquet(join_path(target, f"version={latest}"))

