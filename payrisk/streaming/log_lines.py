"""Loading raw CSV lines as they arrive into typed transfers, ledger rows and the quarantine.

A data line can only be parsed once its file's header is known, and lines may
arrive before their header.  Each batch therefore:

1. stages its header lines (``headers/batch=b``);
2. parses its data lines whose header is known by now, and parks the others
   in ``pending/batch=b``;
3. parses the parked lines of earlier batches whose header arrived in this
   batch.

Every line is parsed in exactly one batch (the later of its own and its
header's), and all writes of batch b go to ``.../batch=b`` with overwrite, so a
replayed batch rewrites the same output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk.session import join_path, output_dir
from payrisk.sources import csv_lines
from payrisk.sources.tables import LOG_LINE_SCHEMA
from payrisk.streaming.common import read_batches, run_to_end, table_stream, write_batch

HEADER_SCHEMA = LOG_LINE_SCHEMA


def process_batch(spark: SparkSession, out: str, lines: DataFrame, batch_id: int) -> None:
    lines = lines.select("file_name", "line_no", "line")
    write_batch(lines.where(F.col("line_no") == 0), join_path(out, "headers"), batch_id)
    header_lines = read_batches(spark, join_path(out, "headers"), HEADER_SCHEMA, upto=batch_id)
    known = csv_lines.headers(header_lines.drop("batch"))
    new_here = header_lines.where(F.col("batch") == batch_id).select("file_name").distinct()

    data = lines.where(F.col("line_no") >= 1)
    ready = data.join(known.select("file_name"), "file_name", "left_semi")
    write_batch(data.join(known.select("file_name"), "file_name", "left_anti"), join_path(out, "pending"), batch_id)
    parked = read_batches(spark, join_path(out, "pending"), LOG_LINE_SCHEMA, before=batch_id).drop("batch")
    released = parked.join(new_here, "file_name", "left_semi")
    todo = ready.unionByName(released)

    write_batch(csv_lines.scan_transfers(todo, known), join_path(out, "transfers"), batch_id)
    write_batch(csv_lines.scan_ledger(todo, known), join_path(out, "ledger"), batch_id)
    write_batch(csv_lines.quarantine(todo, known), join_path(out, "quarantine"), batch_id)


def load_stream(spark: SparkSession, source: DataFrame, out: str) -> None:
    run_to_end(source, lambda df, b: process_batch(spark, out, df, b), join_path(out, "_checkpoint"))


def output(spark: SparkSession, out: str, name: str) -> DataFrame:
    return spark.read.parquet(join_path(out, name)).drop("batch")


def stream_scan_log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the log_lines table through the loader and return the typed transfers."""
    out = output_dir(spark, "stream_log_lines", tables_dir)
    load_stream(spark, table_stream(spark, tables_dir, "log_lines", LOG_LINE_SCHEMA), out)
    cols = ["file_name", "line_no", *csv_lines.TRANSFER_COLUMNS]
    return output(spark, out, "transfers").select(*cols)
