"""Typed readers for the transfer log, the card ledger, model scores and raw log lines.

Columns are selected by name and cast to the declared types, and NaN amounts
become null on entry, so every later aggregate treats them as missing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from payrisk.functions.scalars import clean_double
from payrisk.session import table_path

TRANSFER_SCHEMA = StructType(
    [
        StructField("TransferID", LongType()),
        StructField("EventTime", TimestampType()),
        StructField("UserID", StringType()),
        StructField("RecipientID", StringType()),
        StructField("Amount", DoubleType()),
        StructField("Currency", StringType()),
        StructField("IsFraud", IntegerType()),
        StructField("LoadedAt", TimestampType()),
    ]
)

LEDGER_SCHEMA = StructType(
    [
        StructField("UserID", StringType()),
        StructField("EventTime", TimestampType()),
        StructField("CardID", StringType()),
        StructField("MerchantID", LongType()),
        StructField("MerchantType", StringType()),
        StructField("Amount", DoubleType()),
        StructField("Currency", StringType()),
        StructField("Country", StringType()),
        StructField("TransactionSuccessful", BooleanType()),
    ]
)

SCORE_SCHEMA = StructType(
    [
        StructField("TransferID", LongType()),
        StructField("ModelVersion", StringType()),
        StructField("Score", DoubleType()),
        StructField("IsFraud", IntegerType()),
        StructField("ScoredAt", TimestampType()),
    ]
)

LOG_LINE_SCHEMA = StructType(
    [
        StructField("file_name", StringType()),
        StructField("line_no", LongType()),
        StructField("line", StringType()),
    ]
)


def conform(df: DataFrame, schema: StructType, nan_to_null: tuple[str, ...] = ()) -> DataFrame:
    """Select the schema's columns by name, cast to their types, NaN to null where asked."""
    cols = []
    for f in schema.fields:
        c = F.col(f.name).cast(f.dataType)
        if f.name in nan_to_null:
            c = clean_double(c)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def read_transfers(spark: SparkSession, path: str) -> DataFrame:
    return conform(spark.read.parquet(path), TRANSFER_SCHEMA, ("Amount",))


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    return conform(spark.read.parquet(path), LEDGER_SCHEMA, ("Amount",))


def read_scores(spark: SparkSession, path: str) -> DataFrame:
    return conform(spark.read.parquet(path), SCORE_SCHEMA, ("Score",))


def read_log_lines(spark: SparkSession, path: str) -> DataFrame:
    return conform(spark.read.parquet(path), LOG_LINE_SCHEMA)


def transfers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_transfers(spark, table_path(tables_dir, "p2p_transfers"))


def ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_ledger(spark, table_path(tables_dir, "bank_transactions"))


def scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_scores(spark, table_path(tables_dir, "transfer_scores"))


def log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_log_lines(spark, table_path(tables_dir, "log_lines"))


def scored_rows(df: DataFrame, group: str = "ModelVersion", score: str = "Score", label: str = "IsFraud") -> DataFrame:
    """Rows usable for evaluation: known label and finite score, each (TransferID, group) once.

    Repeated rows of one (TransferID, group) are copies, so filtering before the
    de-duplication is equivalent and lets the filter reach the scan.
    """
    usable = df.where(F.col(score).isNotNull() & ~F.isnan(score) & F.col(label).isNotNull())
    return usable.dropDuplicates(["TransferID", group]).select("TransferID", group, score, label)
