"""Profiling jobs over a folder holding p2p_transfers and bank_transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk.operators import profile, profiling, spending
from payrisk.operators.ranks import with_positions
from payrisk.sources import tables
from payrisk.session import table_path


def spending_by_fraud_role(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spending.spending_by_fraud_role(tables.ledger(spark, tables_dir), tables.transfers(spark, tables_dir))


def class_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.class_distribution(tables.transfers(spark, tables_dir))


def amount_histogram_by_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.amount_histogram_by_class(tables.transfers(spark, tables_dir))


def fraud_rate_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.fraud_rate_by(tables.transfers(spark, tables_dir), "event_hour", "hour")


def fraud_rate_by_dayofweek(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.fraud_rate_by(tables.transfers(spark, tables_dir), "event_dayofweek", "dayofweek")


def split_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.split_summary(tables.transfers(spark, tables_dir))


def split_amount_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.split_amount_summary(tables.transfers(spark, tables_dir))


def top_merchant_types(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return profiling.top_merchant_types(tables.ledger(spark, tables_dir), k)


def log_quality_counts(spark: SparkSession, tables_dir: str, late_hours: float = 24.0) -> DataFrame:
    raw_t = spark.read.parquet(table_path(tables_dir, "p2p_transfers"))
    raw_l = spark.read.parquet(table_path(tables_dir, "bank_transactions"))
    return profiling.log_quality_counts(raw_t, raw_l, late_hours)


def counterparty_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.counterparty_counts(tables.transfers(spark, tables_dir))


def approx_distinct_parties(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.approx_distinct_parties(tables.transfers(spark, tables_dir))


def approx_amount_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.approx_amount_quantiles(tables.transfers(spark, tables_dir))


def approx_distinct_counterparties(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.approx_distinct_counterparties(tables.transfers(spark, tables_dir))


def profile_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.profile_coverage(tables.transfers(spark, tables_dir), profile.profiled_users(tables.ledger(spark, tables_dir)))


def transfers_in_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = tables.transfers(spark, tables_dir)
    order = [F.col(c).asc_nulls_last() for c in ("EventTime", "UserID", "RecipientID", "TransferID")]
    return with_positions(t, "EventTime", order).select("position", "TransferID", "EventTime", "UserID", "RecipientID", "Amount", "IsFraud")


LEDGER_ORDER = ["EventTime", "UserID", "CardID", "MerchantID", "MerchantType", "Amount", "Currency", "Country", "TransactionSuccessful"]


def ledger_in_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    led = tables.ledger(spark, tables_dir)
    order = [F.col(c).asc_nulls_last() for c in LEDGER_ORDER]
    return with_positions(led, "EventTime", order).select("position", "UserID", *LEDGER_ORDER[:1], *LEDGER_ORDER[2:])
