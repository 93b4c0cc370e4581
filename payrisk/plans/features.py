"""Feature jobs over a folder holding p2p_transfers and bank_transactions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from payrisk import config
from payrisk.operators import features as feat
from payrisk.operators import habits, history, profile, rings, tracing, windows
from payrisk.sources import tables
from payrisk.sources.steps import settle, spread


def row_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = feat.add_row_features(feat.add_split(tables.transfers(spark, tables_dir)))
    return df.select("TransferID", "split", *feat.ROW_FEATURES)


def _history(spark: SparkSession, tables_dir: str, sender: bool, recipient: bool) -> DataFrame:
    return history.add_history(tables.transfers(spark, tables_dir), sender=sender, recipient=recipient)


def sender_history_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _history(spark, tables_dir, True, False).select("TransferID", *history.SENDER_COLUMNS)


def recipient_history_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _history(spark, tables_dir, False, True).select("TransferID", *history.RECIPIENT_COLUMNS)


def first_contact_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _history(spark, tables_dir, False, False).select("TransferID", "first_contact")


def amount_ratio_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = feat.add_ratios(_history(spark, tables_dir, True, True))
    return df.select("TransferID", *feat.RATIO_FEATURES)


def user_profile(spark: SparkSession, tables_dir: str, cutoff: dt.datetime = config.WARMUP_END) -> DataFrame:
    return profile.user_profile(tables.ledger(spark, tables_dir), cutoff)


def profile_join_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    prof = spread(settle(profile.user_profile(tables.ledger(spark, tables_dir))))
    return profile.add_profiles(tables.transfers(spark, tables_dir), prof).select("TransferID", *feat.PROFILE_FEATURES)


def party_history_snapshot(spark: SparkSession, tables_dir: str, at: dt.datetime = config.WARMUP_END) -> DataFrame:
    return history.party_history_snapshot(tables.transfers(spark, tables_dir), at)


def add_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feat.add_features(tables.transfers(spark, tables_dir), tables.ledger(spark, tables_dir))


def user_amount_extremes(spark: SparkSession, tables_dir: str, cutoff: dt.datetime = config.WARMUP_END) -> DataFrame:
    return profile.user_amount_extremes(tables.ledger(spark, tables_dir), cutoff)


def user_merchant_type_profile(spark: SparkSession, tables_dir: str, cutoff: dt.datetime = config.WARMUP_END) -> DataFrame:
    return profile.user_merchant_type_profile(tables.ledger(spark, tables_dir), cutoff)


def merchant_type_pivot(
    spark: SparkSession, tables_dir: str, cutoff: dt.datetime = config.WARMUP_END, types: tuple[str, ...] = config.MERCHANT_TYPES
) -> DataFrame:
    return profile.merchant_type_pivot(tables.ledger(spark, tables_dir), cutoff, types)


def history_window_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transfers and amounts of both parties in the last hour, 24 hours and 7 days before each transfer."""
    return windows.window_features(tables.transfers(spark, tables_dir))


def recent_ledger_features(spark: SparkSession, tables_dir: str, hours: float = 168) -> DataFrame:
    """Card use of both parties in the last 7 days before each transfer."""
    return windows.recent_ledger_features(tables.transfers(spark, tables_dir), tables.ledger(spark, tables_dir), hours)


def fraud_rings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parties of fraudulent transfers, grouped into connected rings."""
    return rings.fraud_rings(tables.transfers(spark, tables_dir))


def trace_fraud_money(spark: SparkSession, tables_dir: str, hours: float = 24) -> DataFrame:
    """Transfers that pass on the money of fraudulent ones, each with the fraud it comes from."""
    return tracing.trace_money(tables.transfers(spark, tables_dir), hours)


def unusual_card_transactions(spark: SparkSession, tables_dir: str, cutoff: dt.datetime = config.WARMUP_END) -> DataFrame:
    """Card transactions after the cut-off, compared with their customers' habits before it."""
    return habits.unusual_transactions(tables.ledger(spark, tables_dir), cutoff)
