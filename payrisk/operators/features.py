"""Row features and the full 29-column feature set of a transfer log."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrisk import config
from payrisk.functions.scalars import amount_log1p, local_calendar, safe_divide, split_label, weekend_flag
from payrisk.operators.history import RECIPIENT_COLUMNS, RID, SENDER_COLUMNS, add_history, drop_helpers
from payrisk.operators.profile import PROFILE_COLUMNS, add_profiles, user_profile
from payrisk.sources.steps import settle, spread

ROW_FEATURES = ["event_hour", "event_dayofweek", "event_day", "is_weekend", "amount_log1p"]
PROFILE_FEATURES = [f"sender_trans_{c}" for c in PROFILE_COLUMNS] + [f"recipient_trans_{c}" for c in PROFILE_COLUMNS]
RATIO_FEATURES = ["amount_to_sender_mean_ratio", "amount_to_recipient_mean_ratio"]
HISTORY_FEATURES = (
    SENDER_COLUMNS[:3] + RECIPIENT_COLUMNS[:3] + [SENDER_COLUMNS[3], RECIPIENT_COLUMNS[3], SENDER_COLUMNS[4], RECIPIENT_COLUMNS[4]]
)
DERIVED_COLUMNS = ROW_FEATURES + HISTORY_FEATURES + PROFILE_FEATURES + RATIO_FEATURES
BASE_COLUMNS = ["TransferID", "EventTime", "UserID", "RecipientID", "Amount", "Currency", "IsFraud", "split"]


def add_split(df: DataFrame, periods: config.Periods = config.Periods(), time: str = "EventTime") -> DataFrame:
    return df.withColumn("split", split_label(F.col(time), periods, df.schema[time].dataType))


def add_row_features(df: DataFrame, time: str = "EventTime", amount: str = "Amount") -> DataFrame:
    """Local hour, weekday (Monday 0), day of month, weekend flag, log(1 + amount)."""
    cal = local_calendar(F.col(time), df.schema[time].dataType)
    out = df
    for name, c in cal.items():
        out = out.withColumn(name, c)
    return out.withColumn("is_weekend", weekend_flag(F.col("event_dayofweek"))).withColumn(
        "amount_log1p", amount_log1p(F.col(amount))
    )


def add_ratios(df: DataFrame, amount: str = "Amount") -> DataFrame:
    """Amount over the sender's and the recipient's mean earlier amount; null for a zero or missing mean."""
    return df.withColumn(
        "amount_to_sender_mean_ratio", safe_divide(F.col(amount), F.col("sender_prev_amount_mean"))
    ).withColumn("amount_to_recipient_mean_ratio", safe_divide(F.col(amount), F.col("recipient_prev_amount_mean")))


def written_profile(ledger: DataFrame, cutoff: dt.datetime = config.WARMUP_END) -> DataFrame:
    """The ledger profile as a written table, ready to be joined several times."""
    return spread(settle(user_profile(ledger, cutoff)))


def add_features(
    transfers: DataFrame,
    ledger: DataFrame,
    periods: config.Periods = config.Periods(),
    profile_cutoff: dt.datetime = config.WARMUP_END,
    max_rows: int = config.MAX_GROUP_ROWS,
    roles: config.TransferRoles = config.TransferRoles(),
    profile: DataFrame | None = None,
) -> DataFrame:
    """All 29 derived past-only columns on every transfer, in model order; a log without TransferID keeps none.

    The three history passes run over the whole log (all splits feed the
    history) and shuffle only the columns that are returned. The ledger profile
    is computed once, written, and joined to both parties; one that the caller
    has from `written_profile` is used as it is. All that follows from a row
    alone is added last.
    """
    base = [c for c in BASE_COLUMNS if c in transfers.columns or c == "split"]
    df = transfers.select(*[c for c in transfers.columns if c in base and c != "split" or c == RID])
    df = add_history(df, roles, max_rows=max_rows)
    df = drop_helpers(df).drop("first_contact")
    df = add_profiles(df, written_profile(ledger, profile_cutoff) if profile is None else profile)
    df = add_ratios(add_row_features(add_split(df, periods)))
    return df.select(*base, *DERIVED_COLUMNS)


def complete_features(with_history: DataFrame, profile: DataFrame, periods: config.Periods = config.Periods()) -> DataFrame:
    """The 29 derived columns of rows that have their history columns, given a ledger profile; _rid is kept."""
    df = add_profiles(add_row_features(add_split(with_history, periods)), profile)
    return add_ratios(df).select(*BASE_COLUMNS, "_rid", *DERIVED_COLUMNS)


def modelling_rows(features: DataFrame) -> DataFrame:
    """Keep train, val and test rows; applied only after every history column exists."""
    return features.where(F.col("split").isin(*config.MODEL_SPLITS))


def feature_columns(features: DataFrame) -> list[str]:
    """Every column that is not time, an id, currency, label, split or a helper, in table order."""
    return [c for c in features.columns if c not in config.NON_FEATURE_COLUMNS and not c.startswith("_")]
