"""Scalar column functions: missing values, local calendar, time splits, ratios.

Calendar fields are derived from epoch microseconds plus a fixed offset, so the
result does not depend on the session time zone.  Period boundaries are compared
as timestamp literals of the column's own type, which keeps the comparison
pushable into the Parquet scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, TimestampNTZType

from payrisk import config

MICROS_PER_HOUR = 3_600_000_000.0


def clean_double(c: Column | str) -> Column:
    """NaN becomes null; other values unchanged."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(~F.isnan(c), c)


def epoch_micros(c: Column | str, dtype: DataType | None = None) -> Column:
    """Microseconds since 1970-01-01.  For TIMESTAMP_NTZ input this is the local wall clock."""
    c = F.col(c) if isinstance(c, str) else c
    if isinstance(dtype, TimestampNTZType):
        return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), c)
    return F.unix_micros(c)


def _local_seconds(c: Column, dtype: DataType | None, offset_seconds: int) -> Column:
    micros = epoch_micros(c, dtype)
    shift = 0 if isinstance(dtype, TimestampNTZType) else offset_seconds
    return F.floor(micros / F.lit(1_000_000)) + F.lit(shift)


def local_calendar(
    c: Column | str, dtype: DataType | None = None, offset_seconds: int = config.LOCAL_OFFSET_SECONDS
) -> dict[str, Column]:
    """Hour (0-23), weekday (Monday 0) and day of month of an instant read at a fixed offset."""
    c = F.col(c) if isinstance(c, str) else c
    secs = _local_seconds(c, dtype, offset_seconds)
    days = F.floor(secs / F.lit(86400))
    hour = F.floor(F.pmod(secs, F.lit(86400)) / F.lit(3600)).cast("int")
    weekday = F.pmod(days + F.lit(3), F.lit(7)).cast("int")  # 1970-01-01 was a Thursday
    day = F.dayofmonth(F.date_from_unix_date(days.cast("int"))).cast("int")
    return {"event_hour": hour, "event_dayofweek": weekday, "event_day": day}


def weekend_flag(weekday: Column) -> Column:
    """1 on Saturday and Sunday, else 0 (also 0 when the weekday is unknown)."""
    return F.when(weekday >= 5, F.lit(1)).otherwise(F.lit(0)).cast("int")


def boundary_literal(instant: dt.datetime, dtype: DataType | None = None) -> Column:
    """A period boundary as a literal of the column's type."""
    if isinstance(dtype, TimestampNTZType):
        local = instant.astimezone(config.LOCAL_OFFSET).replace(tzinfo=None)
        return F.lit(local.isoformat(sep=" ")).cast("timestamp_ntz")
    return F.lit(instant)


def split_label(c: Column | str, periods: config.Periods = config.Periods(), dtype: DataType | None = None) -> Column:
    """warmup / train / val / test by half-open ranges; unknown for a null time."""
    c = F.col(c) if isinstance(c, str) else c
    w, t, v = (boundary_literal(x, dtype) for x in (periods.warmup_end, periods.train_end, periods.val_end))
    return (
        F.when(c.isNull(), F.lit(config.UNKNOWN))
        .when(c < w, F.lit(config.WARMUP))
        .when(c < t, F.lit(config.TRAIN))
        .when(c < v, F.lit(config.VAL))
        .otherwise(F.lit(config.TEST))
    )


def amount_log1p(c: Column | str) -> Column:
    """ln(1 + x); null for null, NaN, or x <= -1."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(~F.isnan(c) & (c > -1), F.log1p(c))


def safe_divide(num: Column, den: Column) -> Column:
    """num / den, null when either is null or the denominator is 0."""
    return F.try_divide(num, F.when(den != 0, den))


def hours_between(later: Column, earlier: Column, dtype: DataType | None = None) -> Column:
    """Fractional hours between two instants, to the microsecond."""
    return (epoch_micros(later, dtype) - epoch_micros(earlier, dtype)) / F.lit(MICROS_PER_HOUR)


def flag_at(score: Column | str, threshold: float | Column) -> Column:
    """1 when score >= threshold (equality flags), 0 below, null for a null or NaN score."""
    s = clean_double(score)
    t = threshold if isinstance(threshold, Column) else F.lit(float(threshold))
    return F.when(s.isNotNull(), (s >= t).cast("int"))
