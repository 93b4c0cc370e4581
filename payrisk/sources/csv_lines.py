"""Parsing raw CSV export lines into typed transfer and ledger rows, with a quarantine.

Each file has its own header (line 0): columns may come in any order, and an
unnamed leading field is a saved row index.  Fields bind to columns by header
name, never by position.  A data line is *good* when it has as many fields as
its header and every non-null field the jobs read converts to its type; every
other non-empty data line goes to the quarantine with a reason, so no line is
lost silently.

Parsing is all built-in string functions: a quote-aware split, a join of each
line to its file's header (one row per file, which adaptive execution
broadcasts at runtime when small) and conversions with ``try_*`` functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Text that means "missing" in the export.
MISSING_MARKERS = ["", "NA", "NaN", "null", "N/A"]

# Splits on commas that are outside double quotes.
FIELD_SPLIT = ',(?=(?:[^"]*"[^"]*")*[^"]*$)'

TRANSFER_FILES = "p2p_log_"
LEDGER_FILES = "trans_log_"

# Typed columns each kind of file yields, with their converters.
TRANSFER_COLUMNS = ["EventTime", "UserID", "RecipientID", "Amount", "Currency", "IsFraud"]
LEDGER_COLUMNS = ["UserID", "EventTime", "MerchantID", "MerchantType", "Amount", "Country", "TransactionSuccessful"]


def _unquote(c: Column) -> Column:
    inner = F.regexp_replace(c, r'^"(.*)"$', "$1")
    return F.when(c.startswith('"') & c.endswith('"') & (F.length(c) >= 2), F.regexp_replace(inner, '""', '"')).otherwise(c)


def split_fields(line: Column) -> Column:
    quoted = F.transform(F.split(line, FIELD_SPLIT), _unquote)
    return F.when(line.contains('"'), quoted).otherwise(F.split(line, ","))


def _to_timestamp(v: Column) -> Column:
    with_fraction = F.try_to_timestamp(v, F.lit("yyyy-MM-dd HH:mm:ss.SSSSSSXXX"))
    without = F.try_to_timestamp(v, F.lit("yyyy-MM-dd HH:mm:ssXXX"))
    return F.coalesce(with_fraction, without)


def _to_bool(v: Column) -> Column:
    return F.when(v.isin("True", "1"), F.lit(True)).when(v.isin("False", "0"), F.lit(False))


CONVERTERS = {
    "EventTime": _to_timestamp,
    "Amount": lambda v: F.when(v.rlike(r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"), v.try_cast("double")),
    "IsFraud": lambda v: F.when(v.rlike(r"^\s*[+-]?\d+\s*$"), v.try_cast("int")),
    "MerchantID": lambda v: F.when(v.rlike(r"^\s*[+-]?\d+\s*$"), v.try_cast("bigint")),
    "TransactionSuccessful": _to_bool,
}


def headers(lines: DataFrame) -> DataFrame:
    """One row per file: its header field names."""
    return lines.where(F.col("line_no") == 0).select("file_name", split_fields(F.col("line")).alias("_header"))


def _parse(lines: DataFrame, header_table: DataFrame, prefix: str, returned: list[str]) -> DataFrame:
    data = lines.where(F.col("file_name").startswith(prefix) & (F.col("line_no") >= 1) & (F.col("line") != ""))
    h = header_table.where(F.col("file_name").startswith(prefix))
    # Generating one row from a one-element array keeps Spark from splitting and converting a line again for every later use.
    fields = F.explode(F.array(split_fields(F.col("line")))).alias("_fields")
    df = data.join(h, "file_name", "left").select("file_name", "line_no", "line", "_header", fields)
    header = F.coalesce(F.col("_header"), F.array().cast("array<string>"))
    typed, bad = [], []
    for name in returned:
        pos = F.array_position(header, F.lit(name))
        value = F.when(pos > 0, F.try_element_at(F.col("_fields"), pos.cast("int")))
        value = F.when(~value.isin(*MISSING_MARKERS), value)
        converted = CONVERTERS[name](value) if name in CONVERTERS else value
        typed.append(converted.alias(name))
        bad.append(F.when(value.isNotNull() & converted.isNull(), F.struct(pos.alias("p"), F.lit(name).alias("c"))))
    first_bad = F.array_min(F.filter(F.array(*bad), lambda x: x.isNotNull()))
    count_ok = F.size(F.col("_fields")) == F.size(header)
    parsed = F.struct(count_ok.alias("_count_ok"), first_bad["c"].alias("_bad_column"), *typed)
    return df.select("file_name", "line_no", "line", F.inline(F.array(parsed)))


def parse_transfers(lines: DataFrame, header_table: DataFrame | None = None) -> DataFrame:
    """All non-empty transfer data lines with their typed fields and checks (before the good/bad split)."""
    return _parse(lines, header_table if header_table is not None else headers(lines), TRANSFER_FILES, TRANSFER_COLUMNS)


def parse_ledger(lines: DataFrame, header_table: DataFrame | None = None) -> DataFrame:
    return _parse(lines, header_table if header_table is not None else headers(lines), LEDGER_FILES, LEDGER_COLUMNS)


def good_rows(parsed: DataFrame, columns: list[str]) -> DataFrame:
    return parsed.where(F.col("_count_ok") & F.col("_bad_column").isNull()).select("file_name", "line_no", *columns)


def bad_rows(parsed: DataFrame) -> DataFrame:
    bad = parsed.where(~F.col("_count_ok") | F.col("_bad_column").isNotNull())
    return bad.select(
        "file_name",
        "line_no",
        "line",
        F.when(~F.col("_count_ok"), F.lit("field_count")).otherwise(F.lit("bad_value")).alias("reason"),
        F.when(F.col("_count_ok"), F.col("_bad_column")).alias("bad_column"),
    )


def scan_transfers(lines: DataFrame, header_table: DataFrame | None = None) -> DataFrame:
    return good_rows(parse_transfers(lines, header_table), TRANSFER_COLUMNS)


def scan_ledger(lines: DataFrame, header_table: DataFrame | None = None) -> DataFrame:
    return good_rows(parse_ledger(lines, header_table), LEDGER_COLUMNS)


def quarantine(lines: DataFrame, header_table: DataFrame | None = None) -> DataFrame:
    h = header_table if header_table is not None else headers(lines)
    return bad_rows(parse_transfers(lines, h)).unionByName(bad_rows(parse_ledger(lines, h)))
