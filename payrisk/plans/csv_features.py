"""From CSV exports to the model's feature table, each stage starting from the tables that the one before saved."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from payrisk import config
from payrisk.operators import features as feat
from payrisk.session import join_path, output_dir
from payrisk.sources import csv_files, csv_lines, stage, tables

# CSV rows have no id, so rows of one time, sender and recipient follow the rest of their values.
CSV_ROLES = config.TransferRoles(ties=("Amount", "Currency", "IsFraud"))


def save_scans(lines: DataFrame, out_dir: str, wanted: tuple[str, ...] = ("transfers", "ledger", "quarantine")) -> dict[str, str]:
    """Write typed transfers (by split), ledger rows and the quarantine of bad lines, replacing earlier ones."""
    header_table = csv_lines.headers(lines)
    makers = {
        "transfers": lambda: feat.add_split(csv_lines.scan_transfers(lines, header_table)),
        "ledger": lambda: csv_lines.scan_ledger(lines, header_table),
        "quarantine": lambda: csv_lines.quarantine(lines, header_table),
    }
    return {name: stage.write_table(makers[name](), join_path(out_dir, name)) for name in wanted}


def features_from_csv(spark: SparkSession, csv_dir: str, out_dir: str) -> DataFrame:
    """Load all CSV files of a folder and return their modelling rows with the 29 derived columns.

    out_dir then holds the tables transfers, ledger, quarantine and features and
    the list feature_columns; a second run replaces all of them.
    """
    paths = save_scans(csv_files.read_lines(spark, csv_dir), out_dir)
    transfers = stage.read_table(spark, paths["transfers"]).select(*csv_lines.TRANSFER_COLUMNS)
    ledger = stage.read_table(spark, paths["ledger"])
    rows = feat.modelling_rows(feat.add_features(transfers, ledger, roles=CSV_ROLES))
    columns = rows.columns
    stage.write_names(spark, feat.feature_columns(rows), join_path(out_dir, "feature_columns"))
    return stage.read_table(spark, stage.write_table(rows, join_path(out_dir, "features"))).select(*columns)


def _scan(spark: SparkSession, tables_dir: str, *names: str) -> DataFrame:
    paths = save_scans(tables.log_lines(spark, tables_dir), output_dir(spark, "scans", tables_dir), names)
    return stage.read_table(spark, paths[names[0]])


def scan_transfers_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse the log_lines table, save its scans and return the typed transfers."""
    return _scan(spark, tables_dir, "transfers", "quarantine").select("file_name", "line_no", *csv_lines.TRANSFER_COLUMNS)


def scan_ledger_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse the log_lines table, save its scans and return the typed ledger rows."""
    return _scan(spark, tables_dir, "ledger", "quarantine").select("file_name", "line_no", *csv_lines.LEDGER_COLUMNS)


def log_line_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse the log_lines table, save its scans and return the lines that cannot be loaded."""
    return _scan(spark, tables_dir, "quarantine").select("file_name", "line_no", "line", "reason", "bad_column")
