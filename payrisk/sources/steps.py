"""Written intermediate tables, and broadcasts that depend on a table's measured size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrisk.session import work_dir

BROADCAST_ROWS = 500_000


def settle(df: DataFrame) -> DataFrame:
    """Write df as a table in the shared checkpoint folder and read it back, which cuts its lineage there."""
    path = f"{work_dir(df.sparkSession, 'steps')}/table"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def spread(df: DataFrame, entries: str = "1", limit: int = BROADCAST_ROWS) -> DataFrame:
    """A written table marked for broadcast if it has few enough entries, else as it is, to be shuffled.

    entries is an SQL expression for the number of values in a row, such as an array's size.
    """
    total = df.agg(F.expr(f"coalesce(sum({entries}), 0)")).first()[0]
    return F.broadcast(df) if total <= limit else df
