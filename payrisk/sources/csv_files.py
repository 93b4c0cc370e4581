"""Reading folders of CSV files, plain or gzipped, as numbered lines for payrisk.sources.csv_lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payrisk.sources.steps import settle, spread


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """file_name (without .gz), line_no (0 for the header) and line of every .csv and .csv.gz file in a folder.

    Spark reads long plain files in several blocks. Lines are counted per block
    and numbered from the totals of a file's earlier blocks, so no file passes
    through one task. A field must not contain a line end.
    """
    text = spark.read.option("pathGlobFilter", "*.{csv,csv.gz}").text(folder)
    name = F.regexp_replace("_metadata.file_name", r"\.gz$", "")
    lines = settle(
        text.select(name.alias("file_name"), F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("id"), F.col("value").alias("line"))
    )
    blocks = lines.groupBy("file_name", "block").agg(F.min("id").alias("first"), F.count("*").alias("n"))
    # one row per file and block
    earlier = Window.partitionBy("file_name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = settle(blocks.select("file_name", "block", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift")))
    line_no = F.col("id") + F.col("shift")
    line = F.when(line_no == 0, F.ltrim("line", F.lit("\ufeff"))).otherwise(F.col("line"))
    return lines.join(spread(blocks), ["file_name", "block"]).select("file_name", line_no.alias("line_no"), line.alias("line"))
