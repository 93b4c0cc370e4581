"""From raw documents to a training mix, one written table after another.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame; run() writes
it as Parquet in the shared checkpoint folder and hands the written table to the
next stage, so that a lost executor never costs more than the current stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from payrisk.llm import decontamination, jaccard_join, line_dedup, quality_rules, source_mix
from payrisk.llm.frames import read_table
from payrisk.session import work_dir


def drop_poor(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality_rules.keep_good(docs, read_table(spark, tables_dir, "labels"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, without lines that repeat an earlier one."""
    return line_dedup.without_repeated_lines(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return jaccard_join.one_of_each_group(docs)


def drop_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    return decontamination.without_leaks(docs, read_table(spark, tables_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents that the training mix takes, with the number of copies."""
    return source_mix.mixed_documents(docs)


STAGES = [
    ("quality rules", drop_poor),
    ("line dedup", drop_repeated_lines),
    ("n-gram Jaccard join", drop_near_copies),
    ("benchmark decontamination", drop_leaks),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of a tables folder."""
    docs = read_table(spark, tables_dir, "documents")
    folder = work_dir(spark, "corpus_pipeline")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
