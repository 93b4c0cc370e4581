"""Stage tables, JSON reports and saved models.

Writers always overwrite, so rerunning a stage replaces its output instead of
appending to it; tables with a split column are partitioned by it, so a later
stage reading one split reads only that split's files.
"""

from __future__ import annotations

import json

from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from payrisk.session import join_path


def write_table(df: DataFrame, path: str, partition_by: str | None = "split") -> str:
    w = df.write.mode("overwrite")
    if partition_by and partition_by in df.columns:
        w = w.partitionBy(partition_by)
    w.parquet(path)
    return path


def read_table(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    df = spark.read.parquet(path)
    if schema is not None:
        from pyspark.sql import functions as F

        df = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    return df


def write_report(df: DataFrame, path: str) -> str:
    """UTF-8 JSON lines, null fields written as explicit nulls."""
    df.coalesce(1).write.mode("overwrite").option("ignoreNullFields", "false").option("encoding", "UTF-8").json(path)
    return path


def read_report(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).option("encoding", "UTF-8").json(path)


def write_names(spark: SparkSession, names: list[str], path: str) -> str:
    """An ordered list of names as a one-row JSON report."""
    spark.createDataFrame([(names,)], "names array<string>").coalesce(1).write.mode("overwrite").json(path)
    return path


def read_names(spark: SparkSession, path: str) -> list[str]:
    return list(spark.read.schema("names array<string>").json(path).first()["names"])


def save_model(model: PipelineModel, threshold: float, path: str) -> str:
    """Save the pipeline and, beside it, the decision threshold chosen for it."""
    model.write().overwrite().save(join_path(path, "model"))
    spark = SparkSession.getActiveSession()
    spark.createDataFrame([(json.dumps({"threshold": threshold}), float(threshold))], "meta string, threshold double").coalesce(
        1
    ).write.mode("overwrite").json(join_path(path, "threshold"))
    return path


def load_model(spark: SparkSession, path: str) -> tuple[PipelineModel, float]:
    model = PipelineModel.load(join_path(path, "model"))
    threshold = spark.read.schema("meta string, threshold double").json(join_path(path, "threshold")).first()["threshold"]
    return model, float(threshold)


def publish_model(model: PipelineModel, threshold: float, path: str) -> int:
    """Save a model and its threshold as the next version in a model store; returns its number.

    The threshold is written last, and only versions that have one are ever
    loaded, so readers see the old model and threshold or the new ones, never a mix.
    """
    spark = SparkSession.getActiveSession()
    version = (latest_version(spark, path) or 0) + 1
    model.write().overwrite().save(join_path(path, "models", str(version)))
    row = spark.createDataFrame([(float(threshold),)], "threshold double")
    row.coalesce(1).write.mode("overwrite").json(join_path(path, "thresholds", f"version={version}"))
    return version


def latest_version(spark: SparkSession, path: str) -> int | None:
    """Number of the newest complete model of a store, None for an empty or missing one."""
    try:
        return spark.read.schema("threshold double, version int").json(join_path(path, "thresholds")).agg({"version": "max"}).first()[0]
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def published_model(spark: SparkSession, path: str) -> tuple[PipelineModel, float] | None:
    """The newest model of a store and its threshold, None without any."""
    version = latest_version(spark, path)
    if version is None:
        return None
    row = spark.read.schema("threshold double").json(join_path(path, "thresholds", f"version={version}")).first()
    return PipelineModel.load(join_path(path, "models", str(version))), float(row["threshold"])
