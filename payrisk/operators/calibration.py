"""Turn scores into probabilities by isotonic regression."""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def calibrate(known: DataFrame, asked: DataFrame, group: str = "ModelVersion", score: str = "Score", label: str = "IsFraud") -> DataFrame:
    """`asked` plus probability, a function of the score learned from `known` for each group.

    It never falls as the score rises and is nearest to the labels in squares;
    between known scores it is a straight line, outside them it keeps the value
    of the nearest one. Rows of groups without known rows are left out. Scores and
    labels must not be null. Equal scores are added up first; groups, such as
    model versions, are fitted one after another, so they must be few.
    """
    points = known.groupBy(group, score).agg(F.avg(F.col(label).cast("double")).alias("_share"), F.count("*").cast("double").alias("_rows"))
    regression = IsotonicRegression(featuresCol=score, labelCol="_share", weightCol="_rows", predictionCol="probability")
    out = asked.withColumn("probability", F.lit(None).cast("double")).limit(0)
    for row in known.select(group).distinct().orderBy(group).collect():
        same = F.col(group) == F.lit(row[0])
        out = out.unionByName(regression.fit(points.where(same)).transform(asked.where(same)))
    return out
