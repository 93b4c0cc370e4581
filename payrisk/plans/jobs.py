"""Stage jobs: prepare the logs, build the feature table, train, evaluate, save and reuse the model.

Each stage writes its output under a folder of its own in the shared
checkpoint location and reads it back, so later stages start from a written
table instead of recomputing the whole lineage (which also lets them survive
lost executors without redoing upstream work).
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, MapType, StringType, StructField, StructType

from payrisk import config
from payrisk.operators import curves, model, thresholds
from payrisk.operators import features as feat
from payrisk.operators import profiling
from payrisk.session import join_path, output_dir, work_dir
from payrisk.sources import stage, tables

PREPARED_SCHEMA = StructType(tables.TRANSFER_SCHEMA.fields + [StructField("split", StringType())])

EDA_SCHEMA = StructType(
    [
        StructField("p2p_rows", LongType()),
        StructField("trans_rows", LongType()),
        StructField("fraud_count", LongType()),
        StructField("fraud_rate", DoubleType()),
        StructField("unique_senders", LongType()),
        StructField("unique_recipients", LongType()),
        StructField("mean_amount", DoubleType()),
        StructField("median_amount", DoubleType()),
        StructField("fraud_mean_amount", DoubleType()),
        StructField("nonfraud_mean_amount", DoubleType()),
        StructField("top_merchant_types", MapType(StringType(), LongType())),
    ]
)

LEDGER_COLUMNS = ["UserID", "EventTime", "MerchantID", "MerchantType", "Amount", "Country", "TransactionSuccessful"]


def prepare(spark: SparkSession, tables_dir: str, out_dir: str, periods: config.Periods = config.Periods()) -> dict[str, str]:
    """Write the prepared transfer log (partitioned by split) and the seven-column ledger."""
    tr = feat.add_split(tables.transfers(spark, tables_dir), periods)
    led = tables.ledger(spark, tables_dir).select(*LEDGER_COLUMNS)
    paths = {"transfers": join_path(out_dir, "transfers"), "ledger": join_path(out_dir, "ledger")}
    stage.write_table(tr, paths["transfers"])
    stage.write_table(led, paths["ledger"], None)
    return paths


def prepare_datasets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save both logs as prepared tables, replacing earlier ones, and return the transfers."""
    paths = prepare(spark, tables_dir, output_dir(spark, "prepared", tables_dir))
    return stage.read_table(spark, paths["transfers"], PREPARED_SCHEMA)


def stage_table_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the prepared table twice to one folder (the second write replaces the first) and read it back."""
    out = work_dir(spark, "stage")
    prepared = feat.add_split(tables.transfers(spark, tables_dir))
    path = join_path(out, "transfers")
    stage.write_table(prepared, path)
    stage.write_table(prepared, path)
    return stage.read_table(spark, path, PREPARED_SCHEMA)


def report_json_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = work_dir(spark, "report")
    summary = profiling.eda_summary(tables.transfers(spark, tables_dir), tables.ledger(spark, tables_dir))
    path = join_path(out, "eda_summary")
    stage.write_report(summary, path)
    stage.write_report(summary, path)
    return stage.read_report(spark, path, EDA_SCHEMA)


def eda_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile both logs, save the profile as a JSON report and return it."""
    path = join_path(output_dir(spark, "profile", tables_dir), "eda_summary")
    stage.write_report(profiling.eda_summary(tables.transfers(spark, tables_dir), tables.ledger(spark, tables_dir)), path)
    return stage.read_report(spark, path, EDA_SCHEMA)


def write_features(
    transfers: DataFrame, ledger: DataFrame, out_dir: str, max_rows: int = config.MAX_GROUP_ROWS, profile: DataFrame | None = None
) -> dict[str, str]:
    """Features over the whole log, then train/val/test rows only; table and ordered feature list."""
    rows = feat.modelling_rows(feat.add_features(transfers, ledger, max_rows=max_rows, profile=profile))
    paths = {"features": join_path(out_dir, "features"), "feature_list": join_path(out_dir, "feature_columns")}
    stage.write_table(rows, paths["features"])
    stage.write_names(transfers.sparkSession, feat.feature_columns(rows), paths["feature_list"])
    return paths


def _features(spark: SparkSession, tables_dir: str, profile: DataFrame | None = None) -> tuple[DataFrame, list[str]]:
    logs = tables.transfers(spark, tables_dir), tables.ledger(spark, tables_dir)
    paths = write_features(*logs, output_dir(spark, "features", tables_dir), profile=profile)
    df = spark.read.parquet(paths["features"]).select(*feat.BASE_COLUMNS, *feat.DERIVED_COLUMNS)
    return df, stage.read_names(spark, paths["feature_list"])


def build_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _features(spark, tables_dir)[0]


def _split(df: DataFrame, *names: str) -> DataFrame:
    return df.where(F.col("split").isin(*names))


def feature_scaling_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    df, names = _features(spark, tables_dir)
    return model.scaling_stats(_split(df, config.TRAIN), names)


def feature_stats_by_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feature and split: rows, nulls (null or NaN) and mean, population std, min, max of present values."""
    df, names = _features(spark, tables_dir)
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(names):
        x = F.col(f"`{f}`").cast("double")
        v = F.when(~F.isnan(x), x)
        aggs += [
            F.count_if(v.isNull()).alias(f"n{i}"),
            F.avg(v).alias(f"m{i}"),
            F.stddev_pop(v).alias(f"s{i}"),
            F.min(v).alias(f"lo{i}"),
            F.max(v).alias(f"hi{i}"),
        ]
    per_split = df.groupBy("split").agg(*aggs)
    structs = [
        F.struct(
            F.lit(f).alias("feature"),
            F.col(f"n{i}").cast("long").alias("nulls"),
            F.col(f"m{i}").alias("mean"),
            F.col(f"s{i}").alias("std"),
            F.col(f"lo{i}").alias("min"),
            F.col(f"hi{i}").alias("max"),
        )
        for i, f in enumerate(names)
    ]
    out = per_split.select("split", F.col("_rows").cast("long").alias("rows"), F.inline(F.array(*structs)))
    return out.select("feature", "split", "rows", "nulls", "mean", "std", "min", "max")


def balanced_class_weights(spark: SparkSession, tables_dir: str, splits: tuple[str, ...] = (config.TRAIN,)) -> DataFrame:
    rows = tables.transfers(spark, tables_dir).select("EventTime", "IsFraud")
    return model.class_weights(_split(feat.add_split(rows), *splits))


def _coefficients_frame(spark: SparkSession, m) -> DataFrame:
    return spark.createDataFrame(model.coefficients(m), "term string, coefficient double")


def fit_logistic(spark: SparkSession, tables_dir: str) -> DataFrame:
    df, names = _features(spark, tables_dir)
    return _coefficients_frame(spark, model.fit(_split(df, config.TRAIN), names))


def refit_final_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    df, names = _features(spark, tables_dir)
    return _coefficients_frame(spark, model.fit(_split(df, config.TRAIN, config.VAL), names))


def score_transfers(spark: SparkSession, tables_dir: str) -> DataFrame:
    df, names = _features(spark, tables_dir)
    m = model.fit(_split(df, config.TRAIN), names)
    return model.score(m, _split(df, config.VAL)).select("TransferID", "IsFraud", "score")


METRICS_TYPE = StructType(
    [
        StructField(n, DoubleType())
        for n in (
            "roc_auc",
            "average_precision",
            "precision_at_threshold",
            "recall_at_threshold",
            "f1_at_threshold",
            "positive_rate_at_threshold",
        )
    ]
)
SELECTION_TYPE = StructType(
    [
        StructField("method", StringType()),
        StructField("threshold", DoubleType()),
        StructField("precision", DoubleType()),
        StructField("recall", DoubleType()),
        StructField("min_recall_constraint", DoubleType()),
    ]
)
REPORT_SCHEMA = StructType(
    [
        StructField("model_name", StringType()),
        StructField("eda_summary", EDA_SCHEMA),
        StructField(
            "split_summary",
            MapType(StringType(), StructType([StructField("rows", LongType()), StructField("fraud_count", LongType()), StructField("fraud_rate", DoubleType())])),
        ),
        StructField("selected_threshold", DoubleType()),
        StructField("threshold_selection", SELECTION_TYPE),
        StructField("validation_metrics", METRICS_TYPE),
        StructField("test_metrics", METRICS_TYPE),
        StructField("feature_columns", ArrayType(StringType())),
    ]
)


def evaluate(scored: DataFrame, threshold: float, label: str = "IsFraud") -> dict:
    g = scored.select(F.lit("model").alias("_g"), F.col("score").alias("Score"), F.col(label).alias("IsFraud"))
    curve = curves.count_curve(g, group="_g")
    row = curves.metrics_at_threshold(g, curve, threshold, group="_g").first()
    if row is None:
        raise ValueError("no scored rows to evaluate")
    return {n: (None if row[n] is None else float(row[n])) for n in METRICS_TYPE.names}


def select_threshold(scored: DataFrame, method: str = "distance_to_line", min_recall: float = config.MIN_RECALL) -> dict:
    g = scored.select(F.lit("model").alias("_g"), F.col("score").alias("Score"), "IsFraud")
    chosen = thresholds.choose(curves.count_curve(g, group="_g"), method, group="_g", min_recall=min_recall).first()
    if chosen is None:
        raise ValueError("the validation rows have no positive label; no threshold can be chosen")
    return {k: chosen[k] for k in ("method", "threshold", "precision", "recall", "min_recall_constraint")}


def train_and_evaluate(
    spark: SparkSession,
    features: DataFrame,
    names: list[str],
    out_dir: str,
    method: str = "distance_to_line",
    eda_summary: dict | None = None,
) -> DataFrame:
    """Fit on train, choose the threshold on val, refit on train + val, evaluate on test, save model and report."""
    train, val, test = (_split(features, s) for s in config.MODEL_SPLITS)
    first = model.fit(train, names)
    val_scored = model.score(first, val).select("IsFraud", "score").persist()
    selection = select_threshold(val_scored, method)
    threshold = float(selection["threshold"])
    val_metrics = evaluate(val_scored, threshold)
    val_scored.unpersist()

    final = model.fit(_split(features, config.TRAIN, config.VAL), names)
    test_scored = model.score(final, test).select("IsFraud", "score").persist()
    test_metrics = evaluate(test_scored, threshold)
    test_scored.unpersist()
    stage.publish_model(final, threshold, join_path(out_dir, "model_store"))

    summary = {
        r["split"]: (r["rows"], r["fraud_count"], r["fraud_rate"])
        for r in features.groupBy("split").agg(F.count(F.lit(1)).alias("rows"), F.sum("IsFraud").cast("long").alias("fraud_count")).select(
            "split", "rows", "fraud_count", (F.col("fraud_count") / F.col("rows")).alias("fraud_rate")
        ).collect()
    }
    for s in config.MODEL_SPLITS:
        summary.setdefault(s, (0, 0, None))
    report = spark.createDataFrame(
        [
            (
                "logistic_regression",
                eda_summary,
                summary,
                threshold,
                tuple(selection[k] for k in SELECTION_TYPE.names),
                tuple(val_metrics[k] for k in METRICS_TYPE.names),
                tuple(test_metrics[k] for k in METRICS_TYPE.names),
                names,
            )
        ],
        REPORT_SCHEMA,
    )
    stage.write_report(report, join_path(out_dir, "metrics"))
    return stage.read_report(spark, join_path(out_dir, "metrics"), REPORT_SCHEMA)


def train_and_evaluate_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    df, names = _features(spark, tables_dir)
    return train_and_evaluate(spark, df, names, output_dir(spark, "train", tables_dir))


def run_pipeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prepare, profile, build features, train and evaluate in one session; returns the run report."""
    out = output_dir(spark, "pipeline", tables_dir)
    paths = prepare(spark, tables_dir, out)
    transfers, ledger = stage.read_table(spark, paths["transfers"], PREPARED_SCHEMA), stage.read_table(spark, paths["ledger"])
    stage.write_report(profiling.eda_summary(transfers, ledger), join_path(out, "eda_summary"))
    eda_row = stage.read_report(spark, join_path(out, "eda_summary"), EDA_SCHEMA).first().asDict()
    paths = write_features(transfers, ledger, out)
    df = spark.read.parquet(paths["features"])
    return train_and_evaluate(spark, df, stage.read_names(spark, paths["feature_list"]), out, eda_summary=eda_row)


def model_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit the final model, save it twice to one place with its threshold, reload, and rescore the test rows."""
    df, names = _features(spark, tables_dir)
    first = model.fit(_split(df, config.TRAIN), names)
    threshold = float(select_threshold(model.score(first, _split(df, config.VAL)))["threshold"])
    final = model.fit(_split(df, config.TRAIN, config.VAL), names)
    path = join_path(work_dir(spark, "model"), "final_model")
    stage.save_model(final, threshold, path)
    stage.save_model(final, threshold, path)
    loaded, t_after = stage.load_model(spark, path)
    test = _split(df, config.TEST).withColumn("_rid", F.monotonically_increasing_id())
    test = stage.read_table(spark, stage.write_table(test, join_path(path, "..", "test_rows"), None))
    before = model.score(final, test, "score_before").select("_rid", "TransferID", "score_before")
    after = model.score(loaded, test, "score_after").select("_rid", "score_after")
    return before.join(after, "_rid").select("TransferID", "score_before", "score_after", F.lit(t_after).alias("threshold_after"))


def saved_model(spark: SparkSession, tables_dir: str, features: DataFrame, names: list[str]) -> tuple[PipelineModel, float]:
    """The newest saved model for these tables and its threshold; trains and saves one only if there is none."""
    out = output_dir(spark, "train", tables_dir)
    found = stage.published_model(spark, join_path(out, "model_store"))
    if found is None:
        train_and_evaluate(spark, features, names, out)
        found = stage.published_model(spark, join_path(out, "model_store"))
    return found


def score_with_saved_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flag the test rows with the saved model and threshold, and save the scored rows."""
    df, names = _features(spark, tables_dir)
    loaded, threshold = saved_model(spark, tables_dir, df, names)
    scored = model.score(loaded, _split(df, config.TEST)).select(
        "TransferID", "IsFraud", "score", F.lit(threshold).alias("threshold"), (F.col("score") >= F.lit(threshold)).cast("int").alias("flag")
    )
    return stage.read_table(spark, stage.write_table(scored, join_path(output_dir(spark, "scored", tables_dir), "test"), None))


def score_reasons(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """For every test row its score by the final model and the k features that raise its log-odds most."""
    df, names = _features(spark, tables_dir)
    final = model.fit(_split(df, config.TRAIN, config.VAL), names)
    return model.reasons(final, _split(df, config.TEST), names, k).select("TransferID", "score", "rank", "feature", "contribution")


def challenger_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every test row scored by the final logistic model and by a random forest fitted on the same rows.

    A JSON report compares both on the test rows. Scores are null, and no report
    is written, if the rows fitted on lack a class.
    """
    df, names = _features(spark, tables_dir)
    known, test = _split(df, config.TRAIN, config.VAL), _split(df, config.TEST)
    models = {"score_logistic": model.fit, "score_challenger": model.fit_forest}
    if known.select("IsFraud").distinct().count() < 2:
        return test.select("TransferID", "IsFraud", *[F.lit(None).cast("double").alias(c) for c in models])
    for name, fit in models.items():
        test = model.score(fit(known, names), test, name)
    out = output_dir(spark, "challenger", tables_dir)
    path = stage.write_table(test.select("TransferID", "IsFraud", *models), join_path(out, "test"), None)
    scored = stage.read_table(spark, path)
    both = F.array(*[F.struct(F.lit(c).alias("model"), F.col(c).alias("Score")) for c in models])
    curve = curves.count_curve(scored.select("IsFraud", F.inline(both)), group="model")
    stage.write_report(curves.summary(curve, "model").select("model", "rows", "positives", "roc_auc", "average_precision"), join_path(out, "comparison"))
    return scored


BACKTEST_SCHEMA = "period_start timestamp, train_rows long, rows long, fraud_count long, roc_auc double, average_precision double"


def walk_forward_backtest(spark: SparkSession, tables_dir: str, first: dt.datetime = config.TRAIN_END, days: int = 7) -> DataFrame:
    """For each period of `days` from `first` on, fit on all earlier rows and evaluate on the period's own.

    All fits read one saved feature table. Both measures are null if the rows
    fitted on lack a class; ROC-AUC is null if the period lacks one, average
    precision if it has no fraud.
    """
    df, names = _features(spark, tables_dir)
    number = F.floor((F.unix_micros("EventTime") - int(first.timestamp()) * 10**6) / F.lit(days * 86400 * 10**6)).cast("long")
    df = df.withColumn("_period", F.greatest(number, F.lit(-1)))
    counts = df.groupBy("_period").agg(F.count("*").alias("n"), F.sum("IsFraud").alias("frauds")).orderBy("_period").collect()
    out, rows, frauds = [], 0, 0
    for period in counts:
        if period["_period"] >= 0:
            auc = precision = None
            if 0 < frauds < rows:
                scored = model.score(model.fit(df.where(F.col("_period") < period["_period"]), names), df.where(F.col("_period") == period["_period"]))
                scored = scored.select("IsFraud", "score").persist()
                found = evaluate(scored, 0.5)
                scored.unpersist()
                auc = found["roc_auc"] if 0 < period["frauds"] < period["n"] else None
                precision = found["average_precision"] if period["frauds"] else None
            start = first + dt.timedelta(days=days * period["_period"])
            out.append((start, rows, period["n"], period["frauds"], auc, precision))
        rows, frauds = rows + period["n"], frauds + period["frauds"]
    return spark.createDataFrame(out, BACKTEST_SCHEMA)
