"""Small hand-made inputs with known answers: splits, calendar, history, profiles and thresholds.

All ids and amounts here are made up for the tests.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from payrisk import config
from payrisk.operators import curves, history, profile
from payrisk.operators import features as feat

MSK = dt.timezone(dt.timedelta(hours=3))


def _t(*a):
    return dt.datetime(*a, tzinfo=MSK)


TRANSFERS = [
    (1, _t(2021, 1, 31, 23, 30), "a", "x", 100.0),
    (2, _t(2021, 2, 1, 0, 0), "a", "y", 50.0),
    (3, _t(2021, 2, 1, 0, 0), "a", "x", 30.0),
    (4, _t(2021, 2, 6, 12, 0), "b", "x", 0.0),
    (5, _t(2021, 3, 1, 0, 0), "b", "a", 40.0),
    (6, _t(2021, 3, 16, 0, 0), "a", "x", 600.0),
]
SCHEMA = "TransferID long, EventTime timestamp, UserID string, RecipientID string, Amount double"


@pytest.fixture()
def transfers(spark):
    return spark.createDataFrame(TRANSFERS, SCHEMA).withColumn("Currency", F.lit("RUB")).withColumn("IsFraud", F.lit(0))


def test_splits_and_calendar(transfers):
    df = feat.add_row_features(feat.add_split(transfers))
    got = {r["TransferID"]: (r["split"], r["event_hour"], r["event_dayofweek"], r["is_weekend"]) for r in df.collect()}
    assert got == {
        1: ("warmup", 23, 6, 1),
        2: ("train", 0, 0, 0),
        3: ("train", 0, 0, 0),
        4: ("train", 12, 5, 1),
        5: ("val", 0, 0, 0),
        6: ("test", 0, 1, 0),
    }


@pytest.mark.parametrize("max_rows", [10**6, 1])
def test_history_fixture(transfers, max_rows):
    df = feat.add_ratios(history.add_history(transfers, max_rows=max_rows))
    r = {row["TransferID"]: row for row in df.collect()}
    sender = {k: (v["sender_prev_count"], v["sender_prev_amount_sum"], v["sender_prev_amount_mean"], v["sender_hours_since_prev"], v["sender_prev_unique_recipients"]) for k, v in r.items()}
    assert sender[1] == (0, 0.0, None, None, 0)
    assert sender[2] == (2, 130.0, 65.0, 0.0, 1)
    assert sender[3] == (1, 100.0, 100.0, 0.5, 1)
    assert sender[5] == (1, 0.0, 0.0, 540.0, 1)
    assert sender[6] == (3, 180.0, 60.0, 1032.0, 2)
    rec = {k: (v["recipient_prev_count"], v["recipient_prev_amount_sum"], v["recipient_hours_since_prev"], v["recipient_prev_unique_senders"]) for k, v in r.items()}
    assert rec[4] == (2, 130.0, 132.0, 1)
    assert rec[6] == (3, 130.0, 900.0, 2)
    assert r[5]["amount_to_sender_mean_ratio"] is None  # a past mean of 0
    assert r[4]["amount_to_recipient_mean_ratio"] == 0.0
    assert r[6]["amount_to_sender_mean_ratio"] == 10.0


def test_history_missing_values(spark):
    rows = [
        (1, _t(2021, 2, 1, 1), "a", "x", None),
        (2, _t(2021, 2, 1, 2), "a", "x", 10.0),
        (3, None, "a", "y", 5.0),
        (4, _t(2021, 2, 1, 3), None, "x", 7.0),
        (5, _t(2021, 2, 1, 4), "a", None, 1.0),
    ]
    df = history.add_history(spark.createDataFrame(rows, SCHEMA))
    r = {row["TransferID"]: row for row in df.collect()}
    assert r[1]["sender_prev_amount_sum"] is None and r[1]["sender_prev_count"] == 0
    assert (r[2]["sender_prev_count"], r[2]["sender_prev_amount_sum"], r[2]["sender_prev_amount_mean"]) == (1, 0.0, 0.0)
    assert r[3]["sender_prev_count"] == 3 and r[3]["sender_hours_since_prev"] is None  # null time sorts last
    assert r[4]["sender_prev_count"] is None and r[4]["first_contact"] == 0
    assert r[5]["first_contact"] == 0 and r[5]["recipient_prev_count"] is None
    assert r[3]["sender_prev_unique_recipients"] == 1


def test_profile_fixture(spark):
    rows = [
        ("a", _t(2021, 1, 10), 1, "Groceries", 10.0, True),
        ("a", _t(2021, 1, 20), 2, "Groceries", 30.0, False),
        ("a", _t(2021, 1, 25), 2, None, None, True),
        ("a", _t(2021, 2, 1), 3, "Transport", 999.0, True),
        ("x", _t(2021, 1, 15), 1, "Groceries", None, True),
    ]
    led = spark.createDataFrame(rows, "UserID string, EventTime timestamp, MerchantID long, MerchantType string, Amount double, TransactionSuccessful boolean")
    got = {r["UserID"]: tuple(r[c] for c in profile.PROFILE_COLUMNS) for r in profile.user_profile(led).collect()}
    assert got["a"] == (3, 20.0, 40.0, 2, 1, pytest.approx(2 / 3))
    assert got["x"] == (1, None, 0.0, 1, 1, 1.0)


CURVE_ROWS = [(0.95, 1), (0.90, 0), (0.80, 1), (0.70, 1), (0.60, 1), (0.60, 0), (0.50, 1), (0.40, 0), (0.30, 1), (0.20, 0), (0.15, 0), (0.10, 1)]


def _scored(spark, rows):
    return spark.createDataFrame([(i, "m", s, y) for i, (s, y) in enumerate(rows)], "TransferID long, ModelVersion string, Score double, IsFraud int")


def test_published_confusion_matrices(spark):
    # rows generated with spark.range: validation tp=330 fp=75 fn=16 of 410,654 rows
    n, tp, fp, fn = 410_654, 330, 75, 16
    df = spark.range(n).select(
        F.lit("m").alias("ModelVersion"),
        F.col("id").alias("TransferID"),
        F.when(F.col("id") < tp + fp, 0.9).otherwise(0.1).alias("Score"),
        F.when(F.col("id") < tp, 1).when(F.col("id") < tp + fp, 0).when(F.col("id") < tp + fp + fn, 1).otherwise(0).alias("IsFraud"),
    )
    r = curves.confusion_at(df, 0.5).first()
    assert r["precision"] == pytest.approx(0.814815, abs=1e-6)
    assert r["recall"] == pytest.approx(0.953757, abs=1e-6)
    assert r["f1"] == pytest.approx(0.878828, abs=1e-6)
    assert r["positive_rate"] == pytest.approx(0.000986, abs=1e-6)


def test_feature_names_in_model_order():
    assert feat.BASE_COLUMNS[-1] == "split"
    assert ["Amount", *feat.DERIVED_COLUMNS] == config.FEATURE_COLUMNS
