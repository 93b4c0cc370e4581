"""Windows before each transfer, card use before it, rings and category columns against plain Python scans."""

import datetime as dt
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from payrisk.operators import profile, rings, windows

START = dt.datetime(2021, 2, 1, tzinfo=dt.timezone.utc)
SIDES = {"sender": "UserID", "recipient": "RecipientID"}


@pytest.fixture(scope="module")
def log():
    """Invented transfers with ties, exact window edges, nulls, copies and one account in a third of all rows."""
    draw = random.Random(4)
    ids = ["a", "b", "c", "A", None]
    rows = []
    for i in range(400):
        hours = draw.choice([0, 1, 1.5, 2, 24, 25, 48, 168, 169, 200, draw.randint(0, 400)])
        time = START + dt.timedelta(hours=hours) if draw.random() > 0.04 else None
        amount = draw.choice([None, float("nan"), 0.1, 0.2, 19.99, -3.5])
        rows.append((i, time, draw.choice(ids), "hot" if i % 3 == 0 else draw.choice(ids), amount, int(draw.random() < 0.05)))
    return rows + rows[:20]


@pytest.fixture(scope="module")
def transfers(spark, log):
    schema = "TransferID long, EventTime timestamp, UserID string, RecipientID string, Amount double, IsFraud int"
    return spark.createDataFrame(log, schema).withColumn("Amount", F.nanvl("Amount", F.lit(None).cast("double"))).repartition(3)


def _money(x):
    return 0 if x is None or x != x else round(x * 100)


def _sorted(rows):
    return sorted(rows, key=lambda r: tuple((x is None, x or 0) for x in r))


@pytest.mark.parametrize("max_rows", [10**9, 30])
def test_history_windows_match_a_scan(transfers, log, max_rows):
    late = dt.datetime.max.replace(tzinfo=dt.timezone.utc)
    ordered = sorted(log, key=lambda r: (r[1] or late, r[2] is None, r[2] or "", r[3] is None, r[3] or "", r[0]))
    want = []
    for at, r in enumerate(ordered):
        row = [r[0]]
        for place in (2, 3):
            for hours in (1, 24, 168):
                if r[place] is None or r[1] is None:
                    row += [None, None]
                    continue
                before = [x for x in ordered[:at] if x[place] == r[place] and r[1] - x[1] <= dt.timedelta(hours=hours)]
                row += [len(before), sum(_money(x[4]) for x in before) / 100]
        want.append(tuple(row))
    got = windows.window_features(transfers, max_rows=max_rows)
    assert _sorted(tuple(r) for r in got.collect()) == _sorted(want)


@pytest.mark.parametrize("max_rows", [10**9, 30])
def test_recent_ledger_matches_a_scan(spark, transfers, log, max_rows):
    draw = random.Random(9)
    ledger = []
    for _ in range(300):
        time = START + dt.timedelta(hours=draw.choice([0, 1, 24, 32, 200, draw.randint(-200, 300)])) if draw.random() > 0.05 else None
        ledger.append((draw.choice(["a", "b", "hot", "hot", "other"]), time, draw.choice([1.25, -2.0, None]), draw.choice([True, False, None])))
    frame = spark.createDataFrame(ledger, "UserID string, EventTime timestamp, Amount double, TransactionSuccessful boolean")
    want = []
    for r in log:
        row = [r[0]]
        for party in r[2:4]:
            if party is None or r[1] is None:
                row += [None] * 4
                continue
            past = [x for x in ledger if x[0] == party and x[1] is not None and x[1] < r[1]]
            near = [x for x in past if r[1] - x[1] <= dt.timedelta(days=7)]
            last = (r[1] - max(x[1] for x in past)).total_seconds() / 3600 if past else None
            row += [len(near), sum(_money(x[2]) for x in near) / 100, sum(x[3] is False for x in near), last]
        want.append(tuple(row))
    got = windows.recent_ledger_features(transfers, frame, max_rows=max_rows)
    assert _sorted(tuple(r) for r in got.collect()) == _sorted(want)


def test_rings_match_union_find(spark):
    chain = [(f"k{i:02}", f"k{i + 1:02}") for i in range(40)]
    star = [("hub", f"s{i}") for i in range(30)] + [("s3", "hub")]
    links = chain + star + [("self", "self"), ("x", "x "), ("X", "y"), (None, "x"), ("y", None), ("hub", "s1")]
    rows = [(a, b, float(i), 1) for i, (a, b) in enumerate(links)] + [("k00", "hub", 5.0, 0), ("k01", "k00", None, 1)]
    frame = spark.createDataFrame(rows, "UserID string, RecipientID string, Amount double, IsFraud int")
    top = {}

    def find(p):
        while top.setdefault(p, p) != p:
            p = top[p]
        return p

    fraud = [r for r in rows if r[3] and r[0] is not None and r[1] is not None]
    for a, b, *_ in fraud:
        low, high = sorted((find(a), find(b)))
        top[high] = low
    members, count, money, sent, received = (defaultdict(float) for _ in range(5))
    for p in top:
        members[find(p)] += 1
    for a, b, amount, _ in fraud:
        count[find(a)] += 1
        money[find(a)] += amount or 0
        sent[a] += 1
        received[b] += 1
    want = {(p, find(p), members[find(p)], count[find(p)], money[find(p)], sent[p], received[p]) for p in top}
    assert {tuple(r) for r in rings.fraud_rings(frame).collect()} == want
    assert rings.fraud_rings(frame.where("IsFraud = 2")).count() == 0


def test_category_columns(spark):
    early, late = START - dt.timedelta(days=9), START + dt.timedelta(days=9)
    rows = [("a", early, "Fuel", 30.0), ("a", early, "fuel", 10.0), ("a", early, None, None), ("a", late, "Fuel", 5.0), ("b", early, "Café & Bakery", 0.0), ("c", None, "Fuel", 1.0)]
    got = {r["UserID"]: r for r in profile.merchant_type_pivot(spark.createDataFrame(rows, "UserID string, EventTime timestamp, MerchantType string, Amount double")).collect()}
    assert set(got) == {"a", "b"} and len(got["a"]) == 53
    assert (got["a"]["n_fuel"], got["a"]["n_other"], got["a"]["amount_share_fuel"], got["a"]["amount_share_other"]) == (1, 2, 0.75, 0.25)
    assert got["b"]["n_cafe_bakery"] == 1 and got["b"]["amount_share_cafe_bakery"] is None
