"""Traced money, calibrated scores and card habits against plain Python."""

import datetime as dt
import math
import random
from collections import defaultdict
from statistics import median

import pytest

from payrisk import config
from payrisk.operators import calibration, habits, tracing
from payrisk.sources import tables

START = dt.datetime(2021, 2, 1, tzinfo=dt.timezone.utc)


def _chains(log, hours):
    """(id: (step, fraud_id)), found one step at a time by comparing all pairs."""
    good = {r[0]: r for r in log if None not in r[1:5] and 0 < r[4] < math.inf}
    found = {i: (0, i) for i, r in good.items() if r[5]}
    last = dict(found)
    while last:
        new = {}
        for i, (step, fraud) in last.items():
            a = good[i]
            for b in good.values():
                if b[2] == a[3] and dt.timedelta(0) < b[1] - a[1] <= dt.timedelta(hours=hours) and b[4] <= a[4] and b[0] not in found:
                    new[b[0]] = min(new.get(b[0], (step + 1, fraud)), (step + 1, fraud))
        found.update(new)
        last = new
    return found


@pytest.mark.parametrize("max_rows", [10**9, 20])
def test_traced_money_matches_all_pairs(spark, max_rows):
    """Invented transfers with ties, exact limits, times before 1970, nulls, copies and one account in a third of all rows."""
    draw = random.Random(5)
    log = []
    for i in range(500):
        start = START if i % 4 else dt.datetime(1969, 12, 30, tzinfo=dt.timezone.utc)
        time = start + dt.timedelta(hours=draw.choice([0, 5, 10, 15, draw.randint(0, 90)])) if draw.random() > 0.03 else None
        sides = [draw.choice(["hot", "hot", "hot", "a", "b", "c", "B", "d", "e", None]) for _ in range(2)]
        log.append((draw.choice([1, -1]) * i, time, *sides, draw.choice([None, float("nan"), math.inf, 0.0, -1.0, *[5.0, 7.5, 9.0, 30.0] * 5]), int(draw.random() < 0.06)))
    schema = "TransferID long, EventTime timestamp, UserID string, RecipientID string, Amount double, IsFraud int"
    frame = spark.createDataFrame(log + log[::7], schema).repartition(3)
    want = _chains(log, 10)
    assert len({step for step, _ in want.values()}) > 3
    got = tracing.trace_money(frame, 10, max_rows=max_rows).collect()
    assert sorted((r["TransferID"], r["step"], r["fraud_id"]) for r in got) == sorted((i, *v) for i, v in want.items())
    assert tracing.trace_money(frame.where("IsFraud = 0"), 10).count() == 0


def _pooled(points):
    """Isotonic fit of (score, label) rows: {score: value}, by pooling neighbours that fall."""
    by_score = defaultdict(list)
    for score, label in points:
        by_score[score].append(label)
    blocks = []
    for score in sorted(by_score):
        blocks.append([sum(by_score[score]), len(by_score[score]), [score]])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            total, n, scores = blocks.pop()
            blocks[-1] = [blocks[-1][0] + total, blocks[-1][1] + n, blocks[-1][2] + scores]
    return {score: total / n for total, n, scores in blocks for score in scores}


def test_calibrated_scores(spark):
    draw = random.Random(2)
    known = [(v, s, int(draw.random() < s**2)) for v in ("one", "two") for s in (round(draw.random(), 2) for _ in range(300))]
    asked = [(v, s) for v in ("one", "two", "unknown") for s in (-1.0, 0.0, 0.123, 0.5, 0.505, 0.77, 0.999, 3.0)]
    frames = spark.createDataFrame(known, "ModelVersion string, Score double, IsFraud int"), spark.createDataFrame(asked, "ModelVersion string, Score double")
    got = calibration.calibrate(*frames).collect()
    assert len(got) == 16
    for row in got:
        fit = _pooled([r[1:] for r in known if r[0] == row["ModelVersion"]])
        below, above = max((s for s in fit if s <= row["Score"]), default=min(fit)), min((s for s in fit if s >= row["Score"]), default=max(fit))
        share = (row["Score"] - below) / (above - below) if above > below else 0
        assert row["probability"] == pytest.approx(fit[below] + share * (fit[above] - fit[below]), abs=1e-12)
    assert calibration.calibrate(frames[0].limit(0), frames[1]).count() == 0


@pytest.mark.parametrize("max_rows", [10**9, 15])
def test_card_habits(spark, max_rows):
    """Invented ledger rows with odd spellings, odd amounts, a customer without earlier rows and a hot one."""
    draw = random.Random(8)
    kinds = {"Café": "c", " CAFÉ": "c", "café ": "c", "Fuel": "f", "Аптека": "a", None: None}
    lands = {"RU": "r", "ru ": "r", "DE": "d", None: None}
    rows = []
    for i in range(400):
        user = "hot" if i % 3 == 0 else draw.choice(["a", "b", "c", "late"])
        hours = draw.randint(-300, 100) if user != "late" else draw.randint(0, 9)
        time = config.WARMUP_END + dt.timedelta(hours=hours) if draw.random() > 0.03 else None
        names = (draw.choice(list(kinds)[:3] if hours < 0 and user == "a" else list(kinds)), draw.choice(list(lands)[:2] if hours < 0 else list(lands)))
        amount = 5.0 if user == "b" else draw.choice([None, math.inf, -3.0, 0.0, *[round(draw.lognormvariate(3, 1), 2) for _ in range(9)]])
        rows.append((user, time, str(i), i, names[0], amount, "RUB", names[1], True))
    past, want = defaultdict(list), {}
    for r in rows:
        if r[1] and r[1] < config.WARMUP_END:
            past[r[0]].append(r)

    def size(amount):
        return math.log(1 + amount) if amount and 0 < amount < math.inf else None

    for r in rows:
        if r[1] and r[1] >= config.WARMUP_END:
            before = past[r[0]]
            sizes = [size(x[5]) for x in before if size(x[5]) is not None]
            middle = median(sizes) if sizes else None
            unit = median(abs(s - middle) for s in sizes) if sizes else 0
            away = (size(r[5]) - middle) / unit if unit and size(r[5]) is not None else None
            news = [int(m[r[at]] not in {m[x[at]] for x in before}) if before and r[at] is not None else None for m, at in ((lands, 7), (kinds, 4))]
            want[r[2]] = (away, *news)
    got = habits.unusual_transactions(spark.createDataFrame(rows, tables.LEDGER_SCHEMA), max_rows=max_rows).collect()
    assert len(got) == len(want)
    for r in got:
        away, *news = want[r["CardID"]]
        assert [r["new_country"], r["new_merchant_type"]] == news
        assert r["amount_deviation"] == (None if away is None else pytest.approx(away, rel=1e-9))


def test_empty_logs(spark):
    transfers, ledger = (spark.createDataFrame([], s) for s in (tables.TRANSFER_SCHEMA, tables.LEDGER_SCHEMA))
    assert tracing.trace_money(transfers).count() == 0
    assert habits.unusual_transactions(ledger).count() == 0
