"""Jobs over a small folder of invented tables; expected values come from plain Python over the same rows."""

import datetime as dt
import math
import random
from collections import Counter, defaultdict
from statistics import median

import pytest

from payrisk import config
from payrisk.plans import features, jobs, profiling
from payrisk.sources import tables

START = dt.datetime(2021, 1, 10, tzinfo=config.LOCAL_OFFSET)
KINDS = ["Fuel", "Books", "Pharmacy", None]


@pytest.fixture(scope="module")
def logs():
    draw = random.Random(6)
    ids = [f"u{i}" for i in range(25)] + ["U1", None]
    transfers = []
    for i in range(1500):
        time = START + dt.timedelta(hours=draw.uniform(0, 24 * 78)) if i % 97 else None
        fraud = int(draw.random() < 0.08)
        amount = draw.choice([None, float("nan")]) if i % 61 == 0 else round(draw.lognormvariate(3 + 2 * fraud, 1), 2)
        transfers.append((i, time, draw.choice(ids), draw.choice(ids), amount, "RUB", fraud, START))
    ledger = []
    for _ in range(700):
        time = START + dt.timedelta(hours=draw.uniform(-300, 24 * 40))
        ledger.append((draw.choice(ids[:20]), time, "4000", draw.randint(1, 9), draw.choice(KINDS), round(draw.uniform(-5, 90), 2), "RUB", "RU", draw.choice([True, False, None])))
    return transfers + transfers[:10], ledger + ledger[:5]


@pytest.fixture(scope="module")
def folder(spark, logs, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    for name, schema, rows in (("p2p_transfers", tables.TRANSFER_SCHEMA, logs[0]), ("bank_transactions", tables.LEDGER_SCHEMA, logs[1])):
        spark.createDataFrame(rows, schema).write.parquet(f"{path}/{name}.parquet")
    return path


def _split(time):
    if time is None:
        return "unknown"
    bounds = ((config.WARMUP_END, "warmup"), (config.TRAIN_END, "train"), (config.VAL_END, "val"))
    return next((name for end, name in bounds if time < end), "test")


def _auc(rows):
    """Share of pairs of a fraud and another row in which the fraud scores higher, ties half."""
    good, bad = [s for s, y in rows if y], [s for s, y in rows if not y]
    return sum((a > b) + (a == b) / 2 for a in good for b in bad) / (len(good) * len(bad))


def test_prepared_tables_are_replaced(spark, folder, logs):
    for _ in range(2):
        got = jobs.prepare_datasets(spark, folder)
    assert Counter(r["split"] for r in got.collect()) == Counter(_split(r[1]) for r in logs[0])
    amounts = {r["TransferID"]: r["Amount"] for r in got.collect()}
    assert all(amounts[r[0]] == (r[4] if r[4] == r[4] else None) for r in logs[0])


def test_profile_of_both_logs(spark, folder, logs):
    transfers, ledger = logs
    amounts = [r[4] for r in transfers if r[4] is not None and r[4] == r[4]]
    got = jobs.eda_summary(spark, folder).first()
    assert (got["p2p_rows"], got["trans_rows"], got["fraud_count"]) == (len(transfers), len(ledger), sum(r[6] for r in transfers))
    assert got["unique_senders"] == len({r[2] for r in transfers} - {None})
    assert got["median_amount"] == pytest.approx(median(amounts)) and got["mean_amount"] == pytest.approx(sum(amounts) / len(amounts))
    assert got["top_merchant_types"] == Counter(r[4] for r in ledger if r[4])
    assert jobs.report_json_roundtrip(spark, folder).first() == got


def test_profiles_joined_to_transfers(spark, folder, logs):
    past = defaultdict(list)
    for r in logs[1]:
        if r[1] < config.WARMUP_END:
            past[r[0]].append(r)
    got = features.profile_join_features(spark, folder).collect()
    parties = {r[0]: r[2:4] for r in logs[0]}
    assert len(got) == len(logs[0])
    for row in got:
        for side, party in zip(("sender", "recipient"), parties[row["TransferID"]]):
            rows = past.get(party) if party else None
            values = [row[f"{side}_trans_trans_{c}"] for c in ("count", "amount_sum", "unique_merchants", "unique_merchant_types", "success_rate")]
            if not rows:
                assert values == [None] * 5
                continue
            known = [r[8] for r in rows if r[8] is not None]
            want = [len(rows), sum(r[5] for r in rows), len({r[3] for r in rows}), len({r[4] for r in rows} - {None}), sum(known) / len(known) if known else None]
            assert values == pytest.approx(want)


def test_class_weights(spark, folder, logs):
    train = [r[6] for r in logs[0] if _split(r[1]) == "train"]
    got = {r["IsFraud"]: (r["rows"], r["weight"]) for r in jobs.balanced_class_weights(spark, folder).collect()}
    assert got == {y: (train.count(y), pytest.approx(len(train) / (2 * train.count(y)))) for y in (0, 1)}


def test_positions_follow_the_full_order(spark, folder, logs):
    late = dt.datetime.max.replace(tzinfo=dt.timezone.utc)
    want = [r[0] for r in sorted(logs[0], key=lambda r: (r[1] or late, r[2] is None, r[2] or "", r[3] is None, r[3] or "", r[0]))]
    got = sorted((r["position"], r["TransferID"]) for r in profiling.transfers_in_order(spark, folder).collect())
    assert got == list(enumerate(want, 1))


def test_model_survives_saving(spark, folder):
    rows = jobs.model_roundtrip(spark, folder).collect()
    assert rows and all(r["score_before"] == r["score_after"] for r in rows)
