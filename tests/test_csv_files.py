"""From CSV files to features: plain and gzipped files, own headers, bad lines, and a second run. All rows are invented."""

import datetime as dt
import gzip

import pytest
from pyspark.sql import functions as F

from payrisk.plans.csv_features import features_from_csv
from payrisk.sources import csv_files, csv_lines

ZONE = dt.timezone(dt.timedelta(hours=3))
FIRST = [
    "﻿,EventTime,UserID,RecipientID,Amount,Currency,IsFraud",
    "0,2021-01-20 10:00:00+03:00,a,b,10.5,RUB,0",
    "1,2021-02-02 10:00:00.500000+03:00,a,b,20,RUB,0",
    "2,2021-02-02 12:00:00+03:00,a,c,NaN,RUB,1",
    "3,2021-02-02 12:00:00+03:00,a,c",
    "",
    "5,soon,a,c,1,RUB,0",
]
SECOND = [
    "IsFraud,Currency,Amount,RecipientID,UserID,EventTime",
    "0,RUB,7,b,a,2021-02-02 12:00:00+03:00",
    "0,RUB,5,b,a,2021-02-02 12:00:00+03:00",
    "0,RUB,5,b,a,2021-02-02 12:00:00+03:00",
    "0,RUB,many,b,a,2021-03-20 12:00:00+03:00",
    "1,N/A,1,a,b,2021-03-20 12:00:00+03:00",
]
LEDGER = [
    "TransactionSuccessful,UserID,EventTime,CardID,MerchantID,MerchantType,Amount,Currency,Country",
    '1,a,2021-01-05 10:00:00+03:00,4000,7,"Courses, Schools",100,RUB,RU',
    "False,a,2021-01-06 10:00:00+03:00,4000,8,Fuel,50,RUB,RU",
    "True,a,2021-02-06 10:00:00+03:00,4000,9,Fuel,1000,RUB,RU",
]


@pytest.fixture
def folder(tmp_path):
    out = tmp_path / "csv"
    out.mkdir()
    (out / "p2p_log_1.csv").write_text("\n".join(FIRST) + "\n", encoding="utf-8")
    (out / "p2p_log_2.csv.gz").write_bytes(gzip.compress("\r\n".join(SECOND).encode()))
    (out / "trans_log_1.csv").write_text("\n".join(LEDGER), encoding="utf-8")
    (out / "notes.txt").write_text("not a log")
    return out


def test_lines_are_numbered_across_blocks(spark, folder):
    whole = {(r["file_name"], r["line_no"]): r["line"] for r in csv_files.read_lines(spark, str(folder)).collect()}
    assert whole == {
        (name, i): line.lstrip("﻿") for name, lines in (("p2p_log_1.csv", FIRST), ("p2p_log_2.csv", SECOND), ("trans_log_1.csv", LEDGER)) for i, line in enumerate(lines)
    }
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64")
    try:
        blocks = {(r["file_name"], r["line_no"]): r["line"] for r in csv_files.read_lines(spark, str(folder)).collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert blocks == whole


def test_features_from_files(spark, folder, tmp_path):
    out = str(tmp_path / "out")
    for _ in range(2):
        rows = features_from_csv(spark, str(folder), out).collect()
    assert "TransferID" not in rows[0].asDict() and len(rows) == 6

    def at(*t):
        return dt.datetime(2021, *t, tzinfo=ZONE).astimezone().replace(tzinfo=None)

    got = sorted((r["EventTime"], r["UserID"], r["RecipientID"], r["Amount"] or -1, r["split"], r["sender_prev_count"], r["sender_prev_amount_sum"], r["sender_prev_unique_recipients"]) for r in rows)
    noon = at(2, 2, 12)
    assert got == [
        (at(2, 2, 10, 0, 0, 500000), "a", "b", 20.0, "train", 1, 10.5, 1),
        (noon, "a", "b", 5.0, "train", 2, 30.5, 1),
        (noon, "a", "b", 5.0, "train", 3, 35.5, 1),
        (noon, "a", "b", 7.0, "train", 4, 40.5, 1),
        (noon, "a", "c", -1, "train", 5, None, 1),
        (at(3, 20, 12), "b", "a", 1.0, "test", 0, 0.0, 0),
    ]
    profile = {(r["sender_trans_trans_count"], r["sender_trans_trans_amount_sum"], r["sender_trans_trans_success_rate"]) for r in rows if r["UserID"] == "a"}
    assert profile == {(2, 150.0, 0.5)}
    bad = {(r["file_name"], r["line_no"], r["reason"], r["bad_column"]) for r in spark.read.parquet(f"{out}/quarantine").collect()}
    assert bad == {("p2p_log_1.csv", 4, "field_count", None), ("p2p_log_1.csv", 6, "bad_value", "EventTime"), ("p2p_log_2.csv", 4, "bad_value", "Amount")}
    assert spark.read.parquet(f"{out}/transfers").count() == 7 and spark.read.parquet(f"{out}/ledger").count() == 3


def test_quoted_fields(spark):
    line = 'a,"b, c","say ""hi""",'
    row = spark.createDataFrame([(line,), ("x,,",)], "line string").select(csv_lines.split_fields(F.col("line")).alias("f")).collect()
    assert [r["f"] for r in row] == [["a", "b, c", 'say "hi"', ""], ["x", "", ""]]
