"""The whole corpus pipeline on a small invented corpus with known survivors."""

import random

import pytest

corpus_pipeline = pytest.importorskip("corpus_pipeline")


def test_known_documents_survive(spark, tmp_path):
    draw = random.Random(11)
    words = ["".join(draw.choices("abcdefghijklmnoprstuvw", k=draw.randint(3, 9))) for _ in range(3000)]

    def prose(n):
        return " ".join(draw.choices(words, k=n)).capitalize() + "."

    item = prose(25)
    good = {i: "\n".join(prose(12) for _ in range(6)) for i in range(200)}
    poor = {i: " ".join(["$$ buy now ##"] * 30) for i in range(200, 260)}
    # The first has other line ends, so that only the comparison of whole texts finds it.
    near = {300: good[1].replace("\n", " ") + " end", 301: good[2]}
    leaky = {302: good[0][:60] + "\n" + item + "\n" + prose(40)}
    repeated = {303: prose(30) + "\n" + good[5].split("\n")[0] + "\n" + prose(30)}
    texts = good | poor | near | leaky | repeated
    docs = [(i, t, "one" if i % 2 else "two", "kept") for i, t in texts.items()]
    spark.createDataFrame(docs, "doc_id long, text string, source string, size string").write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, int(i < 200)) for i in [*range(0, 200, 2), *range(200, 260, 2)]]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    got = {r["doc_id"]: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert {*poor, *near, *leaky} & set(got) == set()
    assert set(good) | set(repeated) >= set(got) and len(got) > 150
    assert {r["size"] for r in got.values()} == {"kept"} and min(r["copies"] for r in got.values()) >= 1
    if 303 in got:
        assert good[5].split("\n")[0] not in got[303]["text"]
