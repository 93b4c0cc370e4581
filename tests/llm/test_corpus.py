"""Corpus operators against plain Python on small rows. All texts are made up for the tests."""

import base64
import datetime as dt
import hashlib
import random

import pytest
from pyspark.sql import functions as F

from payrisk.llm import (
    decontamination,
    gated_lm,
    jaccard_join,
    licence_scan,
    line_dedup,
    quality_classifier,
    quality_rules,
    source_mix,
    suffix_index,
    warc,
)

WORDS = [f"{a}{b}" for a in ("ka", "lo", "mi", "nu", "pe", "ro") for b in ("", "da", "gi", "su", "té")]
SCHEMA = "doc_id long, text string, source string, gone string, size string"


def prose(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Copies, edited copies, repeated lines, odd rows, and other columns whose names operators also use."""
    rng = random.Random(3)
    texts = ["\n".join(prose(rng, rng.randint(3, 14)) for _ in range(rng.randint(1, 8))) for _ in range(40)]
    for base in texts[:12]:
        words = base.split(" ")
        words[rng.randrange(len(words))] = "other"
        texts += [base, " ".join(words)]
    texts += ["", None, "   ", "one", "one two", prose(rng, 3000)]
    out = [(i, t, f"s{i % 3}" if i % 7 else None, "x", None) for i, t in enumerate(texts)]
    return [*out, out[0], (None, texts[1], None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def ordered(rows):
    return sorted({(r[0] is None, r[0] or 0, r[1] or "") for r in rows})


def one_edit(a, b):
    if abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) <= 1
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def test_repeated_lines_match_pairwise_comparison(docs, rows, empty):
    ids = [r for r in rows if r[0] is not None]
    seen, exact, want = [], set(), {}
    for _, doc_id, text in ordered(ids):
        kept = []
        for line in text.split("\n"):
            words = line.split(" ")
            repeat = len(words) >= 5 and any(one_edit(words, other) for other in seen)
            repeat = repeat or (len(line) >= 10 and line in exact)
            exact.add(line)
            if len(words) >= 5:
                seen.append(words)
            if not repeat:
                kept.append(line)
        want[doc_id] = "\n".join(kept)
    out = line_dedup.without_repeated_lines(docs.where("doc_id is not null"))
    assert out.columns == docs.columns
    got = out.collect()
    assert len(got) == len(ids)
    assert {r["doc_id"]: r["text"] or "" for r in got} == want
    assert line_dedup.without_repeated_lines(empty).count() == 0


def test_repeated_lines_without_spaces_go(spark):
    line, columns = "這一行沒有空格但是在很多文件裡重複出現", "name\tprice\tamount"
    rows = [(1, f"{line}\nYes.\n{columns}"), (2, f"{line}\nYes.\nnew"), (3, f"{columns}\n{line}了")]
    got = line_dedup.without_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["text"] for r in got} == {1: rows[0][1], 2: "Yes.\nnew", 3: f"{line}了"}


def test_repeated_strings_match_a_scan_of_all_positions(docs, rows, empty):
    seen, want = {}, {}
    for missing, doc_id, text in ordered(rows):
        data = text.encode()
        gone = bytearray(len(data))
        for s in range(len(data) - 99):
            if seen.setdefault(data[s : s + 100], (missing, doc_id, s)) != (missing, doc_id, s):
                gone[s : s + 100] = b"\1" * 100
        kept = bytes(x for x, g in zip(data, gone) if not g)
        want[None if missing else doc_id] = (len(data), sum(gone), hashlib.sha256(kept).hexdigest())
    got = suffix_index.without_repeated_strings(docs).collect()
    assert len(got) == len(rows)
    assert {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["kept_sha256"]) for r in got} == want
    assert suffix_index.without_repeated_strings(empty).count() == 0


def test_near_duplicate_groups_match_all_pairs(docs, rows, empty):
    sets = {}
    for doc_id, text, *_ in rows:
        words = (text or "").split()
        grams = {tuple(words[i : i + 4]) for i in range(len(words) - 3)} or ({tuple(words)} if words else set())
        if doc_id is not None:
            sets[doc_id] = grams
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
        if all(group[group[i]] == group[i] for i in group):
            break
    got = jaccard_join.near_duplicate_groups(docs, n=4, percent=85).collect()
    assert len(got) == len(rows)
    assert {r["doc_id"]: r["component_id"] for r in got if r["doc_id"] is not None} == group
    assert all(r["n_shingles"] == len(sets[r["doc_id"]]) for r in got if r["doc_id"] is not None)
    assert jaccard_join.near_duplicate_groups(empty).count() == 0


def test_mix_meets_targets_and_repeats(docs, empty):
    mix = source_mix.copies_of_documents(docs).cache()
    assert mix.agg(F.max("copies")).first()[0] <= 3
    for r in mix.groupBy("source").agg(F.sum(F.col("copies") * F.col("size").cast("long")).alias("taken"), F.first("target").alias("target"), F.max("size").alias("most")).collect():
        assert abs(r["taken"] - r["target"]) <= r["most"]
    again = source_mix.copies_of_documents(docs.repartition(3))
    assert sorted(map(str, mix.select("doc_id", "copies").collect())) == sorted(map(str, again.select("doc_id", "copies").collect()))
    assert source_mix.copies_of_documents(empty).count() == 0


def test_archives_round_trip(spark, tmp_path):
    pages = [(1, "http://a", "same"), (2, "http://b", "same"), (3, None, None), (4, "http://c\r\nX: 1", ""), (5, "u", "é\r\n\r\nWARC/1.1\r\n\n"), (2, "http://b", "same")]
    resolved = warc.resolve_revisits(spark.createDataFrame(pages, "page_id long, url string, html string"))
    warc.write_archives(resolved, str(tmp_path / "warc"), dt.datetime(2024, 1, 1))
    got = warc.read_archives(spark, str(tmp_path / "warc")).collect()
    assert sorted((r["page_id"], r["record_type"], r["refers_to"]) for r in got if r["page_id"] != 9) == [
        (1, "revisit", 2), (2, "response", None), (2, "response", None), (3, "revisit", 4), (4, "response", None), (5, "response", None),
    ]
    payload = {p: (h or "").encode() for p, _, h in pages}
    for r in got:
        assert r["payload_bytes"] == len(payload[r["page_id"]])
        assert r["payload_digest"] == base64.b32encode(hashlib.sha1(payload[r["page_id"]]).digest()).decode()


def test_archives_of_large_pages_hold_fewer_records(spark, tmp_path):
    pages = spark.createDataFrame([(1, "u", "x" * 9000), (None, "v", "x" * 9000), (3, "w", None), (4, "w", "y" * 22000)], "page_id long, url string, html string")
    assert warc.records_per_file(pages, 22_000) == 2
    assert warc.records_per_file(pages.limit(0)) > 1 and warc.records_per_file(pages, 10) == 1
    warc.write_archives(warc.resolve_revisits(pages.coalesce(1)), str(tmp_path / "warc"), dt.datetime(2024, 1, 1), 2)
    assert len(list((tmp_path / "warc").glob("part-*"))) == 2
    got = {r["page_id"]: (r["record_type"], r["refers_to"], r["payload_bytes"]) for r in warc.read_archives(spark, str(tmp_path / "warc")).collect()}
    assert got == {1: ("response", None, 9000), None: ("revisit", 1, 9000), 3: ("response", None, 0), 4: ("response", None, 22000)}


def test_licences_in_other_spelling_are_found(spark):
    mit = dict((k, v) for k, v in reversed(licence_scan.KNOWN_LICENCES) if v.startswith("Permission is hereby"))["MIT"]
    rows = [(1, "Copyright (c) 2020 Some One\n\n" + mit.upper().replace(",", " ,")), (2, "Text.\nlicenced under the apache LICENCE, version 2.0"), (3, "A licence."), (4, None)]
    found = licence_scan.find_licences(spark.createDataFrame(rows, "doc_id long, text string"), licence_scan.known_digests(spark))
    assert {tuple(r) for r in found.collect()} >= {(1, 0, "MIT"), (2, 2, "Apache-2.0")}
    assert {r["doc_id"] for r in found.collect()} == {1, 2}


def test_complete_long_licences_are_found(spark):
    texts = {}
    for name, text in licence_scan.KNOWN_LICENCES:
        texts[name] = max(texts.get(name, ""), text, key=len)
    names = ["BSD-2-Clause", "BSD-3-Clause", "Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0"]
    rows = [(i, "Copyright (c) 2021, Some One\n\n" + "\n\n".join(texts[n].split("\n"))) for i, n in enumerate(names)]
    # A plain BSD text as projects ship it, with other line breaks and bullets.
    words = " ".join(w for w in texts["BSD-3-Clause"].split("\n", 2)[2].split() if w not in ("1.", "2.", "3."))
    rows += [(8, "BSD 3-Clause License\n\nCopyright (c) 2021, Some One\nAll rights reserved.\n\n" + words.replace("Redistributions", "\n* Redistributions"))]
    rows += [(9, texts["GPL-3.0"][:9000])]
    found = licence_scan.find_licences(spark.createDataFrame(rows, "doc_id long, text string"), licence_scan.known_digests(spark))
    assert {(r["doc_id"], r["license_id"]) for r in found.where("line_no = 0").collect()} == {*enumerate(names), (8, "BSD-3-Clause")}


def test_changed_numbers_and_names_do_not_hide_a_question(spark):
    item = "On Monday the baker Anna sold 12 loaves for 3 euros each and then gave 12 more loaves to her kind neighbour."
    other = item.replace("Anna", "Peter").replace("12", "47").replace("3", "5")
    mixed_up = item.replace("12", "47", 1).replace("3", "5")
    docs = [(1, "So it goes. " + other), (2, "Nothing of that kind is in this text, which goes on for quite a while."), (3, item), (4, None), (5, mixed_up)]
    docs.append((6, item.replace("12", "4").replace("3", "4")))
    numbers = iter("31 32 33 34 35 36 37 38".split())
    series = "they gave 5 to him and 5 to her then 5 to us and 5 to them then 5 went to you and 5 to me"
    docs.append((9, " ".join(next(numbers) if w == "5" else w for w in series.split())))
    leaks = decontamination.benchmark_leaks(
        spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame([(7, item), (8, None), (9, series)], "item_id long, text string")
    )
    assert {(r["doc_id"], r["item_id"], r["changed_values"]) for r in leaks.collect()} == {(1, 7, True), (3, 7, False), (5, 7, True), (6, 7, True)}


def test_items_are_found_in_any_case_and_at_any_length(spark):
    items = [
        (1, "Yesterday the painter Émile Duval met Rosa Lindt near Lake Garda, where Otto Brandt and Ida Holm sold Carl Nyberg a boat."),
        (2, "Sort 12 7 3 14 2 9 1 5 upwards."),
        (3, "Who wrote Faust?"),
        (4, "How many legs do 3 spiders have?"),
        (5, " "),
    ]
    docs = [
        (1, "SO IT GOES. " + items[0][1].upper()),
        (2, "so it goes. " + items[0][1].lower()),
        (3, "Next: sort 12 7 3 14 2 9 1 5 upwards. Then WHO WROTE FAUST?"),
        (4, "How many legs do 8 spiders have? Who wrote it?"),
        (5, "Sort 11 8 4 15 3 6 2 7 upwards. Nobody wrote Faust."),
    ]
    leaks = decontamination.benchmark_leaks(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    got = {(r["doc_id"], r["item_id"], r["changed_values"]) for r in leaks.collect()}
    assert got == {(1, 1, False), (2, 1, False), (3, 2, False), (3, 3, False), (4, 4, True)}


def test_quality_models_tell_held_out_texts_apart(spark):
    rng = random.Random(5)
    rows = [(i, prose(rng, 40) if i % 3 else prose(rng, 40).upper().replace(" ", "$$ "), int(i % 3 > 0)) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    labels = docs.where("doc_id < 200").select("doc_id", "quality")
    judged = quality_rules.judge(docs.select("doc_id", "text"), quality_rules.trained_model(docs, labels)).collect()
    assert all(r["kept"] == (r["doc_id"] % 3 > 0) for r in judged if r["doc_id"] >= 200)
    sample = quality_classifier.labelled_sample(docs.select("doc_id", "text"), labels.withColumnRenamed("quality", "label"), 1000)
    scores = quality_classifier.classify(docs, *quality_classifier.fit_vectors(sample)).collect()
    assert all((r["score"] >= 0.5) == (r["doc_id"] % 3 > 0) for r in scores if r["doc_id"] >= 200)


def test_rule_statistics(spark):
    text = "a b c d e\na b c d e\n\nx# é\n x# é"
    model = quality_rules.fit_quality([])
    row = quality_rules.judge(spark.createDataFrame([(text,), (None,)], "text string"), model).collect()
    assert [tuple(r[c] for c in quality_rules.STATISTICS) for r in row] == [(14, 16, 2, 1, 10), (0, 0, 0, 0, 0)]


def test_language_model_counts_and_beats_word_counts(spark):
    rng = random.Random(1)
    texts = [" ".join(["ka lo mi nu", "pe ro su te"][i % 2] for _ in range(rng.randint(5, 60))) for i in range(400)] + [None, "unknown ka"]
    docs = spark.createDataFrame([(i, i % 5 == 0, t) for i, t in enumerate(texts)], "doc_id long, held_out boolean, text string")
    got = {r["doc_id"]: r for r in gated_lm.score_corpus(docs, docs.where("not held_out and doc_id < 400")).collect()}
    training = [w for i, t in enumerate(texts[:400]) if i % 5 for w in [*t.split(), None]]
    n, v = len(training), len(set(training))
    import math

    want = sum(math.log10((training.count(w) + 1) / (n + v + 1)) for w in [*texts[5].split(), None])
    assert got[5]["base_score"] == pytest.approx(want) and got[5]["train_tokens"] == n
    assert (got[401]["n_tokens"], got[401]["n_known"]) == (3, 2) and got[400]["n_tokens"] == 1
    held = [r for i, r in got.items() if i % 5 == 0 and i < 400]
    assert sum(r["score"] for r in held) > sum(r["base_score"] for r in held)


def test_one_row_of_each_group_stays(spark):
    text = prose(random.Random(2), 60)
    near = text + " end"
    rows = [(3, text, "a"), (3, text, "a"), (5, near, "b"), (None, text, "c"), (None, "alone", "d"), (None, "alone", "d"), (8, None, "e"), (9, "", "f"), (9, "other", "g")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _key string")
    got = jaccard_join.one_of_each_group(docs)
    assert got.columns == docs.columns
    got = [tuple(r) for r in got.collect()]
    assert len(got) == 4 and {r[:2] for r in got} - {(9, ""), (9, "other")} == {(3, text), (None, "alone"), (8, None)}


def test_mix_keeps_the_columns_of_its_documents(docs, empty):
    got = source_mix.mixed_documents(docs)
    assert got.columns == [*docs.columns, "copies"]
    assert {r["gone"] for r in got.collect()} == {"x", None} and source_mix.mixed_documents(empty).count() == 0


def test_stages_on_empty_tables(spark, empty):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    items = spark.createDataFrame([], "item_id long, text string")
    assert quality_rules.keep_good(empty, labels).columns == empty.columns
    for got in (quality_rules.keep_good(empty, labels), decontamination.without_leaks(empty, items), jaccard_join.one_of_each_group(empty)):
        assert got.count() == 0
    assert gated_lm.score_corpus(empty.withColumn("held_out", F.lit(False)), empty).count() == 0
    assert licence_scan.find_licences(empty, licence_scan.known_digests(spark)).count() == 0


def test_changed_names_are_found_in_every_script(spark):
    item = "On Monday the baker {} sold 12 fresh loaves to the teacher {} for three coins each; how many coins did the baker get?"
    docs = [(1, "Puzzle. " + item.format("Maria", "Peter")), (2, "Puzzle. " + item.format("Жанна", "Ωmega")), (3, "The baker sold loaves to a teacher.")]
    items = spark.createDataFrame([(1, item.format("Élodie", "Özil"))], "item_id long, text string")
    leaks = decontamination.benchmark_leaks(spark.createDataFrame(docs, "doc_id long, text string"), items)
    assert {r["doc_id"] for r in leaks.collect()} == {1, 2}
