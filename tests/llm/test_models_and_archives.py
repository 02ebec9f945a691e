"""Toxicity, quality, neighbours, components and the page archive."""

import base64
import hashlib

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from learnmart.llm import neighbours, quality, toxicity, warc
from learnmart.llm.components import connected_components
from learnmart.session import work_dir

FILLER = [f"{a}{b}" for a in ("ba", "lo", "mi", "ter", "san") for b in ("ron", "vel", "dik", "sum", "pel", "gar")]


def labelled(spark, count=400):
    """Invented chat lines; every fourth one holds an invented insult with one of several endings."""
    rng = np.random.default_rng(4)
    rows = []
    for k in range(count):
        words = [*rng.choice(FILLER, 30)]
        if k % 4 == 0:
            words[int(rng.integers(30))] = "grumbloz" + str(rng.choice(["", "en", "ig", "ado"]))
        rows.append((k, " ".join(words), int(k % 4 == 0)))
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int")


def test_toxicity_catches_misspellings_and_spares_quotations(spark):
    rows = labelled(spark)
    model = toxicity.learn_toxicity(rows.select("doc_id", "text"), rows.select("doc_id", "toxic"))
    assert model.stems == ["grumbloz"]
    texts = ["you grumbloz", "you GRUMBLOZADO!", "you grumblaz", "you grumbbloz", "baron velter", 'he wrote "grumbloz" in baron', None, ""]
    scored = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "k int, text string")
    score = {r["k"]: r["s"] for r in scored.select("k", model.column(scored["text"]).alias("s")).collect()}
    assert all(score[k] >= 0.5 for k in range(4))
    assert all(score[k] < 0.5 for k in range(4, 8))


def test_rare_insults_are_learnt_among_many_labels(spark):
    # Invented insults: one in most toxic texts, the other in 12 of 1,000.
    rows = [(k, f"baron {FILLER[k % 30]} " + ("velter" if k % 4 else "snarkwip" if k % 332 == 0 else "grumbloz"), int(k % 4 == 0)) for k in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.learn_toxicity(docs.select("doc_id", "text"), docs.select("doc_id", "toxic"))
    assert model.stems == ["grumbloz", "snarkwip"]


def test_toxicity_on_held_out_rows(spark):
    rows = labelled(spark)
    out = toxicity.score_toxicity(rows.select("doc_id", "text"), rows.select("doc_id", "toxic")).join(rows, "doc_id")
    held = out.where("held_out").collect()
    assert len(held) > 40 and all(r["predicted"] == r["toxic"] for r in held)


def test_toxicity_without_labels(spark):
    rows = labelled(spark, 8)
    out = toxicity.score_toxicity(rows.select("doc_id", "text"), rows.select("doc_id", "toxic").limit(0)).collect()
    assert len(out) == 8 and all(0 <= r["score"] <= 1 for r in out)


def test_quality_orders_grades(spark):
    rng = np.random.default_rng(6)
    rows = []
    for k in range(600):
        words = [*rng.choice(FILLER, 40)]
        for n in range((2 - k % 3) * 13):  # the lower the grade, the more junk
            words[n] = "#$%!"
        rng.shuffle(words)
        rows.append((k, " ".join(words), k % 3))
    docs = spark.createDataFrame(rows, "doc_id long, text string, grade int")
    out = quality.grade_texts(docs.select("doc_id", "text"), docs.select("doc_id", "grade"), wanted=2).join(docs, "doc_id").where("held_out").collect()
    assert np.mean([round(r["expected_grade"]) == r["grade"] for r in out]) > 0.95
    assert np.mean([r["kept"] == (r["grade"] == 2) for r in out]) > 0.95


def test_neighbours_reach_the_recall_and_break_ties_by_id(spark):
    rng = np.random.default_rng(8)
    x = rng.normal(size=(1500, 16))
    x[100:400] = x[100]  # a very common vector
    rows = [(k, v.tolist(), "other") for k, v in enumerate(x)]
    rows += [(2000, None, ""), (2001, [0.0] * 16, ""), (2002, [None] + [1.0] * 15, ""), (2003, [float("nan")] * 16, ""), (2004, [1.0], "")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, score string")
    out = neighbours.nearest_neighbours(table, table["vec_id"] % 20 == 0, k=20).collect()
    near = {}
    for r in out:
        near.setdefault(r["query_id"], {})[r["rank"]] = (r["vec_id"], r["score"])
    assert set(near) == set(range(0, 1500, 20))
    hits = 0
    for q, found in near.items():
        score = (x * x[q]).sum(1)
        assert all(abs(score[v] - s) < 1e-9 and v != q for v, s in found.values())
        score[q] = -np.inf
        hits += len({*np.lexsort((np.arange(1500), -score))[:20]} & {v for v, _ in found.values()})
    assert hits / (20 * len(near)) >= 0.9
    assert [near[120][k][0] for k in range(1, 21)] == [*range(100, 120)]


@pytest.mark.parametrize(("norms", "seed"), [("equal", 1), ("varied", 2), ("one long", 7)])
def test_neighbours_are_found_whatever_the_norms(spark, norms, seed):
    rng = np.random.default_rng(9)
    x = rng.normal(size=(2000, 64))
    x /= np.linalg.norm(x, axis=1)[:, None]
    if norms == "varied":
        x *= np.exp(rng.normal(size=2000) / 2)[:, None]
    elif norms == "one long":
        x[1] *= 20
    table = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(x)], "vec_id long, embedding array<double>")
    near = {}
    for r in neighbours.nearest_neighbours(table, table["vec_id"] % 40 == 0, seed=seed).collect():
        near.setdefault(r["query_id"], set()).add(r["vec_id"])
    scores = x[::40] @ x.T
    scores[np.arange(50), np.arange(0, 2000, 40)] = -np.inf
    best = np.argsort(-scores, axis=1)[:, :20]
    assert [len(near[q]) for q in range(0, 2000, 40)] == [20] * 50
    assert np.mean([len(near[40 * q] & {*b.tolist()}) / 20 for q, b in enumerate(best)]) > 0.94


def test_sparse_buckets_still_give_all_neighbours(spark):
    x = np.random.default_rng(10).normal(size=(60, 8))
    table = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(x)], "vec_id long, embedding array<double>")
    out = neighbours.nearest_neighbours(table, table["vec_id"] < 5, k=20, tables=1, width=0.2, probe=1)
    assert {r["query_id"]: r["count"] for r in out.groupBy("query_id").count().collect()} == dict.fromkeys(range(5), 20)


def test_components_of_chains_and_stars(spark):
    edges = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 150)] + [(7, 7), (200, 199)]
    out = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert out == {k: 0 for k in range(41)} | {k: 100 for k in range(100, 150)} | {199: 199, 200: 199}


def test_archive_gives_back_every_record(spark):
    bodies = ["<p>a</p>", "<p>é</p>", "<p>a</p>", None, "", "<p>a</p>"]
    pages = spark.createDataFrame([(k, f"http://x.example/{k}", b, "z") for k, b in enumerate(bodies)], "page_id long, url string, html string, digest string")
    path = work_dir(spark, "archive-test")
    warc.write_archive(pages, path)
    assert spark.read.parquet(f"{path}/payloads").count() == 3
    records = warc.read_archive(spark, path)
    found = {int(r["page_id"]): r for r in warc.parse_records(records).collect()}
    for k, body in enumerate(bodies):
        raw = (body or "").encode()
        assert found[k]["payload_digest"] == base64.b32encode(hashlib.sha1(raw).digest()).decode()
        assert found[k]["payload_bytes"] == len(raw)
    assert [found[k]["refers_to"] for k in range(6)] == [None, None, "0", None, "3", "0"]
    whole = records.select(warc.record_bytes().alias("b")).collect()
    assert sum(bytes(r["b"]).startswith(b"WARC/1.1\r\n") and bytes(r["b"]).endswith(b"\r\n\r\n") for r in whole) == 6


def test_damaged_archive_is_refused(spark):
    path = work_dir(spark, "archive-test")
    spark.createDataFrame([("no such digest", bytearray(b"x"))], "digest string, payload binary").write.parquet(f"{path}/payloads")
    spark.createDataFrame([("no such digest", "WARC/1.1\r\n")], "digest string, header string").write.parquet(f"{path}/records")
    with pytest.raises(PySparkException, match="digest"):
        warc.read_archive(spark, path).collect()


def test_insults_of_any_length_and_script_are_learnt(spark):
    # Invented insults: three letters, twenty letters, and made-up words in Hindi and Chinese.
    insults = ["zok", "grumblozventerdiksum", "झबोरिया", "咔喏吧"]
    rng = np.random.default_rng(5)
    han = [chr(c) for c in range(0x4E00, 0x4E40)]
    hindi = ["कमल", "नदी", "पहाड़", "किताब", "सूरज", "बादल"]
    rows = []
    for k in range(1200):
        words = [*rng.choice(FILLER + hindi, 20), "".join(rng.choice(han, 12))]
        if k % 4 == 0:
            insult = insults[k // 4 % 4]
            words.insert(int(rng.integers(10)), insult if k // 4 % 4 < 3 else "".join(rng.choice(han, 4)) + insult + "".join(rng.choice(han, 3)))
        rows.append((k, " ".join(words), int(k % 4 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.learn_toxicity(docs.select("doc_id", "text"), docs.select("doc_id", "toxic"))
    bad = ["you zok", "grumblozventerdiksum!", "such a grumblozventerdyksum", "तुम झबोरिया हो", "一丁咔喏吧丂"]
    good = ["baron zo velter", "zokal", "कमल नदी", "一丁七丂", "ventersum", ""]
    scored = spark.createDataFrame([(t,) for t in bad + good], "t string").select("t", model.column(F.col("t")).alias("s")).collect()
    assert {r["t"] for r in scored if r["s"] >= 0.5} == {*bad}


def test_archive_records_have_their_required_fields(spark):
    pages = spark.createDataFrame([(1, "http://x.example/a", "<p>"), (2, "http://x.example/b", "<p>")], "page_id long, url string, html string")
    path = work_dir(spark, "archive-test")
    warc.write_archive(pages, path)
    headers = sorted(r["header"] for r in warc.read_archive(spark, path).collect())
    for header in headers:
        for name in ("WARC-Type", "WARC-Record-ID", "WARC-Date", "Content-Length"):
            assert header.count(f"\n{name}: ") == 1
    assert [h.count("WARC-Profile: ") for h in headers] == [h.count("WARC-Type: revisit") for h in headers]
    assert sum(h.count("WARC-Profile: ") for h in headers) == 1


def test_archive_and_quality_of_nothing(spark):
    path = work_dir(spark, "archive-test")
    warc.write_archive(spark.createDataFrame([], "page_id long, url string, html string"), path)
    assert warc.parse_records(warc.read_archive(spark, path)).count() == 0
    docs, labels = spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame([], "doc_id long, toxic int")
    assert toxicity.score_toxicity(docs, labels).count() == 0
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert neighbours.nearest_neighbours(vectors, vectors["vec_id"] > 0).count() == 0
