"""Training mix, lexical search and hard negatives, each against a plain version."""

import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from learnmart.llm import curriculum, hard_negatives, lexical

FLAT = [(0, 1), (1, 1)]


# -- training mix ---------------------------------------------------------------
def plain_targets(sizes, weights, share, repeats):
    """Hand out words by weight, and what exceeds a source's limit again, until nothing does."""
    target, free = dict.fromkeys(sizes, 0.0), set(sizes)
    rest = share * sum(sizes.values())
    while free:
        level = rest / sum(weights[s] for s in free)
        full = {s for s in free if level * weights[s] > repeats * sizes[s]}
        if not full:
            return target | {s: level * weights[s] for s in free}
        for s in full:
            target[s] = repeats * sizes[s]
            rest -= target[s]
        free -= full
    return target


def mixed_rows(spark):
    rng = np.random.default_rng(3)
    rows = [(k, " ".join(["word"] * int(n)), ["b", "a", None, "é", "B"][k % 5 if k % 3 else 1], "x") for k, n in enumerate(rng.integers(0, 90, 600))]
    rows += [(600, None, "a", "x"), (601, "", "b", "x"), (602, "one " * 4000, "B", "x"), (603, " \t\n", "only blanks", "x"), (5, rows[5][1], rows[5][2], "x")]
    return rows, spark.createDataFrame(rows, "doc_id long, text string, source string, target string")


def test_mix_meets_the_targets_of_every_source(spark):
    rows, docs = mixed_rows(spark)
    out = curriculum.mix_documents(docs, ([(0, 4), (1, 2)], FLAT, [(0, 1), (1, 3)])).collect()
    assert len(out) == len(rows)
    size = lambda text: len(re.findall(r"[^ \t-\r]+", text or ""))
    sizes = defaultdict(int)
    for _, text, source, _ in rows:
        sizes[source] += size(text)
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weights = {s: (3, 1, 2)[k % 3] for k, s in enumerate(order)}
    target = plain_targets(sizes, weights, 1.5, 2)
    taken = defaultdict(int)
    for r in out:
        assert r["size"] == size(r["doc"]["text"]) and r["source_size"] == sizes[r["source"]]
        assert r["target"] == pytest.approx(target[r["source"]])
        assert r["taken"] == sum(p["words"] for p in r["placements"]) <= 2 * r["size"]
        taken[r["source"]] += r["taken"]
    assert all(abs(taken[s] - target[s]) <= 0.5 for s in sizes)


def test_mix_is_the_same_again_and_follows_the_schedules(spark):
    _, docs = mixed_rows(spark)
    schedules = {"a": [(0, 1), (1, 0)], "b": [(0, 0), (0.5, 0), (1, 2)], None: FLAT}
    first, again = (sorted((r["doc"]["doc_id"], r["taken"], str(r["placements"])) for r in curriculum.mix_documents(d, schedules, share=0.8).collect()) for d in (docs, docs.repartition(7)))
    assert first == again
    mixed = curriculum.mix_documents(docs, schedules, share=0.8)
    words = defaultdict(list)
    for r in curriculum.training_order(mixed).collect():
        words[r["doc"]["source"]].append((r["due"], r["words"]))
    assert set(words) == {"a", "b", None}  # sources without a schedule give nothing
    part = lambda s, t: sum(w for due, w in words[s] if due < t) / sum(w for _, w in words[s])
    # The share of a source's words that is due before a time is the share of the integral up to then.
    assert part("a", 0.5) == pytest.approx(0.75, abs=0.05)
    assert part("b", 0.5) == 0 and part("b", 0.75) == pytest.approx(0.25, abs=0.05)
    assert part(None, 0.3) == pytest.approx(0.3, abs=0.05)


def test_training_order_is_sorted_over_all_partitions(spark):
    _, docs = mixed_rows(spark)
    due = [r["due"] for r in curriculum.training_order(curriculum.mix_documents(docs, [FLAT])).collect()]
    assert due == sorted(due) and len(due) > 600


def test_mix_of_nothing(spark):
    _, docs = mixed_rows(spark)
    assert curriculum.mix_documents(docs.limit(0), [FLAT]).count() == 0
    out = curriculum.mix_documents(docs.where("text IS NULL OR source = 'only blanks'"), [FLAT]).collect()
    assert [(r["size"], r["target"], r["taken"]) for r in out] == [(0, 0.0, 0)] * 2


# -- lexical search -------------------------------------------------------------
def plain_search(docs, items, k):
    find = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    counts = [(d, Counter(find(t))) for d, t in docs]
    counts = [(d, c) for d, c in counts if c]
    n, total, df = len(counts), sum(sum(c.values()) for _, c in counts), Counter(t for _, c in counts for t in c)
    out = []
    for item, text in items:
        scores = []
        for d, c in counts:
            m = 100 - 75 + 75 * sum(c.values()) * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (1_000_000_000 * c[t] // (1000 * c[t] + 8 * m)) for t in find(text) if t in c)
            scores += [(-score, d)] * (score > 0)
        out += [(item, place, d, -s) for place, (s, d) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


def test_search_equals_the_plain_formula(spark, monkeypatch):
    monkeypatch.setattr(lexical, "TILE_DOCS", 37)
    monkeypatch.setattr(lexical, "TILE_TERMS", 5)
    rng = np.random.default_rng(5)
    words = ["Tee", "tee", "x1", "été", "中文", "a_b", "Kaffee", *[f"w{k}" for k in range(40)]]
    docs = [(k, " ".join(rng.choice(words, rng.integers(1, 40)))) for k in range(300)]
    docs += [(300 + k, docs[7][1]) for k in range(30)] + [(400, None), (401, ""), (402, "-- !!"), (403, "w1 " * 9000 + "w2")]
    items = [("i1", "Tee für w1 w1 w1"), ("i2", "nothing known here"), ("i3", docs[7][1]), ("i4", None), ("i5", "中文 x1")]
    found = lexical.search_documents(
        spark.createDataFrame([(*d, "s") for d in docs], "doc_id long, text string, score string"), spark.createDataFrame([(*i, 1) for i in items], "item_id string, text string, rank int")
    )
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect())) == plain_search(docs, items, 10)


def test_items_in_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(lexical, "BLOCK_ITEMS", 2)
    docs = [(k, f"word{k % 7} other{k % 3}") for k in range(50)]
    items = [(k, f"word{k} other1") for k in range(7)]
    found = lexical.search_documents(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id int, text string"), k=4)
    assert sorted(map(tuple, found.collect())) == plain_search(docs, items, 4)


def test_search_of_nothing(spark):
    docs, items = spark.createDataFrame([(1, "a b")], "doc_id long, text string"), spark.createDataFrame([(1, "a")], "item_id long, text string")
    for d, i in ((docs.limit(0), items), (docs, items.limit(0)), (docs.where("text = ''"), items)):
        assert lexical.search_documents(d, i).collect() == []


def test_very_long_texts_are_cut_between_terms(monkeypatch):
    text = ("Abc déf-" * 50 + "x" * 300 + " end").encode()
    monkeypatch.setattr(lexical, "PIECE_BYTES", 13)
    assert [t for part in lexical.terms(text) for t in part] == ["abc".encode(), "déf".encode()] * 50 + [b"x" * 300, b"end"]


def test_often_repeated_terms_are_scored_exactly():
    items = lexical.Items.build(["a"], ["x y"])
    weights = np.array([3_000_000_019 << 10, 7])
    scores = lexical.score_tile(items, weights, np.array([0, 0, 1]), np.array([0, 1, 1]), np.array([999_983, 5, 3]), 2)
    assert scores.tolist() == [[(3_000_000_019 << 10) * 999_983 + 35, 21]]


# -- hard negatives -------------------------------------------------------------
def plain_negatives(rows, step):
    rows = sorted((i, lab, [math.floor(float(x) * 256) for x in v]) for i, lab, v in rows)
    x = np.array([r[2] for r in rows])
    out = []
    for a, (anchor, label, _) in enumerate(rows):
        if anchor % step:
            continue
        ranked = sorted((-int(s), i, lab) for (i, lab, _), s in zip(rows, x @ x[a]) if i != anchor)
        for p, positive, _ in [r for r in ranked if r[2] == label][:5]:
            fit = [(s, i) for s, i, lab in ranked if lab != label and 30 * -p <= 100 * -s <= 90 * -p][:10]
            out += [(anchor, positive, place, i, -p, -s) for place, (s, i) in enumerate(fit, 1)]
    return sorted(out)


@pytest.mark.parametrize("bits", [4, 12])
def test_hard_negatives_equal_an_exhaustive_search(spark, monkeypatch, bits):
    monkeypatch.setattr(hard_negatives, "BLOCK_BITS", bits)
    monkeypatch.setattr(hard_negatives, "GROUP_ROWS", 16)
    rng = np.random.default_rng(11)
    centres = rng.normal(size=(12, 16))
    rows = [(k, int(k % 4 if k % 3 else 1), (centres[k % 12] / 4 + rng.normal(size=16) / 12).tolist()) for k in range(700)]
    rows += [(1000 + k, k % 4, rows[20][2]) for k in range(60)]  # a common vector under several labels
    rows += [(2000, 3, (np.ones(16) / 3).tolist()), (2010, 9, rows[3][2])]  # a label with one row has no positives
    odd = [(3000, None, rows[0][2]), (3010, 1, None), (3020, 1, [None] + [0.1] * 15), (3030, 1, [float("nan")] * 16), (3040, 1, [float("inf")] * 16), (3050, 1, [1.0]), (3060, 1, [])]
    table = spark.createDataFrame([(*r, 0) for r in rows + odd + rows[:3]], "vec_id long, label int, embedding array<double>, run int")
    found = hard_negatives.mine_hard_negatives(table, table["vec_id"] % 10 == 0)
    assert sorted(map(tuple, found.collect())) == plain_negatives(rows, 10)


def test_hard_negatives_of_nothing(spark):
    table = spark.createDataFrame([(1, 1, [1.0, 2.0]), (2, 1, [2.0, 1.0])], "vec_id long, label int, embedding array<float>")
    assert hard_negatives.mine_hard_negatives(table.limit(0), table["vec_id"] > 0).collect() == []
    assert hard_negatives.mine_hard_negatives(table, table["vec_id"] > 0).collect() == []
    assert hard_negatives.mine_hard_negatives(table, table["vec_id"] > 9).collect() == []


def test_bounds_hold_and_spare_most_blocks_of_clustered_vectors():
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(50, 32))
    blocks = [c + rng.normal(size=(64, 32)) / 20 for c in centres]
    low, high = np.array([b.min(0) for b in blocks]), np.array([b.max(0) for b in blocks])
    least, most = hard_negatives.score_ranges(centres, low, high)
    scores = np.array([[(b @ a).min() for b in blocks] for a in centres]), np.array([[(b @ a).max() for b in blocks] for a in centres])
    assert (least <= scores[0] + 1e-9).all() and (most >= scores[1] - 1e-9).all()
    own = (centres**2).sum(1)
    assert np.mean(most >= 0.3 * own[:, None]) < 0.4


def test_cells_next_to_each_other_on_the_curve_touch():
    grid = np.stack(np.meshgrid(*[np.arange(8)] * 3), -1).reshape(-1, 3)
    order = grid[np.argsort(hard_negatives.hilbert_index(grid, 3))]
    assert len({*hard_negatives.hilbert_index(grid, 3).tolist()}) == 512
    assert (np.abs(np.diff(order, axis=0)).sum(1) == 1).all()
