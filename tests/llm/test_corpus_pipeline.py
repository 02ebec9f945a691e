"""All stages of the corpus pipeline over invented documents with planted cases."""

import os

import numpy as np

import corpus_pipeline
from learnmart.session import checkpoint_dir

SYLLABLES = ["ba", "lo", "mi", "ter", "san", "ron", "vel", "dik", "sum", "pel", "gar", "nu"]


def test_stages_remove_what_is_planted_and_keep_the_rest(spark, tmp_path):
    rng = np.random.default_rng(21)
    prose = lambda n: " ".join("".join(rng.choice(SYLLABLES, 3)) for _ in range(n))
    rows = [(k, prose(60), "en", "s", 0) for k in range(300)]
    for k in range(0, 300, 5):  # an invented insult
        rows[k] = (k, rows[k][1] + " grumbloz " + prose(3), "en", "s", 0)
    passage = prose(40)
    clean = rows[1][1]
    rows += [
        (1001, clean + " end", "en", "s", 0), (1002, clean, "en", "s", 0), (1003, prose(20) + " " + passage + " " + prose(5), "en", "s", 0),
        (1004, prose(30) + ' password = "hunter22hunter" ' + prose(9), "en", "s", 0), (1005, None, "en", "s", None), (1006, "", None, None, 0), (1007, None, "en", "s", None),
    ]
    folder = str(tmp_path)
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(k, 1, int(k % 5 == 0)) for k in range(300)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([("b1", passage), ("b2", None)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    before = {*os.listdir(_work(spark))} if os.path.isdir(_work(spark)) else set()
    out = corpus_pipeline.run(spark, folder)
    ids = sorted(r["doc_id"] for r in out.select("doc_id").collect())
    assert ids == [k for k in range(300) if k % 5] + [1004, 1005, 1006, 1007]
    assert len({*os.listdir(_work(spark))} - before) == 1  # only the result is left

    secret = corpus_pipeline.redact_secrets(spark, spark.read.parquet(f"{folder}/documents.parquet").drop("n_chars"), folder)
    assert "hunter22" not in secret.where("doc_id = 1004").first()["text"]


def _work(spark):
    return f"{checkpoint_dir(spark)}/learnmart".removeprefix("file:")
