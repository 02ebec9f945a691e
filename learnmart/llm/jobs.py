"""One function ``(spark, source_dir)`` per operator, over the whole tables of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnmart.llm import bpe_lexicon, curriculum, decontaminate, hard_negatives, lexical, minhash, neighbours, quality, repeats, secrets, token_counts, toxicity, warc
from learnmart.llm.tokenizer_files import tokenizer_path
from learnmart.session import work_dir


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def secret_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Credentials and random-looking keys in every document."""
    return secrets.find_secrets(_table(spark, source_dir, "documents"))


def document_token_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tokens of every document, and whether it exceeds a context of 2,048."""
    return token_counts.count_tokens(_table(spark, source_dir, "documents"), tokenizer_path("word_bpe_49k.json"))


def bpe_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token ids and decoded text of every document, as digests."""
    return bpe_lexicon.bpe_round_trip(_table(spark, source_dir, "documents"), tokenizer_path("byte_bpe_50k.json"))


def page_archive(spark: SparkSession, source_dir: str) -> DataFrame:
    """Archive every page with each payload stored once, and describe the records read back."""
    path = work_dir(spark, "archive")
    pages = _table(spark, source_dir, "pages")
    warc.write_archive(pages, path)
    records = warc.parse_records(warc.read_archive(spark, path))
    kind = pages.schema["page_id"].dataType
    return records.withColumns({c: records[c].cast(kind) for c in ("page_id", "refers_to")})


def benchmark_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words of every document that stand verbatim in benchmark items."""
    return decontaminate.find_contamination(_table(spark, source_dir, "documents"), _table(spark, source_dir, "benchmark"))


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity score of every document."""
    return toxicity.score_toxicity(_table(spark, source_dir, "documents"), _table(spark, source_dir, "labels"))


def near_duplicate_classes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate class of every document, on shingles of four words."""
    return minhash.near_duplicates(_table(spark, source_dir, "documents"), words=4)


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of every document without the passages of 200 bytes or more that occur elsewhere."""
    return repeats.remove_repeats(_table(spark, source_dir, "documents")).drop("kept")


def embedding_neighbours(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 nearest others of every twentieth embedding."""
    return neighbours.nearest_neighbours(_table(spark, source_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality grade of every document: 0 for junk, 1 for sound but toxic text, 2 for sound and clean text."""
    labels = _table(spark, source_dir, "labels")
    grade = F.when(F.col("quality") == 0, 0).when(F.col("toxic") == 1, 1).when(F.col("toxic") == 0, 2)
    return quality.grade_texts(_table(spark, source_dir, "documents"), labels.select("doc_id", grade.alias("grade")))


def hard_negatives_of_anchors(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every hundredth embedding and its five positives, the ten hardest vectors of other labels.

    Every seventh embedding counts with the next label, as if it had been labelled by mistake.
    """
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives.mine_hard_negatives(_table(spark, source_dir, "embeddings"), F.col("vec_id") % 100 == 0, label=label)


def lexical_search(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best by their words."""
    return lexical.search_documents(_table(spark, source_dir, "documents"), _table(spark, source_dir, "benchmark"))


# Weights 3, 1 and 2 over the whole training: the first kind of source fades out, the last one grows.
SOURCE_SCHEDULES = ([(0, 4), (1, 2)], [(0, 1), (1, 1)], [(0, 1), (1, 3)])


def training_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of every document a training run of one and a half times all words takes, in the order of training."""
    mixed = curriculum.mix_documents(_table(spark, source_dir, "documents"), SOURCE_SCHEDULES, keep=["doc_id"])
    first_due = F.get("placements", 0)["due"].alias("first_due")
    out = mixed.select("doc.doc_id", "size", "source_size", "target", "taken", first_due)
    return out.orderBy(F.col("first_due").asc_nulls_last(), "doc_id")
