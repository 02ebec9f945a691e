"""Content-addressed WARC archive: each payload is stored once, headers are kept apart.

Writing gives two Parquet tables under one folder. ``payloads`` holds every
distinct payload under its SHA-256 digest; ``records`` holds each record's
exact WARC header, with the digest of its payload. Reading joins the two and
gives back every record byte for byte, whether it was stored as the response
or as a revisit of an equal one.

The digest is verified: a payload read back whose bytes no longer give its
digest, or a record whose payload is missing, ends the read with an error.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from learnmart.llm.tables import without_old_shuffles

# What a revisit record says about itself: its payload has the digest of an earlier record's.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# Digits of Spark's base-32 numbers, and those of RFC 4648 at the same places.
_PLAIN_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_RFC_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def sha1_base32(payload: Column) -> Column:
    """The SHA-1 of a binary column in upper-case base 32, as WARC headers carry it."""
    digest = F.sha1(payload)
    # 40 bits are ten hexadecimal or eight base-32 digits, and fit a long.
    parts = [F.lpad(F.conv(F.substring(digest, 1 + 10 * k, 10), 16, 32), 8, "0") for k in range(4)]
    return F.translate(F.concat(*parts), _PLAIN_DIGITS, _RFC_DIGITS)


def write_archive(
    pages: DataFrame, path: str, *, page_id: str = "page_id", url: str = "url", html: str = "html", min_revisit_bytes: int = 0, written_at: datetime | None = None
) -> None:
    """Write one WARC record per row of ``pages`` under ``path``.

    Of the records with equal payloads of at least ``min_revisit_bytes`` bytes
    the one with the smallest id is the response and the others revisit it.
    Smaller payloads are all responses. A NULL html is an empty payload, and a
    NULL url an empty target. Rows that repeat an id are records of their own;
    those that repeat the response's id are responses too. A NULL id comes
    after all others. Other columns are ignored. ``written_at`` is the date of
    all records, by default now.
    """
    date = (written_at or datetime.now(timezone.utc)).astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    body = F.coalesce(F.col(html), F.lit("")).cast("binary")
    rows = pages.select(F.col(page_id).alias("page_id"), F.coalesce(F.col(url), F.lit("")).alias("url"), body.alias("payload"))
    # Digests travel without their payloads. Equal payloads meet as partial minima, so a page with
    # very many copies puts one row per task into the shuffle.
    digests = rows.select(
        "page_id",
        "url",
        F.sha2("payload", 256).alias("digest"),
        sha1_base32(F.col("payload")).alias("payload_digest"),
        F.octet_length("payload").cast("long").alias("payload_bytes"),
    )
    firsts = digests.groupBy("digest").agg(F.min("page_id").alias("first_id"))
    records = digests.join(firsts, "digest")
    revisit = (F.col("payload_bytes") >= min_revisit_bytes) & ~F.col("page_id").eqNullSafe(F.col("first_id"))
    records = records.withColumn("record_type", F.when(revisit, "revisit").otherwise("response"))
    records = records.withColumn("refers_to", F.when(revisit, F.col("first_id")))
    records = records.select("digest", _header(date).alias("header"))

    # Equal digests stand for equal bytes, so any copy will do. Each task drops its own copies before
    # the payloads are shuffled, which happens once.
    stored = rows.select(F.sha2("payload", 256).alias("digest"), "payload")
    with without_old_shuffles(pages.sparkSession):
        records.write.parquet(f"{path}/records")
        stored.dropDuplicates(["digest"]).write.parquet(f"{path}/payloads")


def _header(date: str) -> Column:
    """The record's header lines; a revisit also names the record that it refers to."""
    uri = F.regexp_replace("url", r"[\r\n]", "")
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    page = lambda column: F.concat(F.lit("<urn:page:"), F.coalesce(F.col(column).cast("string"), F.lit("")), F.lit(">"))
    return F.concat(
        F.lit("WARC/1.1\r\n"),
        line("WARC-Type", F.col("record_type")),
        line("WARC-Record-ID", page("page_id")),
        line("WARC-Date", F.lit(date)),
        line("WARC-Target-URI", uri),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("payload_digest"))),
        F.when(F.col("record_type") == "revisit", F.concat(line("WARC-Profile", F.lit(REVISIT_PROFILE)), line("WARC-Refers-To", page("refers_to")))).otherwise(F.lit("")),
        line("Content-Type", F.lit("text/html")),
        line("Content-Length", F.col("payload_bytes").cast("string")),
    )


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the archive: ``header`` and ``payload``, joined through the digest.

    The record as a WARC file holds it is the header, an empty line, the
    payload and two line ends; ``record_bytes`` puts it together.
    """
    payloads = spark.read.parquet(f"{path}/payloads")
    damaged = F.sha2("payload", 256) != F.col("digest")
    payloads = payloads.select("digest", F.when(damaged, F.raise_error(F.lit("payload does not match its digest"))).otherwise(F.col("payload")).alias("payload"))
    records = spark.read.parquet(f"{path}/records").join(payloads, "digest", "left")
    missing = F.raise_error(F.lit("a record's payload is missing from the archive"))
    return records.select("header", F.when(F.col("payload").isNull(), missing).otherwise(F.col("payload")).alias("payload"))


def record_bytes() -> Column:
    """A whole record of ``read_archive`` as the bytes of a WARC file."""
    return F.concat(F.col("header").cast("binary"), F.lit(b"\r\n"), F.col("payload"), F.lit(b"\r\n\r\n"))


def parse_records(records: DataFrame) -> DataFrame:
    """Page id, size, digest, type and reference of each record, from its header and payload.

    Size and digest are those of the payload read back; a header that states
    others ends the read with an error.
    """
    field = lambda name, value: F.regexp_extract("header", rf"\n{name}: {value}\r\n", 1)
    page = lambda name: F.nullif(field(name, "<urn:page:(.*)>"), F.lit(""))
    fields = records.select(
        page("WARC-Record-ID").alias("page_id"),
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        sha1_base32(F.col("payload")).alias("payload_digest"),
        field("WARC-Type", "(.*)").alias("record_type"),
        page("WARC-Refers-To").alias("refers_to"),
        field("WARC-Payload-Digest", "sha1:(.*)").alias("stated_digest"),
        field("Content-Length", "(.*)").cast("long").alias("stated_bytes"),
    )
    right = (F.col("stated_digest") == F.col("payload_digest")) & (F.col("stated_bytes") == F.col("payload_bytes"))
    digest = F.when(right, F.col("payload_digest")).otherwise(F.raise_error(F.lit("a record's header does not fit its payload")))
    return fields.select("page_id", "payload_bytes", digest.alias("payload_digest"), "record_type", "refers_to")
