"""Web archives as a chunked record table: written and read back without holding a payload whole.

A payload longer than a chunk becomes a series of WARC segments: one row, and one archive record,
for each page row and chunk number. Archives are plain text files in which every record begins
with the WARC version line. A payload that contains its beginning is cut inside it, so readers can
split archives there and share a large file between tasks.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from admetrics.llm.tables import stored
from admetrics.session import run_folder

VERSION_LINE = "WARC/1.1\r\n"
_BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def sha1_base32(payload: Column) -> Column:
    """The bare upper-case base32 SHA-1 of a binary column: 8 groups of 20 bits, 4 letters each."""
    digest = F.sha1(payload)
    letters = []
    for k in range(8):
        group = F.conv(F.substring(digest, 5 * k + 1, 5), 16, 10).cast("int")
        letters += [F.substring(F.lit(_BASE32), F.shiftright(group, bits).bitwiseAND(31) + 1, F.lit(1))
                    for bits in (15, 10, 5, 0)]
    return F.concat(*letters)


def first_payloads(pages: DataFrame, least_bytes: int) -> DataFrame:
    """(digest, bytes, first_id) of payloads of at least `least_bytes` that several pages share."""
    same = pages.where(F.col("payload_bytes") >= least_bytes).groupBy("payload_digest", "payload_bytes")
    return same.agg(F.min("page_id").alias("first_id"), F.count("*").alias("n")).where("n > 1").drop("n")


def payload_chunks(pages: DataFrame, chunk_chars: int) -> DataFrame:
    """One row per page and chunk (chunk_no from 0, chunk); an empty payload is one empty chunk."""
    parts = F.split("payload", r"(?<=WARC/)(?=1\.1)")
    cut = lambda part: F.transform(
        F.sequence(F.lit(0), F.floor(F.greatest(F.length(part) - 1, F.lit(0)) / chunk_chars).cast("int")),
        lambda k: F.substring(part, k * chunk_chars + 1, F.lit(chunk_chars)))
    chunks = F.when((F.length("payload") <= chunk_chars) & ~F.col("payload").contains("WARC/1.1"), F.array("payload")).otherwise(
        F.flatten(F.transform(parts, cut)))
    return pages.withColumn("_chunks", chunks).drop("payload").select(
        *[c for c in pages.columns if c != "payload"], F.size("_chunks").alias("n_chunks"),
        F.posexplode("_chunks").alias("chunk_no", "chunk"))


def write_archives(pages: DataFrame, path: str, least_bytes: int = 0, chunk_chars: int = 1 << 18) -> None:
    """Write a WARC record for every row of `pages` (page_id, url, html) to text files under `path`.

    The payload is the HTML in UTF-8; null counts as empty. Of equal payloads of at least
    `least_bytes` the one with the smallest page_id is a response and the others are revisits that
    refer to it and hold no payload. Repeated page ids with equal payloads are responses all.
    """
    payload = F.coalesce("html", F.lit(""))
    full = pages.select("page_id", "url", payload.alias("payload")).withColumns({
        "payload_bytes": F.octet_length("payload").cast("long"), "payload_digest": sha1_base32(F.col("payload").cast("binary"))})
    firsts = stored(pages.sparkSession, first_payloads(full.drop("payload", "url"), least_bytes), "first_payloads")
    marked = full.join(firsts, ["payload_digest", "payload_bytes"], "left")
    revisit = F.col("first_id").isNotNull() & ~F.col("first_id").eqNullSafe(F.col("page_id"))
    marked = marked.withColumns({"first_id": F.when(revisit, F.col("first_id")),
                                 "payload": F.when(revisit, F.lit("")).otherwise(F.col("payload")),
                                 "copy": F.monotonically_increasing_id()})  # tells the segments of repeated rows apart
    kind = F.when(F.col("chunk_no") > 0, "continuation").when(F.col("first_id").isNotNull(), "revisit").otherwise("response")
    page = F.coalesce(F.col("page_id").cast("string"), F.lit(""))
    record = F.concat(F.lit("<urn:page:"), page, F.lit(">"))
    header = lambda name, value: F.when(value.isNotNull(), F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit("\r\n"))).otherwise("")
    several = F.col("n_chunks") > 1
    url = F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]", "%0A")
    lines = F.concat(
        header("WARC-Type", kind), header("WARC-Record-ID", record), header("WARC-Target-URI", url),
        header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("payload_digest"))),
        header("WARC-Payload-Length", F.col("payload_bytes")),
        header("WARC-Refers-To", F.when(F.col("first_id").isNotNull(), F.concat(F.lit("<urn:page:"), F.col("first_id"), F.lit(">")))),
        header("WARC-Segment-Number", F.when(several, F.col("chunk_no") + 1)),
        header("WARC-Segment-Count", F.when(several, F.col("n_chunks"))),
        header("WARC-Segment-Copy", F.when(several, F.col("copy"))),
        header("Content-Length", F.octet_length("chunk")))
    # the writer ends each row with the last line break of a record
    payload_chunks(marked, chunk_chars).select(
        F.concat(F.lit(VERSION_LINE), lines, F.lit("\r\n"), F.col("chunk"), F.lit("\r\n")).alias("value")
    ).write.option("lineSep", "\r\n").text(path)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """The chunked record table of the archives under `path`, one row per page row (page_id, copy) and chunk number."""
    raw = spark.read.option("lineSep", VERSION_LINE).text(path).where("value <> ''")
    end = F.locate("\r\n\r\n", F.col("value"))
    split = raw.select(F.substring("value", F.lit(1), end + 1).alias("head"),
                       F.expr("substring(value, locate('\\r\\n\\r\\n', value) + 4)").alias("rest"))
    field = lambda name, pattern="([^\r]*)": F.regexp_extract("head", f"(?:^|\n){name}: {pattern}\r\n", 1)
    number = lambda name: field(name).try_cast("long")
    chunk = F.expr("substring(rest, 1, length(rest) - 4)")
    return split.select(
        field("WARC-Record-ID", "<urn:page:([^>]*)>").try_cast("long").alias("page_id"), field("WARC-Type").alias("record_type"),
        field("WARC-Target-URI").alias("url"), F.coalesce(number("WARC-Segment-Number") - 1, F.lit(0)).alias("chunk_no"),
        F.coalesce(number("WARC-Segment-Count"), F.lit(1)).alias("n_chunks"),
        F.coalesce(number("WARC-Segment-Copy"), F.lit(0)).alias("copy"), chunk.alias("chunk"),
        number("Content-Length").alias("chunk_bytes"), number("WARC-Payload-Length").alias("stated_bytes"),
        field("WARC-Payload-Digest", "sha1:([^\r]*)").alias("stated_digest"),
        field("WARC-Refers-To", "<urn:page:([^>]*)>").try_cast("long").alias("refers_to"))


def running_digests(chunks: DataFrame) -> DataFrame:
    """(page_id, stated_digest, copy, chunk_no, n_chunks, total_bytes, digest): each chunk with the digest of all up to it.

    Chunks of a page row meet in one task in their order and are read one after the other.
    """
    schema = "page_id long, stated_digest string, copy long, chunk_no long, n_chunks long, total_bytes long, digest string"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, sha, size = None, hashlib.sha1(), 0
        for batch in batches:
            sizes, digests = [], []
            for *own, number, chunk in zip(*[c.to_pylist() for c in batch.columns[:4]], batch.column(5)):
                if number == 0 or key != own:
                    key, sha, size = own, hashlib.sha1(), 0
                data = chunk.as_buffer()
                sha.update(data)
                size += len(data)
                sizes.append(size)
                digests.append(base64.b32encode(sha.digest()).decode())
            yield pa.record_batch([*batch.columns[:5], pa.array(sizes, pa.int64()), pa.array(digests, pa.string())],
                                  names=["page_id", "stated_digest", "copy", "chunk_no", "n_chunks", "total_bytes", "digest"])

    keys = ["page_id", "stated_digest", "copy"]
    rows = chunks.select(*keys, "chunk_no", "n_chunks", F.col("chunk").cast("binary").alias("chunk"))
    return rows.repartition(*keys).sortWithinPartitions(*keys, "chunk_no").mapInArrow(run, schema)


def archived_pages(spark: SparkSession, path: str) -> DataFrame:
    """One row per archived page: payload_bytes, payload_digest, record_type, refers_to and `intact`.

    Size and digest are those of the payload as read, for revisits those that their record states.
    `intact` tells whether they agree with what the record states. Pages that have the same id and
    an equal payload of several chunks give one row for each.
    """
    records = read_records(spark, path)
    one = records.where("n_chunks = 1").withColumn("_revisit", F.col("record_type") == "revisit").select(
        "page_id", F.when(F.col("_revisit"), F.col("stated_bytes")).otherwise(F.octet_length("chunk")).cast("long").alias("payload_bytes"),
        F.when(F.col("_revisit"), F.col("stated_digest")).otherwise(sha1_base32(F.col("chunk").cast("binary"))).alias("payload_digest"),
        "record_type", "refers_to", "stated_digest", "stated_bytes")
    many = running_digests(records.where("n_chunks > 1")).where("chunk_no = n_chunks - 1").select(
        "page_id", F.col("total_bytes").alias("payload_bytes"), F.col("digest").alias("payload_digest"),
        F.lit("response").alias("record_type"), F.lit(None).cast("long").alias("refers_to"), "stated_digest",
        F.col("total_bytes").alias("stated_bytes"))
    intact = (F.col("payload_digest") == F.col("stated_digest")) & (F.col("payload_bytes") == F.col("stated_bytes"))
    return one.unionByName(many).withColumn("intact", intact).drop("stated_digest", "stated_bytes")


def archive_round_trip(pages: DataFrame, path: str | None = None, **options) -> DataFrame:
    """Write `pages` to archives under `path` (a fresh shared folder if None) and read them back."""
    path = path or run_folder(pages.sparkSession, "warc")
    write_archives(pages, path, **options)
    return archived_pages(pages.sparkSession, path)
