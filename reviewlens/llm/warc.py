"""WARC archives written from, and read back into, a table of payload chunks.

A payload longer than one chunk becomes a chain of records, as the format provides: the first
has ``WARC-Segment-Number: 1``, and ``continuation`` records that name it hold the rest. Each
chunk is one row, so past the table scan no step holds a whole payload, and the reader carries a
running digest from chunk to chunk. Spark's text source writes and reads the files, so they may
lie in any store that Spark reaches.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from reviewlens.llm.common import key_filter, may_hold, stored, whole_text
from reviewlens.session import run_path

CHUNK_BYTES = 1 << 18
# Smaller payloads are always written out, even if an equal one is in the archive.
LEAST_REVISIT_BYTES = 1000
_END = "\r\n\r\n"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORDS = "record bigint, url string, kind string, refers_to bigint, size bigint, digest string"


def _first_lines(archive: str) -> str:
    return f"WARC/1.1\r\nWARC-Warcinfo-ID: <urn:uuid:{archive}>\r\n"


def _lines(*fields: tuple[str, Column]) -> Column:
    """Header lines; a field that is null is left out."""
    return F.concat(*(F.coalesce(F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit("\r\n")), F.lit(""))
                      for name, value in fields))


def write_warc(pages: DataFrame, path: str, id_column: str = "page_id", url_column: str = "url",
               payload_column: str = "html", chunk_bytes: int = CHUNK_BYTES) -> None:
    """Write one response or revisit record per row to gzipped WARC files under ``path``.

    Of records with equal payloads of at least 1,000 bytes, the one with the largest id holds the
    payload and the others refer to it. Null payloads and addresses count as empty; line breaks in
    an address become spaces. A row without an id is written as a response without a number.
    Rows that share an id give as many records. An empty table gives an archive without records.
    """
    payload = F.encode(whole_text(payload_column), "UTF-8")
    rows = pages.select(
        F.col(id_column).cast("bigint").alias("record"),
        F.regexp_replace(whole_text(url_column), r"[\r\n]+", " ").alias("url"),
        payload.alias("payload"), F.octet_length(payload).cast("bigint").alias("size"),
        F.sha1(payload).alias("digest"))
    same = ["digest", "size"]
    groups = stored(rows.filter(F.col("size") >= LEAST_REVISIT_BYTES).groupBy(*same)
                    .agg(F.max("record").alias("origin"), F.count(F.lit(1)).alias("copies"))
                    .filter("copies > 1").drop("copies"), "warc-groups")
    # Only payloads that may have an equal are dealt out by digest.
    rows = may_hold(rows, key_filter(groups, *same), *same)
    rows = (rows.filter("maybe").join(groups, same, "left")
            .unionByName(rows.filter("not maybe").withColumn("origin", F.lit(None).cast("bigint"))))
    rows = rows.withColumn("refers_to", F.when(F.col("origin") != F.col("record"), F.col("origin")))

    revisit = F.col("refers_to").isNotNull()
    chunks = F.when(revisit, 1).otherwise(F.greatest(F.ceil(F.col("size") / chunk_bytes), F.lit(1))).cast("int")
    parts = (rows.withColumn("chunks", chunks)
             .withColumn("chunk", F.explode(F.sequence(F.lit(1), F.col("chunks"))))
             .withColumn("data", F.when(revisit, F.lit(b"")).otherwise(F.substring(
                 "payload", (F.col("chunk") - 1) * chunk_bytes + 1, F.lit(chunk_bytes)))))

    first, chained = F.col("chunk") == 1, F.col("chunks") > 1
    name = F.coalesce(F.col("record").cast("string"), F.lit("none"))
    http = F.when(first, F.concat(
        F.lit("HTTP/1.1 200 OK\r\n"),
        _lines(("Content-Type", F.lit("text/html; charset=utf-8")), ("Content-Length", F.col("size"))),
        F.lit("\r\n"))).otherwise("")
    head = _lines(
        ("WARC-Type", F.when(~first, "continuation").when(revisit, "revisit").otherwise("response")),
        ("WARC-Record-ID", F.concat(F.lit("<urn:page:"), name, F.when(first, "").otherwise(
            F.concat(F.lit(":"), F.col("chunk").cast("string"))), F.lit(">"))),
        ("WARC-Date", F.lit(datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ"))),
        ("WARC-Target-URI", F.col("url")),
        ("WARC-Payload-Digest", F.when(first, F.concat(F.lit("sha1:"), F.col("digest")))),
        ("WARC-Profile", F.when(revisit, _PROFILE)),
        ("WARC-Refers-To", F.when(revisit, F.concat(F.lit("<urn:page:"), F.col("refers_to").cast("string"), F.lit(">")))),
        ("WARC-Segment-Number", F.when(chained, F.col("chunk"))),
        ("WARC-Segment-Origin-ID", F.when(~first, F.concat(F.lit("<urn:page:"), name, F.lit(">")))),
        ("WARC-Segment-Total-Length", F.when(chained & (F.col("chunk") == F.col("chunks")), F.col("size"))),
        ("Content-Type", F.when(first, "application/http; msgtype=response")),
        ("Content-Length", F.octet_length(http) + F.octet_length("data")))
    archive = str(uuid.uuid4())
    record = F.concat(F.encode(F.concat(F.lit(_first_lines(archive)), head, F.lit("\r\n"), http), "UTF-8"), "data")
    (parts.select(record.cast("string").alias("value"))
     .write.option("lineSep", _END).option("compression", "gzip").text(path))


def _parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Records from their rows; the chunks of a chain follow each other."""
    record, digest, left = None, hashlib.sha1(), 0
    for batch in batches:
        found = []
        for value in batch["value"]:
            head, _, block = value.as_py().partition(b"\r\n\r\n")
            fields = dict(re.findall(r"([\w-]+): ([^\r\n]*)", head.decode()))
            length = int(fields["Content-Length"])
            if len(block) < length:
                raise ValueError(f"{fields['WARC-Record-ID']} is cut short")
            block = block[:length]
            if fields["WARC-Type"] != "continuation":
                http, _, block = block.partition(b"\r\n\r\n")
                size = int(re.search(rb"Content-Length: (\d+)", http)[1])
                number = re.compile(r"<urn:page:(-?\d+)>").fullmatch
                refers = number(fields.get("WARC-Refers-To", ""))
                own = number(fields["WARC-Record-ID"])
                record = {"record": int(own[1]) if own else None, "url": fields.get("WARC-Target-URI", ""),
                          "kind": fields["WARC-Type"], "refers_to": int(refers[1]) if refers else None,
                          "size": size, "digest": fields["WARC-Payload-Digest"].removeprefix("sha1:")}
                digest, left = hashlib.sha1(), size
            digest.update(block)
            left -= len(block)
            if record["kind"] == "revisit" or left == 0:
                if record["kind"] != "revisit" and digest.hexdigest() != record["digest"]:
                    raise ValueError(f"payload of {fields['WARC-Record-ID']} differs from its digest")
                found.append(record)
        names = ["record", "url", "kind", "refers_to", "size", "digest"]
        kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string()]
        yield pa.RecordBatch.from_arrays(
            [pa.array([r[n] for r in found], k) for n, k in zip(names, kinds)], names)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """The records of an archive that ``write_warc`` wrote: id, url, kind, refers_to, size, digest.

    Payloads are checked against their digests; a broken one stops the job.
    """
    archive = spark.read.text(path).filter(F.col("value").startswith("WARC-Warcinfo-ID: ")).first()
    if archive is None:
        return spark.createDataFrame([], _RECORDS)
    start = _first_lines(re.search(r"urn:uuid:([\w-]+)", archive[0])[1])
    # The archive's own identifier is part of the separator, so no payload can hold it.
    rows = spark.read.option("lineSep", _END + start).text(path).select(F.col("value").cast("binary"))
    return rows.filter(F.octet_length("value") > 0).mapInArrow(_parsed, _RECORDS)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the page table, then report each record as read back from the archive."""
    path = run_path(spark, "warc")
    write_warc(spark.read.parquet(f"{data_dir}/pages.parquet"), path)
    return read_warc(spark, path).select(
        F.col("record").alias("page_id"), F.col("size").alias("payload_bytes"),
        F.col("digest").alias("payload_digest"), F.col("kind").alias("record_type"), "refers_to")


# What archived_pages returns, as DuckDB SQL over the page table.
ARCHIVED_PAGES_SQL = """
WITH payloads AS (
  SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS payload_digest
  FROM pages),
origins AS (SELECT *, max(page_id) OVER (PARTITION BY payload_digest) AS origin FROM payloads)
SELECT page_id, payload_bytes, payload_digest,
       CASE WHEN payload_bytes >= 1000 AND origin <> page_id THEN 'revisit' ELSE 'response' END AS record_type,
       CASE WHEN payload_bytes >= 1000 AND origin <> page_id THEN origin END AS refers_to
FROM origins
"""
