"""Web archives (WARC): pages written once per payload, repeats as revisit records.

Headers (page, payload digest, length) are shuffled by digest; the payload itself is not.
Every page whose payload an earlier page id already has becomes a `revisit` record that names
that page's record. A record is one text row of Spark's writer, whose line separator is the
blank line that ends a WARC record, so archives go to any storage Spark can write.

Defined results: a null payload is empty; a null address is written as the record's own name;
rows that repeat a page id and payload are written as often as they occur, all of the same
type; an empty table gives an archive without records.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.llm.work import settle

RECORD_END = "\r\n\r\n"
PAGE_NAME = "urn:page:"
# A file is read back by one task as a whole, so its number of records is limited
RECORDS_PER_FILE = 5_000

READ_SCHEMA = (
    "page_id bigint, record_type string, target string, payload_bytes bigint, payload_digest string, "
    "refers_to bigint, payload binary"
)


def base32_sha1(payload: Column) -> Column:
    """Upper-case base32 form of a binary column's SHA-1, from built-in functions."""
    digest = F.sha1(payload)
    # 5 hex digits are 20 bits, which are 4 base32 digits
    groups = [F.lpad(F.conv(F.substring(digest, 5 * i + 1, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def resolve_revisits(heads: DataFrame, min_bytes: int = 0) -> DataFrame:
    """(page_id, refers_to) for each page that repeats the payload of a smaller page id.

    `heads` has page_id, payload_digest and payload_bytes. Payloads under `min_bytes` are
    never revisits.
    """
    able = heads.where(F.col("payload_bytes") >= min_bytes)
    originals = (
        able.groupBy("payload_digest")
        .agg(F.min("page_id").alias("refers_to"), F.max("page_id").alias("last"))
        .where("last > refers_to")
        .drop("last")
    )
    return able.join(originals, "payload_digest").where("page_id > refers_to").select("page_id", "refers_to").distinct()


def _record(payload: Column, digest: Column, size: Column, target: Column, date: str) -> Column:
    """The whole record as text, headers first."""
    name = F.concat(F.lit(PAGE_NAME), F.col("page_id"))
    # control characters and blanks would end or split the header line
    target = F.coalesce(F.regexp_replace(target, r"[\x00-\x20\x7F]", "%20"), name)
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), size, F.lit(RECORD_END)
    )
    repeat = F.col("refers_to").isNotNull()
    block = F.when(repeat, F.lit("")).otherwise(F.concat(http, payload))
    fields = [
        F.lit("WARC/1.1\r\nWARC-Type: "),
        F.when(repeat, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: <"),
        name,
        F.lit(f">\r\nWARC-Date: {date}\r\nWARC-Target-URI: "),
        target,
        F.lit("\r\nWARC-Payload-Digest: sha1:"),
        digest,
        F.lit("\r\nWARC-Payload-Length: "),
        size,
        F.when(
            repeat,
            F.concat(
                F.lit("\r\nWARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
                F.lit(f"\r\nWARC-Refers-To: <{PAGE_NAME}"),
                F.col("refers_to"),
                F.lit(">"),
            ),
        ).otherwise(F.lit("\r\nContent-Type: application/http; msgtype=response")),
        F.lit("\r\nContent-Length: "),
        F.octet_length(block),
        F.lit(RECORD_END),
        block,
    ]
    return F.concat(*fields)


def write_archives(pages: DataFrame, path: str, date: str, min_bytes: int = 0, compression: str = "gzip") -> None:
    """Write `pages` (page_id, url, html) as WARC files under `path`, without repeated payloads.

    `date` is the capture time written into the fresh headers, e.g. `2026-01-31T00:00:00Z`.
    """
    html = F.coalesce(F.col("html"), F.lit(""))
    payloads = pages.select("page_id", "url", html.alias("html"))
    heads = payloads.select(
        "page_id", base32_sha1(F.col("html").cast("binary")).alias("payload_digest"), F.octet_length("html").alias("payload_bytes")
    )
    revisits = settle(resolve_revisits(heads, min_bytes), "revisits")
    marked = payloads.join(revisits, "page_id", "left")
    digest = base32_sha1(F.col("html").cast("binary"))
    record = _record(F.col("html"), digest, F.octet_length("html"), F.col("url"), date)
    (
        marked.select(record.alias("value"))
        .write.option("lineSep", RECORD_END)
        .option("compression", compression)
        .option("maxRecordsPerFile", RECORDS_PER_FILE)
        .text(path)
    )


def parse_archive(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields (lower-case names) and block of each record of one archive file."""
    if content[:2] == b"\x1f\x8b":
        content = gzip.decompress(content)
    at = 0
    while at < len(content):
        end = content.index(b"\r\n\r\n", at)
        lines = content[at:end].decode("utf-8").split("\r\n")
        fields = {k.lower(): v for k, v in (line.split(": ", 1) for line in lines[1:])}
        start = end + 4
        at = start + int(fields["content-length"])
        yield fields, content[start:at]
        at += len(RECORD_END)


def read_archives(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """One row per record of the archives under `path`.

    A response's length and digest are computed from the payload read; a digest other than the
    header's is an error. `with_payload=False` leaves the payload column null.
    """

    def read(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for content in batch["content"]:
                rows = []
                for fields, block in parse_archive(content):
                    digest = fields["warc-payload-digest"].removeprefix("sha1:")
                    size, refers_to, payload = int(fields["warc-payload-length"]), None, None
                    if fields["warc-type"] == "revisit":
                        refers_to = int(fields["warc-refers-to"].strip("<>").removeprefix(PAGE_NAME))
                    else:
                        payload = block[block.index(b"\r\n\r\n") + 4 :]
                        found = base64.b32encode(hashlib.sha1(payload).digest()).decode()
                        if found != digest or len(payload) != size:
                            raise ValueError(f"damaged record {fields['warc-record-id']}: {found}, expected {digest}")
                    page = int(fields["warc-record-id"].strip("<>").removeprefix(PAGE_NAME))
                    kept = payload if with_payload else None
                    rows.append((page, fields["warc-type"], fields["warc-target-uri"], size, digest, refers_to, kept))
                out = pd.DataFrame(rows, columns=[f.split()[0] for f in READ_SCHEMA.split(", ")])
                yield out.astype({"refers_to": "Int64"})

    return spark.read.format("binaryFile").load(path).select("content").mapInPandas(read, READ_SCHEMA)
