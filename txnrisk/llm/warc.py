"""Web archives without repeated payloads.

Headers alone are shuffled by payload digest to find, for every payload, the
record that keeps it. All others become ``revisit`` records that refer to it.
Spark's text writer lays the records out as gzipped WARC 1.1 files.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from txnrisk.llm.common import read_table, text_of
from txnrisk.session import new_work_dir

VERSION = "WARC/1.1"
LINE, GAP = "\r\n", "\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Shorter payloads are stored again: a reference would hardly be smaller.
MIN_REVISIT_BYTES = 1000


def resolve_revisits(headers: DataFrame, min_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """Which records repeat the payload of another one: ``record_id, payload_digest, refers_to``.

    ``headers`` has ``record_id, payload_digest, payload_bytes``. Of equal
    payloads of at least ``min_bytes`` the largest id keeps the payload; it and
    shorter payloads are not listed. Repeated rows give one row.
    """
    long = headers.where(F.col("payload_bytes") >= min_bytes).select("record_id", "payload_digest")
    kept = (long.groupBy("payload_digest")
            .agg(F.max("record_id").alias("refers_to"), F.min("record_id").alias("_least"))
            .where("_least < refers_to").drop("_least"))
    return long.join(kept, "payload_digest").where("record_id < refers_to").distinct()


def write_archive(records: DataFrame, path: str, min_bytes: int = MIN_REVISIT_BYTES) -> None:
    """Write ``record_id, url, payload`` as WARC files in the new folder ``path``.

    A null payload is empty; a null URL leaves its header out. Line breaks in
    URLs are percent-encoded. A row without an id gets a random one in the file,
    keeps its payload, and is read back without an id. Every record names the
    archive's own series id, which no earlier payload can hold, so that readers
    can split files at it.
    """
    records = records.select("record_id", "url", text_of("payload").alias("payload")).withColumns({
        "payload_digest": F.sha1("payload"), "payload_bytes": F.octet_length("payload")})
    revisits = resolve_revisits(
        records.select("record_id", "payload_digest", "payload_bytes"), min_bytes)
    records = records.join(revisits, ["record_id", "payload_digest"], "left")

    revisit = F.col("refers_to").isNotNull()
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{LINE}Content-Type: text/html; charset=UTF-8{LINE}"
                          "Content-Length: "), F.col("payload_bytes"), F.lit(GAP))
    block = F.concat(http, F.when(revisit, "").otherwise(F.col("payload")))
    url = F.replace(F.replace(F.col("url"), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    now = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def field(name: str, *value) -> Column:
        return F.concat(F.lit(f"{name}: "), *value, F.lit(LINE))

    def record_uri(column: str) -> tuple[Column, ...]:
        return F.lit("<urn:record:"), F.col(column), F.lit(">")

    record = F.concat(
        F.lit(f"{VERSION}{LINE}"),
        field("WARC-Series-ID", F.lit(str(uuid.uuid4()))),
        field("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        F.coalesce(field("WARC-Record-ID", *record_uri("record_id")),
                   field("WARC-Record-ID", F.lit("<urn:uuid:"), F.expr("uuid()"), F.lit(">"))),
        field("WARC-Date", F.lit(now)),
        F.coalesce(field("WARC-Target-URI", url), F.lit("")),
        field("WARC-Payload-Digest", F.lit("sha1:"), "payload_digest"),
        F.when(revisit, F.concat(field("WARC-Profile", F.lit(REVISIT_PROFILE)),
                                 field("WARC-Refers-To", *record_uri("refers_to")))).otherwise(""),
        field("Content-Type", F.lit("application/http; msgtype=response")),
        field("Content-Length", F.octet_length(block)),
        F.lit(LINE), block)
    (records.select(record.alias("value"))
     .write.option("compression", "gzip").option("lineSep", GAP).text(path))


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read the records of :func:`write_archive` back, payloads included.

    Returns ``record_id, url, record_type, refers_to, payload_bytes,
    payload_digest, payload``. The digest of a response is taken from the
    payload as read; revisits have a null payload and their header's digest.
    """
    schema = ("record_id long, url string, record_type string, refers_to long, "
              "payload_bytes long, payload_digest string, payload string")
    head = [row.value for row in spark.read.text(path).take(2)]
    if not head:
        return spark.createDataFrame([], schema)
    files = spark.read.option("lineSep", f"{GAP}{VERSION}{LINE}{head[1]}{LINE}").text(path)

    def field(name: str, text: str = "_head") -> Column:
        return F.regexp_extract(text, rf"(?:^|\n){name}: ([^\r\n]*)", 1)

    def number(text: Column) -> Column:
        return F.regexp_extract(text, r"urn:record:(-?\d+)", 1).try_cast("long")

    def after(raw: str, text: str) -> Column:
        return F.octet_length(text) + len(GAP) + 1

    records = (files
               .withColumn("_head", F.substring_index("value", GAP, 1))
               .withColumn("_block", F.substr(F.col("value").cast("binary"), after("value", "_head"),
                                              field("Content-Length").cast("int")))
               .withColumn("_http", F.substring_index(F.col("_block").cast("string"), GAP, 1))
               .withColumn("record_type", field("WARC-Type")))
    response = F.col("record_type") == "response"
    payload = F.substr(F.col("_block"), after("_block", "_http")).cast("string")
    records = records.withColumn("payload", F.when(response, payload))
    return records.select(
        number(field("WARC-Record-ID")).alias("record_id"),
        F.nullif(field("WARC-Target-URI"), F.lit("")).alias("url"),
        "record_type", number(field("WARC-Refers-To")).alias("refers_to"),
        F.when(response, F.octet_length("payload"))
        .otherwise(field("Content-Length", "_http").cast("long")).cast("long").alias("payload_bytes"),
        F.when(response, F.sha1("payload"))
        .otherwise(F.substring_index(field("WARC-Payload-Digest"), ":", -1)).alias("payload_digest"),
        "payload")


def page_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every crawled page, then report each record as read back from the files."""
    path = new_work_dir(spark, "archive")
    pages = read_table(spark, data_dir, "pages")
    write_archive(pages.select(F.col("page_id").alias("record_id"), "url",
                               F.col("html").alias("payload")), path)
    return read_archive(spark, path).select(
        F.col("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        "refers_to")
