"""A content-addressed web archive.

An archive is a folder with two tables. ``payloads`` holds every distinct
payload once, under its SHA-256; ``headers`` holds the exact header block of
every WARC record and the digest of its payload. Joining both gives back the
records, byte for byte. The first capture of a payload (smallest id) is a
``response`` record, later ones are ``revisit`` records that refer to it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from listsync.llm.staging import attach_groups, staged

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEADER = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
RECORD_ID = "urn:capture:"
BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def base32_sha1(payload: Column) -> Column:
    """The SHA-1 in upper-case base32, as WARC files state it. Every five
    bytes (ten hexadecimal digits) make eight base32 digits."""
    digest = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(digest, 10 * i + 1, 10), 16, 32), 8, "0") for i in range(4)]
    return F.translate(F.upper(F.concat(*parts)), "0123456789ABCDEFGHIJKLMNOPQRSTUV", BASE32)


def _field(name: str, value: Column) -> Column:
    return F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit("\r\n"))


def _header(kind: str, date: str) -> Column:
    """Header block of a record: the WARC fields, then the HTTP header."""
    url = F.regexp_replace(F.coalesce(F.col("_url"), F.lit("")), r"[\x00-\x20\x7F]", "%20")
    length = F.col("_bytes") if kind == "response" else F.lit(0)
    fields = [F.lit("WARC/1.1\r\n"), _field("WARC-Type", F.lit(kind)),
              _field("WARC-Record-ID", F.concat(F.lit(f"<{RECORD_ID}"), F.col("_id").cast("string"), F.lit(">"))),
              _field("WARC-Date", F.lit(date)), _field("WARC-Target-URI", url),
              _field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("_sha1"))),
              _field("Content-Type", F.lit("application/http;msgtype=response"))]
    if kind == "revisit":
        fields += [_field("WARC-Profile", F.lit(REVISIT_PROFILE)),
                   _field("WARC-Refers-To",
                          F.concat(F.lit(f"<{RECORD_ID}"), F.col("_first").cast("string"), F.lit(">")))]
    fields += [_field("Content-Length", length + len(HTTP_HEADER)), F.lit("\r\n" + HTTP_HEADER)]
    return F.concat(*fields)


def write_archive(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url",
                  payload_col: str = "html", min_bytes: int = 0,
                  date: str = "1970-01-01T00:00:00Z") -> None:
    """Archive one record per row of ``pages`` in the new folder ``path``.

    Payloads are text, stored in UTF-8; null is an empty payload. Payloads
    shorter than ``min_bytes`` are never replaced by a revisit. A payload is
    stored once because digest and bytes together are the grouping key, so
    copies collapse inside each task and a digest collision can't merge two
    payloads. Ids must be unique and not null; white space and control
    characters in a URL are percent-encoded, a null URL is written as empty.
    """
    spark = pages.sparkSession
    payload = F.encode(F.coalesce(F.col(payload_col), F.lit("")), "UTF-8")
    captures = pages.select(F.col(id_col).alias("_id"), F.col(url_col).alias("_url"), payload.alias("payload"))
    (captures.withColumn("digest", F.sha2("payload", 256))
     .groupBy("digest", "payload").agg(F.min("_id").alias("first_id"), F.count("*").alias("captures"))
     .write.option("compression", "zstd").parquet(f"{path}/payloads"))
    stored = spark.read.parquet(f"{path}/payloads").select(
        "digest", F.col("first_id").alias("_first"), "captures")
    rows = staged(captures.select("_id", "_url", F.sha2("payload", 256).alias("digest"),
                                  F.length("payload").alias("_bytes"), base32_sha1(F.col("payload")).alias("_sha1")),
                  "captures")
    revisit = (F.col("_id") != F.col("_first")) & (F.col("_bytes") >= min_bytes)
    (attach_groups(rows, stored, ["digest"], "captures")
     .select("digest", F.when(revisit, _header("revisit", date)).otherwise(_header("response", date)).alias("header"))
     .write.option("compression", "zstd").parquet(f"{path}/headers"))


def read_payloads(spark: SparkSession, path: str) -> DataFrame:
    """The archive's payloads; reading a damaged one fails."""
    stored = spark.read.parquet(f"{path}/payloads")
    intact = F.sha2("payload", 256) == F.col("digest")
    return stored.withColumn("payload", F.when(intact, F.col("payload")).otherwise(
        F.raise_error(F.concat(F.lit("damaged payload "), F.col("digest"))).cast("binary")))


def header_field(name: str) -> Column:
    """A field of the ``header`` column, null where the record lacks it."""
    found = F.regexp_extract("header", rf"\r\n{name}: ([^\r\n]*)\r\n", 1)
    return F.when(found != "", found)


def record_id(name: str) -> Column:
    """The id that a record-id field of the header states."""
    return F.regexp_extract(header_field(name), rf"<{RECORD_ID}(.*)>", 1)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the archive: its ``header``, the ``digest`` of its
    payload, and ``record``, the whole record as a WARC file holds it."""
    headers = spark.read.parquet(f"{path}/headers")
    full = header_field("WARC-Type") == "response"
    end = F.encode(F.lit("\r\n\r\n"), "UTF-8")
    whole = (headers.where(full).join(read_payloads(spark, path).select("digest", "payload"), "digest")
             .select("digest", "header", F.concat(F.encode("header", "UTF-8"), "payload", end).alias("record")))
    short = headers.where(~full).select("digest", "header", F.concat(F.encode("header", "UTF-8"), end).alias("record"))
    return whole.unionByName(short)
