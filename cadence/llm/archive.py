"""Content-addressed web archive: payloads once by strong digest, record headers apart.

``write_archive`` stores every distinct payload under its SHA-256 and, in a second table, the
exact WARC and HTTP headers of each record.  ``read_archive`` joins the two back into whole
records and checks every payload against the digests it was stored under.
``export_warc`` writes records as standard .warc.gz files.

Of pages with equal payloads, the one with the largest id is a response and the others are
revisits of it.  A payload that very many records share is read in several places of
the join, so no task gets all of its records.

Defined results: null html counts as empty; a null url gives an empty target; an empty
table gives an empty archive; repeated rows give repeated records; other input columns,
whatever their names, are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.llm.texts import read
from cadence.sources.store import new_version, output_root

CRLF = "\r\n"
BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
#: Records of one payload that one task joins.
SHARED_BY = 2048


def base32_sha1(payload: Column) -> Column:
    """SHA-1 of binary ``payload`` in upper-case base 32, as WARC headers write it."""
    digits = F.sha1(payload)
    out = []
    for at in range(0, 40, 5):  # 5 hexadecimal digits are 4 of base 32
        value = F.conv(F.substring(digits, at + 1, 5), 16, 10).cast("int")
        out += [F.substring(F.lit(BASE32), F.shiftright(value, s).bitwiseAND(31) + 1, F.lit(1)) for s in (15, 10, 5, 0)]
    return F.concat(*out)


def write_archive(pages: DataFrame, path: str, min_bytes: int = 0, captured: str = "1970-01-01T00:00:00Z",
                  page_id: str = "page_id", url: str = "url", html: str = "html") -> None:
    """Write ``pages`` as ``path``/payloads and ``path``/records.

    Payloads under ``min_bytes`` are stored once too, but their records are all responses.
    ``captured`` is the WARC-Date of the records.
    """
    body = F.coalesce(pages[html].cast("string"), F.lit("")).cast("binary")
    target = F.replace(F.replace(F.coalesce(pages[url], F.lit("")), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    rows = pages.select(pages[page_id].alias("page_id"), target.alias("url"), body.alias("payload"),
                        F.sha2(body, 256).alias("digest"))
    (rows.groupBy("digest")
     .agg(F.any_value("payload").alias("payload"), F.max("page_id").alias("holder"),
          F.ceil(F.count("*") / SHARED_BY).cast("int").alias("places"))
     .write.parquet(f"{path}/payloads", compression="zstd"))
    stored = pages.sparkSession.read.parquet(f"{path}/payloads").drop("payload")
    facts = rows.select("page_id", "url", "digest", F.octet_length("payload").alias("n"),
                        base32_sha1(F.col("payload")).alias("sha1"))
    facts = facts.join(stored, "digest")
    revisit = (F.col("n") >= min_bytes) & (F.col("page_id") < F.col("holder"))
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{CRLF}Content-Type: text/html; charset=utf-8{CRLF}Content-Length: "),
                    F.col("n"), F.lit(CRLF * 2))
    length = F.octet_length("http") + F.when(revisit, 0).otherwise(F.col("n"))
    record = F.concat(
        F.lit(f"WARC/1.1{CRLF}WARC-Type: "), F.when(revisit, "revisit").otherwise("response"),
        F.lit(f"{CRLF}WARC-Record-ID: <urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")),
        F.lit(f">{CRLF}WARC-Date: {captured}{CRLF}WARC-Target-URI: "), F.col("url"),
        F.lit(f"{CRLF}WARC-Payload-Digest: sha1:"), F.col("sha1"),
        F.when(revisit, F.concat(F.lit(f"{CRLF}WARC-Refers-To: <urn:page:"), F.col("holder"), F.lit(
            f">{CRLF}WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))).otherwise(""),
        F.lit(f"{CRLF}Content-Type: application/http;msgtype=response{CRLF}Content-Length: "), length, F.lit(CRLF * 2))
    place = F.pmod(F.xxhash64("page_id"), F.col("places")).cast("int")
    (facts.withColumn("http", http)
     .select("page_id", "digest", place.alias("place"), record.alias("warc_header"), F.col("http").alias("http_header"))
     .write.parquet(f"{path}/records", compression="zstd"))


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Whole records: page_id, warc_header, http_header and payload, also of revisits.

    A payload that no longer has the digest it was stored under fails the job.
    """
    payloads = spark.read.parquet(f"{path}/payloads")
    intact = F.when(F.sha2("payload", 256) == F.col("digest"), F.col("payload")).otherwise(
        F.raise_error(F.concat(F.lit("damaged payload "), "digest")))
    payloads = payloads.select("digest", intact.alias("payload"),
                               F.explode(F.sequence(F.lit(0), F.col("places") - 1)).alias("place"))
    return (spark.read.parquet(f"{path}/records").join(payloads, ["digest", "place"])
            .select("page_id", "warc_header", "http_header", "payload"))


def header(name: str) -> Column:
    """The value of a field of ``warc_header``; null if it is not there."""
    value = F.regexp_extract("warc_header", rf"\r\n{name}: ([^\r\n]*)", 1)
    return F.when(value != "", value)


def export_warc(records: DataFrame, path: str) -> None:
    """Write records as .warc.gz files, one per partition; revisits leave out their payload."""
    body = F.when(header("WARC-Type") == "revisit", F.lit("")).otherwise(F.col("payload").cast("string"))
    (records.select(F.concat("warc_header", "http_header", body).alias("value"))
     .write.option("lineSep", CRLF * 2).option("compression", "gzip").text(path))


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, read the archive back and describe its records."""
    path = new_version(output_root(spark, "web-archive"))
    write_archive(read(spark, data_dir, "pages", "page_id", "url", "html"), path)
    return read_archive(spark, path).select(
        "page_id", F.octet_length("payload").cast("long").alias("payload_bytes"),
        base32_sha1(F.col("payload")).alias("payload_digest"), header("WARC-Type").alias("record_type"),
        F.regexp_extract(header("WARC-Refers-To"), r"<urn:page:(-?\d+)>", 1).cast("long").alias("refers_to"))
