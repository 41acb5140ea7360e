"""A content-addressed web archive.

The archive at a path holds two Parquet tables.  ``payloads`` stores each
distinct payload once under its SHA-256 digest.  ``records`` stores the exact
WARC header block of every page with the digest of its payload.  Joining the
two gives the original records back, and every payload that is read is
checked against its digest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_BASE32_OF_CONV = ("0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def base32_of_hex(digest: Column) -> Column:
    """Upper-case base32 of a 160-bit digest given in hexadecimal."""
    groups = [F.lpad(F.conv(F.substring(digest, 5 * i + 1, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.concat(*groups), *_BASE32_OF_CONV)


def _record_uri(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(page_id.cast("string"), F.lit("")), F.lit(">"))


def _header(date: str) -> Column:
    """The WARC header block; a line whose value is null is left out."""
    def line(name: str, value: Column) -> Column:
        return F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))

    revisit = F.col("record_type") == "revisit"
    return F.concat_ws(
        "", F.lit("WARC/1.1\r\n"),
        line("WARC-Type", F.col("record_type")),
        line("WARC-Record-ID", _record_uri(F.col("page_id"))),
        line("WARC-Date", F.lit(date)),
        line("WARC-Target-URI", F.regexp_replace("url", "[\\r\\n]", "%0A")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("sha1"))),
        F.when(revisit, line("WARC-Refers-To", _record_uri(F.col("top_id")))),
        F.when(revisit, line("WARC-Profile", F.lit(
            "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))),
        line("Content-Type", F.lit("text/html")),
        line("Content-Length", F.when(revisit, F.lit("0")).otherwise(F.col("n_bytes").cast("string"))),
        F.lit("\r\n"))


def write_archive(pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z") -> None:
    """Archive ``pages`` (page_id, url, html) at ``path``, which must not exist.

    Of pages with equal payloads the one with the largest page_id becomes the
    response record and the others revisit it.  A null html is an empty
    payload, a null url leaves out its header line, and a null page_id counts
    as smaller than any other.  Repeated rows of a response are responses
    too; their payload is still stored once.  Other columns are ignored.
    """
    pages = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"),
                         F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("payload"))
    order = F.struct(F.col("page_id").isNotNull(), F.coalesce("page_id", F.lit(0)))
    digest = F.sha2("payload", 256).alias("content")
    index = pages.select("page_id", "url", digest, order.alias("place"),
                         base32_of_hex(F.sha1("payload")).alias("sha1"),
                         F.length("payload").cast("long").alias("n_bytes"))
    responses = index.groupBy("content").agg(F.max("place").alias("top"),
                                             F.max("page_id").alias("top_id"))
    is_response = F.col("place") == F.col("top")
    (index.join(responses, "content")
     .withColumn("record_type", F.when(is_response, "response").otherwise("revisit"))
     .select("page_id", "content", _header(date).cast("binary").alias("header"))
     .write.parquet(f"{path}/records"))
    # Joined on digest and place, so copies of one payload spread over tasks.
    (pages.select("payload", digest, order.alias("place"))
     .join(responses.select("content", F.col("top").alias("place")), ["content", "place"], "left_semi")
     .dropDuplicates(["content", "place"]).select("content", "payload")
     .write.option("compression", "zstd").parquet(f"{path}/payloads"))


def read_payloads(spark: SparkSession, path: str) -> DataFrame:
    """Every stored payload with its digests; one that does not match its address is an error."""
    stored = spark.read.schema("content string, payload binary").parquet(f"{path}/payloads")
    intact = F.when(F.sha2("payload", 256) == F.col("content"), F.col("content")).otherwise(
        F.raise_error(F.concat(F.lit("damaged payload "), F.col("content"))))
    return stored.select(intact.alias("content"), "payload",
                         F.length("payload").cast("long").alias("payload_bytes"),
                         base32_of_hex(F.sha1("payload")).alias("payload_digest"))


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """The header block of every record with the fields that identify it."""
    text = F.col("header").cast("string")

    def field(pattern: str) -> Column:
        return F.nullif(F.regexp_extract(text, f"\\r\\n{pattern}\\r\\n", 1), F.lit(""))

    return (spark.read.schema("page_id long, content string, header binary")
            .parquet(f"{path}/records")
            .select("page_id", "content", "header", field("WARC-Type: (\\w+)").alias("record_type"),
                    field("WARC-Refers-To: <urn:page:(-?\\d*)>").cast("long").alias("refers_to")))


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Original records: header block, full payload (also of revisits) and digests."""
    return read_records(spark, path).join(read_payloads(spark, path), "content")
