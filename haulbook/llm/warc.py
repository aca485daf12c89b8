"""Write pages to WARC archives, and read archives as a DataFrame of payload chunks.

Tasks stream the files through Arrow's file systems (shared mounts, HDFS, S3, GCS), since Spark's
built-in data sources can only load a binary file in full.
"""

import gzip
import io
import re
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote
from uuid import uuid4

from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    greatest,
    length,
    lit,
    md5,
    posexplode,
    regexp_replace,
    sequence,
    sha1,
    sha2,
    struct,
    substring,
    to_json,
    transform,
    when,
)

from haulbook.llm.batches import map_partition_rows
from haulbook.llm.tables import read_corpus_table
from haulbook.llm.warc_format import (
    PAGE_ID_HEADER,
    WarcError,
    read_records,
    write_records,
)
from haulbook.operators.joins import Lookup
from haulbook.sources.folders import Folder
from haulbook.sources.workspace import materialize, new_folder

CHUNK_BYTES = 1 << 16
MIN_REVISIT_BYTES = 1000
COMPRESSION_LEVEL = 1

_BUFFER_BYTES = 1 << 20
_CHUNK_SCHEMA = (
    "archive string, record_id string, chunk_no bigint, is_last boolean, "
    "fields map<string, string>, http_head binary, data binary, "
    "bytes_so_far bigint, sha1_so_far string, is_intact boolean"
)


def _resolve_location(location: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style URI (not percent-encoded) to an Arrow file system and path."""
    if local_match := re.fullmatch(r"(?s)file:(?://)?(/.*)", location):
        return LocalFileSystem(), local_match[1]
    return FileSystem.from_uri(quote(re.sub(r"^s3[an]:", "s3:", location), safe=":/@"))


def _record_id(page: Column) -> Column:
    """Build a deterministic, name-based UUID so that record IDs are stable across task retries."""
    digest = md5(to_json(page))
    return regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.*)", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _plan_records(pages: DataFrame, min_revisit_bytes: int, date: str) -> DataFrame:
    """Deduplicate pages and add `record_id` and, for revisits, the original in `refers_to`."""
    payload = coalesce(col("html").cast("binary"), lit(b""))
    df = pages.select(col("page_id").cast("bigint"), "url", payload.alias("payload"))
    # The archive identifies payloads by SHA-1, but deduplication uses collision-resistant SHA-256.
    df = df.withColumns({"content": sha2("payload", 256), "date": lit(date)})
    df = df.withColumn(
        "record_id", _record_id(struct("page_id", "url", "content", "date"))
    )
    id_columns = ["page_id", "record_id", "url"]
    counts = materialize(
        df.groupBy("content", *id_columns, length("payload").alias("size")).count()
    )
    originals = (
        counts.filter(col("size") >= min_revisit_bytes)
        .groupBy("content")
        .agg(
            F.max(struct(id_columns)).alias("original"), F.sum("count").alias("copies")
        )
        .filter(col("copies") > 1)
    )
    duplicates = Lookup(
        counts.filter(col("count") > 1).select("record_id", "count"),
        ["record_id"],
        col("count"),
    )
    if duplicates.row_count:
        df = duplicates.join(df, "anti").unionByName(
            duplicates.join(df, "semi").distinct()
        )
    original = col("original")
    return (
        Lookup(originals, ["content"], uses=col("copies"))
        .join(df, "left")
        .withColumn(
            "refers_to", when(original["record_id"] != col("record_id"), original)
        )
    )


def _as_chunks(records: DataFrame, chunk_bytes: int) -> DataFrame:
    """Explode each record into consecutive rows of at most `chunk_bytes` of stored payload."""
    stored_payload = when(col("refers_to").isNull(), col("payload")).otherwise(lit(b""))
    last_chunk_no = greatest(ceil(length("stored") / chunk_bytes) - 1, lit(0)).cast(
        "int"
    )
    header_columns = ["record_id", "page_id", "url", "date", "refers_to"]
    return (
        records.select(
            *header_columns,
            length("payload").alias("payload_bytes"),
            sha1("payload").alias("sha1"),
            stored_payload.alias("stored"),
        )
        .withColumn("last", last_chunk_no)
        .withColumn(
            "chunks",
            transform(
                sequence(lit(0), "last"),
                lambda chunk_no: substring(
                    "stored", chunk_no * chunk_bytes + 1, chunk_bytes
                ),
            ),
        )
        .select("*", posexplode("chunks").alias("chunk_no", "data"))
        .withColumn("is_last", col("chunk_no") == col("last"))
        .drop("stored", "chunks", "last")
    )


def write_warc(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Write rows of `page_id`, `url` and `html` (text or bytes) as WARC to a new or empty folder.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest
    ID is stored as a response and the others as revisits of it. Returns each `archive` with its
    number of `records`. Each task writes a hidden temporary file and renames it on completion, so
    failed or retried tasks expose no partial output. `_SUCCESS` marks the folder as complete.

    Null payloads are treated as empty, and payloads of any length are streamed in chunks. A null
    URL is written as about:blank, and characters not allowed in a header are percent-encoded. A
    null ID sorts lowest and is omitted from its record. Ties on ID are broken by record ID, and
    duplicate rows are written once. Other columns are ignored, and empty input writes no archives.
    """
    target = Folder(pages.sparkSession, folder)
    if target.names():
        raise FileExistsError(f"{folder} is not empty")
    target.create()
    location = target.location()

    def write_partition(chunks: Iterator[dict]) -> Iterator[dict]:
        if (first_chunk := next(chunks, None)) is None:
            return
        filename = f"part-{TaskContext.get().partitionId():05d}.warc.gz"
        fs, path = _resolve_location(location)
        tmp_path = f"{path}/.{filename}.{uuid4().hex}"
        with fs.open_output_stream(
            tmp_path, compression=None, buffer_size=_BUFFER_BYTES
        ) as stream:
            record_count = write_records(
                chain([first_chunk], chunks), stream, COMPRESSION_LEVEL
            )
        fs.move(tmp_path, f"{path}/{filename}")
        yield {"archive": f"{location}/{filename}", "records": record_count}

    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    chunks = _as_chunks(_plan_records(pages, min_revisit_bytes, date), chunk_bytes)
    archives = materialize(
        map_partition_rows(chunks, write_partition, "archive string, records bigint")
    )
    target.touch("_SUCCESS")
    return archives


def read_warc(
    spark: SparkSession, folder: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read all `.warc` and `.warc.gz` files in a folder, returning one row per payload chunk.

    Each row has `archive`, `record_id`, a zero-based `chunk_no` and `is_last`; the record's header
    `fields`, keyed by lowercase name; `http_head` (first chunk only); at most `chunk_bytes` of
    `data`; and the running payload size and digest in `bytes_so_far` and `sha1_so_far`. The last
    chunk therefore describes the whole payload, and reports the checksum result in `is_intact` if
    the record declares a SHA-1. Records of any size are read in constant memory, and a record
    without a payload yields one empty chunk.

    Payloads are returned as stored, without decoding HTTP encodings. A corrupt archive raises an
    error that includes its path, and a folder without archives returns no rows.
    """

    def read_partition(archives: Iterator[dict]) -> Iterator[dict]:
        for location in (archive["path"] for archive in archives):
            fs, path = _resolve_location(location)
            with io.BufferedReader(fs.open_input_file(path), _BUFFER_BYTES) as raw:
                stream = gzip.open(raw) if raw.peek(2).startswith(b"\x1f\x8b") else raw
                try:
                    for chunk in read_records(stream, chunk_bytes):
                        yield {"archive": location, **chunk}
                except (WarcError, EOFError, gzip.BadGzipFile, zlib.error) as error:
                    raise WarcError(f"{location} is damaged: {error}") from error

    reader = spark.read.format("binaryFile").option(
        "pathGlobFilter", "*.{warc,warc.gz}"
    )
    return map_partition_rows(
        reader.load(folder).select("path"), read_partition, _CHUNK_SCHEMA
    )


def describe_pages(chunks: DataFrame) -> DataFrame:
    """Return one row per response or revisit, with the payload size and SHA-1 computed on read.

    A revisit inherits both from the response it `refers_to`; they are null if that is missing.
    """
    fields = col("fields")
    records = materialize(
        chunks.filter("is_last").select(
            fields[PAGE_ID_HEADER.lower()].try_cast("bigint").alias("page_id"),
            col("bytes_so_far").alias("payload_bytes"),
            col("sha1_so_far").alias("payload_digest"),
            fields["warc-type"].alias("record_type"),
            fields["warc-refers-to"].alias("original"),
            "record_id",
        )
    )
    responses = records.filter(col("record_type") == "response")
    revisits = records.filter(col("record_type") == "revisit")
    payload_columns = ["payload_bytes", "payload_digest"]
    originals = responses.select(
        col("record_id").alias("original"),
        col("page_id").alias("refers_to"),
        *payload_columns,
    ).join(revisits.groupBy("original").count(), "original")
    resolved = Lookup(originals, ["original"], col("count")).join(
        revisits.drop(*payload_columns), "left"
    )
    pages = responses.unionByName(resolved, allowMissingColumns=True)
    return pages.select("page_id", *payload_columns, "record_type", "refers_to")


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, with revisits for duplicate payloads, and read the archives back."""
    folder = new_folder(spark, "warc")
    write_warc(read_corpus_table(spark, data_dir, "pages"), folder)
    return describe_pages(read_warc(spark, folder))
