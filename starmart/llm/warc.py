"""Read and write WARC archives as a table of chunks, so that no record has to fit in memory.

Each row holds payload chunk ``chunk_no`` of record ``record_id``, along with the record's metadata.
A record without a payload has one empty chunk. Tasks stream rows to and from ``.warc.gz`` files
and compute each payload's SHA-1 incrementally.

All executors must be able to access the folder through pyarrow: a shared mount, HDFS, S3 or GCS.
"""

import gzip
import io
import re
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from starmart.llm.blocks import (
    BLOCK_SIZE,
    split_ranges_by_size,
    get_lengths,
    prepare_workers,
    sanitize_text,
)
from starmart.llm.corpus import broadcast_if_small, read_corpus
from starmart.llm.warc_records import Chunk, WarcError, read_records, write_records
from starmart.operators.joins import lookup_join
from starmart.storage.files import Location
from starmart.storage.scratch import materialize, resolve_output_location

CHUNK_BYTES = 1 << 16
CHUNK_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "chunk_no": pa.int32(),
        "is_last": pa.bool_(),
        "data": pa.binary(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "captured_at": pa.string(),
        "content_type": pa.string(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "refers_to": pa.string(),
        "http_status": pa.int32(),
        "http_head": pa.binary(),
        "running_digest": pa.string(),
    }
)
_BATCH_ROWS = 2000
_PAGE_CONTENT_TYPE = "text/html; charset=utf-8"
_PAGE_HTTP_HEADER = (
    f"HTTP/1.1 200 OK\r\nContent-Type: {_PAGE_CONTENT_TYPE}\r\n\r\n".encode()
)


def build_page_chunks(
    pages: DataFrame,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Convert each row of ``page_id``, ``url`` and ``html`` into the chunks of one WARC record.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the highest ID
    becomes the response record, and the rest become revisits that reference it and have no payload.

    A null ``html`` becomes an empty payload, and a null ``url`` is written as ``about:blank``. Null
    IDs sort lowest. Duplicate rows produce duplicate records. Other columns are ignored.
    """
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payloads = pages.select(
        F.col("page_id").cast("bigint"),
        "url",
        sanitize_text("html").cast("binary").alias("payload"),
    ).withColumn("sha1", F.sha1("payload"))
    canonical_pages = materialize(
        payloads.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("sha1")
        .agg(F.max("page_id").alias("original"), F.count("*").alias("n_pages"))
        .where("n_pages > 1")
    )

    def build_record_id(page_id_col: str) -> Column:
        digest = F.md5(F.concat_ws("/", F.lit(warc_date), page_id_col, "sha1"))
        return F.regexp_replace(
            digest, "^(.{8})(.{4}).(.{3}).(.{3})", "urn:uuid:$1-$2-3$3-8$4-"
        )

    is_revisit = F.col("original").isNotNull() & ~F.col("original").eqNullSafe(
        F.col("page_id")
    )
    records = lookup_join(
        payloads, broadcast_if_small(canonical_pages), ["sha1"], "left"
    ).withColumns(
        {
            "record_id": build_record_id("page_id"),
            "record_type": F.when(is_revisit, "revisit").otherwise("response"),
            "captured_at": F.lit(warc_date),
            "content_type": F.lit(_PAGE_CONTENT_TYPE),
            "http_status": F.lit(200),
            "payload_bytes": F.when(is_revisit, 0)
            .otherwise(F.length("payload"))
            .cast("bigint"),
            "payload_digest": _hex_to_base32(F.col("sha1")),
            "refers_to": F.when(is_revisit, build_record_id("original")),
        }
    )
    last_chunk_no = F.expr(f"int(greatest(payload_bytes - 1, 0) div {chunk_bytes})")
    chunk_size = F.least(F.col("payload_bytes").cast("int"), F.lit(chunk_bytes))
    return (
        records.withColumn("chunk_no", F.explode(F.sequence(F.lit(0), last_chunk_no)))
        .withColumn("is_last", F.col("chunk_no") == last_chunk_no)
        .withColumn(
            "http_head", F.when(F.col("chunk_no") == 0, F.lit(_PAGE_HTTP_HEADER))
        )
        .withColumn(
            "data",
            F.substring("payload", F.col("chunk_no") * chunk_bytes + 1, chunk_size),
        )
        .select(*Chunk._fields)
    )


def deduplicate_and_sort_chunks(chunks: DataFrame) -> DataFrame:
    """Drop duplicate chunks, repartition by record, and sort by record and chunk number."""
    key_cols = ["record_id", "chunk_no"]
    return (
        chunks.dropDuplicates(key_cols)
        .repartition("record_id")
        .sortWithinPartitions(*key_cols)
    )


def write_archives(chunks: DataFrame, folder: str) -> int:
    """Write one archive per partition to a folder with no existing data. Return the record count.

    Each record's chunks must be contiguous and ordered, as returned by ``build_page_chunks``,
    ``read_archives`` and ``deduplicate_and_sort_chunks``. Each file is committed by a rename, and
    its final name depends only on the partition ID, so task retries are idempotent.
    """
    spark = chunks.sparkSession
    target = Location(spark, folder)
    if target.holds_data():
        raise FileExistsError(f"{folder} already holds data")
    prepare_workers(spark)
    uri = target.qualified()
    record_counts = chunks.select(*Chunk._fields).mapInArrow(
        lambda batches: _write_partition(batches, uri), "n bigint"
    )
    n_records = record_counts.agg(F.sum("n")).first()[0] or 0
    if not target.holds("_SUCCESS"):
        Location(spark, f"{uri}/_SUCCESS").write_text("")
    return n_records


def read_archives(
    spark: SparkSession, folder: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read all ``.warc`` and ``.warc.gz`` files under a folder as ``CHUNK_SCHEMA`` rows.

    ``running_digest`` is the base32 SHA-1 of the payload up to the end of the chunk. A truncated
    record or a ``payload_digest`` mismatch fails the read with an error naming the file. HTTP
    messages are preserved as raw bytes. WARC fields with no matching column are dropped.
    """
    prepare_workers(spark)
    files = spark.read.load(
        folder,
        "binaryFile",
        pathGlobFilter="*.{warc,warc.gz}",
        recursiveFileLookup=True,
    )
    schema = from_arrow_schema(CHUNK_SCHEMA)
    return files.select("path").mapInArrow(
        lambda batches: _read_partition(batches, chunk_bytes), schema
    )


def extract_archived_pages(chunks: DataFrame) -> DataFrame:
    """Return each response and revisit record with the size and digest of the payload as read.

    A revisit takes its size and digest from the response it references, and ``refers_to`` holds
    that response's page ID. All three are null if the response is missing from ``chunks``.
    """
    records = materialize(
        chunks.where("is_last AND record_type IN ('response', 'revisit')").selectExpr(
            "nvl(refers_to, record_id) AS response",
            "page_id",
            "record_type",
            "payload_bytes",
            "running_digest",
        )
    )
    responses = records.where("record_type = 'response'").selectExpr(
        "response",
        "page_id AS original",
        "payload_bytes",
        "running_digest AS payload_digest",
    )
    captures = records.select("response", "page_id", "record_type")
    return lookup_join(captures, responses.distinct(), ["response"], "left").selectExpr(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "if(record_type = 'revisit', original, NULL) AS refers_to",
    )


def warc_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Archive all pages with deduplicated payloads, then read back and list the archived pages."""
    folder = resolve_output_location(spark, output_dir, "archives")
    write_archives(build_page_chunks(read_corpus(spark, data_dir, "pages")), folder)
    return extract_archived_pages(read_archives(spark, folder))


def _hex_to_base32(digest: Column) -> Column:
    """Convert a 40-digit hex digest to RFC 4648 base32, ten hex digits at a time."""
    parts = [
        F.lpad(F.conv(digest.substr(pos, 10), 16, 32), 8, "0")
        for pos in range(1, 41, 10)
    ]
    digits = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
    alphabet = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
    return F.translate(F.concat(*parts), digits, alphabet)


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Return the pyarrow filesystem and path for a fully qualified Hadoop path."""
    scheme, authority, uri_path = re.fullmatch(
        r"(\w+):(?://([^/]*))?(/.*)", path
    ).groups("")
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{authority}{quote(uri_path)}"
    )


def _write_partition(
    batches: Iterable[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    chunks = (
        chunk
        for batch in batches
        for start, stop in split_ranges_by_size(get_lengths(batch["data"]), BLOCK_SIZE)
        for chunk in map(Chunk, *batch[start:stop].to_pydict().values())
    )
    if (first_chunk := next(chunks, None)) is None:
        return
    fs, path = _resolve_filesystem(folder)
    fs.create_dir(path)
    temp_path = f"{path}/_{uuid.uuid4().hex}.draft"
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=BLOCK_SIZE
    ) as file:
        n_records = write_records(chain([first_chunk], chunks), file)
    fs.move(temp_path, f"{path}/part-{TaskContext.get().partitionId():06d}.warc.gz")
    yield pa.record_batch({"n": [n_records]})


def _read_partition(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int
) -> Iterator[pa.RecordBatch]:
    rows, n_bytes = [], 0
    for path in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
        for chunk, running_digest in _read_file(path, chunk_bytes):
            rows.append((*chunk, running_digest))
            n_bytes += len(chunk.data) + len(chunk.http_head or b"")
            if n_bytes >= BLOCK_SIZE or len(rows) == _BATCH_ROWS:
                yield pa.record_batch(list(zip(*rows)), CHUNK_SCHEMA)
                rows, n_bytes = [], 0
    if rows:
        yield pa.record_batch(list(zip(*rows)), CHUNK_SCHEMA)


def _read_file(path: str, chunk_bytes: int) -> Iterator[tuple[Chunk, str]]:
    fs, fs_path = _resolve_filesystem(path)
    with io.BufferedReader(fs.open_input_stream(fs_path, compression=None)) as file:
        try:
            yield from read_records(
                gzip.open(file) if fs_path.endswith(".gz") else file, chunk_bytes
            )
        except (WarcError, EOFError, gzip.BadGzipFile) as error:
            raise WarcError(f"{path}: {error}") from error
