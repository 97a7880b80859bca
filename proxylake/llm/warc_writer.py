"""Write pages as WARC files, deduplicating identical payloads with revisit records."""

import base64
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from string import punctuation
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid4, uuid5

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length, sha1, struct, when

from proxylake.llm import warc_records
from proxylake.llm.columns import null_to_empty
from proxylake.llm.tables import ScratchSpace
from proxylake.operators.joins import skew_aware_left_join
from proxylake.sources import files

MIN_REVISIT_BYTES = 1000
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
PAGES_PER_BATCH = 256
BUFFER_BYTES = 1 << 20


def resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop URI to a PyArrow filesystem and path that tasks can use."""
    return fs.FileSystem.from_uri(
        quote(uri, safe=punctuation).replace("s3a://", "s3://", 1)
    )


def _qualify_uri(spark: SparkSession, location: str) -> str:
    filesystem, path = files.resolve_path(spark, location)
    return filesystem.makeQualified(path).toUri().toString()


def _build_record_id(capture: dict, digest: str) -> str:
    return f"<{uuid5(NAMESPACE_URL, repr((capture['page_id'], capture['url'], digest))).urn}>"


def _encode_target_uri(capture: dict) -> str:
    """Percent-encode any characters in the URL that could break a header line."""
    return quote(capture["url"] or "about:blank", safe=punctuation)


def _encode_record(page: dict, date: str, compressed: bool) -> bytes:
    original = page["original"]
    digest = page["digest"]
    payload = page["payload"]
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _build_record_id(page, digest),
        "WARC-Date": date,
        "WARC-Target-URI": _encode_target_uri(page),
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}",
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        headers |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _build_record_id(original, digest),
            "WARC-Refers-To-Target-URI": _encode_target_uri(original),
            "WARC-Refers-To-Date": date,
        }
    return warc_records.encode(
        headers,
        HTTP_HEADER_TEMPLATE % len(payload) + (b"" if original else payload),
        compressed,
    )


def _with_original_captures(
    pages: DataFrame, min_revisit_bytes: int, scratch: ScratchSpace
) -> DataFrame:
    """Return each page with its ``payload``, its ``digest`` and, for revisits, the ``original`` capture."""
    payload = null_to_empty("html").cast("binary")
    hashed_pages = pages.select(
        "page_id", "url", payload.alias("payload"), sha1(payload).alias("digest")
    )
    capture = struct("page_id", "url")
    digest_counts = hashed_pages.groupBy("digest").agg(
        count("*").alias("count"), F.max(capture).alias("original")
    )
    is_revisit = (length("payload") >= min_revisit_bytes) & (capture != col("original"))
    joined = skew_aware_left_join(
        hashed_pages, scratch.materialize(digest_counts.filter("count > 1")), "digest"
    )
    return joined.select(
        *hashed_pages.columns, when(is_revisit, col("original")).alias("original")
    )


def write_warc(
    pages: DataFrame,
    output_dir: str,
    compressed: bool = True,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    captured_at: datetime | None = None,
) -> int:
    """Write one record per (``page_id``, ``url``, ``html``) row to a new ``output_dir`` and return the record count.

    Among identical payloads of at least ``min_revisit_bytes``, the page with the largest id (then URL) is
    written as a response and the rest as revisits. Null html becomes an empty payload, a null or empty URL
    becomes ``about:blank``, and a null id sorts lowest and has no header. Duplicate rows produce duplicate
    records. Other columns are ignored, and empty input produces a directory with no archives.

    Each task writes one file to a staging directory and renames it once complete, so a retried task
    overwrites its own output. A ``_SUCCESS`` marker is written on completion.
    """
    spark = pages.sparkSession
    if files.find_first_data_file(spark, output_dir):
        raise FileExistsError(f"{output_dir} already holds files")
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    suffix = ".warc.gz" if compressed else ".warc"

    with ScratchSpace(spark, "warc") as scratch, ScratchSpace(
        spark, "_drafts", parent=output_dir
    ) as staging:
        output_uri = _qualify_uri(spark, output_dir)
        staging_uri = _qualify_uri(spark, staging.path())

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            chunks = (
                batch.slice(i, PAGES_PER_BATCH)
                for batch in batches
                for i in range(0, len(batch), PAGES_PER_BATCH)
            )
            if (first_chunk := next(chunks, None)) is None:
                return
            filesystem, temp_path = resolve_filesystem(f"{staging_uri}/{uuid4().hex}")
            n_written = 0
            with filesystem.open_output_stream(
                temp_path, buffer_size=BUFFER_BYTES
            ) as stream:
                for chunk in chain([first_chunk], chunks):
                    stream.write(
                        b"".join(
                            _encode_record(page, date, compressed)
                            for page in chunk.to_pylist()
                        )
                    )
                    n_written += len(chunk)
            filesystem.move(
                temp_path,
                resolve_filesystem(
                    f"{output_uri}/part-{TaskContext.get().partitionId():05d}{suffix}"
                )[1],
            )
            yield pa.record_batch({"records": [n_written]})

        counts = _with_original_captures(pages, min_revisit_bytes, scratch).mapInArrow(
            write_partition, "records bigint"
        )
        n_records = counts.agg(F.sum("records")).first()[0] or 0
    if not files.has_success_marker(spark, output_dir):
        files.write_marker(spark, f"{output_dir}/_SUCCESS")
    return n_records
