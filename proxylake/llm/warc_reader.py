"""Read WARC files in parallel byte ranges by verifying the chain of record boundaries.

Record boundaries cannot be determined from one range alone, because a payload may contain what looks like
a complete record. Each task therefore emits every *candidate* record in its range with the offset of its
successor. The valid records are those reachable from the start of the file. Pointer jumping finds them in
a logarithmic number of steps: in memory within a range, and with Spark joins across ranges.
"""

import io
import re
from collections.abc import Iterator, Sequence
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    ceil,
    coalesce,
    col,
    explode,
    inline,
    lit,
    sequence,
    sha1,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema

from proxylake.llm import warc_records
from proxylake.llm.tables import ScratchSpace, materialize, read_corpus
from proxylake.llm.warc_writer import BUFFER_BYTES, resolve_filesystem, write_warc
from proxylake.operators.joins import skew_aware_left_join

RANGE_BYTES = 8 << 20
# A task flushes a batch once it has buffered this many payload bytes.
BATCH_BYTES = 4 << 20

CANDIDATE_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "size": pa.int64(),
        "start": pa.int64(),
        **dict.fromkeys(("offsets", "ends", "exits"), pa.list_(pa.int64())),
    }
)
# Maps output columns to the WARC header fields they are read from.
HEADER_FIELDS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "refers_to": "warc-refers-to",
    "url": "warc-target-uri",
    "date": "warc-date",
    "declared_digest": "warc-payload-digest",
    "page_id": "warc-page-id",
}
WARC_RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        **dict.fromkeys(HEADER_FIELDS, pa.string()),
        "payload": pa.binary(),
    }
)


class CorruptArchiveError(ValueError):
    """Raised when a file's chain of valid records ends before the end of the file."""


def _open_stream(uri: str) -> BinaryIO:
    filesystem, path = resolve_filesystem(uri)
    return io.BufferedReader(filesystem.open_input_file(path), BUFFER_BYTES)


def _iter_jump_tables(offsets: np.ndarray, ends: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the index 1, 2, 4, ... records ahead of each candidate, clamped to its chain's last record in the range."""
    successors = np.searchsorted(offsets, ends).clip(max=len(offsets) - 1)
    jump_table = np.where(
        offsets[successors] == ends, successors, np.arange(len(offsets))
    )
    for _ in range(len(offsets).bit_length() + 1):
        yield jump_table
        jump_table = jump_table[jump_table]


def _scan(file: str, size: int, start: int, length: int) -> pa.RecordBatch:
    """Find candidates starting in a byte range, with each one's end offset and where its chain exits the range or breaks."""
    compressed = file.endswith(".gz")
    magic = warc_records.GZIP_MAGIC if compressed else warc_records.PLAIN_MAGIC
    candidates = []
    with _open_stream(file) as stream:
        stream.seek(start)
        for match in re.finditer(
            re.escape(magic), stream.read(length + len(magic) - 1)
        ):
            offset = stream.seek(start + match.start())
            try:
                warc_records.decode(stream, size, compressed, with_block=False)
            except ValueError:
                continue
            candidates.append((offset, stream.tell()))
    offsets, ends = np.array(candidates, np.int64).reshape(-1, 2).T
    *_, chain_tails = _iter_jump_tables(offsets, ends)
    return pa.record_batch(
        [[file], [size], [start], [offsets], [ends], [ends[chain_tails]]],
        schema=CANDIDATE_SCHEMA,
    )


def _read_records(
    file: str, size: int, offsets: Sequence[int], ends: Sequence[int], entry: int
) -> Iterator[pa.RecordBatch]:
    """Yield batches of the records in a range that are reachable from its verified ``entry`` offset."""
    offsets = np.array(offsets)
    reachable = offsets == entry
    for jump_table in _iter_jump_tables(offsets, np.array(ends)):
        reachable[jump_table[reachable]] = True
    rows, buffered_bytes = [], 0
    with _open_stream(file) as stream:
        for offset in offsets[reachable].tolist():
            stream.seek(offset)
            headers, block = warc_records.decode(stream, size, file.endswith(".gz"))
            if headers.get("content-type", "").startswith("application/http"):
                block = block.partition(warc_records.BLANK_LINE)[2]
            fields = {
                column: headers.get(name) for column, name in HEADER_FIELDS.items()
            }
            rows.append({"file": file, "offset": offset, **fields, "payload": block})
            buffered_bytes += len(block)
            if buffered_bytes >= BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, WARC_RECORD_SCHEMA)
                rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, WARC_RECORD_SCHEMA)


def _scan_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        _scan(**byte_range) for batch in batches for byte_range in batch.to_pylist()
    )


def _read_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        records
        for batch in batches
        for byte_range in batch.to_pylist()
        for records in _read_records(**byte_range)
    )


def _resolve_entry_offsets(
    candidates: DataFrame, max_ranges_per_file: int, scratch: ScratchSpace
) -> DataFrame:
    """Return each range's ``entry`` and ``exit`` offsets on the record chain that begins at the start of the file."""
    chains = candidates.select("file", "start", inline(arrays_zip("offsets", "exits")))
    chains = chains.toDF("file", "start", "entry", "exit")
    targets = chains.select(
        "file", explode(array(lit(0), "exit")).alias("entry")
    ).distinct()
    hops = chains.join(targets, ["file", "entry"], "left_semi")
    hops = scratch.materialize(
        hops.withColumns({"jump": col("exit"), "reached": col("entry") == 0})
    )
    for _ in range((max_ranges_per_file - 1).bit_length()):
        next_hops = hops.select(
            "file", col("entry").alias("jump"), col("jump").alias("further")
        )
        reachable = hops.where("reached").select(
            "file", col("jump").alias("entry"), lit(True).alias("arrived")
        )
        joined = hops.join(next_hops, ["file", "jump"], "left").join(
            reachable.distinct(), ["file", "entry"], "left"
        )
        updates = {
            "jump": coalesce("further", "jump"),
            "reached": coalesce("arrived", "reached"),
        }
        hops = scratch.materialize(
            joined.withColumns(updates).drop("further", "arrived")
        )
    return hops.where("reached").select("file", "start", "entry", "exit")


def _raise_if_corrupt(archives: DataFrame, entries: DataFrame) -> None:
    chain_ends = archives.join(
        entries.groupBy("file").agg(F.max("exit").alias("end")), "file", "left"
    ).fillna(0)
    if corrupt := chain_ends.where("end < size").orderBy("file").first():
        raise CorruptArchiveError(f"{corrupt.file} has no record at byte {corrupt.end}")


def read_warc(
    spark: SparkSession,
    location: str,
    range_bytes: int = RANGE_BYTES,
    strict: bool = True,
) -> DataFrame:
    """Read all ``*.warc`` and ``*.warc.gz`` records at ``location``, with the columns of ``WARC_RECORD_SCHEMA``.

    Compressed files must have one gzip member per record. The payload is the raw body for HTTP records,
    the whole block for other records, and empty for revisits. Missing headers are null. A corrupt file
    raises ``CorruptArchiveError``; if ``strict`` is false, the records before the corruption are returned.
    Empty files and directories produce no rows.
    """
    listing = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.warc{,.gz}")
        .load(location)
    )
    with ScratchSpace(spark, "warc") as scratch:
        archives = listing.select(
            col("_metadata.file_path").alias("file"), col("length").alias("size")
        )
        archives = archives.where("size > 0")
        ranges_per_file = ceil(col("size") / range_bytes)
        n_ranges, max_ranges = (
            count or 1
            for count in archives.agg(
                F.sum(ranges_per_file), F.max(ranges_per_file)
            ).first()
        )
        n_partitions = -(-n_ranges * min(range_bytes, RANGE_BYTES) // RANGE_BYTES)
        starts = sequence(lit(0), col("size") - 1, lit(range_bytes))
        byte_ranges = archives.select(
            "*", explode(starts).alias("start"), lit(range_bytes).alias("length")
        )
        scanned = byte_ranges.repartition(n_partitions).mapInArrow(
            _scan_ranges, from_arrow_schema(CANDIDATE_SCHEMA)
        )
        candidates = scratch.materialize(scanned)
        entries = _resolve_entry_offsets(candidates, max_ranges, scratch)
        if strict:
            _raise_if_corrupt(archives, entries)
        reachable_ranges = candidates.join(entries, ["file", "start"]).select(
            "file", "size", "offsets", "ends", "entry"
        )
        verified_ranges = materialize(reachable_ranges)
    records = verified_ranges.repartition(n_partitions).mapInArrow(
        _read_ranges, from_arrow_schema(WARC_RECORD_SCHEMA)
    )
    return records.withColumn("page_id", col("page_id").try_cast("bigint"))


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Add an ``original`` struct to materialized ``records``, holding ``columns`` of the referenced record, if any."""
    revisits = records.where("refers_to IS NOT NULL")
    lookup = records.select(
        col("record_id").alias("refers_to"), struct(*columns).alias("original")
    )
    originals = (
        revisits.groupBy("refers_to")
        .count()
        .join(lookup, "refers_to", "left")
        .dropDuplicates(["refers_to"])
    )
    resolved = skew_aware_left_join(revisits, materialize(originals), "refers_to").drop(
        "count"
    )
    return resolved.unionByName(
        records.where("refers_to IS NULL"), allowMissingColumns=True
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC, read them back, and report each page's record type and resolved payload size and digest."""
    output_dir = ScratchSpace(spark, "archives").path("pages")
    write_warc(read_corpus(spark, data_dir, "pages"), output_dir)
    metrics = {
        "payload_bytes": F.length("payload").cast("bigint"),
        "payload_digest": sha1("payload"),
    }
    records = read_warc(spark, output_dir).withColumns(metrics)
    record_metrics = materialize(
        records.select("page_id", "record_type", "record_id", "refers_to", *metrics)
    )
    return resolve_revisits(record_metrics, "page_id", *metrics).select(
        "page_id",
        *(coalesce(col("original")[name], name).alias(name) for name in metrics),
        "record_type",
        col("original.page_id").alias("refers_to"),
    )
