"""Detect which archive partitions have changed since a consumer last processed them."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql.functions import bit_xor, xxhash64

from proxylake.functions.clock import partition_date
from proxylake.schemas import BIGINT, DATE, build_schema
from proxylake.session import create_local_dataframe
from proxylake.sources.archive import Archive, Day
from proxylake.sources.stores import TableStore

DAY_VERSION_SCHEMA = build_schema(day=DATE, version=BIGINT)


def compute_day_versions(archive: Archive) -> dict[Day, int]:
    """Hash the file paths, sizes and modification times of each partition without opening any files."""
    version = bit_xor(xxhash64("path", "length", "modificationTime"))
    return dict(archive.data_files().groupBy(partition_date()).agg(version).collect())


@contextmanager
def changed_days(
    archive: Archive, store: TableStore, bookmark: str
) -> Iterator[set[Day]]:
    """Yield the days added, rewritten or removed since ``bookmark``, and advance it on successful exit."""
    current_versions = compute_day_versions(archive)
    previous_versions = (
        dict(store.read(bookmark, DAY_VERSION_SCHEMA).collect())
        if store.exists(bookmark)
        else {}
    )
    changed = {
        day
        for day in current_versions.keys() | previous_versions.keys()
        if current_versions.get(day) != previous_versions.get(day)
    }
    yield changed
    if changed:
        store.replace(
            bookmark,
            create_local_dataframe(
                archive.spark, DAY_VERSION_SCHEMA, current_versions.items()
            ),
        )
