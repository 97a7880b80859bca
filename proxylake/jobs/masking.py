"""Mask client-identifying data (PII) in old partitions, as a less destructive step than expiring them.

Masking removes no rows and changes no column used by the marts or the data quality assertions.
"""

from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from proxylake.functions.clock import partition_date
from proxylake.functions.http import agent_product, strip_query_string, client_network
from proxylake.sources.archive import Archive, Day
from proxylake.sources.lakehouse import create_scratch_lakehouse
from proxylake.sources.raw import RawArchive


def _build_mask_expressions() -> dict[str, Column]:
    return {
        "client_ip": client_network(),
        "path": strip_query_string(),
        "user_agent": agent_product(),
    }


def mask_clients(raw_archive: RawArchive, cutoff: date) -> list[Day]:
    """Truncate IPs to their network, strip query strings and reduce user agents to their product before ``cutoff``.

    Rewrites only files that contain unmasked values and returns their partition dates. Masking also covers
    expired partitions that have not been deleted yet and partitions left over in recovered journals.
    """
    archive = raw_archive.with_origins().with_lingering_days()
    masked_days = _mask_files(archive, cutoff)
    for leftover_archive in archive.leftover_days():
        _mask_files(leftover_archive, cutoff)
    return masked_days


def _mask_files(archive: Archive, cutoff: date) -> list[Day]:
    archive.finish_pending()
    needs_masking = reduce(
        or_,
        (
            ~col(name).eqNullSafe(mask)
            for name, mask in _build_mask_expressions().items()
        ),
    )
    before_cutoff_df = archive.locate(day for day in archive.days() if day < cutoff)
    day_by_file = dict(
        before_cutoff_df.filter(needs_masking)
        .select("file", partition_date())
        .distinct()
        .collect()
    )
    archive.patch(
        day_by_file.keys(),
        archive.read_files(day_by_file).withColumns(_build_mask_expressions()),
    )
    return sorted(set(day_by_file.values()))


def mask_old_clients(
    spark: SparkSession, data_dir: str, cutoff: date = date(2026, 8, 10)
) -> DataFrame:
    """Mask partitions before ``cutoff`` in a copy of the archive in ``data_dir`` and return the resulting archive."""
    archive = create_scratch_lakehouse(spark, archive_from=data_dir).archive
    mask_clients(archive, cutoff)
    return archive.read()
