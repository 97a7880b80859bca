"""Storage locations for a single deployment."""

from dataclasses import dataclass

from pyspark.sql import SparkSession

from proxylake.sources.failure_log import FailureLog
from proxylake.sources.raw import RawArchive
from proxylake.sources.stores import ParquetStore, TableStore
from proxylake.sources.tables import copy_to_archive
from proxylake.workspace import Workspace


@dataclass(frozen=True)
class Lakehouse:
    """The raw archive and its expired-day summaries, built and published marts, quarantine and failure log."""

    archive: RawArchive
    marts: TableStore
    serving: TableStore
    quarantine: TableStore
    failures: FailureLog

    @classmethod
    def under(cls, spark: SparkSession, root: str) -> "Lakehouse":
        """Create a lakehouse with the standard directory layout under ``root``."""
        return cls(
            archive=RawArchive(
                spark, f"{root}/archive", expired_root=f"{root}/expired"
            ),
            marts=ParquetStore(spark, f"{root}/marts"),
            serving=ParquetStore(spark, f"{root}/serving"),
            quarantine=ParquetStore(spark, f"{root}/quarantine"),
            failures=FailureLog(spark, f"{root}/failures"),
        )


def create_scratch_lakehouse(
    spark: SparkSession, archive_from: str | None = None
) -> Lakehouse:
    """Create a lakehouse in scratch space, optionally seeding its archive from the data directory ``archive_from``."""
    lake = Lakehouse.under(spark, Workspace(spark, "lakehouse").path())
    if archive_from is not None:
        copy_to_archive(spark, archive_from, lake.archive.root)
    return lake
