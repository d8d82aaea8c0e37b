"""Table maintenance jobs: compaction for faster reads, and snapshots for external readers."""

from pyspark.sql import DataFrame, SparkSession

from heatledger.sources.files import Folder
from heatledger.sources.tables import VersionedTable


def compact_table(spark: SparkSession, *, target: str) -> DataFrame:
    """Compact the small files created by appends to a table. Stop any other writer first.

    Returns the folders that the table no longer references. The library never deletes them; they
    can be removed once no running query reads an older version.
    """
    table = VersionedTable(spark, target)
    table.compact()
    return spark.createDataFrame(
        [(name,) for name in table.superseded_folders()], "folder string"
    )


def snapshot_table(spark: SparkSession, *, source: str, snapshots: str) -> DataFrame:
    """Export a snapshot of a table as plain Parquet for external readers.

    The snapshot is written atomically to ``<snapshots>/<version>``. Versions are zero-padded, so
    the latest folder sorts last by name. Returns the rows read back from the snapshot.
    """
    table = VersionedTable(spark, source)
    version = f"{table.version:08}"
    Folder(spark, snapshots).add_parquet(version, table.read())
    return spark.read.schema(table.layout.schema).parquet(f"{snapshots}/{version}")
