"""Publish job outputs as plain folders that any tool can read and that a rerun replaces.

Each run stages its files in a hidden version folder and commits it, so a failed write leaves the
output unchanged. After the commit, the previous run's files are moved back to their version folder
and the new files are moved into the output folder, with the version as a file name prefix. Nothing
is deleted, and files from other writers are never modified.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.types import StructType

from edgeframe.errors import EdgeframeError
from edgeframe.sources import filesystem
from edgeframe.sources.tables import quote_table_name
from edgeframe.sources.versioned import Commit, CommitLog

# Spark, Hive and PyArrow skip folders whose name begins with an underscore.
_VERSIONS_DIR = "_versions"


def publish(
    df: DataFrame,
    folder: str,
    partition_by: Sequence[str] = (),
    file_format: str = "parquet",
) -> DataFrame:
    """Replace the output in ``folder`` with ``df``, and return a DataFrame over the new files."""
    spark = df.sparkSession
    log = _versions(spark, folder)
    with log.committing() as (commit, metadata):
        df.write.format(file_format).partitionBy(*partition_by).save(commit.folder)
        metadata.update(schema=df.schema.jsonValue(), format=file_format)

    version_folders = {
        prior.name: prior.folder for prior in log.commits(before=commit.version)
    }
    for prefix, name in filesystem.list_visible_files(spark, folder):
        version, _, original_name = name.partition(".")
        if version in version_folders:
            filesystem.move(
                spark,
                f"{folder}/{prefix}{name}",
                f"{version_folders[version]}/{prefix}{original_name}",
            )
    for prefix, name in filesystem.list_visible_files(spark, commit.folder):
        published_path = f"{folder}/{prefix}{commit.name}.{name}"
        filesystem.move(spark, f"{commit.folder}/{prefix}{name}", published_path)
    return _create_reader(commit).load(folder)


def is_published(spark: SparkSession, folder: str) -> bool:
    return bool(_versions(spark, folder).commits())


def read_published(spark: SparkSession, folder: str) -> DataFrame:
    """Read the latest output of :func:`publish`, ignoring any other files in the folder.

    Raises instead of returning partial data if some files have not been moved into place yet.
    """
    commit = _versions(spark, folder).current()
    if filesystem.list_visible_files(spark, commit.folder):
        raise EdgeframeError(
            f"the job that writes {folder} is busy, or has to be run again"
        )
    return _create_reader(commit).load(folder)


def read_parquet(spark: SparkSession, folder: str) -> DataFrame:
    """Read a Parquet table written by :func:`publish` or by any other writer."""
    if is_published(spark, folder):
        return read_published(spark, folder)
    return spark.read.parquet(folder)


def register_in_catalog(spark: SparkSession, folder: str, name: str) -> None:
    """Create or replace the catalog view ``name`` over a published Parquet table."""
    location = filesystem.qualify_path(spark, folder).replace("`", "``")
    spark.sql(
        f"CREATE OR REPLACE VIEW {quote_table_name(name)} AS SELECT * FROM parquet.`{location}`"
    )


def _versions(spark: SparkSession, folder: str) -> CommitLog:
    return CommitLog(spark, f"{folder}/{_VERSIONS_DIR}")


def _create_reader(commit: Commit) -> DataFrameReader:
    reader = commit.spark.read.format(commit.notes["format"])
    schema = StructType.fromJson(commit.notes["schema"])
    return reader.schema(schema).option("pathGlobFilter", f"{commit.name}.*")
