"""Jobs that read a folder of edge-list text files."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeframe.errors import InvalidInputError
from edgeframe.functions.lines import HEADER, VALID, format_line, line_status
from edgeframe.operators.components import connected_components
from edgeframe.plans.checkpoints import Checkpoint, checkpoint, temporary_checkpoints
from edgeframe.plans.settings import small_file_settings
from edgeframe.plans.skew import fits_broadcast, lookup
from edgeframe.sources import filesystem
from edgeframe.sources.edge_lines import parse_lines, read_lines
from edgeframe.sources.published import publish
from edgeframe.sources.tables import quote_table_name, quote_string_literal
from edgeframe.sources.versioned import CommitLog

_INVALID = "invalid"
_LEDGER_SCHEMA = (
    "file_id long, file_name string, n_header long, n_valid long, n_invalid long"
)
_LINES_SCHEMA = "value string, file_id long"
# Matches the last number in a file name, including a minus sign not preceded by a letter or digit.
_FILE_ID_PATTERN = r"((?:(?<![A-Za-z0-9])-)?[0-9]+)[^0-9]*(?:\.bz2|\.lz4)?$"


def components_from_files(spark: SparkSession, folder: str, output: str) -> DataFrame:
    """Compute components from edge-list files and publish the mapping as tab-separated lines.

    The output is valid input for this job, and a rerun overwrites it.
    """
    with temporary_checkpoints(), small_file_settings(spark):
        mapping = connected_components(parse_lines(read_lines(spark, folder)))
        lines = mapping.select(format_line("node", "component"))
        return parse_lines(publish(lines, output, file_format="text")).toDF(
            "node", "component"
        )


class FileIngest:
    """Exactly-once ingestion of files from a landing folder into a catalog table of valid lines.

    Each load commits its lines and file ledger entries atomically, so an interruption cannot lose
    or duplicate a file. Committed loads become partitions of ``table``. Every file name must
    contain a unique number, which is used as its ``file_id``.
    """

    def __init__(self, spark: SparkSession, table: str, store: str):
        self._spark = spark
        self._table = table
        self._log = CommitLog(spark, store)

    def run(self, folder: str) -> DataFrame:
        """Load the files that are not yet in the ledger and return the full ledger."""
        # Names and lines share one file listing, so files that arrive mid-run go to the next run.
        raw_lines = self._spark.read.text(folder)
        with temporary_checkpoints():
            new_files = checkpoint(
                _list_files_with_ids(raw_lines).join(
                    self.ledger(), "file_id", "left_anti"
                ),
                first=F.min("file_id"),
                last=F.max("file_id"),
            )
            if new_files.rows:
                self._load(_read_file_lines(raw_lines, new_files), new_files.frame)
        self._attach_loads()
        return self.ledger()

    def ledger(self) -> DataFrame:
        """Return one row per loaded file with its header, valid and invalid line counts."""
        return self._from_every_load("files", _LEDGER_SCHEMA)

    def quarantine(self) -> DataFrame:
        """Return the invalid lines as ``(value, file_id)``."""
        return self._from_every_load(f"lines/kind={_INVALID}", _LINES_SCHEMA)

    def _load(self, lines: DataFrame, files: DataFrame) -> None:
        status = F.col("status")
        classified = (
            lines.filter(F.col("value") != "")
            .withColumn("status", line_status())
            .withColumn(
                "kind", F.when(status.isin(VALID, HEADER), status).otherwise(_INVALID)
            )
            .drop("status")
        )
        with small_file_settings(self._spark), self._log.committing("load") as (
            commit,
            _,
        ):
            classified.write.partitionBy("kind").parquet(f"{commit.folder}/lines")
            written = self._spark.read.schema(classified.schema).parquet(
                f"{commit.folder}/lines"
            )
            counts = written.groupBy("file_id").agg(
                *[
                    F.count_if(F.col("kind") == k).alias(f"n_{k}")
                    for k in (HEADER, VALID, _INVALID)
                ]
            )
            files.join(counts, "file_id", "left").fillna(0).write.parquet(
                f"{commit.folder}/files"
            )

    def _attach_loads(self) -> None:
        """Register committed loads as partitions, including any left by an interrupted run."""
        table = quote_table_name(self._table)
        self._spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table} ({_LINES_SCHEMA}, load_id long) USING parquet "
            f"PARTITIONED BY (load_id) LOCATION {quote_string_literal(f'{self._log.folder}/table')}"
        )
        load_id = F.substring_index("partition", "=", -1).cast("long")
        (max_load_id,) = (
            self._spark.sql(f"SHOW PARTITIONS {table}").agg(F.max(load_id)).first()
        )
        partitions = [
            f"PARTITION (load_id = {load.version}) "
            f"LOCATION {quote_string_literal(f'{load.folder}/lines/kind={VALID}')}"
            for load in self._log.commits()
            if max_load_id is None or load.version > max_load_id
        ]
        if partitions:
            self._spark.sql(
                f"ALTER TABLE {table} ADD IF NOT EXISTS {' '.join(partitions)}"
            )

    def _from_every_load(self, subpath: str, schema: str) -> DataFrame:
        folders = [f"{load.folder}/{subpath}" for load in self._log.commits()]
        existing_folders = [
            folder for folder in folders if filesystem.exists(self._spark, folder)
        ]
        return self._spark.read.schema(schema).parquet(*existing_folders)


def _list_files_with_ids(raw_lines: DataFrame) -> DataFrame:
    """Return ``(file_id, file_name)`` for each input file of ``raw_lines``, even if empty."""
    name = _decode_file_name(F.substring_index("path", "/", -1))
    is_ambiguous = F.col("file_id").isNull() | (F.col("n_files") > 1)
    files = checkpoint(
        filesystem.input_paths(raw_lines)
        .groupBy(_extract_file_id(name))
        .agg(F.min(name).alias("file_name"), F.count("*").alias("n_files")),
        ambiguous=F.min(F.when(is_ambiguous, F.col("file_name"))),
    )
    if ambiguous_file := files.metrics["ambiguous"]:
        raise InvalidInputError(
            f"the name of {ambiguous_file} holds no number of its own"
        )
    return files.frame.drop("n_files")


def _read_file_lines(raw_lines: DataFrame, files: Checkpoint) -> DataFrame:
    """Read ``(value, file_id)`` from the given files, pruning files outside their id range."""
    lines = raw_lines.select(
        "value", _extract_file_id(_decode_file_name(F.col("_metadata.file_name")))
    )
    in_range = lines.filter(
        F.col("file_id").between(files.metrics["first"], files.metrics["last"])
    )
    file_ids = files.frame.select("file_id")
    if fits_broadcast(file_ids, files.rows):
        return in_range.join(F.broadcast(file_ids), "file_id", "left_semi")
    return lookup(in_range, file_ids, "file_id", "left_semi")


def _decode_file_name(name: Column) -> Column:
    """Decode a file name percent-encoded by Spark, preserving literal plus signs."""
    return F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B")))


def _extract_file_id(name: Column) -> Column:
    return F.regexp_extract(name, _FILE_ID_PATTERN, 1).try_cast("long").alias("file_id")
