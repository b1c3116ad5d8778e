import gzip

import pytest

from edgeframe.errors import InvalidInputError
from edgeframe.jobs.files import FileIngest, components_from_files
from tests.helpers import bag

# Synthetic input files, some intentionally malformed.
FILES = {
    "crawl-1.txt": "\ufeff# from\tto\n1\t2\r\n2\t3\rbroken\n\n \n# again\n3\t3",
    "crawl 2.txt": "\ufeff7\t8\n\ufeff8\t9\n",
    "crawl_3.txt": "",
    "v2_crawl_-4.txt": "# only a header\n",
}
LEDGER_ROWS = [(1, 2, 3, 2), (2, 0, 1, 1), (3, 0, 0, 0), (-4, 1, 0, 0)]


def write_input_files(directory, files):
    directory.mkdir(exist_ok=True)
    for name, text in files.items():
        (directory / name).write_bytes(text.encode())
    return str(directory)


@pytest.fixture
def table(spark, request):
    yield request.node.originalname
    spark.sql(f"DROP TABLE IF EXISTS {request.node.originalname}")


def test_output_is_valid_input_and_is_overwritten_on_rerun(spark, tmp_path):
    input_dir = write_input_files(tmp_path / "inbox", FILES)
    output_dir = f"{tmp_path}/mapping"
    assert bag(components_from_files(spark, input_dir, output_dir)) == bag(
        [(2, 1), (3, 1), (8, 7)]
    )

    (tmp_path / "inbox" / "more.txt.gz").write_bytes(gzip.compress(b"8\t3\n"))
    merged = [(2, 1), (3, 1), (7, 1), (8, 1)]
    assert bag(components_from_files(spark, input_dir, output_dir)) == bag(merged)
    assert bag(spark.read.text(output_dir)) == bag(
        (f"{node}\t{root}",) for node, root in merged
    )
    assert bag(components_from_files(spark, output_dir, f"{tmp_path}/again")) == bag(
        merged
    )


def test_ingest_loads_valid_lines_and_quarantines_invalid_lines(spark, tmp_path, table):
    ingest = FileIngest(spark, table, f"{tmp_path}/store")
    assert bag(
        ingest.run(write_input_files(tmp_path / "inbox", FILES)).drop("file_name")
    ) == bag(LEDGER_ROWS)
    loaded = sorted(row.value for row in spark.table(table).collect())
    assert loaded == ["1\t2", "2\t3", "3\t3", "7\t8"]
    assert bag(ingest.quarantine()) == bag([("broken", 1), (" ", 1), ("\ufeff8\t9", 2)])


def test_ingest_skips_already_loaded_files(spark, tmp_path, table):
    input_dir = write_input_files(tmp_path / "inbox", FILES)
    store_dir = f"{tmp_path}/store"
    FileIngest(spark, table, store_dir).run(input_dir)
    assert bag(
        FileIngest(spark, table, store_dir).run(input_dir).drop("file_name")
    ) == bag(LEDGER_ROWS)
    assert spark.table(table).count() == 4

    write_input_files(tmp_path / "inbox", {"crawl_5.txt": FILES["crawl 2.txt"]})
    ledger = FileIngest(spark, table, store_dir).run(input_dir)
    assert bag(ledger.drop("file_name")) == bag([*LEDGER_ROWS, (5, 0, 1, 1)])
    assert spark.table(table).count() == 5

    write_input_files(tmp_path / "inbox", {"late+0.txt": "5\t6", "crawl_9.txt": "6\t7"})
    ledger = FileIngest(spark, table, store_dir).run(input_dir)
    assert {"late+0.txt", "crawl 2.txt"} < {row.file_name for row in ledger.collect()}
    assert spark.table(table).count() == 7


def test_ingest_retries_uncommitted_load(spark, tmp_path, table, failing_commit):
    input_dir = write_input_files(tmp_path / "inbox", FILES)
    store_dir = f"{tmp_path}/store"
    with failing_commit(1), pytest.raises(OSError, match="storage"):
        FileIngest(spark, table, store_dir).run(input_dir)
    assert bag(
        FileIngest(spark, table, store_dir).run(input_dir).drop("file_name")
    ) == bag(LEDGER_ROWS)
    assert spark.table(table).count() == 4


def test_empty_input_directory_returns_empty_results(spark, tmp_path, table):
    input_dir = write_input_files(tmp_path / "inbox", {})
    assert FileIngest(spark, table, f"{tmp_path}/store").run(input_dir).collect() == []
    assert spark.table(table).collect() == []
    assert (
        components_from_files(spark, input_dir, f"{tmp_path}/mapping").collect() == []
    )


@pytest.mark.parametrize("names", [["crawl.txt"], ["a_1.txt", "b_01.txt"]])
def test_ingest_rejects_missing_or_duplicate_file_numbers(
    spark, tmp_path, table, names
):
    input_dir = write_input_files(tmp_path / "inbox", dict.fromkeys(names, "1\t2"))
    with pytest.raises(InvalidInputError):
        FileIngest(spark, table, f"{tmp_path}/store").run(input_dir)
