import pytest

from edgeframe import read_lines, read_published
from edgeframe.cli import main
from edgeframe.sources.tables import literal_table
from tests.helpers import bag, create_edge_df

MAPPING = [(2, 1), (3, 1)]


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox" / "links_1.txt").write_text("# from\tto\n3\t1\n1\t3\n2\t1\n")
    return f"{tmp_path}/inbox"


def test_components_reads_and_writes_directories(spark, inbox, tmp_path):
    assert main(["components", inbox, f"{tmp_path}/out"]) == 0
    assert bag(read_lines(spark, f"{tmp_path}/out")) == bag([("2\t1",), ("3\t1",)])


def test_pipeline_from_ingest_to_catalog_table(spark, inbox, tmp_path, capsys):
    assert main(["ingest", inbox, "cli_lines", f"{tmp_path}/store"]) == 0
    assert main(["diagnose", "cli_lines"]) == 0
    assert "|directed|" in capsys.readouterr().out

    assert main(["undirected", "cli_lines", f"{tmp_path}/edges"]) == 0
    assert bag(read_published(spark, f"{tmp_path}/edges")) == bag([(1, 2), (1, 3)])

    assert (
        main(
            [
                "compare",
                "cli_lines",
                "--strategy",
                "sorted",
                "--output",
                f"{tmp_path}/s",
            ]
        )
        == 0
    )
    assert bag(spark.read.parquet(f"{tmp_path}/s")) == bag(MAPPING)
    stdout = capsys.readouterr().out
    assert "sorted" in stdout and "naive" not in stdout

    assert (
        main(["label", "cli_lines", f"{tmp_path}/out", "--catalog-name", "cli_mapping"])
        == 0
    )
    assert bag(spark.table("cli_mapping")) == bag(MAPPING)


def test_invalid_lines_fail_job_unless_quarantined(spark, inbox, tmp_path, capsys):
    read_lines(spark, inbox).createOrReplaceTempView("raw_lines")
    assert main(["parse", "raw_lines", f"{tmp_path}/out"]) == 1
    assert "header" in capsys.readouterr().out
    assert (
        main(
            ["parse", "raw_lines", f"{tmp_path}/out", "--quarantine", f"{tmp_path}/bad"]
        )
        == 0
    )
    assert read_published(spark, f"{tmp_path}/out").count() == 3


def test_each_job_reads_upstream_output(spark, inbox, tmp_path):
    parsed_dir, edges_dir, labels_dir, resumed_dir = (
        f"{tmp_path}/{step}" for step in range(4)
    )
    read_lines(spark, inbox).createOrReplaceTempView("raw_lines")
    assert (
        main(["parse", "raw_lines", parsed_dir, "--quarantine", f"{tmp_path}/bad"]) == 0
    )
    assert main(["undirected", "--parquet", parsed_dir, edges_dir]) == 0
    assert main(["label", "--parquet", edges_dir, labels_dir]) == 0
    assert main(["resume", edges_dir, f"{tmp_path}/progress", resumed_dir]) == 0
    assert (
        bag(spark.read.parquet(labels_dir))
        == bag(spark.read.parquet(resumed_dir))
        == bag(MAPPING)
    )


def test_resume(spark, tmp_path, capsys):
    create_edge_df(spark, MAPPING).write.parquet(f"{tmp_path}/edges")
    command = ["resume", f"{tmp_path}/edges", f"{tmp_path}/progress", f"{tmp_path}/out"]
    assert main([*command, "--stop-after", "1"]) == 0
    assert "stopped" in capsys.readouterr().out
    assert main(command) == 0
    assert bag(read_published(spark, f"{tmp_path}/out")) == bag(MAPPING)


def test_component_ids_are_stable_across_runs(spark, tmp_path):
    path_args = [
        f"{tmp_path}/registry",
        f"{tmp_path}/ids",
        "--forwarding",
        f"{tmp_path}/retired",
    ]
    for day, edges in enumerate([[(1, 2), (5, 6)], [(0, 5), (5, 6)]]):
        create_edge_df(spark, edges).write.parquet(f"{tmp_path}/{day}")
        assert main(["register", f"{tmp_path}/{day}", *path_args]) == 0
    assert bag(spark.read.parquet(f"{tmp_path}/ids")) == bag([(0, 2), (5, 2), (6, 2)])
    assert bag(spark.read.parquet(f"{tmp_path}/retired")) == bag([(1, None)])


@pytest.mark.parametrize(
    ("job", "schema", "rows", "result", "second_result"),
    [
        (
            "simplify",
            "segment_id long, src long, dst long, length_m int",
            [(7, 1, 2, 10), (8, 3, 2, 5)],
            [(7, 1, 3, 2, 15)],
            [(7, 7), (8, 7)],
        ),
        (
            "resolve",
            "match_id long, left_key string, right_key string, score int, verdict boolean",
            [(7, "a", "b", 10, True), (8, "b", "a", 90, False)],
            [("a", "a", "a", 2), ("b", "a", "a", 2)],
            [(8, "b", "a", "a")],
        ),
    ],
)
def test_jobs_with_two_outputs(
    spark, tmp_path, job, schema, rows, result, second_result
):
    input_dir, first_output_dir, second_output_dir = (
        f"{tmp_path}/{i}" for i in range(3)
    )
    literal_table(spark, rows, schema).write.parquet(input_dir)
    assert main([job, input_dir, first_output_dir, second_output_dir]) == 0
    assert bag(spark.read.parquet(first_output_dir)) == bag(result)
    assert bag(spark.read.parquet(second_output_dir)) == bag(second_result)
