import pytest

from edgeframe.errors import EdgeframeError
from edgeframe.sources import filesystem
from edgeframe.sources.published import publish, read_published
from tests.helpers import bag, create_edge_df

OLD, NEW = [(1, 2), (3, 4)], [(5, 2), (6, 7)]


@pytest.mark.parametrize("partition_by", [[], ["dst"]])
def test_publish_exposes_latest_version_and_retains_previous(
    spark, tmp_path, partition_by
):
    for edges in (OLD, NEW):
        publish(create_edge_df(spark, edges), str(tmp_path), partition_by)
        assert bag(spark.read.parquet(str(tmp_path))) == bag(edges)
    assert bag(spark.read.parquet(str(min(tmp_path.glob("_versions/*"))))) == bag(OLD)


def test_failed_publish_preserves_previous_version(spark, tmp_path, failing_commit):
    publish(create_edge_df(spark, OLD), str(tmp_path))
    with failing_commit(1), pytest.raises(OSError, match="storage"):
        publish(create_edge_df(spark, [(8, 9)]), str(tmp_path))
    assert bag(read_published(spark, str(tmp_path))) == bag(OLD)
    assert bag(spark.read.parquet(str(tmp_path))) == bag(OLD)
    publish(create_edge_df(spark, NEW), str(tmp_path))
    assert bag(read_published(spark, str(tmp_path))) == bag(NEW)


def test_interrupted_file_moves_are_detected_and_recovered_on_rerun(
    spark, tmp_path, monkeypatch
):
    original_move = filesystem.move

    def move_then_fail(*args):
        original_move(*args)
        raise OSError("storage is unavailable")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="storage"):
        patch.setattr(filesystem, "move", move_then_fail)
        publish(create_edge_df(spark, OLD), str(tmp_path), ["dst"])
    with pytest.raises(EdgeframeError):
        read_published(spark, str(tmp_path))
    publish(create_edge_df(spark, NEW), str(tmp_path), ["dst"])
    assert bag(spark.read.parquet(str(tmp_path))) == bag(NEW)


def test_publish_preserves_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("not ours")
    for edges in (OLD, NEW):
        assert bag(publish(create_edge_df(spark, edges), str(tmp_path))) == bag(edges)
    assert (tmp_path / "notes.txt").read_text() == "not ours"
