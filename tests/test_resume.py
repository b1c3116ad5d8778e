import pytest

from edgeframe.errors import CheckpointMismatchError
from edgeframe.jobs.resume import resumable_components
from edgeframe.sources.published import read_published
from edgeframe.sources.versioned import CommitLog
from tests import brute_force
from tests.graphs import make_dirty_graph
from tests.helpers import bag, create_edge_df

PAIRS = make_dirty_graph()


@pytest.fixture
def folders(tmp_path):
    return f"{tmp_path}/progress", f"{tmp_path}/mapping"


def test_resumes_after_each_level(spark, tiny_limits, folders):
    n_stops = 0
    while (
        resumable_components(create_edge_df(spark, PAIRS), *folders, stop_after=1)
        is None
    ):
        n_stops += 1
        assert len(CommitLog(spark, folders[0]).commits()) == n_stops
        with pytest.raises(FileNotFoundError):
            read_published(spark, folders[1])
    assert n_stops > 2
    assert bag(read_published(spark, folders[1])) == bag(brute_force.mapping(PAIRS))


def test_resume_ignores_uncommitted_level(spark, tiny_limits, folders, failing_commit):
    with failing_commit(2), pytest.raises(OSError, match="storage"):
        resumable_components(create_edge_df(spark, PAIRS), *folders)
    (first_commit,) = CommitLog(spark, folders[0]).commits()
    mapping = resumable_components(create_edge_df(spark, PAIRS[::-1]), *folders)
    assert bag(mapping) == bag(brute_force.mapping(PAIRS))
    assert CommitLog(spark, folders[0]).commits(before=1) == [first_commit]


def test_rejects_checkpoint_from_different_input(spark, folders):
    resumable_components(
        create_edge_df(spark, [(1, 2), (3, 4)]), *folders, stop_after=1
    )
    with pytest.raises(CheckpointMismatchError):
        resumable_components(create_edge_df(spark, [(1, 4), (3, 2)]), *folders)
