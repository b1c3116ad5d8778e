import random

from edgeframe.plans import sieve
from edgeframe.plans.settings import BROADCAST_ROWS, BUCKET_ROWS
from edgeframe.sources.tables import literal_table
from edgeframe.sources.versioned import DELETED_COLUMN, KeyedTable
from tests.helpers import bag, session_settings

SCHEMA = "key long, value string"


def rows(spark, values_by_key):
    return literal_table(spark, values_by_key.items(), SCHEMA)


def test_merge_applies_upserts_and_deletes_across_compactions(spark, tmp_path):
    KeyedTable(spark, str(tmp_path), SCHEMA, ["key"]).replace(rows(spark, {0: "first"}))
    (previous_run_dir,) = tmp_path.iterdir()
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], compact_after=3)
    rng, expected = random.Random(0), {0: "first"}
    for version in range(1, 11):
        previous_snapshot = dict(expected)
        keys = rng.sample(range(8), 4)
        changes = [
            (key, rng.choice([None, f"v{version}"]), rng.random() < 0.3) for key in keys
        ]
        table.merge(
            literal_table(spark, changes, f"{SCHEMA}, {DELETED_COLUMN} boolean")
        )
        for key, value, is_deleted in changes:
            expected[key] = value
            if is_deleted:
                del expected[key]
        assert bag(table.read()) == bag(expected.items())
        assert bag(table.read(before=version)) == bag(previous_snapshot.items())
    assert previous_run_dir.exists()
    assert str(previous_run_dir) in table.obsolete_folders()
    assert len(list(tmp_path.iterdir())) < 10


def test_small_batches_avoid_full_table_scans_and_rewrites(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], compact_after=2)
    expected = dict.fromkeys(range(3_000), "old")
    with session_settings(spark, {BUCKET_ROWS: 100}):
        table.replace(rows(spark, expected))
        base_files = set(table.read().inputFiles())
        for keys in ([5], [-1], range(6, 150), [8]):
            changes = [(key, "new", key == 7) for key in keys]
            table.merge(
                literal_table(spark, changes, f"{SCHEMA}, {DELETED_COLUMN} boolean")
            )
            expected |= dict.fromkeys(keys, "new")
    del expected[7]
    assert bag(table.read()) == bag(expected.items())
    assert base_files < set(table.read().inputFiles())

    matched_df = table.rows_for(literal_table(spark, [(5,), (7,), (2_000,)], "key int"))
    assert bag(matched_df) == bag([(5, "new"), (2_000, "old")])
    assert len(base_files & set(matched_df.inputFiles())) <= 3 < len(base_files) / 10


def test_merge_is_idempotent_per_version(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
    assert table.read().collect() == []
    assert table.merge(rows(spark, {1: "a"}), version=0) == 1
    assert table.merge(rows(spark, {1: "replayed"}), version=0) == 0
    assert bag(table.read()) == bag([(1, "a")])


def test_revise_writes_only_changed_rows(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
    table.replace(
        rows(spark, {1: "same", 2: "old", 3: "gone", 4: "elsewhere", 5: None})
    )
    new_values = {1: "same", 2: "new", 5: None, 6: None}
    assert table.revise(table.read().filter("key <> 4"), rows(spark, new_values)) == 3
    assert bag(table.read()) == bag((new_values | {4: "elsewhere"}).items())


def test_unmatched_rows_are_filtered_before_shuffle(spark, tmp_path, monkeypatch):
    original_lookup = sieve.lookup
    shuffled_row_counts = []

    def lookup_spy(candidates_df, *args):
        shuffled_row_counts.append(candidates_df.count())
        return original_lookup(candidates_df, *args)

    monkeypatch.setattr(sieve, "lookup", lookup_spy)
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
    old_values = dict.fromkeys(range(5_000), "old")
    new_values = dict.fromkeys(range(-50, 5_000, 25), "new")
    with session_settings(spark, {BUCKET_ROWS: 2_000, BROADCAST_ROWS: 20}):
        table.replace(rows(spark, old_values))
        table.merge(rows(spark, new_values))
        assert bag(table.read()) == bag((old_values | new_values).items())
        assert bag(table.rows_for(rows(spark, new_values))) == bag(new_values.items())
    assert len(shuffled_row_counts) == 2 and max(shuffled_row_counts) < 3 * len(
        new_values
    )
