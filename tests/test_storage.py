"""Tests for table storage: replays, crash recovery, compaction and cleanup."""

from datetime import datetime
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import udf
from ledgerfold.operators.aggregate import combine
from ledgerfold.plans import maintenance
from ledgerfold.storage.commits import publish
from ledgerfold.storage.filesystem import Folder
from ledgerfold.storage.scratch import materialize, create_scratch_folder, scratch_scope
from tests.helpers import row_multiset, create_df, local_path, collect_rows


def test_scratch_folders_are_created_under_checkpoint_dir(spark):
    first = create_scratch_folder(spark, "test")
    second = create_scratch_folder(spark, "test")
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert first != second
    assert local_path(first).parent == local_path(checkpoint_dir)
    assert all(
        local_path(checkpoint_dir) in local_path(path).parents
        for path in materialize(spark.range(3)).inputFiles()
    )


def test_scratch_scope_deletes_only_folders_created_in_scope(spark):
    before = create_scratch_folder(spark, "test")
    with scratch_scope():
        inside = create_scratch_folder(spark, "test")
    after = create_scratch_folder(spark, "test")
    assert [local_path(path).exists() for path in (before, inside, after)] == [
        True,
        False,
        True,
    ]


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    fake_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(
            SimpleNamespace(conf={}, sparkContext=fake_context), "test"
        )


def test_folder_deletes_only_subfolders_it_created(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    owned_path = folder.new_subfolder("a")
    unowned_path = Folder(spark, str(tmp_path)).new_subfolder("b")
    for path in (owned_path, unowned_path, folder.path):
        folder.discard_own(path)
    assert folder.glob("*") == [unowned_path]


def test_folder_rejects_path_with_glob_characters(spark, tmp_path):
    with pytest.raises(ValueError, match="as a pattern"):
        Folder(spark, str(tmp_path / "out [q1]"))


@pytest.mark.parametrize("moves_before_the_stop", range(6))
def test_publish_produces_consistent_output_after_interrupted_run(
    spark, tmp_path, moves_before_the_stop
):
    def publish_run(run_name):
        with publish(spark, str(tmp_path)) as path:
            for name in ("report.txt", f"part-{run_name}.txt"):
                (local_path(path) / name).write_text(run_name)

    original_move = Folder.move
    remaining_moves = iter(range(moves_before_the_stop))

    def move_or_interrupt(*args):
        if next(remaining_moves, None) is None:
            raise KeyboardInterrupt
        original_move(*args)

    (tmp_path / "notes.md").write_text("not ours")
    publish_run("first")
    with pytest.MonkeyPatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Folder, "move", move_or_interrupt)
        patch.setattr(Folder, "discard_own", lambda *_: None)
        publish_run("stopped")
    assert (tmp_path / "_SUCCESS").exists() == (moves_before_the_stop == 0)
    publish_run("last")
    assert row_multiset(spark.read.text(str(tmp_path))) == row_multiset(
        [("last",), ("last",), ("not ours",)]
    )
    assert [
        path.read_text() for path in tmp_path.glob("_version-000000001.*/*.txt")
    ] == ["first"] * 2


def test_publish_never_overwrites_unmanaged_files(spark, tmp_path):
    (tmp_path / "report.txt").write_text("not ours")
    with pytest.raises(FileExistsError, match="report.txt"), publish(
        spark, str(tmp_path)
    ) as path:
        (local_path(path) / "report.txt").write_text("ours")
    assert [path.read_text() for path in tmp_path.iterdir()] == ["not ours"]


def test_deleted_tier_is_not_restored_by_out_of_order_change(spark, tmp_path):
    table = maintenance.tier_table(spark, str(tmp_path))
    table.start(
        create_df(spark, [("A", 1), ("A", 2), ("B", None), ("B", None)], "tiers")
    )
    table.merge({"newer": create_df(spark, [(2, "A", None, None)], "tier_changes")})
    table.compact()
    table.merge(
        {
            "older": create_df(
                spark, [(1, "A", 5, None), (0, None, 6, None)], "tier_changes"
            )
        }
    )
    assert row_multiset(table.read().select("counter_party", "tier")) == row_multiset(
        [("B", None), ("B", None), (None, 6)]
    )


def test_new_invoices_for_existing_month_merge_in_single_feed_scan(spark, tmp_path):
    messages = [
        (day, datetime(2025, 3, day), None, "new", day, "L", "C", 1, "ARAP", 10)
        for day in (1, 31)
    ]
    invoices = create_df(spark, [], "invoices")
    tiers = create_df(spark, [], "tiers")
    rows_read = spark.sparkContext.accumulator(0)
    count_reads_udf = udf(lambda value: rows_read.add(1) or value, "bigint")
    for num_messages in (1, 2):
        feed = create_df(spark, messages[:num_messages], "invoice_feed").withColumn(
            "value", count_reads_udf("value")
        )
        subtotals_df = maintenance.merge_new_invoices_into_subtotals(
            invoices, feed, tiers, str(tmp_path)
        )
        assert (
            collect_rows(subtotals_df.select("sum_arap")) == [(10 * num_messages,)] * 7
        )
    assert rows_read.value == 1 + 2


def test_upsert_tiers_applies_new_changes_on_rerun(spark, tmp_path):
    tiers = create_df(spark, [("A", 1)], "tiers")
    changes = [(1, "A", 2, None), (2, "A", 3, None)]
    for num_changes in (1, 2):
        merged_df = maintenance.upsert_tiers(
            tiers,
            create_df(spark, changes[:num_changes], "tier_changes"),
            str(tmp_path),
        )
        assert collect_rows(merged_df.select("tier")) == [(num_changes + 1,)]


def test_negative_rating_updates_max_rating_of_unrated_group(spark, tmp_path):
    table = maintenance.SubtotalTable(create_df(spark, [], "tiers"), str(tmp_path))
    for batch_name, rating, expected in [("first", None, 0), ("second", -2, -2)]:
        table.add(
            {
                batch_name: create_df(
                    spark, [(1, "L", "C", rating, "ARAP", 1)], "invoices"
                )
            }
        )
        assert collect_rows(table.read().select("max_rating")) == [(expected,)] * 7
