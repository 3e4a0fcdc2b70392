"""Incremental ingestion of an append-only log, merging each entry exactly once."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame

from ledgerfold.storage.commits import commit, list_committed, read_folders
from ledgerfold.storage.filesystem import Folder, glob

RUN_PREFIX = "run-"


def ingest_new_entries(
    log_df: DataFrame,
    id_column: str,
    batch_expr: str,
    folder: str,
    merge: Callable[[Mapping[str, DataFrame]], None],
) -> None:
    """Pass entries not yet ingested to ``merge``, in one named batch per value of the SQL ``batch_expr``.

    The log is scanned once. New entries are first committed to a journal in ``folder``, so a batch name always refers
    to the same rows, even if the log grows before an interrupted run is resumed. ``merge`` must be idempotent, skipping
    batch names it has already processed. Entries with the same ``id_column`` value are duplicates and ingested once.
    """
    spark = log_df.sparkSession
    journal = Folder(log_df.sparkSession, folder)

    def merge_run(run_id: str, run_path: str) -> None:
        batch_paths = {
            f"{run_id}-{path.rpartition('=')[2]}": path
            for path in glob(spark, f"{run_path}/batch=*")
        }
        merge(
            {
                name: read_folders(spark, log_df.schema, [path])
                for name, path in batch_paths.items()
            }
        )

    runs = list_committed(journal, RUN_PREFIX)
    new_entries = log_df.distinct()
    if runs:
        merge_run(*max(runs.items()))
        batch_paths = [
            path
            for run_path in runs.values()
            for path in glob(spark, f"{run_path}/batch=*")
        ]
        new_entries = new_entries.join(
            read_folders(spark, log_df.schema, batch_paths).hint("merge"),
            id_column,
            "left_anti",
        )
    run_id = f"{len(runs) + 1:09d}"
    with commit(journal, RUN_PREFIX + run_id) as run_path:
        new_entries.selectExpr("*", f"{batch_expr} AS batch").write.partitionBy(
            "batch"
        ).parquet(run_path, mode="append")
    merge_run(run_id, run_path)
