"""A persisted table that supports upserts and deletes by key."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from ledgerfold.operators.history import get_latest_records
from ledgerfold.operators.joins import lookup_join
from ledgerfold.storage.batches import BatchTable


class UpsertTable:
    """An initial snapshot plus changes, where the latest change for a key replaces all rows with that key.

    ``order`` lists the columns that order a key's changes; the last must be non-null in every change and null
    in the snapshot. A change that does not satisfy the SQL predicate ``is_live`` deletes its key. It is retained
    as a tombstone so that an older, late-arriving change cannot restore the key. Merges are therefore
    idempotent and independent of batch order.

    A merge writes only the batch's latest change per key. Compaction rewrites the key ranges that have changed.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        key: str,
        order: Sequence[str],
        is_live: str,
    ) -> None:
        self._key = key
        self._order = order
        self._is_live = is_live
        self._is_untouched = f"{order[-1]} IS NULL"
        self._table = BatchTable(spark, folder, schema, self._apply_changes, key)

    def start(self, snapshot_df: DataFrame) -> None:
        """Write the initial snapshot, unless the table already has one."""
        self._table.start(snapshot_df)

    def merge(self, batches: Mapping[str, DataFrame]) -> None:
        """Merge named batches of changes, skipping batch names that were already merged."""
        deduped_batches = {
            f"changes-{name}": get_latest_records(changes_df, self._key, self._order)
            for name, changes_df in batches.items()
        }
        self._table.add_all(deduped_batches)

    def compact(self) -> None:
        """Apply pending changes to the stored key ranges. Also runs automatically every few batches."""
        self._table.compact()

    def read(self) -> DataFrame:
        """Return the current rows, excluding tombstones."""
        return self._table.read().where(f"{self._is_untouched} OR {self._is_live}")

    def _apply_changes(self, df: DataFrame) -> DataFrame:
        changes_df = df.where(f"NOT {self._is_untouched}")
        unchanged_df = lookup_join(
            df.where(self._is_untouched), changes_df, [self._key], "anti"
        )
        return unchanged_df.unionByName(
            get_latest_records(changes_df, self._key, self._order)
        )
