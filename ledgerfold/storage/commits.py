"""Marker-based commit protocol for all-or-nothing writes.

Each write goes to its own subfolder and is committed by writing a marker file last. Nothing is overwritten,
so a failed run never corrupts the previous output. Assumes a single writer per folder.
"""

import json
import logging
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgerfold.storage.filesystem import Folder

log = logging.getLogger(__name__)

COMMIT_MARKER = "_COMMITTED"
# Readers ignore names that start with an underscore.
VERSION_PREFIX = "_version-"
MANIFEST_FILE = "_contents.json"
SUCCESS_MARKER = "_SUCCESS"


@contextmanager
def commit(folder: Folder, name: str) -> Iterator[str]:
    """Yield a new subfolder to write to, and commit it under ``name`` if the block exits without error."""
    path = folder.new_subfolder(name)
    try:
        yield path
    except BaseException:
        folder.discard_own(path)
        raise
    folder.write_text(f"{path}/{COMMIT_MARKER}", "")
    log.info("committed %s", path)


def is_committed(folder: Folder, name: str) -> bool:
    """Return whether a commit exists under ``name``."""
    return bool(folder.glob(f"{name}.*/{COMMIT_MARKER}"))


def list_committed(folder: Folder, prefix: str) -> dict[str, str]:
    """Return the paths of commits whose names start with ``prefix``, keyed and sorted by the rest of the name."""
    paths = [
        marker.removesuffix(f"/{COMMIT_MARKER}")
        for marker in folder.glob(f"{prefix}*/{COMMIT_MARKER}")
    ]
    return {
        path.rpartition("/")[2].removeprefix(prefix).rpartition(".")[0]: path
        for path in paths
    }


def read_folders(
    spark: SparkSession, schema: str | StructType, paths: Iterable[str]
) -> DataFrame:
    """Read committed Parquet folders or files, returning an empty DataFrame if ``paths`` is empty."""
    path_list = list(paths)
    return (
        spark.read.schema(schema).parquet(*path_list)
        if path_list
        else spark.createDataFrame([], schema).limit(0)
    )


@contextmanager
def publish(spark: SparkSession, folder: str, only: str | None = None) -> Iterator[str]:
    """Yield an empty staging folder whose contents replace the previous output in ``folder`` on success.

    Readers then see only the new output directly in ``folder``, and ``_SUCCESS`` exists only while the output is
    complete. The previous output is archived in the hidden version folder where it was staged. Files that were
    not published by this function are never modified. Set ``only`` to a file name to publish a single file, which
    needs no ``_SUCCESS`` and replaces only the previous output with that name.
    """
    target = Folder(spark, folder)
    prefix, last_entry = (
        (f"_{only}{VERSION_PREFIX}", only) if only else (VERSION_PREFIX, SUCCESS_MARKER)
    )
    versions = list_committed(target, prefix)
    previous_path = next(reversed(versions.values()), None)
    with commit(
        target, f"{prefix}{max(map(int, versions), default=0) + 1:09d}"
    ) as path:
        yield path
        if not only and SUCCESS_MARKER not in target.names(path):
            target.write_text(f"{path}/{SUCCESS_MARKER}", "")
        new_names = [
            *sorted(target.names(path) - {last_entry, SUCCESS_MARKER}),
            last_entry,
        ]
        existing_names = target.names(target.path)
        previous_names = [
            name
            for name in _list_moved_entries(target, previous_path)
            if name in existing_names
        ]
        if conflicts := existing_names.difference(previous_names).intersection(
            new_names
        ):
            raise FileExistsError(
                f"{target.path}/{min(conflicts)} is in the way, and is no earlier output"
            )
        target.write_text(f"{path}/{MANIFEST_FILE}", json.dumps(new_names))
        for name in reversed(previous_names):
            target.move(f"{target.path}/{name}", f"{previous_path}/{name}")
    for name in new_names:
        target.move(f"{path}/{name}", f"{target.path}/{name}")


def _list_moved_entries(target: Folder, version_path: str | None) -> list[str]:
    """List the manifest entries moved out of a version folder. An interrupted publish may have moved only some."""
    if version_path is None:
        return []
    unmoved = target.names(version_path)
    return [
        name
        for name in json.loads(target.read_text(f"{version_path}/{MANIFEST_FILE}"))
        if name not in unmoved
    ]
