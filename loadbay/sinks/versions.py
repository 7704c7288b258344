"""Versioned output folders, where each write publishes a new numbered version.

Only the current version is visible, as ``folder/version=N``. A new version is staged under a
hidden name, and the previous one is retained as ``_superseded-N``. Readers skip names with a
leading underscore, so they never see multiple versions or a partial write.
"""

import re
import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession

from loadbay.storage import Storage

COMPLETE_MARKER = "_SUCCESS"

_CURRENT, _SUPERSEDED = "version=", "_superseded-"


def _list_versions(storage: Storage, folder: str) -> dict[int, str]:
    """Map each current or superseded version number to its folder name."""
    pattern = re.compile(f"(?:{_CURRENT}|{_SUPERSEDED})([0-9]+)")
    return {int(m[1]): m[0] for m in map(pattern.fullmatch, storage.names(folder)) if m}


def get_current_version(spark: SparkSession, folder: str) -> str | None:
    """Return the path of the latest version, if any, even after an interrupted publish."""
    versions = _list_versions(Storage(spark), folder)
    return f"{folder}/{versions[max(versions)]}" if versions else None


def new_staging_folder(folder: str) -> str:
    """Return a unique hidden staging path under ``folder``."""
    return f"{folder}/_draft-{uuid.uuid4().hex}"


def mark_complete(spark: SparkSession, path: str) -> None:
    Storage(spark).mark(f"{path}/{COMPLETE_MARKER}")


def publish(spark: SparkSession, staging: str, folder: str) -> str:
    """Promote a fully written staging folder to the current version and return its path.

    If the staging folder does not exist, an empty version is published.
    """
    storage = Storage(spark)
    mark_complete(spark, staging)
    storage.make_folder(folder)
    versions = _list_versions(storage, folder)
    for version, name in versions.items():
        if name.startswith(_CURRENT):
            storage.move(f"{folder}/{name}", f"{folder}/{_SUPERSEDED}{version}")
    version_path = f"{folder}/{_CURRENT}{max(versions, default=0) + 1}"
    storage.move(staging, version_path)
    return version_path


def write_version(
    spark: SparkSession, folder: str, write: Callable[[str], object]
) -> str:
    """Call ``write`` on a staging folder, publish it on success, and return the version's path."""
    write(staging := new_staging_folder(folder))
    return publish(spark, staging, folder)
