"""Atomically replace a folder's contents, so a crash leaves either the old or the new version intact.

The new version is staged in a hidden sibling folder and committed by a single rename to ``.<name>.next``. Two
more renames move it into place. If they are interrupted, ``get_current_version_path`` still resolves to the
new version, and the next writer completes them. Old versions are archived in ``.<name>.replaced``, which
needs a retention policy. Requires a single writer at a time and a file system with atomic renames.
"""

import uuid
from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from clerkwork.storage import exists, make_folder, rename


def replace_folder(
    spark: SparkSession, path: str, write_fn: Callable[[str], None]
) -> None:
    """Replace the contents of ``path`` with the output of ``write_fn(staging_path)``."""
    _promote_next_version(spark, path)
    staging_path = hidden_sibling_path(path, f"draft-{generate_version_name()}")
    write_fn(staging_path)
    rename(spark, staging_path, hidden_sibling_path(path, "next"))
    _promote_next_version(spark, path)


def get_current_version_path(spark: SparkSession, path: str) -> str:
    """Return the location of the latest committed version of ``path``."""
    return (
        hidden_sibling_path(path, "next")
        if exists(spark, hidden_sibling_path(path, "next"))
        else path
    )


def generate_version_name() -> str:
    """Generate a unique version name that sorts chronologically."""
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"


def hidden_sibling_path(path: str, suffix: str) -> str:
    """Return a hidden sibling of ``path``, which readers of the parent folder ignore."""
    parent, separator, name = path.rstrip("/").rpartition("/")
    return f"{parent}{separator}.{name}.{suffix}"


def _promote_next_version(spark: SparkSession, path: str) -> None:
    if not exists(spark, hidden_sibling_path(path, "next")):
        return
    if exists(spark, path):
        make_folder(spark, hidden_sibling_path(path, "replaced"))
        rename(
            spark,
            path,
            f"{hidden_sibling_path(path, 'replaced')}/{generate_version_name()}",
        )
    rename(spark, hidden_sibling_path(path, "next"), path)
