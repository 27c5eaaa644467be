"""Scratch storage for intermediate results that must survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from spendlake.sources.files import Folder, TemporaryFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_application_folders: dict[str, TemporaryFolder] = {}
_creation_lock = Lock()


def shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    return Path(tempfile.gettempdir()).as_uri()


def application_folder(spark: SparkSession) -> TemporaryFolder:
    """Get or create this application's shared scratch directory, which is deleted on exit."""
    app_id = spark.sparkContext.applicationId
    with _creation_lock:
        if app_id not in _application_folders:
            folder = TemporaryFolder(Folder(spark, shared_folder(spark)), "spendlake")
            folder.remove_on_exit()
            _application_folders[app_id] = folder
    return _application_folders[app_id]


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in shared storage that is cleaned up when the application exits."""
    return (application_folder(spark) / f"{prefix}-{uuid.uuid4().hex}").path


def write_and_read(rows: DataFrame, path: str) -> DataFrame:
    """Write `rows` as Parquet and read them back. `path` must not already exist."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Compute `rows` once and truncate their lineage.

    Unlike an RDD checkpoint, Parquet gives the optimizer accurate size statistics for choosing
    join strategies and allows column pruning downstream.
    """
    return write_and_read(rows, scratch_path(rows.sparkSession, "stage"))


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize `rows` for one `with` block, so long-running jobs do not accumulate files."""
    with TemporaryFolder(application_folder(rows.sparkSession), "stage") as folder:
        yield write_and_read(rows, (folder / "rows").path)
