"""Intermediate results, stored in the cluster's shared checkpoint folder so that they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from martwright.errors import WarehouseError
from martwright.session import is_local
from martwright.sources.files import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Parquet v2 delta-encodes ids and timestamps, which suits typed feeds and fact tables.
COMPACT_PARQUET = {"compression": "zstd", "parquet.writer.version": "v2"}

_application_folders: dict[str, str] = {}
_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder. If none is set, use a temporary one in local mode and raise otherwise."""
    context = spark.sparkContext
    configured = spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    if configured:
        return configured
    if not is_local(spark):
        raise WarehouseError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach."
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="martwright-"))
    return context.getCheckpointDir()


def _current_folder(spark: SparkSession) -> str:
    app_id = spark.sparkContext.applicationId
    if app_id not in _application_folders:
        _application_folders[app_id] = Folder(
            spark, get_checkpoint_folder(spark)
        ).create_temporary("martwright")
    return _scope_folder.get() or _application_folders[app_id]


def scratch_location(spark: SparkSession, label: str) -> str:
    """Return a unique path that lasts as long as the enclosing `scratch_scope`, or else the Spark application."""
    return f"{_current_folder(spark)}/{label}-{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch tables on exit, so that they do not accumulate in a long-running job."""
    with Folder(spark, _current_folder(spark)).temporary("scope") as folder:
        token = _scope_folder.set(folder)
        try:
            yield
        finally:
            _scope_folder.reset(token)


def materialize(rows: DataFrame, label: str, compact: bool = False) -> DataFrame:
    """Write rows to a scratch table and read them back. `compact` trades some time for smaller files.

    This truncates the lineage and, unlike a checkpoint, allows column pruning and gives the planner the
    actual size when it chooses a join strategy.
    """
    location = scratch_location(rows.sparkSession, label)
    rows.write.options(**(COMPACT_PARQUET if compact else {})).parquet(location)
    return rows.sparkSession.read.schema(rows.schema).parquet(location)
