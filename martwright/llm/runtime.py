"""Runtime support for Python tasks: package distribution, Arrow batch size limits and shared filesystem access."""

from collections.abc import Iterable, Iterator
from io import BytesIO
from pathlib import Path
from threading import Lock
from urllib.parse import quote
from zipfile import ZipFile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import SparkSession

from martwright.session import configure
from martwright.sources.files import Folder
from martwright.sources.scratch import get_checkpoint_folder

BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 2 << 20
SLICE_BYTES = 1 << 20

_shipped_to: set[str] = set()
_ship_lock = Lock()


def prepare(spark: SparkSession) -> SparkSession:
    """Set the Arrow batch byte limit if it is unset, and ship this package to the executors once per application."""
    if configure(spark).conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, str(BATCH_BYTES))
    package_dir = Path(__file__).parent.parent
    with _ship_lock:
        if package_dir.is_dir() and spark.sparkContext.applicationId not in _shipped_to:
            folder = Folder(
                spark,
                Folder(spark, get_checkpoint_folder(spark)).create_temporary("code"),
            )
            archive_name = f"{package_dir.name}-tasks.zip"
            folder.create_file(archive_name, _zip_package(package_dir))
            spark.sparkContext.addPyFile(folder / archive_name)
            _shipped_to.add(spark.sparkContext.applicationId)
    return spark


def _zip_package(package_dir: Path) -> bytes:
    buffer = BytesIO()
    with ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for source in package_dir.rglob("*.py"):
            archive.write(source, source.relative_to(package_dir.parent))
    return buffer.getvalue()


def resolve_filesystem(location: str) -> tuple[FileSystem, str]:
    """Resolve a fully qualified Hadoop URI to a PyArrow filesystem and path. Local files are memory-mapped."""
    scheme, _, path = location.partition(":")
    if scheme == "file":
        return LocalFileSystem(use_mmap=True), "/" + path.lstrip("/")
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(path, safe='/:@')}"
    )


def split_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices whose sizes sum to at most `limit`. An oversized element gets its own slice."""
    cumulative, start = np.cumsum(sizes), 0
    while start < len(cumulative):
        end = max(
            start + 1,
            int(
                np.searchsorted(
                    cumulative, cumulative[start] - sizes[start] + limit, side="right"
                )
            ),
        )
        yield slice(start, end)
        start = end


def slice_batches[Rows: (pa.Array, pa.RecordBatch)](
    batches: Iterable[Rows], limit: int = SLICE_BYTES
) -> Iterator[Rows]:
    """Slice text arrays, or batches with a `text` column, into chunks of about `limit` bytes without splitting a text.

    Once the input is exhausted, unused Arrow memory is released to the OS, because a Python worker outlives its task.
    """
    for batch in batches:
        texts = batch["text"] if isinstance(batch, pa.RecordBatch) else batch
        for span in split_by_size(
            pc.binary_length(texts).fill_null(0).to_numpy(), limit
        ):
            yield batch[span]
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()
