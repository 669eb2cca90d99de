"""Utilities for vector columns: validation, integer quantisation and conversion from Arrow to NumPy."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, forall, mode, size, transform, when

# Every integer below this limit is exactly representable as a double.
MAX_EXACT_DOUBLE_INT = 2**53


def quantise(vector: Column, scale: int, offset: int = 0) -> Column:
    """Quantise each element `x` to the long `floor(scale * x) + offset`; null unless `abs(scale * x) < 2**53`."""

    def quantise_element(value: Column) -> Column:
        scaled = value.cast("double") * scale
        return when(F.abs(scaled) < MAX_EXACT_DOUBLE_INT, floor(scaled) + offset)

    return transform(vector, quantise_element)


def is_finite(vector: Column) -> Column:
    """Check that a vector is non-empty and contains only finite numbers. The result is never null."""
    return (
        (size(vector) > 0) & forall(vector, lambda x: F.abs(x.cast("double")) < np.inf)
    ).eqNullSafe(True)


def most_common_length(df: DataFrame, vector: Column) -> int:
    """Return the most common length among finite vectors (the shortest on a tie), or 0 if there are none."""
    return (
        df.where(is_finite(vector))
        .select(mode(size(vector), deterministic=True))
        .first()[0]
        or 0
    )


def is_valid_vector(vector: Column, length: int) -> Column:
    """Check that a vector is finite and has the given length. The result is never null."""
    return is_finite(vector) & (size(vector) == length)


def to_matrix(vectors: pa.Array, length: int) -> np.ndarray:
    """Convert equal-length vectors to a matrix with one row per vector, skipping null vectors."""
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(vectors) - vectors.null_count, length)


def extract_valid_vectors(
    vectors: pa.Array, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a validity mask and a matrix of the valid vectors, applying the `is_valid_vector` rules within a task."""
    is_valid = pc.equal(vectors.value_lengths(), length).fill_null(False).to_numpy(
        zero_copy_only=False
    ) & (length > 0)
    finite_mask = (
        pc.is_finite(vectors.filter(is_valid).flatten())
        .fill_null(False)
        .to_numpy(zero_copy_only=False)
    )
    is_valid[np.flatnonzero(is_valid)] = finite_mask.reshape(
        is_valid.sum(), length
    ).all(axis=1)
    return is_valid, to_matrix(vectors.filter(is_valid), length)


def rebatch(
    batches: Iterable[pa.RecordBatch], batch_size: int
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches of `batch_size`. The last batch may be smaller."""
    pending, row_count = [], 0
    for batch in batches:
        pending.append(batch)
        row_count += len(batch)
        while row_count >= batch_size:
            combined = pa.concat_batches(pending)
            yield combined[:batch_size]
            pending = [combined[batch_size:]]
            row_count = row_count - batch_size
    if row_count:
        yield pa.concat_batches(pending)
