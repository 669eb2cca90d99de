"""Exceptions that abort a job without committing partial changes."""


class WarehouseError(Exception):
    """Base class for all errors raised intentionally by this library."""


class SchemaMismatchError(WarehouseError):
    """A table's columns do not match its declared schema."""


class MissingTableError(WarehouseError, KeyError):
    """A required table has not been loaded yet."""


class MissingWatermarkError(WarehouseError):
    """An incremental load was started before the full load that sets its high-water mark."""


class AmbiguousHistoryError(WarehouseError):
    """A key's version history is ambiguous at some point in time."""


class ConstraintViolationError(WarehouseError):
    """Incoming rows violate a constraint on the target table."""


class CheckpointMismatchError(WarehouseError):
    """A stream's checkpoint differs from the one used for the warehouse's committed micro-batches."""


class BackfillResumeError(WarehouseError):
    """A backfill cannot resume because the warehouse or the data for already replayed days has changed."""


class ConcurrentWriteError(WarehouseError):
    """Another process committed to the warehouse after this process opened it."""
