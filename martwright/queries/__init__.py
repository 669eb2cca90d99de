"""Entry points for every job and report, with the signature `query(spark, input_folder) -> DataFrame`.

A query builds its job's inputs from the raw feeds in the folder, runs the job against a temporary
warehouse, and returns the stored output. Incremental queries run two loads: the first over the rows that
landed before a cutoff, the second over all rows. Each module has a companion `<module>_sql` with equivalent
DuckDB SQL, which the tests use as a reference.
"""

from datetime import UTC, datetime

CUTOFF = datetime(2025, 10, 1, tzinfo=UTC)
