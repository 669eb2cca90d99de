"""Input tables, each a `<name>.parquet` file or folder, read with explicit schemas."""

from collections.abc import Iterable, Iterator, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from martwright.errors import SchemaMismatchError
from martwright.session import TABLE_SETTINGS, run_concurrently, configure


class InputTables(Mapping[str, DataFrame]):
    """The tables in an input folder, keyed by name. A table's files are listed once, on first access."""

    def __init__(self, spark: SparkSession, location: str, schemas: Mapping[str, str]):
        self.spark = configure(spark, TABLE_SETTINGS)
        self._location = location
        self._schemas = schemas
        self._opened: dict[str, DataFrame] = {}

    def __iter__(self) -> Iterator[str]:
        return iter(self._schemas)

    def __len__(self) -> int:
        return len(self._schemas)

    def __contains__(self, name: object) -> bool:
        return name in self._schemas

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened.setdefault(
                name,
                self.spark.read.schema(self._schemas[name]).parquet(self.path(name)),
            )
        return self._opened[name]

    def path(self, name: str) -> str:
        return f"{self._location}/{name}.parquet"

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read the table as a stream of the files added to its folder."""
        reader = self.spark.readStream.schema(self._schemas[name])
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        return reader.parquet(self.path(name))

    def check_schemas(self, names: Iterable[str]) -> None:
        """Validate that the files contain every declared column. A missing column would silently read as null."""
        run_concurrently(
            self.spark, (partial(self._check_schema, name) for name in names)
        )

    def _check_schema(self, name: str) -> None:
        missing_columns = set(self[name].dtypes) - set(
            self.spark.read.parquet(self.path(name)).dtypes
        )
        if missing_columns:
            raise SchemaMismatchError(
                f"{self.path(name)} lacks the columns {sorted(missing_columns)}."
            )
