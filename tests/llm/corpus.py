"""Helpers for building small document DataFrames. All text is synthetic."""

import random
import string
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import frame

# Names that the operators use for intermediate and output columns, plus one that needs quoting.
CONFLICTING_COLUMNS = "a.b address count digest file item key label labels node rank row score sender size suspect token words"


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a document DataFrame coalesced to three partitions, with extra columns to expose name collisions."""
    return with_conflicting_columns(
        frame(spark, "doc_id long, text string", rows).coalesce(3)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS.split(), lit("own")))


def random_words(
    rng: random.Random, count: int, alphabet: str = string.ascii_lowercase
) -> list[str]:
    return ["".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(count)]


def replace_random_words(rng: random.Random, words: list[str], count: int) -> list[str]:
    """Return a copy of `words` with `count` of them replaced by random words."""
    replacements = dict(
        zip(rng.sample(range(len(words)), count), random_words(rng, count), strict=True)
    )
    return [replacements.get(i, word) for i, word in enumerate(words)]
