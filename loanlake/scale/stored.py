"""Materialized intermediate results that track their size and survive executor loss."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import wraps

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from loanlake.scale import settings
from loanlake.storage import files, scratch
from loanlake.storage.parquet import replace_table


@dataclass(frozen=True)
class Stored:
    """A table materialized in shared scratch storage, with its exact row count.

    Attributes:
        leeway: Multiplier applied to Spark's broadcast size threshold for this table.
    """

    frame: DataFrame
    row_count: int
    path: str
    leeway: int = 1

    def narrowed_to(self, subset_df: DataFrame) -> "Stored":
        """Wrap a filter or projection of this table, keeping its size as an upper bound."""
        return replace(self, frame=subset_df)

    def fits_broadcast(self) -> bool:
        """Return whether the row count and byte size are within the session's broadcast limits."""
        spark = self.frame.sparkSession
        if self.row_count > settings.broadcast_rows(spark):
            return False
        return files.usage(
            spark, self.path
        ).bytes <= self.leeway * settings.broadcast_bytes(spark)

    def release(self) -> None:
        """Delete the table's files. Call this only when nothing will read the table again."""
        scratch.release(self.frame.sparkSession, self.path)


def store(
    df: DataFrame, broadcast_factor: int = 1, *, replacing: Sequence[Stored] = ()
) -> Stored:
    """Write a DataFrame to shared scratch storage and read it back, truncating its lineage.

    The tables in ``replacing`` are released after the write completes.
    """
    spark = df.sparkSession
    path = scratch.scratch_path(spark, "step")
    row_count = replace_table(df, path)
    for table in replacing:
        table.release()
    return Stored(
        spark.read.schema(df.schema).parquet(path), row_count, path, broadcast_factor
    )


def stored_result(step: Callable[..., DataFrame]) -> Callable[..., Stored]:
    """Decorate a function to materialize its result and release its intermediate scratch tables.

    The function's first argument must be a DataFrame.
    """

    @wraps(step)
    def wrapper(df: DataFrame, *args: object, **kwargs: object) -> Stored:
        with scratch.scope(df.sparkSession) as retained_paths:
            result = store(step(df, *args, **kwargs))
            retained_paths.add(result.path)
        return result

    return wrapper


def store_partitioned(
    df: DataFrame, column: str, values: Sequence[str]
) -> dict[str, Stored]:
    """Like :func:`store`, but partition by ``column`` and return one table per requested value.

    Each table tracks its own size. The values must not require escaping in a partition path.
    """
    spark = df.sparkSession
    path = scratch.scratch_path(spark, "step")
    replace_table(df, path, partition_by=[column])
    stored_df = spark.read.schema(df.schema).parquet(path)
    row_counts = dict(stored_df.groupBy(column).count().collect())
    return {
        value: Stored(
            stored_df.where(F.col(column) == value).drop(column),
            row_counts.get(value, 0),
            files.join(path, f"{column}={value}"),
        )
        for value in values
    }


def paginate_rows(df: DataFrame, key: str, page_size: int) -> Iterator[list[Row]]:
    """Yield pages of rows using keyset pagination. ``key`` must be unique and non-null."""
    remaining_df = df
    while page := remaining_df.orderBy(key).take(page_size):
        yield page
        if len(page) < page_size:
            return
        remaining_df = df.where(F.col(key) > page[-1][key])
