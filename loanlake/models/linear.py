"""Distributed linear algebra helpers for computing moments and weighted sums over loans."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Moments:
    """The Gram matrix of the columns ``1, x1, ..., xn`` over a set of rows."""

    products: np.ndarray

    def __add__(self, other: "Moments") -> "Moments":
        return Moments(self.products + other.products)

    @property
    def count(self) -> float:
        """The number of rows."""
        return self.products[0, 0]

    @property
    def mean(self) -> np.ndarray:
        """The mean of each column."""
        return self.products[0, 1:] / self.count

    @property
    def scatter(self) -> np.ndarray:
        """The scatter matrix: summed products of the columns' deviations from their means."""
        return self.products[1:, 1:] - self.count * np.outer(self.mean, self.mean)


def sum_over_batches(
    df: DataFrame,
    aggregate_batch: Callable[[np.ndarray], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Apply ``aggregate_batch`` to each batch of rows and sum the resulting fixed-shape arrays.

    The function runs on the executors and receives a matrix with one row per DataFrame column.
    Spark combines the per-partition sums, so only a single array is collected to the driver.
    """

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            total += aggregate_batch(
                np.stack([column.to_numpy() for column in batch.columns])
            )
        indices = np.flatnonzero(total)
        yield pa.record_batch({"cell": indices, "value": total.flat[indices]})

    sums_df = (
        df.mapInArrow(aggregate_partition, "cell bigint, value double")
        .groupBy("cell")
        .sum("value")
    )
    indices, values = sums_df.toArrow().columns
    result = np.zeros(shape)
    result.flat[indices.to_numpy()] = values.to_numpy()
    return result


def moments_by_group(
    df: DataFrame, group_id: Column, n_groups: int, columns: Sequence[str]
) -> dict[int, Moments]:
    """Compute the moments of each non-empty group.

    Group ids are zero-based, and column values must be finite and non-null.
    """

    def compute_gram_matrices(batch: np.ndarray) -> np.ndarray:
        group_points = (batch[1:, batch[0] == i] for i in range(n_groups))
        return np.stack([points @ points.T for points in group_points])

    size = len(columns) + 1
    design_df = df.select(group_id.alias("group"), F.lit(1.0).alias("one"), *columns)
    gram_matrices = sum_over_batches(
        design_df, compute_gram_matrices, (n_groups, size, size)
    )
    return {i: Moments(gram) for i, gram in enumerate(gram_matrices) if gram[0, 0]}


def weighted_sum(
    columns: Iterable[str], weights: Iterable[float], intercept: float = 0.0
) -> Column:
    """Return the weighted sum of the columns plus the intercept."""
    pairs = zip(columns, weights, strict=True)
    terms = (f"{float(weight)!r}D * `{name}`" for name, weight in pairs)
    return F.expr(" + ".join([f"{float(intercept)!r}D", *terms]))


def argmax_linear_score(
    columns: Sequence[str], weights: np.ndarray, intercepts: np.ndarray
) -> Column:
    """Return the index of the highest linear score, given one row of ``weights`` per score.

    Uses a UDF because a single expression would generate a method too large for the JVM to compile.
    """

    @F.arrow_udf("bigint")
    def argmax_udf(features: pa.Array) -> pa.Array:
        matrix = np.column_stack([column.to_numpy() for column in features.flatten()])
        return pa.array((matrix @ weights.T + intercepts).argmax(axis=1))

    return argmax_udf(F.struct(*columns)).cast("int")


def constant_array(values: Iterable[float]) -> Column:
    """Build an array literal from finite doubles."""
    return F.expr(
        f"CAST(array({', '.join(f'{float(v)!r}D' for v in values)}) AS ARRAY<DOUBLE>)"
    )
