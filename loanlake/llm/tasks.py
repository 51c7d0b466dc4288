"""Helpers for Python code that runs inside Spark tasks."""

import pickle
from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

Model = TypeVar("Model")

# Number of bytes or list elements that a task processes at a time.
SLICE_SIZE = 1 << 20


def iter_slices(sizes: np.ndarray, target_size: int = SLICE_SIZE) -> Iterator[slice]:
    """Group consecutive items into slices that exceed ``target_size`` by at most one item."""
    starts = run_starts((np.cumsum(sizes) - sizes) // target_size)
    return (
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(sizes)])
    )


def apply_in_slices(
    func: Callable[[pa.Array], pa.Array], result_type: str, values: Column
) -> Column:
    """Apply ``func`` to a binary or array column in bounded slices. Values must not be null."""

    @F.arrow_udf(result_type)
    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            length_func = (
                pc.list_value_length
                if pa.types.is_list(batch.type)
                else pc.binary_length
            )
            for batch_slice in iter_slices(length_func(batch).to_numpy()):
                yield func(batch[batch_slice])

    return apply(values)


def share(spark: SparkSession, model: Model) -> Callable[[], Model]:
    """Broadcast a bounded-size model and return a getter that unpickles it once per Python worker."""
    broadcast = spark.sparkContext.broadcast({"pickled": cloudpickle.dumps(model)})

    def get_model() -> Model:
        if "model" not in broadcast.value:
            broadcast.value["model"] = pickle.loads(broadcast.value["pickled"])
        return broadcast.value["model"]

    return get_model


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows that are equal in all columns."""
    is_run_start = np.zeros(len(columns[0]), dtype=bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_run_start)


def run_last_indices(starts: np.ndarray, total_length: int) -> np.ndarray:
    """Return the last index of each run, given the start indices and the total length."""
    return np.append(starts, total_length)[1:] - 1


def as_lists(values: np.ndarray, sizes: np.ndarray | list[int]) -> pa.ListArray:
    """Split a flat array into consecutive Arrow lists of the given sizes."""
    offsets = np.append(0, np.cumsum(sizes)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)
