"""Deduplication of redelivered records in a stream."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def once_each(stream: DataFrame, id_column: str) -> DataFrame:
    """Deduplicate a stream by id, regardless of how far apart the duplicates arrive.

    A streaming ``dropDuplicates`` does no partial aggregation before its shuffle, so a burst of
    redeliveries would overload one task. Deduplicating locally first reduces that skew.
    """
    return deduplicate_locally(stream, id_column).dropDuplicates([id_column])


def deduplicate_locally(stream: DataFrame, id_column: str) -> DataFrame:
    """Deduplicate by id within each Arrow batch, without a shuffle or any state."""

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices = np.unique(batch[id_column].to_numpy(), return_index=True)
            yield batch.take(first_indices)

    return stream.mapInArrow(deduplicate_batches, stream.schema)
