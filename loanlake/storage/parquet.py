"""Write plain Parquet tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F


def replace_table(rows: DataFrame, path: str, partition_by: Sequence[str] = ()) -> int:
    """Overwrite a table and return the row count observed during the write."""
    observation = Observation()
    observed_df = rows.observe(observation, F.count("*").alias("rows"))
    writer = observed_df.write.mode("overwrite").option(
        "partitionOverwriteMode", "static"
    )
    writer.partitionBy(*partition_by).parquet(str(path))
    return observation.get["rows"]
