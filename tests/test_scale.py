from random import Random
from types import SimpleNamespace

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from loanlake.scale import settings
from loanlake.scale.joins import join_on, lookup_join, salted_join
from loanlake.scale.ordered import OrderedGroups
from loanlake.scale.stored import paginate_rows, store
from loanlake.storage import files, scratch
from loanlake.storage.scratch import shared_folder
from tests.books import frame
from tests.compare import assert_same_rows
from tests.sessions import FORCE_SHUFFLE_CONF, configured, get_physical_plan


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a skewed DataFrame of 300,000 rows, half of which have key 0."""
    key = F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id"))
    return spark.range(0, 300_000, numPartitions=8).withColumn("key", key)


def largest_task_share(df) -> float:
    counts_df = df.groupBy(F.spark_partition_id()).agg(
        F.count("*"), F.max(df.columns[-1])
    )
    partition_sizes = [row[1] for row in counts_df.collect()]
    return max(partition_sizes) / sum(partition_sizes)


def test_split_groups_match_native_window_results(spark, as_if_large):
    rng = Random(0)
    keys = ["hot", "hot", None, *"abcdefgh"]
    sort_values = [None, float("nan"), -1.0, 0.0, 2.5]
    rows = [
        (rng.choice(keys), rng.choice(sort_values), n, n % 7 - 3) for n in range(400)
    ]
    df = frame(spark, rows, "key string, place double, id int, value int")
    value = F.col("value")
    partition_window = Window.partitionBy("key")
    ordered_window = partition_window.orderBy("place", "id")

    groups = OrderedGroups.of(df, ["key"], ["place", "id"])
    scanned = groups.scan(
        running={"r": value},
        total={"t": value},
        previous={"p": value},
        following={"f": value},
    )
    sum_columns = F.sum(value).over(ordered_window), F.sum(value).over(partition_window)
    lag_lead_columns = F.lag(value).over(ordered_window), F.lead(value).over(
        ordered_window
    )
    assert groups.is_split
    assert_same_rows(scanned.frame, df.select("*", *sum_columns, *lag_lead_columns))


def test_window_over_hot_key_is_distributed_across_tasks(spark, skewed):
    with configured(spark, FORCE_SHUFFLE_CONF):
        numbered_df = (
            OrderedGroups.of(skewed, ["key"], ["id"])
            .scan(running={"n": F.lit(1)})
            .frame
        )
        assert largest_task_share(numbered_df) < 0.3
    assert not OrderedGroups.of(skewed.where("key > 0"), ["key"], ["id"]).is_split


def test_salted_join_distributes_hot_key_across_tasks(spark, skewed):
    lookup_df = spark.range(300_000).selectExpr("id AS key", "id AS payload")
    with configured(spark, FORCE_SHUFFLE_CONF):
        assert largest_task_share(skewed.join(lookup_df, "key")) > 0.5
        assert largest_task_share(salted_join(skewed, lookup_df, ["key"])) < 0.3


@pytest.mark.parametrize("match_nulls", [False, True])
@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_unsalted_join(spark, as_if_large, how, match_nulls):
    left_df = frame(
        spark, [(key, 0) for key in [1, None, 2] * 30 + [3]], "k int, v int"
    )
    right_df = frame(
        spark, [(1, "a"), (None, "b"), (3, "c"), (4, "d")], "k long, t string"
    )
    assert_same_rows(
        salted_join(left_df, right_df, ["k"], how, match_nulls=match_nulls),
        join_on(left_df, right_df, ["k"], how, match_nulls=match_nulls),
    )


def test_table_is_broadcast_only_within_row_and_byte_limits(spark, skewed):
    table = store(spark.range(100).toDF("key"))
    assert "BroadcastHashJoin" in get_physical_plan(lookup_join(skewed, table, ["key"]))
    for limit in (
        {settings.BROADCAST_ROWS: "99"},
        {"spark.sql.autoBroadcastJoinThreshold": "99"},
    ):
        with configured(spark, limit):
            assert not table.fits_broadcast()


def test_precomputed_counts_distribute_hot_key_without_sampling(spark, skewed):
    counts_df = store(skewed.groupBy("key").count()).frame
    fail_on_read_df = skewed.where(F.raise_error("sampled").isNull())
    with configured(spark, FORCE_SHUFFLE_CONF):
        salted_join(fail_on_read_df, counts_df, ["key"], matches="count")
        assert (
            largest_task_share(salted_join(skewed, counts_df, ["key"], matches="count"))
            < 0.3
        )


@pytest.mark.parametrize("rows", [0, 4, 5])
def test_pagination_returns_each_row_once(spark, rows):
    pages = [
        [row.id for row in page] for page in paginate_rows(spark.range(rows), "id", 2)
    ]
    assert pages == [
        list(range(start, min(start + 2, rows))) for start in range(0, rows, 2)
    ]


def test_scratch_scope_deletes_only_its_own_unretained_tables(spark, tmp_path):
    outer = store(spark.range(1))
    with scratch.scope(spark) as retained_paths:
        temp = store(spark.range(1))
        retained = store(spark.range(1))
        retained_paths.add(retained.path)
    assert [files.exists(spark, t.path) for t in (outer, temp, retained)] == [
        True,
        False,
        True,
    ]
    with pytest.raises(ValueError, match="not a scratch path"):
        scratch.release(spark, str(tmp_path))


def test_intermediate_tables_are_written_to_shared_directory(spark):
    assert store(spark.range(1)).path.startswith(shared_folder(spark))


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_without_shared_directory_raises(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=context))
