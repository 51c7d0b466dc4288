import zlib
from collections import Counter

import pyarrow.parquet as pq

from loanlake.llm import queries
from loanlake.llm.sharding import assign_shards, write_shards
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    read_column_by_doc_id,
    documents,
    edge_case_documents,
    check_edge_case_results,
)
from tests.sessions import configured

SOURCE_SIZES = {"hot": 700, "medium": 200, "small": 50, None: 53}
ROWS = [
    (1000 * source_index + n, "text", "en", source)
    for source_index, (source, size) in enumerate(SOURCE_SIZES.items())
    for n in range(size)
]


def assert_balanced_and_contiguous(rows, n_shards: int) -> None:
    slots_by_shard = [
        sorted(row.slot for row in rows if row.shard == shard)
        for shard in range(n_shards)
    ]
    assert sum(map(len, slots_by_shard)) == len(rows)
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard)
    assert max(map(len, slots_by_shard)) - min(map(len, slots_by_shard)) <= 1


def test_query_returns_shard_size_and_checksum_for_every_document(spark, small_dir):
    rows = queries.shard_assignments(spark, small_dir).collect()
    assert_balanced_and_contiguous(rows, 24)
    assert {
        row.doc_id: (row.size, row.text_crc32, row.law, row.grown_shard) for row in rows
    } == {
        doc_id: (len(text.encode()) + 8, zlib.crc32(text.encode()), "rows", None)
        for doc_id, text in read_column_by_doc_id(small_dir).items()
    }


def test_shards_and_batches_preserve_source_distribution(spark):
    rows = assign_shards(documents(spark, ROWS), 7).orderBy("shard", "slot").collect()
    assert_balanced_and_contiguous(rows, 7)
    shards = [[row for row in rows if row.shard == shard] for shard in range(7)]
    for subset in (*shards, *(shard[20:60] for shard in shards)):
        source_counts = Counter(row.source for row in subset)
        assert all(
            abs(source_counts[s] - len(subset) * n / len(rows)) <= 2.5
            for s, n in SOURCE_SIZES.items()
        )
    hot_doc_ids = [row.doc_id for row in shards[0] if row.source == "hot"]
    assert (
        hot_doc_ids != sorted(hot_doc_ids)
        and 250 < sum(hot_doc_ids) / len(hot_doc_ids) < 450
    )


def test_assignment_depends_on_seed_not_input_order_or_partitioning(spark):
    baseline = assign_shards(documents(spark, ROWS), 7).collect()
    other_session = spark.newSession()
    with configured(other_session, {"spark.sql.shuffle.partitions": "3"}):
        assert_same_rows(
            assign_shards(documents(other_session, ROWS[::-1]), 7), baseline
        )
    assert (
        len(
            set(assign_shards(documents(spark, ROWS), 7, seed=1).collect())
            & set(baseline)
        )
        < 50
    )


def test_shard_files_are_sorted_by_slot(spark, tmp_path):
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        write_shards(assign_shards(documents(spark, ROWS), 2), tmp_path / "shards")
    for shard, size in enumerate((502, 501)):
        part_files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        assert len(part_files) > 1
        slots = [
            slot
            for path in part_files
            for slot in pq.read_table(path)["slot"].to_pylist()
        ]
        assert slots == list(range(size))


def test_assigns_slots_to_edge_case_rows_with_more_shards_than_rows(spark):
    rows = check_edge_case_results(assign_shards(edge_case_documents(spark), 24))
    assert_balanced_and_contiguous(
        [row for group in rows.values() for row in group], 24
    )
    assert assign_shards(documents(spark, {}), 24).collect() == []
