import random
from collections import Counter, defaultdict

from pyspark.sql.functions import col

from bonusgrid.llm.sharding import (
    assign_shards,
    jump_hash,
    find_moved_rows,
    shard_for_key,
    write_shards,
)
from tests.comparison import collect_row_counts
from tests.llm.corpora import documents, make_df, edge_case_documents


def reference_jump_hash(key: int, num_shards: int) -> int:
    shard, next_shard = -1, 0
    while next_shard < num_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def test_jump_hash_matches_reference_implementation(spark):
    rng = random.Random(6)
    shard_counts = [1, 2, 24, 1_000, 2**31 - 1]
    keys = [
        0,
        1,
        -1,
        2**63 - 1,
        -(2**63),
        *(rng.getrandbits(64) - 2**63 for _ in range(1_000)),
    ]
    df = make_df(spark, [(key,) for key in keys], "key long")
    for key, *shards in df.select(
        "key", *(jump_hash(col("key"), n) for n in shard_counts)
    ).collect():
        assert shards == [reference_jump_hash(key, count) for count in shard_counts]


def test_shards_are_balanced_and_resharding_moves_rows_only_to_new_shard(spark):
    keys_df = spark.range(48_000)
    transitions = collect_row_counts(
        keys_df.select(
            shard_for_key("id", 24).alias("old"), shard_for_key("id", 25).alias("new")
        )
    )
    assert all(new in (old, 24) for old, new in transitions)
    shard_sizes = Counter(new for _, new in transitions.elements())
    assert len(shard_sizes) == 25 and all(
        1_750 < size < 2_100 for size in shard_sizes.values()
    )
    assert find_moved_rows(keys_df, "id", 24, 25).count() == shard_sizes[24]


def test_slots_are_contiguous_when_skewed_key_spans_partitions(spark, settings_of):
    settings_of({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = (
        [(i, "a") for i in range(300)] + [(None, "b")] * 300 + edge_case_documents(1000)
    )
    docs = documents(spark, rows)
    sharded_df = assign_shards(docs, "doc_id", 4)
    slots_by_shard = defaultdict(list)
    shards_by_doc_id = defaultdict(set)
    assert sharded_df.columns == docs.columns
    assert collect_row_counts(sharded_df, "doc_id", "text") == Counter(rows)
    for row in sharded_df.collect():
        slots_by_shard[row.shard].append(row.slot)
        shards_by_doc_id[row.doc_id].add(row.shard)
        assert row.key == "mine"
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert all(len(shards) == 1 for shards in shards_by_doc_id.values())


def test_writes_every_row_to_its_assigned_shard(spark, tmp_path):
    write_shards(spark.range(100), "id", 3, str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert (
        written_df.filter(col("shard") == shard_for_key("id", 3)).count()
        == written_df.count()
        == 100
    )


def test_empty_input_returns_no_rows(spark):
    assert assign_shards(documents(spark, []), "doc_id", 24).isEmpty()
