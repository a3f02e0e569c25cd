from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq

from comove.llm.sharding import assign_shards, select_best_shards, write_shards
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, in_order, split_words


def group_by_shard(sharded_rows: list[dict]) -> dict[int, list[dict]]:
    shards = defaultdict(list)
    for row in sharded_rows:
        assert row["size"] == len((row["text"] or "").encode()) + 16
        shards[row["shard"]].append(row)
    assert all(
        sorted(row["slot"] for row in rows) == list(range(len(rows)))
        for rows in shards.values()
    )
    return shards


def test_sharding_balances_bytes_tokens_and_rows_deterministically(spark, rng):
    texts = [
        f"{n} " + rng.choice(["a ", "lengthyword "]) * int(rng.lognormvariate(3, 1))
        for n in range(4000)
    ]
    docs = documents(spark, enumerate(texts + texts[:300]))
    result = in_order(assign_shards(docs, 4, lane_items=512))
    loads = np.array(
        [
            np.sum([(row["size"], len(split_words(row["text"])), 1) for row in rows], 0)
            for rows in group_by_shard(result).values()
        ]
    )
    assert (
        len(loads) == 4
        and (np.ptp(loads, axis=0) / loads.mean(axis=0) < [0.005, 0.03, 0.03]).all()
    )
    assert len({(row["text"], row["shard"]) for row in result}) == len(texts)
    assert in_order(assign_shards(docs.repartition(5), 4, lane_items=512)) == result


def test_large_duplicate_group_does_not_skew_shard_row_counts(spark, rng):
    texts = [f"{n} " + "word " * int(rng.lognormvariate(3, 1)) for n in range(3000)] + [
        "a copy"
    ] * 150
    shards = group_by_shard(
        in_order(assign_shards(documents(spark, enumerate(texts)), 10))
    )
    assert max(map(len, shards.values())) < 1.1 * len(texts) / 10


def test_splits_only_duplicate_groups_exceeding_shard_capacity(spark):
    texts = ["the same text again"] * 1500 + [
        f"text number {n // 2:07}" for n in range(3000)
    ]
    result = in_order(assign_shards(documents(spark, enumerate(texts)), 10))
    sizes = [
        sum(row["size"] for row in rows) for rows in group_by_shard(result).values()
    ]
    assert len(sizes) == 10 and max(sizes) < 1.01 * min(sizes)
    assert len({(row["text"], row["shard"]) for row in result[1500:]}) == 1500


def test_edge_case_rows_are_sharded_and_written_in_slot_order(spark, tmp_path):
    rows = [*enumerate(EDGE_CASE_TEXTS), (3, "one"), (None, "one"), (None, None)]
    sharded_df = assign_shards(documents(spark, rows), 3)
    shards = group_by_shard(in_order(sharded_df))
    assert sum(map(len, shards.values())) == len(rows)
    write_shards(sharded_df, str(tmp_path / "shards"))
    for shard, shard_rows in shards.items():
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        assert [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ] == list(range(len(shard_rows)))


def test_empty_table(spark):
    assert in_order(assign_shards(documents(spark, []), 40)) == []


def test_selects_shard_whose_remaining_capacity_best_matches_item():
    remaining_capacity = np.array([[5.0, 9, 1], [5, 1, 9], [1, 20, 20]])
    assert select_best_shards(
        np.array([[2.0, 3, 0], [2, 0, 3], [1, 1, 1], [9, 0, 0]]), remaining_capacity
    ).tolist() == [0, 1, 2, 0]
