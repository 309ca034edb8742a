"""Even and stable placement of rows in shards."""

from __future__ import annotations

from collections import Counter

import pytest

from fleetlens.llm.sharding import fill_table, place, write_shards


def test_table_is_even_weighted_and_stable():
    names = {f"s{k}": 1 for k in range(10)}
    table = fill_table(names, 65_537)
    counts = Counter(table)
    assert max(counts.values()) - min(counts.values()) <= 1
    doubled = Counter(fill_table(names | {"s3": 2}, 65_537))
    assert abs(doubled["s3"] / doubled["s4"] - 2) < 0.01
    fewer = fill_table({k: 1 for k in names if k != "s9"}, 65_537)
    assert sum(a != b for a, b in zip(table, fewer) if a != "s9") < 0.05 * 65_537
    with pytest.raises(ValueError):
        fill_table({})


def test_every_row_is_placed(spark, scratch_dir):
    weights = {"a": 1, "b": 1, "c": 2}
    rows = spark.range(20_000).selectExpr("if(id < 5, null, id) as doc_id", "id as row")
    placed = place(rows, weights)
    counts = dict(placed.groupBy("shard").count().collect())
    assert sum(counts.values()) == 20_000 and 0.45 < counts["c"] / 20_000 < 0.55
    write_shards(rows, f"{scratch_dir}/shards", weights)
    stored = spark.read.parquet(f"{scratch_dir}/shards")
    assert sorted(stored.select("row", "slot", "shard").collect()) == sorted(placed.select("row", "slot", "shard").collect())
    assert place(rows.limit(0), weights).collect() == []
