import zlib
from collections import Counter, defaultdict

import pytest

from shopcube.llm import sharding


def test_documents_fill_shards_evenly(spark, tmp_path):
    docs = spark.range(3000).selectExpr("id doc_id", "if(id % 50 = 0, null, repeat('é', id % 97)) text", "'a' shard", "id slot")
    rows = sharding.shard_documents(docs, f"{tmp_path}/maps", shards=8).collect()
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    places, loads = defaultdict(list), Counter()
    for r in rows:
        data = texts[r.doc_id].encode()
        assert (r.size, r.text_crc32) == (len(data) + 16, zlib.crc32(data))
        places[r.shard].append(r.slot)
        loads[r.shard] += r.size
    assert len(rows) == 3000 and len(places) == 8
    assert all(sorted(p) == list(range(len(p))) for p in places.values())
    assert max(loads.values()) - min(loads.values()) < 0.01 * min(loads.values())


def test_repeated_rows_and_empty_tables(spark, tmp_path):
    docs = spark.createDataFrame([(1, "a"), (1, "a"), (None, None)], "doc_id long, text string")
    rows = sharding.shard_documents(docs, f"{tmp_path}/a").collect()
    assert len({(r.shard, r.slot) for r in rows}) == 3
    assert sharding.shard_documents(docs.limit(0), f"{tmp_path}/b").count() == 0


def test_rebalancing_moves_few_slots():
    totals = [(i * 7919) % 1000 + 1 for i in range(4096)]
    placed = sharding.balanced_map(totals, 40)
    assert sharding.rebalance(placed, totals, 40) == placed
    grown = sharding.rebalance(placed, totals, 41)
    moved = [(a, b) for a, b in zip(placed, grown) if a != b]
    loads = Counter()
    for slot, shard in enumerate(grown):
        loads[shard] += totals[slot]
    assert {b for _, b in moved} == {40} and len(moved) < 4096 / 20
    assert max(loads.values()) < 1.021 * sum(totals) / 41


def test_stored_versions_are_kept(spark, tmp_path):
    sharding.save_map(spark, f"{tmp_path}/maps", 1, [0, 1, 0])
    sharding.save_map(spark, f"{tmp_path}/maps", 2, [0, 1, 1])
    read = lambda v: [r.shard for r in sharding.load_map(spark, f"{tmp_path}/maps", v).orderBy("virtual_slot").collect()]
    assert (read(1), read(2)) == ([0, 1, 0], [0, 1, 1])


def test_a_later_call_edits_the_stored_map(spark, tmp_path):
    docs = spark.range(4000).selectExpr("id doc_id", "repeat('a', id % 97) text")
    where = lambda shards: {r.doc_id: r.shard for r in sharding.shard_documents(docs, f"{tmp_path}/maps", shards=shards).collect()}
    first = where(8)
    assert where(8) == first and sharding.latest_version(spark, f"{tmp_path}/maps") == 1
    grown = where(9)
    moved = {d for d in first if first[d] != grown[d]}
    assert sharding.latest_version(spark, f"{tmp_path}/maps") == 2
    assert {grown[d] for d in moved} == {8} and 0 < len(moved) < 4000 / 7
    with pytest.raises(ValueError):
        where(8)
