import zlib
from collections import Counter, defaultdict

from burstscope.llm.sharding import assign_shards, rendezvous_shard


def test_sizes_slots_and_growth(docs, corpus):
    got = assign_shards(docs).collect()
    want = Counter((i, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t, _ in corpus)
    assert Counter((r["doc_id"], r["size"], r["text_crc32"]) for r in got) == want
    slots, by_id = defaultdict(list), defaultdict(set)
    for r in got:
        slots[r["shard"]].append(r["slot"])
        by_id[r["doc_id"]].add((r["shard"], r["grown_shard"]))
        assert r["grown_shard"] in (r["shard"], 8)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(s) == 1 for s in by_id.values())


def test_weights_and_movement(spark):
    ids = spark.range(40_000)
    weights = [1.0, 2.0, 1.0]
    counts = ids.groupBy(rendezvous_shard(ids["id"], weights).alias("s")).count().collect()
    shares = {r["s"]: r["count"] / 40_000 for r in counts}
    assert all(abs(shares[i] - w / 4) < 0.01 for i, w in enumerate(weights))
    before, after = rendezvous_shard(ids["id"], weights), rendezvous_shard(ids["id"], [*weights, 1.0])
    moved = ids.filter(before != after)
    assert moved.filter(after != 3).isEmpty() and abs(moved.count() / 40_000 - 0.2) < 0.01


def test_empty_table(no_docs):
    assert assign_shards(no_docs).collect() == []
