import hashlib
from collections import Counter, defaultdict

import numpy as np

from burstscope.llm import fuse_filter
from burstscope.llm.exact_dedup import find_copies


def test_groups_match_plain_python(docs, corpus):
    groups = defaultdict(list)
    for i, text, _ in corpus:
        bare = (text or "").translate(dict.fromkeys(b" \t\n\x0b\x0c\r"))
        groups[bare].append((-len(text or ""), i is None, i))
    want = Counter()
    for bare, rows in groups.items():
        for row in rows:
            want[row[2], min(rows)[2], len(rows), hashlib.sha256(bare.encode()).hexdigest()] += 1
    for batches in (1, 2, 3):
        got = find_copies(docs, batches, keys_per_filter=20).collect()
        assert Counter((r["doc_id"], r["keep_id"], r["group_size"], r["text_sha256"]) for r in got) == want
        assert sum(r["kept"] for r in got) == len(groups)


def test_filters_hold_all_their_keys():
    rng = np.random.default_rng(1)
    for n in (0, 1, 2, 3, 10, 1000, 30_000):
        keys = rng.integers(0, 2 ** 63, n).astype(np.uint64)
        built = fuse_filter.build(np.concatenate([keys, keys[:5]]))
        assert fuse_filter.contains(built, keys).all()
        others = rng.integers(0, 2 ** 63, 50_000).astype(np.uint64)
        assert fuse_filter.contains(built, others).mean() < 0.01
        assert len(built) < 1.4 * n + 600


def test_empty_table(no_docs):
    assert find_copies(no_docs).collect() == []
