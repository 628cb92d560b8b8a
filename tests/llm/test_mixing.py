import re
from collections import defaultdict

from burstscope.llm.common import ROW
from burstscope.llm.mixing import mix_sources

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def reshared(sizes, weights, budget, most):
    """Targets by sharing the excess again until none is left."""
    total, targets, open_ = budget * sum(sizes), [0.0] * len(sizes), set(range(len(sizes)))
    while True:
        level = (total - sum(t for i, t in enumerate(targets) if i not in open_)) / (sum(weights[i] for i in open_) or 1)
        over = {i for i in open_ if level * weights[i] > most * sizes[i]}
        for i in open_:
            targets[i] = most * sizes[i] if i in over else level * weights[i]
        open_ -= over
        if not over or not open_:
            return targets


def test_sources_reach_their_targets(docs, corpus):
    mix, sizes = mix_sources(docs)
    sizes = sizes.collect()
    by_source = defaultdict(int)
    for _, text, source in corpus:
        by_source[source] += len(WORD.findall(text or ""))
    names = sorted(by_source, key=lambda s: (s is None, s or ""))
    want = dict(zip(names, reshared([by_source[s] for s in names], [(3, 1, 2)[i % 3] for i in range(len(names))], 1.5, 2)))
    taken, per_row, end = defaultdict(int), defaultdict(int), 0
    source_of = {r[ROW]: r["source"] for r in sizes}
    for r in sorted(mix.collect(), key=lambda r: r["position"]):
        assert r["position"] == end
        end += r["words"]
        taken[source_of[r[ROW]]] += r["words"]
        per_row[r[ROW]] += r["words"]
    for r in sizes:
        assert abs(r["target"] - want[r["source"]]) < 1e-6 and r["source_size"] == by_source[r["source"]]
        assert abs(taken[r["source"]] - r["target"]) <= 1 + len(names)
        assert per_row[r[ROW]] <= 2 * r["size"]
    assert mix_sources(docs)[0].exceptAll(mix).isEmpty()


def test_empty_table(no_docs):
    mix, sizes = mix_sources(no_docs)
    assert mix.collect() == [] == sizes.collect()
