"""The best documents for stated passages by weighted terms, found through document tries."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from burstscope.llm.common import read_documents, staged
from burstscope.session import ship_package
from burstscope.sources.tables import read_table

#: A-Z become small; every other ASCII character but digits and letters ends a term.
_FOLD = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256)).lower()


def terms_of(text: str | None) -> list[bytes]:
    """Runs of ASCII letters and digits and of all other characters beyond ASCII, with A-Z in lower case."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_FOLD).split()


def impact(tf: np.ndarray, m: np.ndarray) -> np.ndarray:
    """What a term adds per unit of weight; it rises with ``tf`` and falls with the length factor ``m``."""
    return (1_000_000_000 * tf) // (1000 * tf + 8 * m)


@dataclass
class Node:
    """Documents ``first`` to ``last`` of a trie, which share a path of terms."""

    first: int
    last: int
    children: list[int]
    terms: np.ndarray | None = None
    most: np.ndarray | None = None  # per term, its largest tf below this node
    bounds: np.ndarray | None = None
    least_m: int = 0


class DocumentTrie:
    """Term vectors as paths from frequent to rare terms; vectors that begin alike share nodes.

    Each node knows the largest tf of every term below it and the smallest
    length factor, which bound the score of any document there.  A node of up
    to ``leaf`` documents isn't split further.
    """

    def __init__(self, lengths: np.ndarray, terms: np.ndarray, tf: np.ndarray, m: np.ndarray, leaf: int = 32):
        starts = np.concatenate(([0], np.cumsum(lengths)))
        self.nodes: list[Node] = []
        placed: list[np.ndarray] = []
        n_placed = 0
        # (documents, how many terms they share, parent); a node comes before its children
        stack = [(np.arange(len(lengths)), 0, -1)]
        while stack:
            docs, depth, parent = stack.pop()
            if parent >= 0:
                self.nodes[parent].children.append(len(self.nodes))
            node = Node(n_placed, n_placed + len(docs), [])
            self.nodes.append(node)
            groups = [docs]
            while len(docs) > leaf and len(groups) == 1 and depth < lengths[docs].max():
                longer = lengths[docs] > depth
                following = np.full(len(docs), -1)
                following[longer] = terms[starts[docs[longer]] + depth]
                order = np.argsort(following, kind="stable")
                docs, following = docs[order], following[order]
                groups = np.split(docs, np.flatnonzero(np.diff(following)) + 1)
                depth += 1
            if len(groups) == 1:
                placed.append(docs)
                n_placed += len(docs)
            else:
                # last in, first out: children take their places in order, right behind each other
                stack.extend((group, depth, len(self.nodes) - 1) for group in reversed(groups))
        self.order = np.concatenate(placed) if placed else np.zeros(0, int)
        counts = lengths[self.order]
        self.starts = np.concatenate(([0], np.cumsum(counts)))
        taken = np.repeat(starts[self.order] - self.starts[:-1], counts) + np.arange(self.starts[-1])
        self.terms = terms[taken]
        self.impacts = impact(tf[taken], np.repeat(m[self.order], counts))
        self._bound(tf[taken], m[self.order])

    def _bound(self, tf: np.ndarray, m: np.ndarray) -> None:
        for node in reversed(self.nodes):
            if node.children:
                below = [self.nodes[c] for c in node.children]
                terms, most = (np.concatenate(x) for x in zip(*((c.terms, c.most) for c in below)))
                node.least_m = min(c.least_m for c in below)
            else:
                span = slice(self.starts[node.first], self.starts[node.last])
                terms, most = self.terms[span], tf[span]
                node.least_m = int(m[node.first:node.last].min())
            order = np.lexsort((most, terms))
            last = np.append(np.diff(terms[order]) != 0, True)
            node.terms, node.most = terms[order][last], most[order][last]
            node.bounds = impact(node.most, np.int64(node.least_m))

    def search(self, weights: np.ndarray, k: int) -> list[tuple[int, int]]:
        """The ``k`` best ``(-score, document)`` with a score above 0; equal scores by document number.

        Depth first, the most promising child first; a subtree is left out only
        when its bound is below the ``k``-th score so far.
        """
        best: list[tuple[int, int]] = []
        stack = [(math.inf, 0)] if len(self.order) else []
        while stack:
            bound, at = stack.pop()
            least = -best[-1][0] if len(best) == k else 1
            if bound < least:
                continue
            node = self.nodes[at]
            if node.children:
                bounds = [(int(weights[self.nodes[c].terms] @ self.nodes[c].bounds), c) for c in node.children]
                stack.extend(sorted(b for b in bounds if b[0] >= least))
                continue
            first, last = self.starts[node.first], self.starts[node.last]
            scores = np.add.reduceat(weights[self.terms[first:last]] * self.impacts[first:last],
                                     self.starts[node.first:node.last] - first)
            good = np.flatnonzero(scores >= least)
            docs = self.order[node.first + good]
            top = np.lexsort((docs, -scores[good]))[:k]
            best = sorted([*best, *zip((-scores[good][top]).tolist(), docs[top].tolist())])[:k]
        return best


def term_vectors(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """``doc_id``, ``n`` (all terms of the text) and the ``terms`` of the vocabulary in it with their ``tf``."""
    ship_package(docs.sparkSession)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, terms, tf = [], [], []
            for text in batch["text"]:
                words = terms_of(text.as_py())
                found = Counter(i for w in words if (i := vocabulary.get(w)) is not None)
                sizes.append(len(words)), terms.append(list(found)), tf.append(list(found.values()))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(terms, pa.list_(pa.int32())),
                 pa.array(tf, pa.list_(pa.int32()))], ["doc_id", "n", "terms", "tf"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        counted, f"doc_id {kind}, n long, terms array<int>, tf array<int>")


def _search_block(docs: DataFrame, passages: list[str | None], k: int, trie_rows: int) -> DataFrame:
    """``item`` (place in ``passages``), ``doc_id`` and ``score``: the best ``k`` of every trie."""
    asked = [Counter(terms_of(p)) for p in passages]
    vocabulary = {term: i for i, term in enumerate(dict.fromkeys(t for a in asked for t in a))}
    vectors = staged(term_vectors(docs, vocabulary).filter("n > 0"), "term-vectors")
    n_docs, n_terms = vectors.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    df = np.zeros(len(vocabulary), np.int64)
    # one row per term of the passages
    for term, count in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        df[term] = count
    rank = np.empty(len(df), np.int64)
    rank[np.argsort(-df, kind="stable")] = np.arange(len(df))
    weight = [math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(d) + 1))) for d in df]
    items = [(np.array([rank[vocabulary[t]] for t in a], np.int64),
              np.array([weight[vocabulary[t]] * times for t, times in a.items()], np.int64)) for a in asked]

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found(rows: pa.Table) -> pa.RecordBatch:
            # sorted by doc_id, so that document numbers settle ties
            rows = rows.take(pc.sort_indices(rows, [("doc_id", "ascending")], null_placement="at_end"))
            columns = [rows[c].combine_chunks() for c in ("terms", "tf")]
            lengths = pc.list_value_length(columns[0]).to_numpy(zero_copy_only=False).astype(np.int64)
            terms, tf = (c.flatten().to_numpy().astype(np.int64) for c in columns)
            terms = rank[terms]
            order = np.lexsort((terms, np.repeat(np.arange(len(lengths)), lengths)))
            m = 25 + 75 * rows["n"].to_numpy() * n_docs // n_terms
            trie = DocumentTrie(lengths, terms[order], tf[order], m)
            weights = np.zeros(len(rank), np.int64)
            hits = []
            for item, (places, values) in enumerate(items):
                weights[places] = values
                hits += [(item, doc, -score) for score, doc in trie.search(weights, k)]
                weights[places] = 0
            item, doc, score = zip(*hits) if hits else ((), (), ())
            return pa.RecordBatch.from_arrays(
                [pa.array(item, pa.int32()), rows["doc_id"].combine_chunks().take(pa.array(doc, pa.int64())),
                 pa.array(score, pa.int64())], ["item", "doc_id", "score"])

        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(b.num_rows for b in held) >= trie_rows:
                yield found(pa.Table.from_batches(held))
                held = []
        if held:
            yield found(pa.Table.from_batches(held))

    kind = vectors.schema["doc_id"].dataType.simpleString()
    return vectors.filter(F.size("terms") > 0).mapInArrow(searched, f"item int, doc_id {kind}, score long")


def search_documents(docs: DataFrame, items: DataFrame, k: int = 10, block: int = 2_000,
                     trie_rows: int = 20_000) -> DataFrame:
    """The ``k`` documents that score highest for each item: ``item_id``, ``rank``, ``doc_id``, ``score``.

    Rare terms weigh more, repeats count ever less, and long texts are marked
    down.  Documents are reduced to the terms that occur in an item.  Tasks put
    their documents into tries of about ``trie_rows``, search them for every
    item and pass on at most ``k`` rows each; Spark ranks those.  Items are
    taken in blocks of ``block``, so any number of them may be asked.

    Equal scores rank by ``doc_id``, nulls last.  Texts or items that are null
    or hold no term match nothing; repeated documents each take a rank, and
    repeated items count once.
    """
    spark = docs.sparkSession
    rows = items.select("item_id", "text").distinct().toLocalIterator()
    kind = items.schema["item_id"].dataType.simpleString()
    found = [spark.createDataFrame([], f"item_id {kind}, doc_id {docs.schema['doc_id'].dataType.simpleString()}, "
                                       "score long")]
    while asked := list(islice(rows, block)):
        names = spark.createDataFrame([(i, r["item_id"]) for i, r in enumerate(asked)], f"item int, item_id {kind}")
        hits = _search_block(docs, [r["text"] for r in asked], k, trie_rows)
        best = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
        hits = hits.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
        found.append(hits.join(names, "item").select("item_id", "doc_id", "score"))
    best = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return (reduce(DataFrame.unionByName, found).withColumn("rank", F.row_number().over(best))
            .filter(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score"))


def lexical_search_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten best documents for every passage of the table ``benchmark``."""
    return search_documents(read_documents(spark, base_dir), read_table(spark, base_dir, "benchmark"))
