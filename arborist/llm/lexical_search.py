"""Ranked search for the documents that share the most telling words with a query text.

Only the words of the queries matter, so every document is reduced to those, the
most frequent first.  Documents sorted by these vectors form a tree: a node is a
run of documents that begin with the same words, as in an FP-tree.  Each node
knows how often any document below it holds each word at most, and how short the
shortest of them is.  Together they bound every score below the node.

A search goes down the tree, depth first, and leaves out all subtrees whose bound
is under the last of the best scores so far.  All queries go down together; each
drops out where its own bound ends it.  Scores are whole numbers, so they do not
depend on the order of additions.

Tasks search the trees of their own documents and return only the best of each
query.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arborist.llm.tables import stored
from arborist.llm.words import words
from arborist.session import materialize

# Runs of digits, letters and characters beyond ASCII.
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_LOWER = {c: c + 32 for c in range(65, 91)}

# Most documents of a leaf, unless they hold the same words.
LEAF = 16

# A document of average length has a dampening of 100, of which this part follows the length.
BY_LENGTH = 90


class Queries:
    """The term numbers of all queries, the bounds between queries, and the weight of every term."""

    def __init__(self, terms: np.ndarray, bounds: np.ndarray, weights: np.ndarray):
        self.terms, self.bounds, self.weights = terms, bounds, weights

    def scores(self, counts: np.ndarray, dampening: np.ndarray, chosen: np.ndarray) -> np.ndarray:
        """The scores of documents, given as rows of counts per term, for the chosen queries."""
        lengths = np.diff(self.bounds)
        wanted = np.zeros(len(lengths), bool)
        wanted[chosen] = True
        terms = self.terms[np.repeat(wanted, lengths)]
        begins = np.concatenate([[0], np.cumsum(lengths[chosen])[:-1]])
        counts = counts.astype(np.int64)
        values = self.weights * (1_000_000_000 * counts // (1000 * counts + 8 * dampening[:, None]))
        return np.add.reduceat(values[:, terms], begins, axis=1)


class DocumentTree:
    """Documents with a common beginning as nodes, each with bounds on what lies below.

    ``terms`` and ``counts`` of all documents lie end to end, cut by ``bounds``;
    the terms of a document ascend, and so do the documents.
    """

    def __init__(self, terms: np.ndarray, counts: np.ndarray, bounds: np.ndarray, dampening: np.ndarray, size: int):
        self.terms, self.counts, self.bounds, self.dampening, self.size = terms, counts, bounds, dampening, size
        self.runs, self.children = [(0, len(dampening))], [[]]
        todo = [(0, 0)]
        while todo:
            node, depth = todo.pop()
            start, stop = self.runs[node]
            while stop - start > LEAF:
                cuts, depth = self._cuts(start, stop, depth), depth + 1
                if cuts is None:
                    break  # all hold the same words
                if len(cuts):
                    for run in _joined([start, *(start + cuts), stop]):
                        todo.append((len(self.runs), depth))
                        self.children[node].append(len(self.runs))
                        self.runs.append(run)
                        self.children.append([])
                    break
        self.most = np.zeros((len(self.runs), size), np.int32)
        self.least = np.zeros(len(self.runs), np.int64)
        for node in reversed(range(len(self.runs))):  # children come after their parent
            if self.children[node]:
                self.most[node] = self.most[self.children[node]].max(0)
                self.least[node] = self.least[self.children[node]].min()
            else:
                start, stop = self.runs[node]
                inside = slice(bounds[start], bounds[stop])
                np.maximum.at(self.most[node], terms[inside], counts[inside])
                self.least[node] = dampening[start:stop].min()

    def _cuts(self, start: int, stop: int, depth: int) -> np.ndarray | None:
        """Where the term at ``depth`` changes within a run; None if no document has one there."""
        places = self.bounds[start:stop] + depth
        inside = places < self.bounds[start + 1:stop + 1]
        if not inside.any():
            return None
        at = np.where(inside, self.terms[np.minimum(places, len(self.terms) - 1)], -1)
        return np.flatnonzero(at[1:] != at[:-1]) + 1

    def leaves(self, node: int) -> Iterator[tuple[slice, np.ndarray]]:
        """The documents of a leaf, a few at a time, with their counts of every term."""
        start, stop = self.runs[node]
        for a in range(start, stop, LEAF):
            b = min(a + LEAF, stop)
            inside = slice(self.bounds[a], self.bounds[b])
            dense = np.zeros((b - a, self.size), np.int32)
            dense[np.repeat(np.arange(b - a), np.diff(self.bounds[a:b + 1])), self.terms[inside]] = self.counts[inside]
            yield slice(a, b), dense


def _joined(edges: list[int]) -> Iterator[tuple[int, int]]:
    """Runs between edges, with neighbours joined as long as they fit into a leaf."""
    a, b = edges[0], edges[1]
    for edge in edges[2:]:
        if edge - a > LEAF:
            yield a, b
            a = b
        b = edge
    yield a, b


class Best:
    """The best documents of every query so far: higher scores first, then smaller ids."""

    def __init__(self, queries: int, count: int):
        self.score = np.zeros((queries, count), np.int64)
        self.id = np.full((queries, count), np.iinfo(np.int64).max)

    def floor(self) -> np.ndarray:
        """The least score that may still enter each list."""
        return np.maximum(1, self.score[:, -1])

    def add(self, chosen: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Offer documents to the chosen queries; ``scores`` has a row for each document."""
        better = (scores >= self.floor()[chosen]).any(0)
        chosen, scores = chosen[better], scores[:, better].T
        score = np.concatenate([self.score[chosen], scores], 1)
        id = np.concatenate([self.id[chosen], np.broadcast_to(ids, scores.shape)], 1)
        order = np.lexsort((id, -score))[:, : self.score.shape[1]]
        self.score[chosen], self.id[chosen] = np.take_along_axis(score, order, 1), np.take_along_axis(id, order, 1)

    def search(self, tree: DocumentTree, ids: np.ndarray, queries: Queries) -> None:
        """Depth-first branch and bound over the documents of one tree, for all queries."""
        everyone = np.arange(len(self.score))
        todo = [(0, everyone, np.full(len(everyone), np.iinfo(np.int64).max))]
        while todo:
            node, chosen, bound = todo.pop()
            chosen = chosen[bound >= self.floor()[chosen]]
            if not len(chosen):
                continue
            below = tree.children[node]
            if below:
                bounds = queries.scores(tree.most[below], tree.least[below], chosen)
                for i in np.argsort(bounds.sum(1)):  # the most promising comes off first
                    todo.append((below[i], chosen, bounds[i]))
            else:
                for documents, counts in tree.leaves(node):
                    self.add(chosen, queries.scores(counts, tree.dampening[documents], chosen), ids[documents])


def _restrict(numbers):
    """A task that reduces texts to their numbers of words and the counts of known words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = numbers.value
        for batch in batches:
            length, terms, counts = [], [], []
            for text in batch.column(1):
                found = _WORD.findall((text.as_py() or "").translate(_LOWER))
                own = Counter(known[w] for w in found if w in known)
                length.append(len(found))
                terms.append(list(own))
                counts.append(list(own.values()))
            kinds = pa.int64(), pa.list_(pa.int32()), pa.list_(pa.int32())
            columns = [pa.array(c, k) for c, k in zip((length, terms, counts), kinds)]
            yield pa.record_batch([batch.column(0), *columns], ["id", "length", "terms", "counts"])

    return run


def _search(queries: Queries, rank: np.ndarray, documents: int, words_in_all: int, count: int):
    """A task that finds the best of its documents for every query."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(len(queries.bounds) - 1, count)
        for batch in batches:
            ids, length = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            sizes = np.diff(batch.column(2).offsets.to_numpy())
            terms, counts = rank[batch.column(2).flatten().to_numpy()], batch.column(3).flatten().to_numpy()
            order = np.lexsort((terms, np.repeat(np.arange(len(ids)), sizes)))
            terms, counts = terms[order], counts[order]
            bounds = np.concatenate([[0], np.cumsum(sizes)])
            path = terms.astype(">u4").tobytes()
            order = np.array(sorted(range(len(ids)), key=lambda i: path[4 * bounds[i]:4 * bounds[i + 1]]), np.int64)
            moved = np.repeat(bounds[order] - np.concatenate([[0], np.cumsum(sizes[order])[:-1]]), sizes[order]) + np.arange(len(terms))
            dampening = 100 - BY_LENGTH + BY_LENGTH * length * documents // words_in_all
            tree = DocumentTree(terms[moved], counts[moved], np.concatenate([[0], np.cumsum(sizes[order])]), dampening[order], len(rank))
            best.search(tree, ids[order], queries)
        query, place = np.nonzero(best.score)
        yield pa.record_batch({"query": query, "id": best.id[query, place], "score": best.score[query, place]})

    return run


def _search_pass(documents: DataFrame, queries: DataFrame, count: int) -> DataFrame:
    """The best documents for some queries, given as ``item`` and ``term`` pairs: ``item``, ``id`` and ``score``."""
    spark = documents.sparkSession
    pairs = queries.groupBy("item").agg(F.sort_array(F.collect_set("term")).alias("terms")).toArrow()
    lists = pairs.column("terms").combine_chunks()
    names = lists.flatten().unique().to_pylist()
    numbers = {w: i for i, w in enumerate(names)}
    vectors = stored(documents.mapInArrow(_restrict(spark.sparkContext.broadcast(numbers)), "id long, length long, terms array<int>, counts array<int>"), "query-terms")
    total, length = vectors.agg(F.count_if(F.col("length") > 0), F.coalesce(F.sum("length"), F.lit(0))).first()
    holding = np.zeros(len(names), np.int64)
    found = vectors.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("n")).toArrow()
    holding[found.column("term").to_numpy()] = found.column("n").to_numpy()
    order = np.argsort(-holding, kind="stable")
    rank = np.empty(len(names), np.int64)
    rank[order] = np.arange(len(names))
    weights = np.array([math.floor(1000 * math.log((2 * total + 2) / (2 * n + 1))) for n in holding[order].tolist()], np.int64)
    terms = rank[[numbers[w] for w in lists.flatten().to_pylist()]]
    task = _search(Queries(terms, lists.offsets.to_numpy().astype(np.int64), weights), rank, total, max(1, length), count)
    ranked = vectors.filter("id IS NOT NULL AND size(terms) > 0").mapInArrow(task, "query long, id long, score long")
    items = spark.createDataFrame(pa.table({"query": pa.array(np.arange(len(pairs))), "item": pairs.column("item")}))
    return ranked.join(F.broadcast(items), "query").select("item", "id", "score")


def search_documents(
    documents: DataFrame,
    queries: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    query_id: str = "item_id",
    query_text: str = "text",
    count: int = 10,
    terms_per_pass: int = 16_384,
) -> DataFrame:
    """The ``count`` best documents for each query: ``query_id``, ``rank`` (from 1), ``key`` and ``score``.

    A document scores for every different query word that it holds: more for rare
    words, for repeated ones and in a short document.  Equal scores are ordered by
    ``key``, a whole number.  Only scores above 0 are returned.

    Queries with the same id, null included, are one query with the words of all.
    Queries without words, and an empty table, give no rows.  Documents without an
    id count in the statistics but are not returned; repeated rows are separate
    documents.  Queries with more than about ``terms_per_pass`` words in all take
    several passes over the documents, which bounds what a task holds.
    """
    texts = documents.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    pairs = materialize(queries.select(F.col(query_id).alias("item"), F.explode(words(F.col(query_text))).alias("term")).distinct())
    passes = math.ceil(pairs.count() / terms_per_pass)
    mine = F.pmod(F.xxhash64("item"), F.lit(max(1, passes)))
    found = [_search_pass(texts, pairs.filter(mine == i), count) for i in range(passes)]
    if not found:
        found = [pairs.select("item", F.lit(0).cast("long").alias("id"), F.lit(0).cast("long").alias("score"))]
    best = Window.partitionBy("item").orderBy(F.col("score").desc(), "id")
    ranked = reduce(DataFrame.unionByName, found).withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= count)
    return ranked.select(F.col("item").alias(query_id), "rank", F.col("id").alias(key), "score")
