"""Rank all documents for each of a set of queries by the words they share.

The documents are cut into blocks.  In a block, every query term has a posting
list with the impact of each document that holds it, and a sparse table over
the list that gives the highest impact between any two documents at once.

A query starts with the whole block as one interval of documents.  The interval
with the highest bound, the sum of its terms' highest impacts there, is split at
the document with the greatest of these impacts.  That document is scored, and
the parts before and behind it get bounds of their own.  Intervals that can't
reach the k best documents found so far are never opened.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martflow.llm.chunks import slices
from martflow.session import scratch_root

#: Everything but ASCII letters, digits and characters outside ASCII separates terms.
TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
IN_TERM = np.array([b > 127 or chr(b).isalnum() for b in range(256)])
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)

#: Distinct query terms looked up in one pass over the documents.
TERMS_PER_PASS = 200_000
#: Postings that are searched together; their tables take about 100 MB.
BLOCK_POSTINGS = 1_000_000
#: Intervals that are split side by side.
WIDTH = 32
#: Parts in which the best documents of an item are ranked before all are.
PARTS = 200

INDEX = "doc_id bigint, n bigint, terms array<int>, counts array<int>"
FOUND = "item int, doc_id bigint, score bigint"


def item_terms(items: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Distinct rows (item_id, term) of the items' texts; rows that share an id are one item."""
    lower = F.translate(text_col, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return items.select(F.col(id_col).alias("item_id"),
                        F.explode(F.regexp_extract_all(lower, F.lit(TERM), F.lit(0))).alias("term")).distinct()


def count_terms(texts: pa.Array, vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Terms of each text; then, ordered by text, the text, term and count of each term of the vocabulary."""
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    edges = offsets - offsets[0]
    inside = IN_TERM[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    cuts = edges[:-1][edges[:-1] < len(data)]
    first[cuts] = inside[cuts]
    lengths = np.diff(np.searchsorted(np.flatnonzero(first), edges))
    starts = np.append(np.flatnonzero(first[inside]), np.count_nonzero(inside))
    terms = pa.Array.from_buffers(pa.large_binary(), len(starts) - 1,
                                  [None, pa.py_buffer(starts), pa.py_buffer(LOWER[data[inside]])])
    found = pc.index_in(terms, value_set=vocabulary)
    known = found.is_valid().to_numpy(zero_copy_only=False)
    keys, counts = np.unique(np.repeat(np.arange(len(texts)), lengths)[known] * len(vocabulary)
                             + found.drop_null().to_numpy(), return_counts=True)
    return lengths, keys // len(vocabulary), keys % len(vocabulary), counts


def index_documents(docs: DataFrame, vocabulary: list[str], id_col: str, text_col: str) -> DataFrame:
    """Per document with at least one term: its number of terms, and how often it holds each term of the vocabulary."""
    shipped = docs.sparkSession.sparkContext.broadcast([term.encode() for term in vocabulary])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = pa.array(shipped.value, pa.large_binary())
        for batch in batches:
            start = 0
            for texts in slices(batch.column("text")):
                lengths, owner, terms, counts = count_terms(texts, known)
                offsets = pa.array(np.searchsorted(owner, np.arange(len(texts) + 1)), pa.int32())
                lists = [pa.ListArray.from_arrays(offsets, pa.array(v, pa.int32())) for v in (terms, counts)]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(start, len(texts)), pa.array(lengths), *lists],
                                                 ["doc_id", "n", "terms", "counts"])
                start += len(texts)

    return docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        run, INDEX).where("n > 0")


def highest_tables(values: np.ndarray, longest: int) -> np.ndarray:
    """Row j holds, for each place, that of the first highest value among the 2**j values from there on."""
    levels = [np.arange(len(values), dtype=np.int32)]
    for j in range(max(longest, 1).bit_length() - 1):
        low = levels[-1]
        high = np.append(low[1 << j:], low[len(low) - (1 << j):])
        levels.append(np.where(values[high] > values[low], high, low))
    return np.stack(levels)


class Block:
    """Posting lists of some documents, in order of length, so that documents of similar impact are neighbours."""

    def __init__(self, doc_ids: np.ndarray, owner: np.ndarray, terms: np.ndarray, impacts: np.ndarray, n_terms: int) -> None:
        order = np.argsort(terms, kind="stable")
        self.doc_ids, self.owner, self.impacts = doc_ids, owner[order], impacts[order]
        self.keys = terms[order] * len(doc_ids) + self.owner
        self.bounds = np.searchsorted(terms[order], np.arange(n_terms + 1))
        self.tables = highest_tables(self.impacts, int(np.diff(self.bounds).max(initial=0)))

    def highest(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Place of the highest impact among the postings from low to high (exclusive), which must not be empty."""
        level = np.frexp(high - low)[1] - 1
        left, right = self.tables[level, low], self.tables[level, high - (1 << level)]
        return np.where(self.impacts[right] > self.impacts[left], right, left)

    def search(self, terms: np.ndarray, weights: np.ndarray, k: int, floor: int) -> tuple[np.ndarray, np.ndarray]:
        """Places and scores of the documents that may be among the k best and score at least ``floor``."""
        low, high = self.bounds[terms][None], self.bounds[terms + 1][None]
        first = terms * len(self.doc_ids)
        places, scores = [], []
        best = np.zeros(0, np.int64)
        tops, bounds = self._bound(low, high, weights)
        while len(bounds):
            # Bounds are kept in falling order, so the first intervals are the most promising.
            n = min(WIDTH, int(np.count_nonzero(bounds >= floor)))
            if not n:
                break
            gains = np.where(low[:n] < high[:n], weights * self.impacts[tops[:n]], -1)
            doc = self.owner[tops[np.arange(n), gains.argmax(axis=1)]]
            wanted = first + doc[:, None]
            at = np.searchsorted(self.keys, wanted)
            held = self.keys[np.minimum(at, len(self.keys) - 1)] == wanted
            score = np.where(held, weights * self.impacts[np.minimum(at, len(self.keys) - 1)], 0).sum(axis=1)
            places.append(doc)
            scores.append(score)
            best = np.sort(np.concatenate([best, score]))[-k:]
            if len(best) == k:
                floor = max(floor, int(best[0]))
            parts_low, parts_high = np.concatenate([low[:n], at + held]), np.concatenate([at, high[:n]])
            parts_tops, parts_bounds = self._bound(parts_low, parts_high, weights)
            low, high = np.concatenate([low[n:], parts_low]), np.concatenate([high[n:], parts_high])
            tops, bounds = np.concatenate([tops[n:], parts_tops]), np.concatenate([bounds[n:], parts_bounds])
            order = np.flatnonzero(bounds >= floor)
            order = order[np.argsort(-bounds[order], kind="stable")]
            low, high, tops, bounds = low[order], high[order], tops[order], bounds[order]
        if not places:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        found, score = np.concatenate(places), np.concatenate(scores)
        return found[score >= floor], score[score >= floor]

    def _bound(self, low: np.ndarray, high: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Per interval, each term's posting of the highest impact, and the sum of these impacts; 0 if it has none."""
        some = low < high
        tops = np.zeros(low.shape, np.int64)
        tops[some] = self.highest(low[some], high[some])
        return tops, np.where(some, weights * self.impacts[tops], 0).sum(axis=1)


def _distinct_best(doc_ids: np.ndarray, n: np.ndarray, vectors: list[bytes], k: int) -> np.ndarray:
    """Places of the documents in order of length and id, without those that k equal ones with smaller ids precede."""
    seen: dict[tuple[int, bytes], int] = {}
    kept = []
    for i in np.lexsort((doc_ids, n)).tolist():
        key = int(n[i]), vectors[i]
        seen[key] = seen.get(key, 0) + 1
        if seen[key] <= k:
            kept.append(i)
    return np.array(kept, np.int64)


def search_documents(index: DataFrame, queries: list[np.ndarray], weights: np.ndarray, n_docs: int, n_terms: int,
                     k: int) -> DataFrame:
    """Rows of ``FOUND``: for each query, given by its terms, documents of each partition that include its k best."""
    shipped = index.sparkSession.sparkContext.broadcast((queries, weights))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, weights = shipped.value
        best: list[list[tuple[int, int]]] = [[] for _ in queries]

        def search(parts: list[pa.RecordBatch]) -> None:
            table = pa.Table.from_batches(parts)
            doc_ids, n = table["doc_id"].fill_null(-1 << 63).to_numpy(), table["n"].to_numpy()
            terms, counts = table["terms"].combine_chunks(), table["counts"].combine_chunks()
            sizes = terms.value_lengths().to_numpy().astype(np.int64)
            terms, counts = (v.flatten().to_numpy().astype(np.int64) for v in (terms, counts))
            ends = np.cumsum(sizes)
            vectors = [terms[a:b].tobytes() + counts[a:b].tobytes()
                       for a, b in zip((ends - sizes).tolist(), ends.tolist(), strict=True)]
            kept = _distinct_best(doc_ids, n, vectors, k)
            width = sizes[kept]
            upto = np.cumsum(width)
            at = np.repeat((ends - sizes)[kept] - upto + width, width) + np.arange(width.sum())
            damping = 10 + 90 * n[kept] * n_docs // n_terms
            impacts = 1_000_000_000 * counts[at] // (1000 * counts[at] + 8 * np.repeat(damping, width))
            block = Block(doc_ids[kept], np.repeat(np.arange(len(kept)), width), terms[at], impacts, len(weights))
            for q, wanted in enumerate(queries):
                floor = -best[q][-1][0] if len(best[q]) == k else 1
                places, scores = block.search(wanted, weights[wanted], k, floor)
                if len(places):
                    new = zip((-scores).tolist(), block.doc_ids[places].tolist(), strict=True)
                    best[q] = sorted([*best[q], *new])[:k]

        waiting, size = [], 0
        for batch in batches:
            waiting.append(batch)
            size += len(batch.column("terms").flatten())
            if size >= BLOCK_POSTINGS:
                search(waiting)
                waiting, size = [], 0
        if size:
            search(waiting)
        rows = [(q, None if doc == -1 << 63 else doc, -score) for q, found in enumerate(best) for score, doc in found]
        if rows:
            items, docs, scores = zip(*rows, strict=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(items, pa.int32()), pa.array(docs, pa.int64()), pa.array(scores, pa.int64())], ["item", "doc_id", "score"])

    return index.mapInArrow(run, FOUND)


def _first(rows: DataFrame, k: int, *group: str | Column) -> DataFrame:
    """Add ``rank`` and keep the k best documents of each group."""
    order = Window.partitionBy(*group).orderBy(F.desc("score"), F.col("doc_id").asc_nulls_first())
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text",
                   item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """The k best documents for each item: item_id, rank (from 1), doc_id and score.

    Terms are runs of ASCII letters and digits and characters outside ASCII;
    only A to Z are lower-cased.  A rare term weighs more than a common one, and a
    term counts more the more often the document holds it and the shorter
    the document is.  All is computed in integers but for the logarithm in a
    term's weight, so scores agree between runs.  Equal scores rank by
    ascending id.

    Null texts and texts without terms are in no result and no count.  Items
    without terms, or none of whose terms any document holds, have no rows.
    Rows that share an item's id are one item with the terms of all; repeated
    documents are documents of their own.  Other columns are ignored.
    """
    spark = docs.sparkSession
    path = scratch_root(spark, "search")
    item_terms(items, item_col, item_text_col).write.parquet(f"{path}/items")
    wanted = spark.read.parquet(f"{path}/items")
    passes = max(1, -(-wanted.count() // TERMS_PER_PASS))
    out = None
    for i in range(passes):
        part = wanted.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == i).toArrow()
        vocabulary = sorted(set(part["term"].to_pylist()))
        place = {term: t for t, term in enumerate(vocabulary)}
        asked = defaultdict(list)
        for item, term in zip(part["item_id"].to_pylist(), part["term"].to_pylist(), strict=True):
            asked[item].append(place[term])
        index_documents(docs, vocabulary, id_col, text_col).write.parquet(f"{path}/index-{i}")
        index = spark.read.parquet(f"{path}/index-{i}")
        n_docs, n_terms = index.agg(F.count("*"), F.sum("n")).first()
        held = np.zeros(len(vocabulary), np.int64)
        for term, count in index.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
            held[term] = count
        weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(df) + 1))) if df else 0 for df in held], np.int64)
        queries = [terms[weights[terms] > 0] for terms in map(np.array, asked.values())]
        found = search_documents(index, queries, weights, n_docs, n_terms or 1, k)
        names = spark.createDataFrame(list(enumerate(asked)), f"item int, item_id {wanted.schema['item_id'].dataType.simpleString()}")
        best = _first(_first(found, k, "item", F.pmod(F.xxhash64("doc_id"), F.lit(PARTS))), k, "item")
        rows = best.join(names, "item").select("item_id", "rank", "doc_id", "score")
        out = rows if out is None else out.union(rows)
    return out
