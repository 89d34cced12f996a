"""Remove byte strings that already occurred earlier in the corpus.

Every 100-byte window is ranked by growing parts of itself, and only windows
whose rank is shared go on to the next round:

1. by its least 24-byte string (as hashed).  Neighbouring windows share theirs, so a run of
   them is one row, and most runs are unique already;
2. by the run's whole span.  A run whose span occurred earlier is removed at once;
3. by the full window, for runs that share their first rank but not their span.

Ranks are 64-bit hashes, and each round keeps the ranks of the rounds before it,
so that strings are told apart by 128 bits.  Windows travel as bytes of their spans, which
is far less than a hash for each.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martflow.llm.hashing import prefix_sums, range_hashes, window_hashes
from martflow.session import scratch_root
from martflow.sources.tables import write_table

GRAM = 24
#: Spans per task in the third round; a rank with more of them is compared in parts, then across parts.
TASK_SPANS = 5000


def least_grams(grams: np.ndarray, width: int) -> np.ndarray:
    """Minimum over every ``width`` neighbours, by doubling the span of partial minima."""
    span = 1
    while 2 * span <= width:
        grams, span = np.minimum(grams[:-span], grams[span:]), 2 * span
    return np.minimum(grams[:len(grams) - width + span], grams[width - span:])


def window_runs(text: str | None, length: int) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring windows with the same least gram: rank, span hash, start, span length and
    whether the gram occurs twice in the span, so that the run may repeat itself."""
    data = np.frombuffer((text or "").encode(), np.uint8)
    if len(data) < length:
        return tuple(np.zeros(0, kind) for kind in (np.int64, np.int64, np.int64, np.int64, bool))
    sums = prefix_sums(data)
    grams = window_hashes(sums, GRAM)
    least = least_grams(grams, length - GRAM + 1)
    starts = np.concatenate([[0], np.flatnonzero(least[1:] != least[:-1]) + 1])
    spans = np.diff(starts, append=len(least)) + length - 1
    ranks, twice = least[starts], spans > 2 * length - GRAM
    places = np.arange(2 * length - 2 * GRAM + 1)
    padded = np.concatenate([grams, np.zeros(len(places), np.uint64)])
    for at in range(0, len(starts), 4096):
        some = slice(at, at + 4096)
        same = padded[starts[some, None] + places] == ranks[some, None]
        twice[some] |= (same & (places <= spans[some, None] - GRAM)).sum(axis=1) > 1
    return ranks.view(np.int64), range_hashes(sums, starts, starts + spans).view(np.int64), starts, spans, twice


def _runs(docs: DataFrame, length: int) -> DataFrame:
    """Runs of all texts; ``place`` holds the start and, in the low 32 bits, twice the span's length plus the flag."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 200):
                some = batch.iloc[at:at + 200]
                found = [window_runs(text, length) for text in some["text"]]
                ranks, spans, starts, lengths, twice = [np.concatenate(c) for c in zip(*found, strict=True)]
                yield pd.DataFrame({"rank": ranks, "span": spans, "place": starts << 32 | lengths << 1 | twice,
                                    "doc_id": np.repeat(some["doc_id"].to_numpy(), [len(f[0]) for f in found])})

    return docs.mapInPandas(run, "rank bigint, span bigint, place bigint, doc_id bigint")


def _stored(df: DataFrame) -> DataFrame:
    """The rows, written and read back.  What was shuffled for them is removed from disk at once,
    as corpora need several times their own size there, and not when the session happens to clean up."""
    spark, name = df.sparkSession, "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "true")
    try:
        path = write_table(df, scratch_root(spark, "repeated-strings"))
    finally:
        spark.conf.set(name, before)
    return spark.read.schema(df.schema).parquet(path)


def _start(place: Column) -> Column:
    return F.shiftright(place, 32)


def _length(place: Column) -> Column:
    return F.shiftright(place.bitwiseAND(F.lit((1 << 32) - 1)), 1)


def _rows(structs: np.ndarray) -> np.ndarray:
    """An array of structs of numbers, as pandas hands it over, as a table."""
    return np.array([tuple(r.values()) if isinstance(r, dict) else tuple(r) for r in structs], np.int64)


def _contexts(texts: DataFrame, runs: DataFrame) -> DataFrame:
    """The bytes of some runs' spans."""
    wanted = runs.groupBy(F.col("doc_id").alias("_id")).agg(
        F.collect_list(F.struct("start", "length", "rank", "part", "parts")).alias("runs"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 200):
                some = batch.iloc[at:at + 200]
                own = [_rows(runs) for runs in some["runs"]]
                start, size, rank, part, parts = np.concatenate(own).T
                texts = np.repeat(np.array([text.encode() for text in some["text"]], object), [len(r) for r in own])
                yield pd.DataFrame({
                    "rank": rank, "part": part, "parts": parts, "start": start,
                    "doc_id": np.repeat(some["doc_id"].to_numpy(), [len(r) for r in own]),
                    "bytes": [text[a:b] for text, a, b in zip(texts, start, start + size, strict=True)]})

    return (texts.join(wanted.hint("shuffle_hash"), F.col("doc_id") == F.col("_id")).select("doc_id", "text", "runs")
            .mapInPandas(run, "rank bigint, part int, parts int, start bigint, doc_id bigint, bytes binary"))


def repeated_windows(spans: pd.DataFrame, length: int) -> pd.DataFrame:
    """Compare all windows of some spans (rank, parts, doc_id, start, bytes).

    Returns strings whose windows all occur earlier among the spans (``full`` is null), and for
    ranks in several parts also each window that does not, to be compared across parts.
    """
    sizes = spans["bytes"].map(len).to_numpy()
    sums = prefix_sums(np.frombuffer(b"".join(spans["bytes"]), np.uint8))
    count = sizes - length + 1
    row = np.repeat(np.arange(len(spans)), count)
    inner = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    at = np.repeat(np.cumsum(sizes) - sizes, count) + inner
    full = range_hashes(sums, at, at + length).view(np.int64)
    rank, doc, start = spans["rank"].to_numpy()[row], spans["doc_id"].to_numpy()[row], spans["start"].to_numpy()[row] + inner
    order = np.lexsort((start, doc, full, rank))
    again = np.zeros(len(row), bool)
    again[order[1:]] = ((full[order[1:]] == full[order[:-1]]) & (rank[order[1:]] == rank[order[:-1]])
                        & ((doc[order[1:]] != doc[order[:-1]]) | (start[order[1:]] != start[order[:-1]])))
    hits = np.flatnonzero(again)
    fresh = np.diff(hits, prepend=-2) != 1
    fresh |= np.diff(row[hits], prepend=-1) != 0
    first, last = hits[fresh], hits[np.append(np.flatnonzero(fresh)[1:], len(hits)) - 1] if len(hits) else hits
    rest = np.flatnonzero(~again & (spans["parts"].to_numpy()[row] > 1))
    return pd.DataFrame({
        "doc_id": np.concatenate([doc[first], doc[rest]]), "start": np.concatenate([start[first], start[rest]]),
        "length": np.concatenate([start[last] - start[first] + length, np.full(len(rest), length)]),
        "rank": np.concatenate([rank[first], rank[rest]]),
        "full": pd.array(np.concatenate([full[first], full[rest]]), "Int64").copy()}).assign(
            full=lambda f: f["full"].where(np.arange(len(f)) >= len(first)))


def remove_repeated_strings(docs: DataFrame, length: int = 100, id_col: str = "doc_id",
                            text_col: str = "text") -> DataFrame:
    """Return per document n_bytes, n_removed, n_spans and kept_sha256.

    Texts are UTF-8 bytes.  A byte goes if a string of ``length`` bytes that
    covers it also starts earlier: in a document of a smaller id, or before it
    in the same one.  Strings are judged on the input, overlaps included.
    ``n_spans`` counts the runs of removed bytes.  Null texts count as empty;
    texts shorter than ``length`` stay whole; rows of one id are one document,
    and rows without an id stay whole.
    """
    every = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    texts = every.where("doc_id IS NOT NULL")
    twice = F.col("place").bitwiseAND(F.lit(1))
    shared = (_runs(texts, length).groupBy(F.col("rank").alias("_rank")).agg(
        F.count("*").alias("n"), F.max(twice).alias("twice")).where("n > 1 OR twice = 1").select("_rank"))
    runs = _stored(_runs(texts, length).join(shared, F.col("rank") == F.col("_rank"), "left_semi"))

    spans = _stored(runs.groupBy("rank", "span").agg(
        F.min(F.struct("doc_id", "place")).alias("first"), F.count("*").alias("n")))
    repeats = spans.where("n > 1").select(F.col("rank").alias("_rank"), F.col("span").alias("_span"), "first")
    whole = _stored(
        runs.join(repeats, (F.col("rank") == F.col("_rank")) & (F.col("span") == F.col("_span")))
        .where(F.struct("doc_id", "place") > F.col("first"))
        .select("doc_id", _start(F.col("place")).alias("start"), _length(F.col("place")).alias("length")))

    kinds = (spans.groupBy(F.col("rank").alias("_rank"))
             .agg(F.count("*").alias("n_spans"), F.max(F.col("first.place").bitwiseAND(F.lit(1))).alias("twice"))
             .where("n_spans > 1 OR twice = 1"))
    parts = F.ceil(F.col("n_spans") / TASK_SPANS).cast("int")
    mixed = _stored(spans.join(kinds, F.col("rank") == F.col("_rank")).select(
        "rank", "first.doc_id", _start(F.col("first.place")).alias("start"), _length(F.col("first.place")).alias("length"),
        F.pmod(F.col("span"), parts).cast("int").alias("part"), parts.alias("parts")))
    groups = max(1, mixed.count() // TASK_SPANS)
    compared = (_contexts(texts, mixed).groupBy(F.pmod(F.xxhash64("rank", "part"), F.lit(groups)).alias("_group"))
                .applyInPandas(lambda group: repeated_windows(group, length),
                               "doc_id bigint, start bigint, length bigint, rank bigint, full bigint"))
    window = Window.partitionBy("rank", "full", F.when(F.col("full").isNull(), F.col("doc_id")))
    later = (compared.withColumn("first", F.min(F.struct("doc_id", "start")).over(window))
             .where(F.col("full").isNull() | (F.struct("doc_id", "start") > F.col("first"))))
    removed = whole.union(later.select("doc_id", "start", "length"))
    cuts = removed.groupBy(F.col("doc_id").alias("_id")).agg(F.collect_set(F.struct("start", "length")).alias("cuts"))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for doc_id, text, own in zip(batch["doc_id"], batch["text"], batch["cuts"], strict=True):
                data = np.frombuffer(text.encode(), np.uint8)
                depth = np.zeros(len(data) + 1, np.int32)
                if own is not None and len(own):
                    start, span = _rows(own).T
                    np.add.at(depth, start, 1)
                    np.add.at(depth, start + span, -1)
                gone = np.cumsum(depth)[:-1] > 0
                out.append((doc_id, len(data), int(gone.sum()), int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum()),
                            hashlib.sha256(data[~gone].tobytes()).hexdigest()))
            yield pd.DataFrame(out, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    known = texts.join(cuts.hint("shuffle_hash"), F.col("doc_id") == F.col("_id"), "left").select("doc_id", "text", "cuts")
    nameless = every.where("doc_id IS NULL").withColumn("cuts", F.lit(None).cast(known.schema["cuts"].dataType))
    # A union keeps the column aliases of its first side.  Without them, the texts joined here and
    # in _contexts are the same plan, and are shuffled once for both.
    return nameless.union(known).mapInPandas(
        cut, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string")
