"""Align the tokens of two vocabularies over the same texts, as a pipeline of Arrow tables.

Each batch of texts is encoded by both vocabularies into flat lists of tokens.
Cumulative sums of the tokens' bytes give every token the place where it ends,
and a hash join of both sides on these places finds where both end a token.
The table of all ends, in order, holds one row per pair of tokens that overlap.

How many documents link a pair of ids is counted per batch with ``group_by``,
and Spark adds the partial counts up.  They are then brought back to the
documents in passes over bounded parts of the pairs.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martflow.llm.bpe import byte_characters
from martflow.llm.chunks import cut, gather, slices, split_runs
from martflow.session import scratch_root

#: Pairs of ids whose counts are sent to the tasks in one pass; about 40 MB.
PAIRS_PER_PASS = 2_000_000
#: Bytes of text aligned together, unless one text is longer: its tables take about a hundred times as much.
SLICE_BYTES = 2_000_000
#: Chunks remembered per worker, about 350 bytes each; the memory starts afresh when it is full.
MEMORY = 400_000
#: Documents whose linked pairs are counted together.
ROWS = 1000
#: Chunks encoded as one text.
GROUP = 500
#: The character that stands for a space in pieces.
SPACE = "\u2581"
COMMA, BAR, SEMICOLON = range(3)

ALIGNED = ("doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups string, "
           "a array<int>, b array<int>, n array<int>")
ARROW_ALIGNED = pa.schema([
    ("doc_id", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()), ("n_links", pa.int64()),
    ("groups", pa.string()), *((name, pa.list_(pa.int32())) for name in ("a", "b", "n"))])


class Side:
    """One vocabulary: ids of text chunks, and the bytes of each id."""

    def __init__(self, encode: Callable[[list[str]], list[list[int]]], tokens: list[bytes]) -> None:
        self.encode, self.tokens = encode, pa.array(tokens, pa.large_binary())
        self.widths = np.array(list(map(len, tokens)), np.int64)

    def encode_chunks(self, chunks: list[str]) -> list[bytes]:
        """Ids of each chunk, 32 bits each.

        Chunks don't share tokens, so many are encoded as one text and told
        apart by their tokens' widths.  Those that end in white space would
        merge with the next, and a written-out ``SPACE`` changes its width;
        both are encoded on their own.
        """
        out = [b""] * len(chunks)
        alone = [i for i, chunk in enumerate(chunks) if chunk.rstrip() != chunk or SPACE in chunk]
        for i, ids in zip(alone, self.encode([chunks[i] for i in alone]), strict=True):
            out[i] = np.array(ids, "<u4").tobytes()
        rest = np.setdiff1d(np.arange(len(chunks)), alone).tolist()
        groups = [rest[i:i + GROUP] for i in range(0, len(rest), GROUP)]
        for group, ids in zip(groups, self.encode(["".join(map(chunks.__getitem__, group)) for group in groups]), strict=True):
            found = np.array(ids, "<u4")
            sizes = [len(chunks[i].encode()) for i in group]
            ends = np.searchsorted(np.cumsum(self.widths[found]), np.cumsum(sizes)) + 1
            for i, run in zip(group, split_runs(found, np.diff(ends, prepend=0)), strict=True):
                out[i] = run
        return out


def encode_sides(texts: pa.Array, sides: list[Side], known: dict[bytes, tuple[bytes, ...]]) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each side the token ids of all texts in a row, and how many each text has; ``known`` remembers chunks."""
    chunks, n_chunks = cut(texts)
    coded = chunks.dictionary_encode()
    distinct = coded.dictionary.to_pylist()
    if len(known) > MEMORY:
        known.clear()
    fresh = [chunk for chunk in distinct if chunk not in known]
    words = [chunk.decode() for chunk in fresh]
    known.update(zip(fresh, zip(*(side.encode_chunks(words) for side in sides), strict=True), strict=True))
    picks, out = coded.indices.to_numpy(), []
    for runs in zip(*map(known.__getitem__, distinct), strict=True) if distinct else [()] * len(sides):
        lengths = np.fromiter(map(len, runs), np.int64, len(runs)) // 4
        ids = gather(np.frombuffer(b"".join(runs), "<u4"), lengths, picks)
        out.append((ids, _per_text(lengths[picks], n_chunks)))
    return out


def byte_level_side(definition: str) -> Side:
    """A byte-level vocabulary in the ``tokenizers`` JSON format; special tokens in a text are plain text."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    tokenizer.no_padding()
    tokenizer.no_truncation()
    byte_of = {c: b for b, c in byte_characters().items()}
    tokens = [b""] * tokenizer.get_vocab_size()
    for token, i in json.loads(definition)["model"]["vocab"].items():
        tokens[i] = bytes(byte_of[c] for c in token) if set(token) <= byte_of.keys() else token.encode()
    return Side(lambda chunks: [e.ids for e in tokenizer.encode_batch_fast(chunks, add_special_tokens=False)], tokens)


def piece_side(model: bytes) -> Side:
    """A ``sentencepiece`` model; the space that it adds before a text must be part of the text."""
    from sentencepiece import SentencePieceProcessor
    from sentencepiece.sentencepiece_model_pb2 import ModelProto

    proto = ModelProto.FromString(model)
    proto.normalizer_spec.add_dummy_prefix = False
    processor = SentencePieceProcessor(model_proto=proto.SerializeToString())
    pieces = [processor.id_to_piece(i) for i in range(processor.vocab_size())]
    if any(SPACE in piece.lstrip(SPACE) for piece in pieces):
        raise ValueError("pieces with a space behind another character are not supported")
    tokens = [bytes([int(piece[3:5], 16)]) if processor.is_byte(i) else piece.replace(SPACE, " ").encode()
              for i, piece in enumerate(pieces)]
    return Side(lambda chunks: processor.encode(chunks, num_threads=1), tokens)


@lru_cache(maxsize=1)
def _sides(definition: str, model: bytes) -> tuple[list[Side], dict[bytes, tuple[bytes, ...]], pa.Array]:
    """Both vocabularies, the chunks they know, and every id written out before each of the three signs of groups."""
    sides = [byte_level_side(definition), piece_side(model)]
    most = max(len(side.tokens) for side in sides)
    return sides, {}, pa.array([f"{i}{sign}" for sign in ",|;" for i in range(most)], pa.large_string())


def _joined(parts: pa.Array) -> memoryview:
    """The bytes of all values of an array, one after another."""
    offsets = np.frombuffer(parts.buffers()[1], np.int64)[parts.offset:parts.offset + len(parts) + 1]
    return memoryview(parts.buffers()[2] or b"")[offsets[0]:offsets[-1]] if len(parts) else memoryview(b"")


def _runs(data: memoryview, lengths: np.ndarray) -> list[memoryview]:
    ends = np.cumsum(lengths)
    return [data[a:b] for a, b in zip((ends - lengths).tolist(), ends.tolist(), strict=True)]


def _per_text(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sums of the values of each text, of which a text has the given number."""
    upto = np.concatenate([[0], np.cumsum(values)])
    ends = np.cumsum(counts)
    return upto[ends] - upto[ends - counts]


def overlaps(a_widths: np.ndarray, b_widths: np.ndarray) -> pa.Table:
    """One row per overlapping pair of tokens: their places ``a`` and ``b``, and ``both``, true where both end.

    Both sides are tokens of the same bytes, given by their widths.
    """
    a = pa.table({"end": np.cumsum(a_widths), "a": np.arange(len(a_widths))})
    b = pa.table({"end": np.cumsum(b_widths), "b": np.arange(len(b_widths))})
    ends = a.join(b, "end", join_type="full outer", use_threads=False).sort_by("end")
    both = pc.and_(ends["a"].is_valid(), ends["b"].is_valid())
    # A token overlaps everything that ends inside it, so each end belongs to the next token to end.
    return pa.table({"a": pc.fill_null_backward(ends["a"].combine_chunks()),
                     "b": pc.fill_null_backward(ends["b"].combine_chunks()), "both": both})


def groups_text(labels: pa.Array, a_ids: np.ndarray, b_ids: np.ndarray, last_a: np.ndarray, last_b: np.ndarray) -> pa.Array:
    """All tokens in groups ``a1,a2|b1;``, one value per token; ``last_a`` and ``last_b`` are the groups' last tokens."""
    n_a, n_b = np.diff(last_a, prepend=-1), np.diff(last_b, prepend=-1)
    a_at = np.arange(len(a_ids)) + np.repeat(last_b + 1 - n_b, n_a)
    b_at = np.arange(len(b_ids)) + np.repeat(last_a + 1, n_b)
    written = np.empty(len(a_ids) + len(b_ids), np.int64)
    written[a_at], written[b_at] = a_ids, b_ids
    most = len(labels) // 3
    written[a_at[last_a]] += BAR * most
    written[b_at[last_b]] += SEMICOLON * most
    return labels.take(pa.array(written))


def align_batch(texts: pa.Array, sides: list[Side], known: dict[bytes, tuple[bytes, ...]], labels: pa.Array) -> pa.Table:
    """The columns of ``ALIGNED`` after the id for each text; see :func:`align_tokens`."""
    encoded = encode_sides(texts, sides, known)
    written = [_runs(_joined(side.tokens.take(pa.array(ids))), _per_text(side.widths[ids], counts))
               for side, (ids, counts) in zip(sides, encoded, strict=True)]
    given = _runs(_joined(texts), pc.binary_length(texts).to_numpy())
    whole = [len(text) > 0 and text == a == b for text, a, b in zip(given, *written, strict=True)]
    ids_a, ids_b = (ids[np.repeat(whole, counts)].astype(np.int64) for ids, counts in encoded)
    n_a, n_b = (np.where(whole, counts, 0) for _, counts in encoded)
    pairs = overlaps(sides[0].widths[ids_a], sides[1].widths[ids_b])
    a, b, both = (pairs[name].to_numpy() for name in ("a", "b", "both"))
    text_of = np.repeat(np.arange(len(texts)), n_a)
    owner = text_of[a]
    n_links, n_groups = (np.bincount(rows, minlength=len(texts)) for rows in (owner, owner[both]))
    written = groups_text(labels, ids_a, ids_b, a[both], b[both])
    sizes = _per_text(pc.binary_length(written).to_numpy().astype(np.int64), n_a + n_b)
    groups = [hashlib.sha256(run[:-1]).hexdigest() if len(run) else "" for run in _runs(_joined(written), sizes)]
    linked = (pa.table({"text": owner, "a": ids_a[a].astype(np.int32), "b": ids_b[b].astype(np.int32)})
              .group_by(["text", "a", "b"], use_threads=False).aggregate([([], "count_all")]))
    linked = linked.take(np.argsort(linked["text"].to_numpy(), kind="stable"))
    offsets = np.concatenate([[0], np.cumsum(np.bincount(linked["text"].to_numpy(), minlength=len(texts)))])
    lists = [pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), linked[name].combine_chunks().cast(pa.int32()))
             for name in ("a", "b", "count_all")]
    return pa.table([pa.array(n_a), pa.array(n_b), pa.array(n_groups), pa.array(n_links), pa.array(groups), *lists],
                    names=ARROW_ALIGNED.names[1:])


def align_texts(docs: DataFrame, definition: str, model: bytes, id_col: str, text_col: str) -> DataFrame:
    """Rows of ``ALIGNED``: counts per document, and its distinct pairs of linked ids with their number of links."""
    shipped = docs.sparkSession.sparkContext.broadcast((definition, model))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _sides(*shipped.value)
        for batch in batches:
            start = 0
            for texts in slices(batch.column("text"), SLICE_BYTES):
                found = align_batch(texts, *codec).add_column(0, "doc_id", batch.column("doc_id").slice(start, len(texts)))
                yield from found.cast(ARROW_ALIGNED).combine_chunks().to_batches()
                start += len(texts)

    text = F.when(F.col(text_col) != "", F.concat(F.lit(" "), F.col(text_col)))
    return docs.select(F.col(id_col).cast("bigint").alias("doc_id"), text.alias("text")).mapInArrow(run, ALIGNED)


def _small_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of few enough for the tables made of their lists."""
    for batch in batches:
        for start in range(0, len(batch), ROWS):
            yield batch.slice(start, ROWS)


def count_pairs(aligned: DataFrame) -> DataFrame:
    """Per pair of ids (a, b): the number of documents that link it, and whether no other pair of ``a`` has more."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _small_batches(batches):
            pairs = pa.table({name: batch.column(name).flatten() for name in ("a", "b")})
            part = pairs.group_by(["a", "b"], use_threads=False).aggregate([([], "count_all")])
            yield from part.rename_columns(["a", "b", "docs"]).combine_chunks().to_batches()

    parts = aligned.select("a", "b").mapInArrow(run, "a int, b int, docs bigint")
    totals = parts.groupBy("a", "b").agg(F.sum("docs").alias("docs"))
    return totals.withColumn("best", F.col("docs") == F.max("docs").over(Window.partitionBy("a")))


def _add_counts(rows: DataFrame, pairs: pa.Table) -> DataFrame:
    """Add what these pairs contribute to the rows' ``n_best`` and ``count_sum``."""
    keys = pairs["a"].to_numpy().astype(np.int64) << 32 | pairs["b"].to_numpy()
    order = np.argsort(keys)
    counts = (keys[order], pairs["docs"].to_numpy()[order], pairs["best"].to_numpy()[order])
    shipped = rows.sparkSession.sparkContext.broadcast(counts)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, docs, best = shipped.value
        for batch in _small_batches(batches):
            a, b, n = (batch.column(name).flatten().to_numpy().astype(np.int64) for name in ("a", "b", "n"))
            wanted = a << 32 | b
            at = np.minimum(np.searchsorted(known, wanted), len(known) - 1)
            n *= known[at] == wanted
            sizes = batch.column("a").value_lengths().to_numpy().astype(np.int64)
            for name, values in (("n_best", n * best[at]), ("count_sum", n * docs[at])):
                total = _per_text(values, sizes) + batch.column(name).to_numpy()
                batch = batch.set_column(batch.schema.get_field_index(name), name, pa.array(total))
            yield batch

    return rows.mapInArrow(run, rows.schema)


def align_tokens(docs: DataFrame, definition: str, model: bytes, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """How the tokens of a byte-level vocabulary (A) and a ``sentencepiece`` model (B) line up in each document.

    Both encode the text with a space before it.  Where both end a token, a
    group of tokens ends; an A and a B token that share a byte are linked.

    Returns per row doc_id, ``n_a``, ``n_b``, ``n_groups``, ``n_links``,
    ``n_best`` (links whose pair of ids is in as many documents as any pair of
    the same A id), ``count_sum`` (over all links, the number of documents that
    link the same ids) and ``groups_sha256``, the digest of the groups written as
    ``a1,a2|b1;a3|b2,b3``.

    A text that is null, empty or changed by one of the vocabularies has no
    tokens, counts of 0 and an empty digest.  Repeated rows count as documents
    of their own.  Other columns are ignored.  A text is encoded whole, so
    memory grows with the longest one.
    """
    spark = docs.sparkSession
    path = scratch_root(spark, "aligned")
    align_texts(docs, definition, model, id_col, text_col).write.parquet(path)
    aligned = spark.read.parquet(path)
    count_pairs(aligned).write.parquet(f"{path}-pairs")
    pairs = spark.read.parquet(f"{path}-pairs")
    passes = -(-pairs.count() // PAIRS_PER_PASS)
    zero = F.lit(0).cast("bigint")
    out = aligned.select("*", zero.alias("n_best"), zero.alias("count_sum"))
    for i in range(passes):
        out = _add_counts(out, pairs.where(F.pmod(F.xxhash64("a", "b"), F.lit(passes)) == i).toArrow())
    return out.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum",
                      F.col("groups").alias("groups_sha256"))
