"""Byte-level BPE encoding and decoding with a segment tree over adjacent pair ranks.

A text is cut into pieces by the vocabulary's split pattern.  Within a piece,
the leaf for each adjacent pair of tokens holds the pair's merge rank and its
place, and every inner node the smaller of its children, so the root names the
leftmost pair of the lowest rank.  A merge changes three leaves, each at the
cost of one path to the root, and encoding ends when the root is empty.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martflow.llm.chunks import encode_texts, gather, slices, split_runs

SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
EMPTY = 1 << 62
PLACE = (1 << 31) - 1
NONE = -1
#: Places of trees that are merged side by side.
CELLS = 1 << 20


def byte_characters() -> dict[int, str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 bytes stand for themselves; the others take the characters from 256 on.
    """
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in own]
    return {b: chr(b) for b in own} | {b: chr(256 + i) for i, b in enumerate(others)}


class ByteBpe:
    """Encoder and decoder for a byte-level BPE vocabulary in the ``tokenizers`` JSON format."""

    def __init__(self, definition: str) -> None:
        tokenizer = json.loads(definition)
        vocab, merges = tokenizer["model"]["vocab"], tokenizer["model"]["merges"]
        letters = byte_characters()
        byte_of = {c: b for b, c in letters.items()}
        self.first = np.array([vocab[letters[b]] for b in range(256)], np.int64)
        pairs = [m.split(" ") if isinstance(m, str) else m for m in merges]
        keys = np.array([vocab[a] << 32 | vocab[b] for a, b in pairs], np.int64)
        self.pairs, self.ranks = np.unique(keys, return_index=True)
        self.merged = np.array([vocab[a + b] for a, b in pairs], np.int64)
        written = {i: bytes(byte_of[c] for c in token) for token, i in vocab.items()}
        self.special = {t["content"]: t["id"] for t in tokenizer.get("added_tokens", [])}
        written |= {i: token.encode() for token, i in self.special.items()}
        if any(c.isspace() for token in self.special for c in token):
            raise ValueError("special tokens with white space are not supported")
        tokens = [written.get(i, b"") for i in range(max(written) + 1)]
        self.bytes, self.widths = np.frombuffer(b"".join(tokens), np.uint8), np.array(list(map(len, tokens)))
        self.marks = regex.compile("|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) or r"(?!)")
        self.known: dict[bytes, bytes] = {}

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge rank of each pair of tokens, ``NONE`` for pairs that do not merge."""
        keys = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
        return np.where((self.pairs[at] == keys) & (left >= 0), self.ranks[at], NONE)

    def merge(self, ids: np.ndarray) -> np.ndarray:
        """Merge each row's tokens until no adjacent pair has a rank; -1 stands for no token.

        All rows' trees are kept side by side, and each step merges one pair in every unfinished row.
        """
        n, size = ids.shape
        width = 1 << (size - 1).bit_length()
        ids = np.pad(ids, ((0, 0), (0, width + 1 - size)), constant_values=-1)
        places = np.arange(width)
        tree = np.full((n, 2 * width), EMPTY)
        ranks = self.pair_ranks(ids[:, :-1], ids[:, 1:])
        tree[:, width:] = np.where(ranks == NONE, EMPTY, ranks << 31 | places)
        level = width
        while level > 1:
            tree[:, level // 2:level] = np.minimum(tree[:, level:2 * level:2], tree[:, level + 1:2 * level:2])
            level //= 2
        after = np.tile(np.arange(1, width + 2), (n, 1))
        before = np.tile(np.arange(-1, width), (n, 1))
        rows = np.arange(n)
        while True:
            rows = rows[tree[rows, 1] != EMPTY]
            if not len(rows):
                return ids
            root = tree[rows, 1]
            left = root & PLACE
            gone = after[rows, left]
            right = after[rows, gone]
            ids[rows, left], ids[rows, gone] = self.merged[root >> 31], -1
            after[rows, left], before[rows, right] = right, left
            # The first token's left neighbour is place -1, which never holds a token or a rank.
            ahead = before[rows, left]
            changed = np.stack([gone, left, ahead]) % width
            ranks = self.pair_ranks(np.stack([ids[rows, left], ids[rows, ahead]]),
                                    np.stack([ids[rows, right], ids[rows, left]]))
            leaves = np.where(ranks == NONE, EMPTY, ranks << 31 | changed[1:])
            tree[rows, width + changed[0]] = EMPTY
            tree[rows, width + changed[1]] = leaves[0]
            inner = ahead >= 0
            tree[rows[inner], width + changed[2][inner]] = leaves[1][inner]
            nodes = width + changed
            for _ in range(width.bit_length() - 1):
                nodes >>= 1
                tree[rows, nodes] = np.minimum(tree[rows, 2 * nodes], tree[rows, 2 * nodes + 1])

    def encode_pieces(self, pieces: list[bytes]) -> list[bytes]:
        """Ids of each piece, 32 bits each; pieces of similar length are merged together."""
        sizes = np.array(list(map(len, pieces)), np.int64)
        out = [b""] * len(pieces)
        classes = np.ceil(np.log2(np.maximum(sizes, 1))).astype(int)
        for c in np.unique(classes):
            members, step = np.flatnonzero(classes == c), max(1, CELLS >> int(c))
            for start in range(0, len(members), step):
                some = members[start:start + step]
                filled = np.arange(1 << int(c)) < sizes[some][:, None]
                ids = np.full(filled.shape, -1)
                ids[filled] = self.first[np.frombuffer(b"".join(pieces[i] for i in some), np.uint8)]
                ids = self.merge(ids)
                kept = ids >= 0
                for i, found in zip(some.tolist(), split_runs(ids[kept], kept.sum(axis=1)), strict=True):
                    out[i] = found
        return out

    def encode_chunks(self, chunks: list[str]) -> list[bytes]:
        """Ids of each chunk, 32 bits each; special tokens written out in it get their own ids."""
        parts = []
        for chunk in chunks:
            own, start = [], 0
            for mark in self.marks.finditer(chunk) if any(map(chunk.__contains__, self.special)) else ():
                own += [*SPLIT.findall(chunk[start:mark.start()]), self.special[mark.group()]]
                start = mark.end()
            parts.append(own + SPLIT.findall(chunk, start))
        pieces = list({piece for own in parts for piece in own if isinstance(piece, str)})
        ids: dict[str | int, bytes] = dict(zip(pieces, self.encode_pieces([p.encode() for p in pieces]), strict=True))
        ids |= {i: i.to_bytes(4, "little") for i in self.special.values()}
        return [b"".join(map(ids.__getitem__, own)) for own in parts]

    def encode_batch(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Token ids of each text of a column; null texts have none."""
        for some in slices(texts):
            ids, counts = encode_texts(some, self.encode_chunks, self.known)
            ends = np.cumsum(counts)
            for start, end in zip(ends - counts, ends, strict=True):
                yield ids[start:end]

    def decode(self, ids: np.ndarray) -> str:
        return gather(self.bytes, self.widths, ids).tobytes().decode("utf-8", "replace")


@lru_cache(maxsize=2)
def _codec(definition: str) -> ByteBpe:
    """One codec per worker and vocabulary, so that pieces are remembered between tasks."""
    return ByteBpe(definition)


def tokenizer_definition(name: str, folder: str | None = None) -> str:
    """Read a tokenizer file on the driver; jobs ship its text, so workers need no copy."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as fh:
        return fh.read()


def encode_documents(docs: DataFrame, definition: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every text and decode it again: doc_id, ids (array of int) and decoded text.

    Null and empty texts have no ids and decode to an empty text.  Rows are
    independent, so repeated rows are encoded once each.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(definition)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(shipped.value)
        for batch in batches:
            found = list(codec.encode_batch(batch.column("text")))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(found, pa.list_(pa.int32())), pa.array(map(codec.decode, found), pa.string())],
                ["doc_id", "ids", "decoded"])

    rows = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, "doc_id bigint, ids array<int>, decoded string")


def token_digests(docs: DataFrame, definition: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document its number of tokens and SHA-256 digests of its ids, as comma-joined decimals, and of the decoded text.

    Digests are taken where the ids are made, so long texts do not travel back.
    Null and empty texts give the digests of an empty string.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(definition)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(shipped.value)
        for batch in batches:
            rows = []
            for ids in codec.encode_batch(batch.column("text")):
                written = repr(ids.tolist())[1:-1].replace(" ", "")
                rows.append((len(ids), hashlib.sha256(written.encode()).hexdigest(),
                             hashlib.sha256(codec.decode(ids).encode()).hexdigest()))
            counts, *digests = zip(*rows, strict=True) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts, pa.int64()), *(pa.array(d, pa.string()) for d in digests)],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    rows = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string")
