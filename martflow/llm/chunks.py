"""Encode texts by their distinct chunks: a chunk is white space and the word after it.

Neither vocabulary's split pattern has a piece that runs from a word into the
white space behind it, so a text's ids are those of its chunks in a row.  A
batch is cut on its raw bytes, and each distinct chunk is encoded once.  For a
vocabulary that drops white space, :func:`cut_pieces` makes smaller chunks,
which repeat more often.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa

#: Chunks remembered per worker; the memory starts afresh when it is full.
MEMORY = 1_000_000
#: Bytes of text encoded together, unless one text is longer.
SLICE_BYTES = 8_000_000
BLANK = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
WIDE_BLANKS = [chr(c).encode() for c in range(128, 0x3001) if chr(c).isspace()]
#: The last two bytes of white-space characters outside ASCII; a chunk never starts behind a character with both.
LAST, SECOND_LAST = (np.isin(np.arange(256), [c[i] for c in WIDE_BLANKS]) for i in (-1, -2))

OTHER, LETTER, SIGN, DIGIT, APOSTROPHE = range(5)
KIND = np.full(256, OTHER, np.uint8)
KIND[33:127], KIND[48:58], KIND[39] = SIGN, DIGIT, APOSTROPHE
KIND[65:91] = KIND[97:123] = LETTER
KIND[ord("|")] = OTHER  # so that markers such as <|endoftext|>, which have a token of their own, stay whole
#: Kinds of neighbours that never share a piece.  An apostrophe may start one with the letters behind it.
APART = np.zeros((5, 5), bool)
APART[LETTER, SIGN:] = APART[SIGN, [[LETTER], [DIGIT]]] = APART[DIGIT, LETTER:] = APART[APOSTROPHE, DIGIT] = True


def gather(values: np.ndarray, lengths: np.ndarray, picks: np.ndarray) -> np.ndarray:
    """Join the picked runs of ``values``, which holds runs of the given lengths one after another."""
    starts, width = np.cumsum(lengths) - lengths, lengths[picks]
    ends = np.cumsum(width)
    return values[np.repeat(starts[picks] - ends + width, width) + np.arange(width.sum())]


def split_runs(values: np.ndarray, lengths: np.ndarray) -> list[bytes]:
    """The bytes, 32 bits a number, of each of the runs that ``values`` holds one after another."""
    data, ends = values.astype("<u4").tobytes(), np.cumsum(4 * lengths)
    return [data[a:b] for a, b in zip((ends - 4 * lengths).tolist(), ends.tolist(), strict=True)]


def slices(texts: pa.Array, size: int = SLICE_BYTES) -> list[pa.Array]:
    """Cut a column of texts into parts of bounded bytes; null texts become empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    part = (offsets[:-1] - offsets[:1]) // size
    edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(texts)]
    return [texts.slice(a, b - a) for a, b in zip(edges, edges[1:], strict=False) if b > a]


def cut(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All chunks of the texts in order, and the number of chunks per text."""
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    low, high = offsets[0], offsets[-1]
    if low == high:
        return pa.array([], pa.large_binary()), np.zeros(len(texts), np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[low:high]
    starts = np.zeros(len(data) + 1, bool)
    starts[1:-1] = BLANK[data[1:]] & (data[:-1] > 32)
    starts[2:-1] &= ~(LAST[data[1:-1]] & SECOND_LAST[data[:-2]])
    starts[offsets - low] = True
    bounds = np.flatnonzero(starts)
    chunks = pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, [None, pa.py_buffer(bounds), pa.py_buffer(data)])
    return chunks, np.diff(np.searchsorted(bounds, offsets - low))


def cut_pieces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Like :func:`cut`, without white space, and with words, signs and digits apart.

    For split patterns in which letters, digits and signs never share a piece,
    but for an apostrophe and the letters behind it.  Outside ASCII, only the
    letters of Latin-1 are told apart; other characters stay with their neighbours.
    """
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    low, high = offsets[0], offsets[-1]
    if low == high:
        return pa.array([], pa.large_binary()), np.zeros(len(texts), np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[low:high]
    solid = np.flatnonzero(~BLANK[data])
    data, edges = data[solid], np.searchsorted(solid, offsets - low)
    kind = KIND[data]
    # In UTF-8, C3 starts these letters and two signs, which end in 97 and B7.
    wide = np.flatnonzero(data[:-1] == 0xC3)
    wide = wide[(data[wide + 1] & 0xDF) != 0x97]
    kind[wide] = kind[wide + 1] = LETTER
    starts = np.zeros(len(data) + 1, bool)
    starts[1:-1] = APART.ravel()[5 * kind[:-1] + kind[1:]] | (np.diff(solid) > 1)
    starts[edges] = True
    bounds = np.flatnonzero(starts)
    chunks = pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, [None, pa.py_buffer(bounds), pa.py_buffer(data)])
    return chunks, np.diff(np.searchsorted(bounds, edges))


def encode_texts(texts: pa.Array, encode: Callable[[list[str]], list[bytes]], known: dict[bytes, bytes],
                 cut: Callable[[pa.Array], tuple[pa.Array, np.ndarray]] = cut) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts in a row, and how many each text has.

    ``encode`` gives the ids, 32 bits each, of chunks not yet in ``known``, which remembers them.
    """
    chunks, n_chunks = cut(texts)
    coded = chunks.dictionary_encode()
    distinct = coded.dictionary.to_pylist()
    if len(known) > MEMORY:
        known.clear()
    fresh = [chunk for chunk in distinct if chunk not in known]
    known.update(zip(fresh, encode([chunk.decode() for chunk in fresh]), strict=True))
    runs = [known[chunk] for chunk in distinct]
    lengths = np.fromiter(map(len, runs), np.int64, len(runs)) // 4
    picks = coded.indices.to_numpy()
    upto = np.concatenate([[0], np.cumsum(lengths[picks])])
    ends = np.cumsum(n_chunks)
    return gather(np.frombuffer(b"".join(runs), "<u4"), lengths, picks), upto[ends] - upto[ends - n_chunks]
