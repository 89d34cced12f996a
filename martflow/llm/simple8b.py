"""Simple-8b coding of token ids in blocks, vectorised with NumPy.

Each 64-bit word has a four-bit selector and as many ids as fit in the other 60
bits at the width the selector names.  Ids are packed in blocks of ``BLOCK``;
every block starts a new word and the blob lists where, so blocks decode
independently.  An id too wide for a word is escaped: its slot holds 0 and the
id itself is listed at the end of the blob with its place.

Layout, little-endian: three 64-bit counts (ids, words, escapes), the blocks'
first words (32 bits each, plus the end), the packed words, the escapes'
places, the escapes' values.
"""

from __future__ import annotations

import numpy as np

BLOCK = 256
#: Ids per word for selectors 0 to 13; each takes 60 // count bits.
COUNTS = np.array([1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])
WIDTHS = 60 // COUNTS


def _best_selectors(bits: np.ndarray) -> np.ndarray:
    """For each place in each block, the selector that packs most ids from there on."""
    best = np.zeros(bits.shape, np.uint8)
    ahead = np.pad(bits, ((0, 0), (0, 60)))
    widest = bits.copy()
    for k in range(1, 61):
        if k in COUNTS:
            selector = int(np.searchsorted(COUNTS, k))
            np.maximum(best, (widest <= WIDTHS[selector]) * np.uint8(selector), out=best)
        np.maximum(widest, ahead[:, k:k + bits.shape[1]], out=widest)
    return best


def encode(ids: np.ndarray) -> bytes:
    """Pack unsigned integers of up to 64 bits."""
    ids = np.ascontiguousarray(ids, np.uint64)
    escaped = np.flatnonzero(ids >> np.uint64(60))
    escapes = ids[escaped]
    blocks = -(-len(ids) // BLOCK)
    table = np.zeros((blocks, BLOCK + 60), np.uint64)
    flat = np.zeros(blocks * BLOCK, np.uint64)
    flat[:len(ids)] = ids
    flat[escaped] = 0
    table[:, :BLOCK] = flat.reshape(blocks, BLOCK)
    cells = table.ravel()
    # Rounding to a double can only add a bit to numbers of over 53 bits, which fill a word either way.
    bits = np.minimum(np.frexp(table[:, :BLOCK].astype(np.float64))[1], 60).astype(np.uint8)
    best = _best_selectors(bits)
    ends = np.full(blocks, BLOCK)
    ends[-1:] = len(ids) - (blocks - 1) * BLOCK
    rows, places, steps, chosen = np.arange(blocks), np.zeros(blocks, np.int64), [], []
    while len(rows):
        selectors = best[rows, places]
        steps.append(np.stack([rows, places]))
        chosen.append(selectors)
        places = places + COUNTS[selectors]
        on = places < ends[rows]
        rows, places = rows[on], places[on]
    if not steps:
        return np.zeros(3, "<u8").tobytes() + np.zeros(1, "<u4").tobytes()
    (row, place), selector = np.concatenate(steps, axis=1), np.concatenate(chosen)
    order = np.argsort(row, kind="stable")
    row, place, selector = row[order], place[order], selector[order]
    words = selector.astype(np.uint64) << np.uint64(60)
    for s in np.unique(selector):
        at = np.flatnonzero(selector == s)
        first, packed = row[at] * table.shape[1] + place[at], words[at]
        for k in range(COUNTS[s]):
            packed |= cells[first + k] << np.uint64(k * WIDTHS[s])
        words[at] = packed
    firsts = np.concatenate([[0], np.cumsum(np.bincount(row, minlength=blocks))])
    return b"".join([np.array([len(ids), len(words), len(escapes)], "<u8").tobytes(), firsts.astype("<u4").tobytes(),
                     words.astype("<u8").tobytes(), escaped.astype("<u8").tobytes(), escapes.astype("<u8").tobytes()])


def decode(blob: bytes) -> np.ndarray:
    """Unpack what :func:`encode` packed, all blocks at once."""
    n, n_words, n_escapes = np.frombuffer(blob, "<u8", 3).astype(int)
    blocks, at = -(-n // BLOCK), 24
    firsts = np.frombuffer(blob, "<u4", blocks + 1, at).astype(np.int64)
    at += 4 * (blocks + 1)
    words = np.frombuffer(blob, "<u8", n_words, at)
    selector = (words >> np.uint64(60)).astype(np.uint8)
    counts = COUNTS[selector]
    before = np.cumsum(counts) - counts
    block = np.repeat(np.arange(blocks), np.diff(firsts))
    start = block * BLOCK + before - (before[firsts[:-1]][block] if n_words else 0)
    out = np.zeros(blocks * BLOCK + 60, np.uint64)
    end = (block + 1) * BLOCK
    for s in np.unique(selector):
        own = np.flatnonzero(selector == s)
        mask = np.uint64((1 << int(WIDTHS[s])) - 1)
        for k in range(COUNTS[s]):
            inside = own[start[own] + k < end[own]] if k else own
            out[start[inside] + k] = words[inside] >> np.uint64(k * WIDTHS[s]) & mask
    at += 8 * n_words
    places = np.frombuffer(blob, "<u8", n_escapes, at).astype(np.int64)
    out[places] = np.frombuffer(blob, "<u8", n_escapes, at + 8 * n_escapes)
    return out[:n]
