"""Vectorised word splitting and hashing over whole Arrow batches of text.

Words are maximal runs of bytes that are not separators.  Both word rules used
here treat every non-ASCII byte as part of a word, so UTF-8 text can be split
byte by byte.  A word's 64-bit hash is a polynomial over its bytes, taken from
one running sum per chunk of text, so no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are handled in chunks of about this many bytes, so memory stays flat.
CHUNK_BYTES = 1 << 20

_BYTES = np.arange(256, dtype=np.uint8)
#: White-space words: everything but space and the controls 0x09-0x0D.
SPACED_WORD = ~((_BYTES == 0x20) | ((_BYTES >= 0x09) & (_BYTES <= 0x0D)))
#: Alphanumeric words: digits, ASCII letters and all non-ASCII characters.
ALNUM_WORD = (
    ((_BYTES >= 0x30) & (_BYTES <= 0x39))
    | ((_BYTES >= 0x41) & (_BYTES <= 0x5A))
    | ((_BYTES >= 0x61) & (_BYTES <= 0x7A))
    | (_BYTES >= 0x80)
)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    out = values ^ (values >> np.uint64(32))
    out *= np.uint64(0xD6E8FEB86659FD93)
    out ^= out >> np.uint64(32)
    out *= np.uint64(0xD6E8FEB86659FD93)
    out ^= out >> np.uint64(32)
    return out


_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUE = mix(_BYTES + np.uint64(1))
_FOLDED_VALUE = _BYTE_VALUE[np.where((_BYTES >= 0x41) & (_BYTES <= 0x5A), _BYTES + 32, _BYTES)]  # A-Z as a-z
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, size: int) -> np.ndarray:
    table = _powers.get(base)
    if table is None or len(table) < size:
        steps = np.full(max(size, CHUNK_BYTES + 1), base, dtype=np.uint64)
        steps[0] = 1
        table = _powers[base] = np.multiply.accumulate(steps)
    return table


def text_chunks(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, UTF-8 bytes, row offsets) for runs of rows; null counts as empty."""
    if len(texts) == 0:
        return
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    row = 0
    while row < len(texts):
        end = int(np.searchsorted(offsets, offsets[row] + CHUNK_BYTES, side="right")) - 1
        end = min(max(end, row + 1), len(texts))
        yield row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def hash_words(data: np.ndarray, offsets: np.ndarray, in_word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a chunk, and where each row's words begin (with the end).

    A-Z count as a-z.
    """
    size = len(data)
    inside = in_word[data]
    first = np.zeros(size + 1, dtype=bool)
    first[offsets] = True
    starts = inside.copy()
    starts[1:] &= ~inside[:-1] | first[1:size]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:] | first[1:size]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    return hash_spans(data, starts, ends, _FOLDED_VALUE), np.searchsorted(starts, offsets)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, values: np.ndarray | None = None) -> np.ndarray:
    """Hash of the bytes from each start to its end; equal bytes hash equally wherever they stand."""
    size = len(data)
    sums = np.zeros(size + 1, dtype=np.uint64)
    np.cumsum((_BYTE_VALUE if values is None else values)[data] * _power_table(_BASE, size)[:size], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _power_table(_BASE_INVERSE, size + 1)[starts])
