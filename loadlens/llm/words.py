"""Fast word and shingle hashing over Arrow text columns.

Documents reach Python as Arrow batches. The helpers here work on the raw UTF-8
bytes of many documents at once, so the cost is a few numpy passes per byte and
no Python object is made for a word. Batches are cut into chunks of bounded size
first (a single text is never cut), which bounds memory whatever the table holds.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 4 << 20

_BYTE_BASE = np.uint64(0x9E3779B97F4A7C15)
_WORD_BASE = np.uint64(0xD6E8FEB86659FD93)

# Words between ASCII white space.
SPACED = np.ones(256, dtype=bool)
SPACED[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = False
# Words of ASCII letters, digits and everything beyond ASCII.
ALNUM = np.zeros(256, dtype=bool)
ALNUM[0x30:0x3A] = ALNUM[0x41:0x5B] = ALNUM[0x61:0x7B] = ALNUM[0x80:] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20

_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _power_tables(base: np.uint64, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base modulo 2**64 and of its inverse, grown on demand."""
    known = _powers.get(int(base))
    if known is None or len(known[0]) < size:
        size = 1 << max(16, int(size - 1).bit_length())
        inverse = np.uint64(pow(int(base), -1, 1 << 64))
        tables = []
        for factor in (base, inverse):
            steps = np.full(size, factor, dtype=np.uint64)
            steps[0] = 1
            tables.append(np.multiply.accumulate(steps))
        known = _powers[int(base)] = (tables[0], tables[1])
    return known


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


def _range_sums(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: np.uint64) -> np.ndarray:
    """Polynomial value of each range, independent of where the range lies."""
    powers, inverses = _power_tables(base, len(values) + 1)
    total = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * powers[: len(values)], out=total[1:])
    return (total[ends] - total[starts]) * inverses[starts]


@dataclass
class Words:
    """Words of a chunk of documents: byte spans, and the first word of each document."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray  # one entry per document and a last one: the number of words

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def hashes(self) -> np.ndarray:
        return mix(_range_sums(self.data.astype(np.uint64) + np.uint64(1), self.starts, self.ends, _BYTE_BASE))

    def document_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def chunks(batch: pa.RecordBatch, column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut a batch so that a chunk holds one document or at most CHUNK_BYTES of text."""
    _, offsets = text_bytes(batch.column(column))
    at = 0
    while at < batch.num_rows:
        upto = int(np.searchsorted(offsets, offsets[at] + CHUNK_BYTES, side="right")) - 1
        upto = min(max(upto, at + 1), batch.num_rows)
        yield batch.slice(at, upto - at)
        at = upto


def pieces(column: pa.Array) -> Iterator[pa.Array]:
    """Cut a text column as `chunks` cuts a batch."""
    for chunk in chunks(pa.record_batch({"text": column})):
        yield chunk.column("text")


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the offsets of its rows; a null row is empty."""
    if column.null_count:
        column = column.fill_null("")
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    if len(column) == 0 or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    offsets = np.frombuffer(offsets, kind)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def find_words(column: pa.Array, alphabet: np.ndarray = SPACED, lower: bool = False) -> Words:
    """Maximal runs of bytes of the alphabet; no run crosses from one document into the next."""
    data, offsets = text_bytes(column)
    inside = alphabet[data]
    begin, finish = inside.copy(), inside.copy()
    begin[1:] &= ~inside[:-1]
    finish[:-1] &= ~inside[1:]
    edges = offsets[:-1][np.diff(offsets) > 0]
    begin[edges] = inside[edges]
    edges = offsets[1:][np.diff(offsets) > 0] - 1
    finish[edges] = inside[edges]
    starts = np.flatnonzero(begin)
    return Words(LOWER[data] if lower else data, starts, np.flatnonzero(finish) + 1, np.searchsorted(starts, offsets))


def shingle_hashes(word_hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of the `size` words from each position on; the last size - 1 positions have none."""
    if len(word_hashes) < size:
        return np.zeros(0, np.uint64)
    at = np.arange(len(word_hashes) - size + 1)
    return mix(_range_sums(word_hashes, at, at + size, _WORD_BASE))


def inside_document(first: np.ndarray, size: int) -> np.ndarray:
    """Whether the `size` words from each position on lie in one document (as shingle_hashes numbers them)."""
    total = int(first[-1])
    valid = np.ones(max(total - size + 1, 0), dtype=bool)
    for back in range(1, size):
        at = first[1:-1] - back
        # A boundary between words at-1 and at makes the windows that straddle it invalid.
        valid[at[(at >= 0) & (at < len(valid))]] = False
    return valid


def sequence_hashes(word_hashes: np.ndarray, first: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Hash of all words of each of the given documents."""
    return mix(_range_sums(word_hashes, first[rows], first[rows + 1], _WORD_BASE))
