"""Words of many texts at once, as numpy arrays.

Texts are joined into blocks of bytes, and words are found and hashed for a whole
block in a few array operations. Block size bounds the memory, except that one
text is never divided.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20

#: Stands before each text and after the last; it never occurs in UTF-8.
EDGE = 0xFF

_random = np.random.default_rng(20240229)
_BYTE_CODES = _random.integers(0, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_STEP = np.uint64(0x9E3779B97F4A7C15)

#: Each byte, with A-Z in lower case.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

#: Bytes of words between white space, and of words made of letters and digits only.
NOT_BLANK = ~np.isin(np.arange(256), [32, *range(9, 14), EDGE])
LETTER_OR_DIGIT = np.array([127 < b < EDGE or b < 128 and chr(b).isalnum() for b in range(256)])


def scrambled(values: np.ndarray) -> np.ndarray:
    """A one-to-one mix of 64-bit values, after which every bit depends on every bit."""
    for factor in (0xFF51AFD7ED558CCD, 0xC4CEB9FE1A85EC53):
        values = (values ^ (values >> np.uint64(33))) * np.uint64(factor)
    return values ^ (values >> np.uint64(33))


@dataclass
class Block:
    """Texts ``first`` up to ``last`` of a batch in lower case, with their bounds in ``data``."""

    first: int
    last: int
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def words(self, word_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The hash of every word, and how many words come before each text and in all."""
        inside = word_bytes[self.data]
        edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1  # the data begins and ends with an edge
        begins, stops = edges[::2], edges[1::2]
        if not len(begins):
            return np.empty(0, np.uint64), np.zeros(len(self.starts) + 1, np.int64)
        lengths = stops - begins
        powers = np.cumprod(np.full(lengths.max(), _STEP, np.uint64))
        places = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        codes = _BYTE_CODES[self.data[inside]] * powers[places]
        hashes = scrambled(np.add.reduceat(codes, np.cumsum(lengths) - lengths))
        return hashes, np.searchsorted(begins, np.append(self.starts, len(self.data)))


def blocks(texts: pa.Array, edges: int = 1) -> Iterator[Block]:
    """The texts in blocks, each text after ``edges`` edge bytes; NULL counts as empty."""
    edge, part, size, first = bytes([EDGE]) * edges, [], 0, 0
    values = [(text.as_buffer().to_pybytes() if text.is_valid else b"") for text in texts.cast(pa.binary())]
    for at, value in enumerate(values):
        part.append(value)
        size += len(value)
        if size >= BLOCK_BYTES or at == len(values) - 1:
            data = LOWER[np.frombuffer(edge + edge.join(part) + edge, np.uint8)]
            lengths = np.array([len(p) for p in part])
            ends = np.cumsum(lengths + edges)
            yield Block(first, at + 1, data, ends - lengths, ends)
            part, size, first = [], 0, at + 1
