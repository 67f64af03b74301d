"""Hashes of the words of texts.

Short texts are hashed several at a time, long ones in blocks, so that neither
many small nor very long texts cost much more than their bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK = 1 << 16

_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_LOWER_BYTES = np.frombuffer(_LOWER, np.uint8)
_BASE, _MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)
_MODULUS = 1 << 64


def _powers(factor: int) -> np.ndarray:
    factors = np.full(BLOCK + 1, factor, np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)


_RISING, _FALLING = _powers(int(_BASE)), _powers(pow(int(_BASE), -1, _MODULUS))


def spread(values: np.ndarray) -> np.ndarray:
    """Unsigned 64-bit numbers with their bits mixed."""
    values = (values ^ (values >> np.uint64(32))) * _MIX
    return values ^ (values >> np.uint64(29))


def word_hashes(text: str | None, separators: np.ndarray) -> np.ndarray:
    """A 64-bit hash per word of the whole text, in order, with A-Z in lower case.

    ``separators`` says for each of the 256 byte values of UTF-8 whether it
    stands between words.
    """
    data = np.frombuffer((text or "").encode("utf-8", "replace").translate(_LOWER), np.uint8)
    found, open_hash, open_length = [], 0, 0
    for at in range(0, len(data), BLOCK):
        block = data[at:at + BLOCK]
        inside = np.zeros(len(block) + 2, bool)
        inside[1:-1] = ~separators[block]
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        starts, ends = edges[::2], edges[1::2]
        sums = np.zeros(len(block) + 1, np.uint64)
        np.cumsum((block.astype(np.uint64) + np.uint64(1)) * _RISING[:len(block)], out=sums[1:])
        words = (sums[ends] - sums[starts]) * _FALLING[starts]
        if open_length:  # a word that began in an earlier block
            if len(starts) and starts[0] == 0:
                open_hash += int(words[0]) * pow(int(_BASE), open_length, _MODULUS)
                open_length += int(ends[0])
                if ends[0] == len(block):
                    continue
                words = words[1:]
            found.append(np.array([open_hash % _MODULUS], np.uint64))
            open_length = 0
        if len(words) and ends[-1] == len(block):
            open_hash, open_length = int(words[-1]), int(ends[-1] - starts[-1])
            words = words[:-1]
        found.append(words)
    if open_length:
        found.append(np.array([open_hash % _MODULUS], np.uint64))
    return spread(np.concatenate(found)) if found else np.empty(0, np.uint64)


def text_blocks(texts: pa.StringArray) -> Iterator[pa.StringArray]:
    """``texts`` in order, as many at a time as fit a block of bytes; longer ones come alone."""
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1] if len(texts) else []
    start = 0
    while start < len(texts):
        stop = max(start + 1, int(np.searchsorted(offsets, offsets[start] + BLOCK, "right")) - 1)
        yield texts.slice(start, stop - start)
        start = stop


def joined_word_hashes(texts: pa.StringArray, separators: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ``word_hashes`` of a block of texts in one array, and where each text's words start, with the end of the last.

    Null texts have no words.
    """
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    if offsets[-1] == offsets[0]:
        return np.empty(0, np.uint64), np.zeros(len(offsets), np.int64)
    if offsets[-1] - offsets[0] > BLOCK:
        parts = [word_hashes(text.as_py(), separators) for text in texts]
        return np.concatenate(parts), np.cumsum([0, *map(len, parts)])
    data = _LOWER_BYTES[np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]]
    offsets -= offsets[0]
    inside = ~separators[data]
    joined = np.zeros(len(data) + 1, bool)  # whether a byte continues the word of the one before
    joined[1:-1] = inside[1:] & inside[:-1]
    joined[offsets] = False
    starts, ends = np.flatnonzero(inside & ~joined[:-1]), np.flatnonzero(inside & ~joined[1:]) + 1
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _RISING[:len(data)], out=sums[1:])
    return spread((sums[ends] - sums[starts]) * _FALLING[starts]), np.searchsorted(starts, offsets)


def run_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """A hash per run of ``width`` neighbouring words, in order; none if there are fewer words."""
    runs = np.full(max(0, len(words) - width + 1), width, np.uint64)
    for at in range(width if len(runs) else 0):
        runs *= _BASE
        runs += words[at:at + len(runs)]
    return spread(runs)
