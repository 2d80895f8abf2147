"""Hashes of words and word sequences, computed for many texts at once with numpy.

Words are runs of anything but ASCII white space; ASCII capitals count as small letters. A word's hash
is a polynomial over its UTF-8 bytes, so one running pass over the bytes serves every word, whatever
its length.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

PIECE_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 1
_STEP = np.uint64(0xD6E8FEB86659FD93)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def _byte_values() -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
    values[65:91] = values[97:123]
    values[[32, 9, 10, 11, 12, 13]] = 0
    return values


_VALUES = _byte_values()
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True


class _Powers:
    """Powers of the base and of its inverse modulo 2**64, up to the longest piece seen."""

    up = np.ones(0, dtype=np.uint64)
    down = np.ones(0, dtype=np.uint64)

    @classmethod
    def upto(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            size = max(n, 2 * PIECE_BYTES)
            for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
                factors = np.full(size, base, dtype=np.uint64)
                factors[0] = 1
                setattr(cls, name, np.multiply.accumulate(factors))
        return cls.up[:n], cls.down[:n]


def _piece_hashes(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """(hash, start byte) of each word."""
    raw = np.frombuffer(data, dtype=np.uint8)
    space = _SPACE[raw]
    starts = np.flatnonzero(~space & np.concatenate(([True], space[:-1])))
    if not len(starts):
        return np.empty(0, dtype=np.uint64), starts
    up, down = _Powers.upto(len(raw))
    sums = np.add.reduceat(_VALUES[raw] * up, starts)
    return mix(sums * down[starts]), starts


def _cuts(data: bytes) -> Iterator[bytes]:
    """Pieces of about PIECE_BYTES that end at white space."""
    at = 0
    while len(data) - at > 2 * PIECE_BYTES:
        ends = [e for s in (b" ", b"\n", b"\t", b"\r", b"\x0b", b"\x0c") if (e := data.rfind(s, at, at + PIECE_BYTES)) > at]
        if not ends:
            ends = [e for s in (b" ", b"\n", b"\t", b"\r", b"\x0b", b"\x0c") if (e := data.find(s, at + PIECE_BYTES)) > at][:6] or [len(data)]
            ends = [min(ends)]
        yield data[at : max(ends)]
        at = max(ends)
    yield data[at:]


def word_hashes(texts: Iterable[str | None]) -> Iterator[np.ndarray]:
    """For each text its words' hashes in order; nothing for a missing text."""
    batch: list[bytes] = []
    size = 0
    for text in texts:
        data = (text or "").encode("utf-8", "surrogatepass")
        if size + len(data) > PIECE_BYTES and batch:
            yield from _batch_hashes(batch)
            batch, size = [], 0
        if len(data) > PIECE_BYTES:
            yield np.concatenate([_piece_hashes(piece)[0] for piece in _cuts(data)])
        else:
            batch.append(data)
            size += len(data) + 1
    yield from _batch_hashes(batch)


def _batch_hashes(batch: list[bytes]) -> Iterator[np.ndarray]:
    if not batch:
        return
    hashes, starts = _piece_hashes(b"\n".join(batch))
    ends = np.cumsum([len(data) + 1 for data in batch])
    bounds = np.searchsorted(starts, ends)
    yield from np.split(hashes, bounds[:-1])


def sequence_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hash of every run of n words; empty if there are fewer."""
    count = len(words) - n + 1
    if count < 1:
        return np.empty(0, dtype=np.uint64)
    out = words[:count].copy()
    for k in range(1, n):
        out *= _STEP
        out += words[k : k + count]
    return mix(out)
