"""Static range asymmetric numeral system (rANS) for blocks of token ids, vectorised over lanes.

All blocks of a stripe share one table of quantised frequencies. Within a block ``LANES`` coders
take turns, each with its own state, so one NumPy step codes ``LANES`` ids.
"""

from __future__ import annotations

import zlib

import numpy as np

LANES = 2048
LOW = np.uint64(1 << 31)  # a state is kept in [LOW, LOW << 32)
WORD = np.uint64(32)


class FrequencyTable:
    """Frequencies of the ids of a stripe, scaled to a power of two. Each id has at least one."""

    def __init__(self, symbols: np.ndarray, frequencies: np.ndarray):
        self.symbols, self.frequencies = symbols, frequencies
        self.bits = int(frequencies.sum(dtype=np.int64)).bit_length() - 1
        self.starts = np.concatenate([[0], np.cumsum(frequencies, dtype=np.int64)[:-1]])

    @classmethod
    def of(cls, ids: np.ndarray) -> "FrequencyTable":
        symbols, counts = np.unique(ids, return_counts=True)
        total = 1 << max(12, len(symbols).bit_length() + 2)
        scaled = np.maximum(1, counts * total // len(ids))
        # Rounding is settled on the most frequent ids, where it costs least.
        surplus = int(scaled.sum()) - total
        for at in np.argsort(-scaled, kind="stable"):
            if surplus == 0:
                break
            change = min(surplus, int(scaled[at]) // 2) if surplus > 0 else surplus
            scaled[at] -= change
            surplus -= change
        return cls(symbols.astype("<u4"), scaled.astype("<u4"))


def encode_block(ids: np.ndarray, table: FrequencyTable) -> bytes:
    """Final states of all lanes, then the emitted words in the order the decoder needs them."""
    steps = -(-len(ids) // LANES)
    at = np.zeros(steps * LANES, dtype=np.int64)  # padded with the first symbol
    at[:len(ids)] = np.searchsorted(table.symbols, ids)
    frequency = table.frequencies[at].astype(np.uint64).reshape(steps, LANES)
    start = table.starts[at].astype(np.uint64).reshape(steps, LANES)
    bits, limit = np.uint64(table.bits), np.uint64(63 - table.bits)
    state, words = np.full(LANES, LOW), []
    for f, s in zip(frequency[::-1], start[::-1]):
        over = state >= f << limit
        words.append(state[over].astype("<u4"))
        state = np.where(over, state >> WORD, state)
        whole = state // f
        state = (whole << bits) + (state - whole * f) + s
    return state.astype("<u8").tobytes() + b"".join(w.tobytes() for w in reversed(words))


def decode_block(data: bytes, count: int, table: FrequencyTable) -> np.ndarray:
    """The ``count`` ids of an encoded block."""
    state = np.frombuffer(data, "<u8", LANES).astype(np.uint64)
    words = np.frombuffer(data, "<u4", offset=8 * LANES)
    slots = np.repeat(np.arange(len(table.symbols)), table.frequencies)
    frequency, start = table.frequencies.astype(np.uint64), table.starts.astype(np.uint64)
    bits, mask = np.uint64(table.bits), np.uint64((1 << table.bits) - 1)
    out = np.empty((-(-count // LANES), LANES), dtype=np.int64)
    read = 0
    for row in out:
        slot = state & mask
        row[:] = slots[slot]
        state = frequency[row] * (state >> bits) + slot - start[row]
        under = np.flatnonzero(state < LOW)
        state[under] = state[under] << WORD | words[read:read + len(under)]
        read += len(under)
    return table.symbols[out.ravel()[:count]]


def checksum(ids: np.ndarray) -> int:
    return zlib.crc32(np.ascontiguousarray(ids, dtype="<u4").tobytes())
