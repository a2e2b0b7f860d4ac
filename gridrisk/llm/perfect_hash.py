"""Minimal perfect hashing of 256-bit digests using cascaded bit arrays (Limasset et al., 2017).

Each level hashes the unassigned keys into a bit array and sets the bits that exactly one key maps
to. A key's slot is the rank of its bit (the number of set bits before it), so n keys fill slots 0
to n - 1, using just over three bits per key.
"""

from dataclasses import dataclass

import numpy as np

from gridrisk.llm.batches import lengths_to_offsets, splitmix64

_BITS_PER_KEY = 2


@dataclass(frozen=True)
class PerfectHash:
    """A minimal perfect hash, stored as per-level bit widths and the concatenated bit arrays."""

    widths: list[int]
    bits: bytes

    @classmethod
    def over(cls, keys: np.ndarray) -> "PerfectHash":
        """Build the hash for distinct keys, given as rows of four unsigned 64-bit words."""
        if len(np.unique(keys.view("V32"))) < len(keys):
            raise ValueError("A perfect hash needs distinct keys.")
        levels = []
        while len(keys):
            width = -(-_BITS_PER_KEY * len(keys) // 8) * 8
            bit_indices = _places(keys, len(levels), width)
            levels.append(np.bincount(bit_indices, minlength=width) == 1)
            keys = keys[~levels[-1][bit_indices]]
        return cls(list(map(len, levels)), b"".join(map(np.packbits, levels)))

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's slot index. Unknown keys map to -1 or to another key's slot."""
        bits = np.unpackbits(np.frombuffer(self.bits, np.uint8)).view(bool)
        ranks = lengths_to_offsets(bits)
        slots = np.full(len(keys), -1)
        pending_indices = np.arange(len(keys))
        for level, (width, offset) in enumerate(
            zip(self.widths, lengths_to_offsets(self.widths))
        ):
            bit_indices = offset + _places(keys[pending_indices], level, width)
            is_set = bits[bit_indices]
            slots[pending_indices[is_set]] = ranks[bit_indices[is_set]]
            pending_indices = pending_indices[~is_set]
        return slots


def _places(keys: np.ndarray, level: int, width: int) -> np.ndarray:
    hashes = np.full(len(keys), level, np.uint64)
    for word in keys.T:
        hashes = splitmix64(splitmix64(hashes) ^ word)
    return (hashes % np.uint64(width)).astype(np.int64)
