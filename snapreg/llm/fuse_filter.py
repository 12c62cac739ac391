"""Binary fuse filters: static sets of 64-bit keys in about nine bits a key.

Every key has three slots in neighbouring segments of one byte array; the
exclusive or of those bytes is the key's fingerprint.  A key of the set is
always found; another key is found with a chance of 1 in 256.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np


def _mix(keys: np.ndarray, seed: int) -> np.ndarray:
    h = keys.astype(np.uint64) + np.uint64(seed * 0x9E3779B97F4A7C15 & (1 << 64) - 1)
    for shift, factor in ((33, 0xFF51AFD7ED558CCD), (33, 0xC4CEB9FE1A85EC53), (33, 1)):
        h = (h ^ (h >> np.uint64(shift))) * np.uint64(factor)
    return h


@dataclass
class FuseFilter:
    seed: int
    segment: int
    segments: int
    bytes: np.ndarray

    def _slots(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(three slots, fingerprint) of every key."""
        h = _mix(keys, self.seed)
        first = ((h >> np.uint64(32)) * np.uint64(self.segments) >> np.uint64(32)).astype(np.int64)
        mask = self.segment - 1
        low = h.astype(np.int64)
        at = np.stack([(low & mask), (low >> 18 & mask), (_mix(h, 1).astype(np.int64) & mask)])
        at += (first + np.arange(3)[:, None]) * self.segment
        return at, (h ^ (h >> np.uint64(24))).astype(np.uint8)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """For every key, whether it may be in the set; false means it is not."""
        at, prints = self._slots(np.asarray(keys, np.int64))
        return (self.bytes[at[0]] ^ self.bytes[at[1]] ^ self.bytes[at[2]]) == prints


def build(keys: np.ndarray) -> FuseFilter:
    """The filter of a set of 64-bit keys; repeated keys count once."""
    keys = np.unique(np.asarray(keys, np.int64))
    n = len(keys)
    segment = 1 << min(18, max(2, math.floor(math.log(max(n, 2)) / math.log(3.33) + 2.25)))
    room = n * max(1.125, 0.875 + 0.25 * math.log(1e6) / math.log(max(n, 3)))
    for seed in range(1, 1000):
        # A few hard sets need another seed; after ten tries the array also grows.
        segments = max(1, math.ceil(room * (1 + seed // 10 * 0.1) / segment) - 2)
        out = FuseFilter(seed, segment, segments, np.zeros((segments + 2) * segment, np.uint8))
        if _fill(out, keys):
            return out
    raise ValueError("no seed separates these keys")


def _fill(out: FuseFilter, keys: np.ndarray) -> bool:
    """Peel keys that are alone in a slot, round by round; set their bytes in the opposite order."""
    at, prints = out._slots(keys)
    times = np.bincount(at.ravel(), minlength=len(out.bytes))
    owners = np.zeros(len(out.bytes), np.int64)  # the exclusive or of the keys still in each slot
    for row in at:
        np.bitwise_xor.at(owners, row, np.arange(len(keys)))
    rounds, left = [], len(keys)
    alone = np.flatnonzero(times == 1)
    while len(alone):
        peeled, first = np.unique(owners[alone], return_index=True)
        rounds.append((peeled, alone[first]))
        left -= len(peeled)
        touched = at[:, peeled].ravel()
        np.subtract.at(times, touched, 1)
        np.bitwise_xor.at(owners, touched, np.tile(peeled, 3))
        touched = np.unique(touched)
        alone = touched[times[touched] == 1]
    for peeled, slot in reversed(rounds):
        a, b, c = out.bytes[at[:, peeled]]
        out.bytes[slot] ^= a ^ b ^ c ^ prints[peeled]
    return left == 0
