"""Text operators against plain versions that try everything, and the pipeline from end to end.

All texts, labels and credentials here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from dockcast.llm import packing, syncmers, toxicity

BITS = (1 << 64) - 1


def substring_hash(text: str) -> int:
    value = 0
    for letter in text:
        value = (value * syncmers._BASE + ord(letter) + 1) & BITS
    value = (value ^ value >> 31) * 0xBF58476D1CE4E5B9 & BITS
    return value ^ value >> 29


def test_likeness_is_twice_the_shared_anchors_over_all():
    rng = np.random.default_rng(6)
    for _ in range(200):
        left, right = (rng.integers(0, 12, rng.integers(0, 15)).astype(np.uint32) for _ in range(2))
        a, b = set(left.tolist()), set(right.tolist())
        assert syncmers.likeness(left, right) == (2 * len(a & b) / (len(a) + len(b)) if a or b else 1.0)


def shared_out(budget: float, children: dict[str, tuple[float, float]]) -> dict[str, float]:
    """Budget by child, given supply and weight: what one can't take goes to its siblings."""
    given, open_ = {}, dict(children)
    while open_:
        line = budget / sum(weight for _, weight in open_.values())
        full = {name: supply for name, (supply, weight) in open_.items() if supply <= line * weight}
        if not full:
            return given | {name: line * weight for name, (_, weight) in open_.items()}
        given, budget = given | full, budget - sum(full.values())
        open_ = {name: child for name, child in open_.items() if name not in full}
    return given


def test_packing_takes_the_fullest_shard_with_room():
    rng = np.random.default_rng(9)
    for _ in range(1500):
        sizes = sorted(rng.integers(1, 30, rng.integers(1, 25)).tolist(), reverse=True)
        bins, capacity = int(rng.integers(1, 8)), int(rng.integers(20, 90))
        room, places = [capacity] * bins, []
        for size in sizes:
            fitting = [(left, b) for b, left in enumerate(room) if left >= size]
            if not fitting:
                places = None
                break
            places.append(min(fitting)[1])
            room[places[-1]] -= size
        assert packing._packed(sizes, bins, capacity) == places


ASSIGNED = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([a-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
PARTS = ["password", "Token", "api_key", "APIKEY", "secret", "=", ":", " ", " ", '"', "'", "AKIA", "AKIAABCDEF01", "ABCDEF01234567", "abc123", "deadbeef", "0123456789abcdef", "é", "𝄞", ".", "-", "xyz", "\n"]
