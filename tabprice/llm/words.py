"""Small text helpers that run inside Python tasks."""

from __future__ import annotations

import re
from collections.abc import Callable

import numpy as np

WORD = re.compile(r"[^\W\d_]+")
TOKEN = re.compile(r"\w+")


class Memo(dict):
    """A dictionary that computes missing values and is emptied when it holds ``limit`` entries."""

    def __init__(self, compute: Callable, limit: int = 100_000):
        super().__init__()
        self.compute = compute
        self.limit = limit

    def __missing__(self, key):
        if len(self) >= self.limit:
            self.clear()
        value = self[key] = self.compute(key)
        return value


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit integers over their whole range (a bijection)."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))
