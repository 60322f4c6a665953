"""Plain-Python versions of the text features and the classifier, for checking the Spark jobs."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

V = 262144
_SEPARATORS = re.compile(r"[ \t\n\x0b\f\r]")


def tokens(text: str) -> list[str]:
    """Lower-case, split at each whitespace character, drop trailing empty tokens."""
    if text == "":
        return [""]
    parts = _SEPARATORS.split(text.lower())
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def _rotl(x: int, r: int) -> int:
    return ((x << r) | (x >> (32 - r))) & 0xFFFFFFFF


def murmur3_32(data: bytes, seed: int = 42) -> int:
    """MurmurHash3 x86 32-bit, as a signed integer."""
    c1, c2 = 0xCC9E2D51, 0x1B873593
    h = seed & 0xFFFFFFFF
    n = len(data) // 4
    for i in range(n):
        k = int.from_bytes(data[4 * i:4 * i + 4], "little")
        k = (k * c1) & 0xFFFFFFFF
        k = _rotl(k, 15)
        k = (k * c2) & 0xFFFFFFFF
        h ^= k
        h = _rotl(h, 13)
        h = (h * 5 + 0xE6546B64) & 0xFFFFFFFF
    tail = data[4 * n:]
    if tail:
        k = int.from_bytes(tail, "little")
        k = (k * c1) & 0xFFFFFFFF
        k = _rotl(k, 15)
        k = (k * c2) & 0xFFFFFFFF
        h ^= k
    h ^= len(data)
    h ^= h >> 16
    h = (h * 0x85EBCA6B) & 0xFFFFFFFF
    h ^= h >> 13
    h = (h * 0xC2B2AE35) & 0xFFFFFFFF
    h ^= h >> 16
    return h - (1 << 32) if h >= (1 << 31) else h


def bucket(token: str) -> int:
    return murmur3_32(token.encode("utf-8")) % V


def term_counts(text: str) -> dict[int, float]:
    return dict(Counter(bucket(t) for t in tokens(text)))


class NaiveBayes:
    """Multinomial Naive Bayes over hashed counts with additive smoothing."""

    def __init__(self, lines: list[tuple[str, float]], smoothing: float = 1.0):
        self.a = smoothing
        self.n = len(lines)
        self.n_c = Counter(label for _, label in lines)
        self.t = {0.0: defaultdict(float), 1.0: defaultdict(float)}
        for text, label in lines:
            for b, c in term_counts(text).items():
                self.t[label][b] += c
        self.t_c = {c: sum(self.t[c].values()) for c in (0.0, 1.0)}

    def log_prior(self, c: float) -> float:
        return math.log((self.n_c[c] + self.a) / (self.n + 2 * self.a))

    def log_prob(self, c: float, b: int) -> float:
        return math.log((self.t[c].get(b, 0.0) + self.a) / (self.t_c[c] + V * self.a))

    def raw(self, text: str) -> tuple[float, float]:
        counts = term_counts(text)
        return tuple(self.log_prior(c) + sum(n * self.log_prob(c, b) for b, n in counts.items())
                     for c in (0.0, 1.0))

    def score(self, text: str) -> dict[str, float]:
        r0, r1 = self.raw(text)
        d = r1 - r0
        p1 = 1.0 / (1.0 + math.exp(-d)) if d >= 0 else math.exp(d) / (1.0 + math.exp(d))
        return {"raw_0": r0, "raw_1": r1, "p_1": p1, "predict": 1.0 if d > 0 else 0.0,
                "proba": max(p1, 1.0 - p1)}
