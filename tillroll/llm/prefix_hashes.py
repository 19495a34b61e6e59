"""Fingerprints of whole documents from prefix polynomial hashes.

The hash of every prefix of a text, modulo a prime, gives the hash of any span by one
subtraction and one product. So two spans of any length are compared in constant time,
and the longest common extension of two positions is found by binary search.

A fingerprint is this array thinned to a bounded number of landmarks, which are chosen
by the characters that follow them. Texts that share a passage share its landmarks,
wherever it stands, so their fingerprints alone tell which stretches they have in common.
"""

from __future__ import annotations

import base64
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PRIME = (1 << 61) - 1
BASE = 1_412_894_303_512_736_609
# Characters after a position that decide whether it is a landmark.
WINDOW = 12
LANDMARKS = 32
# Code points that are hashed at a time.
SLICE = 1 << 15

_P, _LOW31, _LOW30 = np.uint64(PRIME), np.uint64((1 << 31) - 1), np.uint64((1 << 30) - 1)
_30, _31, _61 = np.uint64(30), np.uint64(31), np.uint64(61)
# Spreads the hashes of similar windows over all 64 bits.
_SPREAD = np.uint64(0x9E3779B97F4A7C15)
_TOP = np.uint64((1 << 64) - 1)
_ENTRY = np.dtype([("at", "<u4"), ("level", "u1"), ("value", "<u8")])
# The level of the two ends of a text, which are landmarks of every text.
_END = 255


def _reduced(x: np.ndarray) -> np.ndarray:
    x = (x & _P) + (x >> _61)
    return np.minimum(x, x - _P)


def times(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """a * b modulo the prime, for unsigned 64-bit arrays below it."""
    a1, a0, b1, b0 = a >> _31, a & _LOW31, b >> _31, b & _LOW31
    middle = a1 * b0 + a0 * b1
    return _reduced(2 * (a1 * b1) + (middle >> _30) + ((middle & _LOW30) << _31) + a0 * b0)


def minus(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.minimum(a - b, a - b + _P)


@lru_cache(maxsize=4)
def _powers(base: int, n: int) -> np.ndarray:
    """base ** 0, 1, ... n - 1 modulo the prime; n is a power of two."""
    found = np.ones(1, np.uint64)
    while len(found) < n:
        found = np.concatenate([found, times(found, np.full(1, pow(base, len(found), PRIME), np.uint64))])
    return found


_INVERSE = pow(BASE, -1, PRIME)


def prefix_hashes(codes: np.ndarray) -> np.ndarray:
    """The hash of every prefix of up to SLICE code points, the empty and whole one included."""
    terms = times(codes.astype(np.uint64) + np.uint64(1), _powers(BASE, SLICE)[: len(codes)])
    high, low = np.cumsum(terms >> _31), np.cumsum(terms & _LOW31)
    sums = _reduced((high >> _30) + ((high & _LOW30) << _31) + low)
    return np.concatenate([np.zeros(1, np.uint64), sums.astype(np.uint64)])


class Prefixes(NamedTuple):
    """Prefix hashes of a text at some of its positions, in order. ``back`` takes a
    span's hash to what it would be at the start of a text."""

    at: list[int]
    value: list[int]
    back: list[int]

    @staticmethod
    def of(at: np.ndarray, value: np.ndarray) -> Prefixes:
        at = at.astype(np.int64)
        back = times(_powers(_INVERSE, SLICE)[at % SLICE], _powers(pow(_INVERSE, SLICE, PRIME), 1 << 17)[at // SLICE])
        return Prefixes(at.tolist(), value.tolist(), back.tolist())

    def span(self, i: int, j: int) -> tuple[int, int]:
        """Length and hash of the text between positions i and j: equal for equal spans."""
        return self.at[j] - self.at[i], (self.value[j] - self.value[i]) * self.back[i] % PRIME

    def extension(self, i: int, other: Prefixes, j: int) -> int:
        """The most positions by which equal spans can go on from i here and j there."""
        low, high = 0, min(len(self.at) - i, len(other.at) - j) - 1
        while low < high:
            k = (low + high + 1) // 2
            if self.span(i, i + k) == other.span(j, j + k):
                low = k
            else:
                high = k - 1
        return low


def all_prefixes(text: str) -> Prefixes:
    """Prefix hashes at every position of a text of up to SLICE code points."""
    codes = np.frombuffer(text.encode("utf-32-le"), "<u4")
    return Prefixes.of(np.arange(len(codes) + 1), prefix_hashes(codes))


def _window_keys(codes: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """Positions after the first one whose window has a key of level ``least`` or more, the
    keys, the hashes of the prefixes before them and that of the whole text."""
    at, keys, values, before = [], [], [], 0
    for start in range(0, len(codes), SLICE - WINDOW):
        part = codes[start : start + SLICE]
        own = min(len(part), SLICE - WINDOW)
        sums = prefix_hashes(part)
        ends = sums[WINDOW:] if own + WINDOW == len(part) else sums[np.minimum(np.arange(own) + WINDOW, len(part))]
        key = times(minus(ends[:own], sums[:own]), _powers(_INVERSE, SLICE)[:own]) * _SPREAD
        if start == 0:
            key[0] = _TOP
        chosen = np.flatnonzero(key <= _TOP >> np.uint64(least)) if least else np.arange(start == 0, own)
        shift = np.full(1, pow(BASE, start, PRIME), np.uint64)
        at.append(start + chosen)
        keys.append(key[chosen])
        values.append(_reduced(times(sums[chosen], shift) + np.uint64(before)) if start else sums[chosen])
        before = (before + int(sums[own]) * int(shift[0])) % PRIME
    return np.concatenate(at), np.concatenate(keys), np.concatenate(values), before


def _thinned(keys: np.ndarray) -> np.ndarray:
    """Where a key occurs for the first, second, fourth, eighth ... time: text that repeats
    itself has few landmarks, at growing distances."""
    order = np.argsort(keys, kind="stable")
    ranked = keys[order]
    place = np.arange(len(keys))
    first = np.maximum.accumulate(np.where(np.append(True, ranked[1:] != ranked[:-1]), place, 0))
    nth = place - first + 1
    return np.sort(order[nth & (nth - 1) == 0])


def landmarks(text: str, most: int = LANDMARKS) -> np.ndarray:
    """The ends of ``text`` and up to ``most`` positions between them, with the hash of
    the prefix before each. Each level halves the positions that qualify; the lowest one
    that leaves no more than ``most`` is taken."""
    codes = np.frombuffer(text.encode("utf-32-le"), "<u4")
    if not len(codes):
        return np.array([(0, 0, 0), (0, _END, 0)], _ENTRY)
    # Of very long texts, not all positions are held.
    least = max(0, (len(codes) >> 20).bit_length())
    at, keys, values, whole = _window_keys(codes, least)

    def qualifying(level: int) -> np.ndarray:
        chosen = np.flatnonzero(keys <= _TOP >> np.uint64(level))
        return chosen[_thinned(keys[chosen])] if len(chosen) else chosen

    level = max(least, (len(codes) // most).bit_length())
    kept = qualifying(level)
    if len(kept) > most:
        while len(kept) > most and level < 63:
            level += 1
            kept = qualifying(level)
    else:
        while level > least and len(lower := qualifying(level - 1)) <= most:
            level, kept = level - 1, lower
    found = np.zeros(len(kept) + 2, _ENTRY)
    found["at"] = [0, *at[kept], len(codes)]
    # Leading zeros of a key: the highest level at which its position qualifies.
    found["level"] = [level, *(64 - k.bit_length() for k in keys[kept].tolist()), _END]
    found["value"][1:] = [*values[kept], whole]
    return found


@lru_cache(maxsize=8)
def fingerprint(text: str) -> str:
    """The fingerprint of ``text``: its landmarks in base64. Equal texts have equal ones."""
    return base64.b64encode(landmarks(text).tobytes()).decode()


def likeness(a: str, b: str) -> float:
    """The share of two texts, from 0 to 1, that lies in stretches they have in common,
    as far as their fingerprints tell. Two empty texts are alike."""
    if a == b:
        return 1.0
    both = [np.frombuffer(base64.b64decode(f), _ENTRY) for f in (a, b)]
    size = sum(int(e["at"][-1]) for e in both)
    # The first entry tells from which level on a text has all its landmarks.
    level = max(int(e["level"][0]) for e in both)
    kept = [e[(e["level"] >= level) | (e["at"] == 0)] for e in both]
    x, y = (Prefixes.of(e["at"], e["value"]) for e in kept)
    return (_shared(x, y) + _shared(y, x)) / size


def _shared(a: Prefixes, b: Prefixes) -> int:
    """Characters of ``a`` in stretches between landmarks that ``b`` has too."""
    known: dict[tuple[int, int], list[int]] = {}
    for j in range(len(b.at) - 1):
        known.setdefault(b.span(j, j + 1), []).append(j)
    i = shared = 0
    while i < len(a.at) - 1:
        k = max((a.extension(i, b, j) for j in known.get(a.span(i, i + 1), ())), default=0)
        shared += a.at[i + k] - a.at[i]
        i += max(k, 1)
    return shared


def compare(text: str, *others: str) -> Column:
    """struct<fingerprint, others: array<struct<fingerprint, likeness>>> of column ``text``
    and how alike each of the columns ``others`` is to it. Null texts count as empty."""

    @F.pandas_udf("fingerprint string, others array<struct<fingerprint: string, likeness: double>>")
    def compared(*columns: pd.Series) -> pd.DataFrame:
        prints = [c.fillna("").map(fingerprint) for c in columns]
        rows = [[{"fingerprint": f, "likeness": likeness(own, f)} for f in rest] for own, *rest in zip(*prints)]
        return pd.DataFrame({"fingerprint": prints[0], "others": pd.Series(rows, dtype=object)})

    return compared(text, *others)


def fingerprints(docs: DataFrame) -> DataFrame:
    """doc_id, n_chars (code points), fingerprint of every row of ``docs`` (doc_id, text;
    other columns are ignored). Null texts count as empty; repeated rows are alike."""
    chars = F.coalesce(F.length("text"), F.lit(0)).cast("long").alias("n_chars")
    return docs.select("doc_id", chars, compare("text")["fingerprint"].alias("fingerprint"))
