"""Two-stage suffix sorting of a byte text with array operations.

Only suffixes that are smaller than their successors are sorted directly. Scanning the
sorted order bucket by bucket (a bucket holds the suffixes with one first byte) then
puts every other suffix in its place: it stands directly before a suffix that the scan
has passed already."""

from __future__ import annotations

import numpy as np


def sort_suffixes(text: np.ndarray, depth: int) -> np.ndarray:
    """Suffix starts, in order of at least the first ``depth`` bytes. The text counts as
    followed by an end that is smaller than any byte."""
    n = len(text)
    if not n:
        return np.zeros(0, np.int64)
    turn = np.append(np.flatnonzero(text[1:] != text[:-1]), n - 1)  # last byte of each run of equal bytes
    rising = np.append(text[turn[:-1]] < text[turn[:-1] + 1], False)
    smaller = np.repeat(rising, np.diff(turn, prepend=-1))  # than the next suffix
    padded = np.append(text, np.zeros(depth, np.uint8))
    direct = np.flatnonzero(smaller)
    strings = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(padded, depth)[direct]).view(f"S{depth}")[:, 0]
    direct = direct[np.argsort(strings, kind="stable")]
    first = np.searchsorted(text[direct], np.arange(257))
    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]
    waiting[text[n - 1]].append(np.array([n - 1]))
    order = []
    for byte in np.flatnonzero(np.bincount(text, minlength=256)).tolist():
        placed = waiting[byte]
        new = np.concatenate(placed) if placed else np.zeros(0, np.int64)
        bucket = []
        while len(new):  # suffixes before one that was just placed, with the same first byte
            bucket.append(new)
            before = new[new > 0] - 1
            new = before[(text[before] == byte) & ~smaller[before]]
        bucket.append(direct[first[byte] : first[byte + 1]])
        done = np.concatenate(bucket)
        order.append(done)
        before = done[done > 0] - 1
        before = before[~smaller[before] & (text[before] > byte)]
        target = text[before]
        before = before[np.argsort(target, kind="stable")]
        ends = np.cumsum(np.bincount(target, minlength=256))
        for larger in np.flatnonzero(np.diff(ends, prepend=0)).tolist():
            waiting[larger].append(before[ends[larger - 1] if larger else 0 : ends[larger]])
    return np.concatenate(order)


def equal_prefixes(text: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    """Whether each suffix of ``order`` shares its first ``length`` bytes with the one
    before it. All of them must be that long."""
    if not len(order):
        return np.zeros(0, bool)
    windows = np.lib.stride_tricks.sliding_window_view(text, length)
    strings = np.ascontiguousarray(windows[order]).view(f"V{length}")[:, 0]
    return np.append(False, strings[1:] == strings[:-1])
