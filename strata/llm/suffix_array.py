"""Suffix arrays of bytes by induced sorting, on whole arrays at a time.

A suffix is of type S if it is smaller than the one that follows it, else of type
L; an S after an L is leftmost-smaller. Once those few are in order, the order
of all others follows in two passes over the alphabet, up for L and down for S.
"""

from __future__ import annotations

import numpy as np

FACTOR = np.uint64(0x9E3779B97F4A7C15)


def _induce(text: np.ndarray, smaller: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """All suffixes in order, given the leftmost-smaller ones in order within each first symbol."""
    symbols = np.flatnonzero(np.bincount(text))
    by_symbol = seeds[np.argsort(text[seeds], kind="stable")]
    cuts = np.searchsorted(text[by_symbol], [*symbols, symbols[-1] + 1])
    found: dict[bool, dict[int, np.ndarray]] = {False: {}, True: {}}
    for kind in (False, True):  # type L upwards, then type S downwards
        waiting: dict[int, list[np.ndarray]] = {int(c): [] for c in symbols}
        for i in range(len(symbols))[::-1 if kind else 1]:
            c = int(symbols[i])
            wave = np.concatenate(waiting[c]) if waiting[c] else seeds[:0]
            waves = [wave]
            while len(wave):  # runs of one symbol feed their own bucket
                before = wave[wave > 0] - 1
                wave = before[(smaller[before] == kind) & (text[before] == c)]
                waves.append(wave)
            found[kind][c] = np.concatenate(waves)
            rest = found[False][c][::-1] if kind else by_symbol[cuts[i]:cuts[i + 1]]
            if kind and c == 0:
                continue
            seen = np.concatenate([found[kind][c], rest])
            before = seen[seen > 0] - 1
            first = text[before]
            fits = (smaller[before] == kind) & ((first < c) if kind else (first > c))
            before, first = before[fits], first[fits]
            order = np.argsort(first, kind="stable")
            first, before = first[order], before[order]
            starts = np.flatnonzero(np.concatenate(([True], first[1:] != first[:-1]))) if len(first) else []
            for a, b in zip(starts, [*starts[1:], len(first)]):
                waiting[int(first[a])].append(before[a:b])
    found[True][0] = np.array([len(text) - 1])
    return np.concatenate([np.concatenate([found[False][int(c)], found[True][int(c)][::-1]]) for c in symbols])


def suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Starts of all suffixes of ``data`` (bytes), sorted by their first ``depth`` bytes at least."""
    text = np.append(data.astype(np.int16) + 1, 0).astype(np.int16)
    n = len(text)
    step = np.sign(text[1:] - text[:-1])
    change = np.minimum.accumulate(np.where(step != 0, np.arange(n - 1), n)[::-1])[::-1]
    smaller = np.append(step[change] > 0, True)
    leftmost = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    if len(leftmost) < 2:
        return _induce(text, smaller, leftmost)[1:]
    rough = _induce(text, smaller, leftmost)
    is_leftmost = np.zeros(n, bool)
    is_leftmost[leftmost] = True
    order = rough[is_leftmost[rough]]  # sorted by leftmost-smaller substring
    with np.errstate(over="ignore"):
        powers = np.cumprod(np.full(n, FACTOR))
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(text.astype(np.uint64) * powers)])
        end = np.append(leftmost[1:] + 1, n)
        digest = (sums[end] - sums[leftmost]) * powers[n - 1 - leftmost]  # equal for equal substrings
    place = np.searchsorted(leftmost, order)
    size = (end - leftmost)[place]
    new = np.concatenate(([True], (digest[place][1:] != digest[place][:-1]) | (size[1:] != size[:-1])))
    rank = np.empty(len(order), np.int64)
    rank[place] = np.cumsum(new)
    known = 1  # substrings in a row that ranks tell apart; each has two bytes or more
    while rank.max() < len(rank) and 2 * known < depth + 4:
        pairs = rank * (len(rank) + 1) + np.append(rank[known:], np.zeros(min(known, len(rank)), np.int64))[:len(rank)]
        rank = np.unique(pairs, return_inverse=True)[1] + 1
        known *= 2
    return _induce(text, smaller, leftmost[np.argsort(rank, kind="stable")])[1:]


def repeated_prefixes(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Which of the suffixes at ``starts`` share their first ``length`` bytes with another of them.

    Common prefixes are measured between neighbours in the suffix array, eight bytes
    at a time, and noted by place in the text.
    """
    wanted = np.zeros(len(data), bool)
    wanted[starts] = True
    order = suffix_array(data, length)
    order = order[wanted[order]]
    padded = np.append(data, np.zeros(8, np.uint8))
    eight = np.ndarray(len(data), "<u8", padded, strides=(1,))
    pair = np.arange(len(order) - 1) if len(order) else order
    for at in [*range(0, length - 7, 8), *([length - 8] if length % 8 else [])]:
        pair = pair[eight[order[pair] + at] == eight[order[pair + 1] + at]]
    shared = np.zeros(len(data), bool)
    shared[order[pair]] = shared[order[pair + 1]] = True
    return shared[starts]
