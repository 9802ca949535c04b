"""Suffix order of short byte strings by grouping suffixes under their Lyndon prefixes.

The Lyndon prefix of a suffix ends where the next smaller suffix begins. Suffixes with one prefix
form a group, and the groups are in the order of their prefixes. Within a group, what follows the
prefix decides, and that is always a smaller suffix; so one pass from the smallest suffix up puts
every suffix into its group in the right order, without sorting or renaming anything again.
"""

from __future__ import annotations


def smaller_neighbours(text: bytes) -> tuple[list[int], list[int]]:
    """For each suffix the start of the nearest smaller one before it (-1: none) and after it."""
    previous, following = [-1] * len(text), [len(text)] * len(text)
    for i in range(1, len(text)):
        j = i - 1
        while j >= 0 and text[j] >= text[i] and (text[j] > text[i] or text[j:] > text[i:]):
            following[j] = i
            j = previous[j]
        previous[i] = j
    return previous, following


def suffix_order(text: bytes) -> list[int]:
    """Starts of all suffixes in lexicographical order."""
    previous, following = smaller_neighbours(text)
    groups: dict[bytes, list[int]] = {}
    for i, end in enumerate(following):
        groups.setdefault(text[i:end], []).append(i)
    free: dict[bytes, int] = {}
    total = len(text)
    for prefix in sorted(groups, reverse=True):
        total -= len(groups[prefix])
        free[prefix] = total
    order, placed = [-1] * len(text), [False] * (len(text) + 1)
    for at in range(-1, len(text)):
        start = len(text) if at < 0 else order[at]
        i = start - 1
        while i >= 0 and not placed[i]:
            prefix = text[i : following[i]]
            order[free[prefix]] = i
            free[prefix] += 1
            placed[i] = True
            i = previous[i]
    return order
