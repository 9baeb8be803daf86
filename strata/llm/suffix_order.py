"""Sorts the suffixes of a sequence in linear time, group by group.

The Lyndon prefix of a suffix reaches up to the next smaller suffix.  Suffixes are first put into
groups of equal Lyndon prefixes, then the groups are put in order from within.  No part of the
sequence is renamed and sorted again.
"""

from __future__ import annotations

from collections.abc import Sequence


def lyndon_groups(values: Sequence[int]) -> tuple[list[list[int]], list[int]]:
    """Groups of equal Lyndon prefixes, smallest first, and the previous smaller suffix of each.

    Groups start from single values and are settled from the largest down.  When a group is
    settled, the suffixes right before its members are known to have longer prefixes than the rest
    of their own groups: they move to new groups just above, the more members follow the higher.
    """
    symbols = sorted(set(values))
    number = {symbol: i for i, symbol in enumerate(symbols)}
    group = [number[v] for v in values]
    members: list[list[int]] = [[] for _ in symbols]
    for place, own in enumerate(group):
        members[own].append(place)
    above = list(range(1, len(symbols) + 1))
    below = list(range(-1, len(symbols) - 1))
    settled = bytearray(len(values))
    previous = [-1] * len(values)
    result = []
    current = len(symbols) - 1
    if symbols:
        above[current] = -1
    while current >= 0:
        own = [i for i in members[current] if group[i] == current]
        members[current] = []
        for i in own:
            settled[i] = 1
        followers: dict[int, int] = {}
        for i in own:
            j = i - 1
            while j >= 0 and settled[j]:
                j = previous[j]
            previous[i] = j
            if j >= 0:
                followers[j] = followers.get(j, 0) + 1
        if own:
            result.append(own)
        moves: dict[tuple[int, int], list[int]] = {}
        for j, count in followers.items():
            moves.setdefault((count, group[j]), []).append(j)
        for count, old in sorted(moves, reverse=True) if len(moves) > 1 else moves:
            new, higher = len(members), above[old]
            moved = moves[count, old]
            members.append(moved)
            above.append(higher)
            below.append(old)
            above[old] = new
            below[higher] = new
            for j in moved:
                group[j] = new
        current = below[current]
    result.reverse()
    return result, previous


def suffix_order(values: Sequence[int]) -> list[int]:
    """Starts of all suffixes of ``values`` in ascending order; a suffix follows its own prefixes.

    Within a group, suffixes are ordered by what comes after their Lyndon prefix, which is the next
    smaller suffix.  So each suffix, when its turn comes, puts those that it ends into the first
    free places of their groups.
    """
    groups, previous = lyndon_groups(values)
    free, at = [0] * len(values), 0
    group = [0] * len(values)
    for number, own in enumerate(groups):
        for i in own:
            group[i] = number
        free[number] = at
        at += len(own)
    order = [-1] * len(values)
    placed = bytearray(len(values))
    end = len(values)
    for turn in range(len(values) + 1):
        j = end - 1
        while j >= 0 and not placed[j]:
            own = group[j]
            order[free[own]] = j
            free[own] += 1
            placed[j] = 1
            j = previous[j]
        if turn < len(values):
            end = order[turn]
    return order
