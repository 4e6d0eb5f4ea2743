"""Suffix array of one integer string by linear grouping.

Suffixes are gathered into groups that share their longest Lyndon prefix.
Groups are processed from the greatest to the smallest: every member finds its
previous smaller suffix by following the pointers of groups that are already
done, and those previous suffixes move to new groups right above their old
one, the higher the more members point at them.  One pass over the finished
groups then emits the suffixes in order.  Nothing is renamed and no smaller
string is sorted recursively.
"""

from __future__ import annotations

from collections.abc import Sequence

_UNKNOWN = -2


def suffix_array(symbols: Sequence[int]) -> list[int]:
    """Start positions of all suffixes of ``symbols`` in lexicographic order.

    A suffix that is a prefix of another comes first.  An empty string has an
    empty suffix array.
    """
    groups, smaller = _lyndon_groups(symbols)
    return _emit(groups, smaller)


def _lyndon_groups(symbols: Sequence[int]) -> tuple[list[list[int]], list[int]]:
    """The groups from greatest to smallest, and each suffix's previous smaller suffix (-1: none)."""
    by_symbol: dict[int, list[int]] = {}
    for position, symbol in enumerate(symbols):
        by_symbol.setdefault(symbol, []).append(position)
    members = [by_symbol[symbol] for symbol in sorted(by_symbol)]
    below = list(range(-1, len(members) - 1))
    above = list(range(1, len(members) + 1))
    home = [0] * len(symbols)
    for number, positions in enumerate(members):
        for position in positions:
            home[position] = number
    smaller = [_UNKNOWN] * (len(symbols) + 1)  # the last entry answers for position -1, before the text
    finished = []
    current = len(members) - 1
    top = current + 1  # stands above the greatest group
    below.append(current)
    above.append(-1)
    members.append([])
    while current >= 0:
        positions = members[current]
        if len(positions) > 1:
            positions = [p for p in positions if home[p] == current]
            positions.sort()
        elif positions and home[positions[0]] != current:
            positions = []
        if positions:
            finished.append(positions)
            pointed: dict[tuple[int, int], list[int]] = {}
            last, times = -1, 0
            for position in positions:
                before = position - 1
                while (jump := smaller[before]) != _UNKNOWN:
                    before = jump
                smaller[position] = before
                if before == last:
                    times += 1
                    continue
                if last >= 0 and len(members[home[last]]) > 1:
                    pointed.setdefault((times, home[last]), []).append(last)
                last, times = before, 1
            if last >= 0 and len(members[home[last]]) > 1:
                pointed.setdefault((times, home[last]), []).append(last)
            # the most pointed at move first; later ones push in between them and the old group
            for times, old in sorted(pointed, reverse=True) if len(pointed) > 1 else pointed:
                new = len(members)
                moved = pointed[times, old]
                members.append(moved)
                for position in moved:
                    home[position] = new
                higher = above[old]
                below.append(old)
                above.append(higher)
                above[old] = below[higher] = new
        current = below[current]
    return finished, smaller


def _emit(groups: list[list[int]], smaller: list[int]) -> list[int]:
    """Order within the groups: a suffix goes to the next free place of its group when the suffix after it is met."""
    n = len(smaller) - 1
    order = [-1] * n
    free = [0] * n
    start = n
    for positions in groups:
        start -= len(positions)
        for position in positions:
            free[position] = start
    place = list(range(n + 1))  # next free place of the group that starts there
    met = n
    for rank in range(-1, n):
        if rank >= 0:
            met = order[rank]
        position = met - 1
        while position >= 0 and (group := free[position]) >= 0:
            order[place[group]] = position
            place[group] += 1
            free[position] = -1
            position = smaller[position]
    return order
