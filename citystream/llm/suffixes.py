"""A suffix array built by grouping suffixes by their Lyndon prefixes.

First every suffix joins the group of its longest prefix that is a Lyndon word.
Groups are taken in descending order; each member points to the nearest earlier
suffix of a lower group, whose prefix it extends, and suffixes extended more often
move to higher groups.  Then the order within all groups follows in one ascending
pass over the array itself: what a suffix extends comes next in its own group.
"""

from __future__ import annotations


def suffix_array(text: bytes) -> list[int]:
    """Start positions of all suffixes in ascending order; a suffix precedes those it begins."""
    n = len(text) + 1  # the empty suffix comes first
    order = [n - 1, *sorted(range(n - 1), key=text.__getitem__)]
    place, group, size = [0] * n, [0] * n, [0] * n
    start = 0
    for i, s in enumerate(order):
        if i < 2 or text[s] != text[order[i - 1]]:
            start = i
        place[s], group[s] = i, start
        size[start] += 1

    before = [-1] * n
    end = n
    while end > 0:
        start = group[order[end - 1]]
        extended: dict[int, int] = {}
        for s in sorted(order[start:end]):
            p = s - 1
            while p >= 0 and group[p] >= start:
                p = before[p]
            before[s] = p
            if p >= 0:
                extended[p] = extended.get(p, 0) + 1
        end = start
        by_times: dict[tuple[int, int], list[int]] = {}
        for p, times in extended.items():
            by_times.setdefault((-times, group[p]), []).append(p)
        for (_, old), moved in sorted(by_times.items()) if len(by_times) > 1 else by_times.items():
            top = old + size[old]
            new = top - len(moved)
            if new == old:
                continue
            for p in moved:  # to the end of the old group's places
                top -= 1
                other, i = order[top], place[p]
                order[i], order[top], place[other], place[p] = other, p, i, top
                group[p] = new
            size[new] = len(moved)
            size[old] -= len(moved)

    free, placed = list(range(n)), bytearray(n)
    order = [n - 1] * n
    placed[n - 1] = 1
    for i in range(n):
        s = order[i] - 1
        while s >= 0 and not placed[s]:
            own = group[s]
            order[free[own]] = s
            free[own] += 1
            placed[s] = 1
            s = before[s]
    return order[1:]
