"""Suffix sorting by groups of equal Lyndon prefixes, in linear time and without recursion.

Suffixes start out grouped by their first byte. Groups are taken from the
greatest down. Each suffix of a group points to the nearest earlier one in a
smaller group; the suffixes pointed at move up within their own group, further
the more pointers they get. When all groups are done, the order of the suffixes
of a group follows from that of the smaller suffixes behind them, so walking
through the result once fills it.
"""

from __future__ import annotations


def sorted_suffixes(text: bytes) -> list[int]:
    """Starts of all suffixes of ``text`` in ascending order; the end of the text sorts first."""
    n = len(text)  # number of the empty suffix, the smallest of all
    members: list[list[int]] = [[n], *([] for _ in range(257))]  # the last stays empty
    group = [b + 1 for b in text] + [0]
    for i, b in enumerate(text):
        members[b + 1].append(i)
    below, above = [*range(-1, 257)], [*range(1, 258), -1]
    done, smaller = [False] * (n + 1), [-1] * (n + 1)
    current = 256
    while current > 0:
        pointed: list[int] = []
        pointers: list[int] = []  # how many each of them gets
        last = -1
        for i in members[current]:
            if group[i] != current:
                continue  # it has moved up
            j = i - 1
            while done[j]:
                j = smaller[j]
            smaller[i] = j
            done[i] = True
            if j == last >= 0:
                pointers[-1] += 1
            elif j >= 0:
                pointed.append(j)
                pointers.append(1)
                last = j
        moved: dict[tuple[int, int], list[int]] = {}
        for j, count in zip(pointed, pointers):
            place = group[j], count
            if place in moved:
                moved[place].append(j)
            else:
                moved[place] = [j]
        for place in sorted(moved, reverse=True):  # each is put right above its old group, so the fewest pointers end lowest
            low, new = place[0], len(members)
            high = above[low]
            members.append(moved[place])
            below.append(low)
            above.append(high)
            above[low] = below[high] = new
            for j in moved[place]:
                group[j] = new
        current = below[current]
    free, sizes = [0] * len(members), [0] * len(members)
    for g in group:
        sizes[g] += 1
    at = g = 0
    while g >= 0:
        free[g] = at
        at += sizes[g]
        g = above[g]
    order, placed = [n] * (n + 1), [False] * (n + 1)
    placed[n] = True
    for k in range(n + 1):
        i = order[k] - 1
        while i >= 0 and not placed[i]:
            order[free[group[i]]] = i
            free[group[i]] += 1
            placed[i] = True
            i = smaller[i]
    return order[1:]
