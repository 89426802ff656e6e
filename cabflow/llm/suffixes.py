"""Suffix sorting by linear grouping."""

from __future__ import annotations


def sort_suffixes(symbols: list[int]) -> list[int]:
    """The starts of all suffixes in lexicographic order, an end of text sorting first.

    Suffixes are grouped by their longest Lyndon prefix, which ends where the
    next smaller suffix begins. Groups begin as single symbols and are taken in
    descending order. A group's prefix is final when its turn comes; it then
    extends the prefix of each member's previous smaller suffix, and those that
    grew leave their group for new ones right above it.

    Within a group, suffixes rank as what follows their prefix. That is a smaller
    suffix, so one ascending pass puts every suffix into its place.
    """
    n = len(symbols)
    if not n:
        return []
    names = sorted(set(symbols))
    number = {symbol: g for g, symbol in enumerate(names)}
    group = [number[symbol] for symbol in symbols]
    members: list[list[int]] = [[] for _ in names]
    for i, g in enumerate(group):
        members[g].append(i)
    size = [len(m) for m in members]
    lower, upper = list(range(-1, len(names) - 1)), list(range(1, len(names) + 1))
    upper[-1] = -1
    length, previous, done = [1] * n, [-1] * n, bytearray(n)
    finished: list[list[int]] = []
    g = len(names) - 1
    while g >= 0:
        own = members[g]
        if size[g] == 1:
            i = own[0] if len(own) == 1 else next(i for i in own if group[i] == g)
            finished.append([i])
            done[i] = 1
            j = i - 1
            while j >= 0 and done[j]:
                j = previous[j]
            previous[i] = j
            if j >= 0:
                length[j] += length[i]
                h = group[j]
                if size[h] > 1:
                    size[h] -= 1
                    group[j] = new = len(members)
                    members.append([j])
                    size.append(1)
                    lower.append(h)
                    upper.append(upper[h])
                    lower[upper[h]] = new  # there is always a group above: the one in hand
                    upper[h] = new
            g = lower[g]
            continue
        if len(own) != size[g]:
            own = [i for i in own if group[i] == g]
        if len(own) > 1:
            own.sort()
        finished.append(own)
        for i in own:
            done[i] = 1
        grown: dict[tuple[int, int], list[int]] = {}
        last, times = -1, 0
        for i in own:
            j = i - 1
            while j >= 0 and done[j]:
                j = previous[j]
            previous[i] = j
            if j == last:
                times += 1
            else:
                if last >= 0:
                    grown.setdefault((times, group[last]), []).append(last)
                last, times = j, 1
        if last >= 0:
            grown.setdefault((times, group[last]), []).append(last)
        if own:
            step = length[own[0]]
            for (times, h), moved in (sorted(grown.items(), reverse=True) if len(grown) > 1 else grown.items()):
                for j in moved:
                    length[j] += times * step
                if len(moved) == size[h]:
                    continue  # the whole group grew alike and stays together
                new = len(members)
                members.append(moved)
                size.append(len(moved))
                size[h] -= len(moved)
                for j in moved:
                    group[j] = new
                above = upper[h]
                lower.append(h)
                upper.append(above)
                upper[h] = new
                if above >= 0:
                    lower[above] = new
        g = lower[g]

    place, at = [0] * n, 0
    head = [0] * len(finished)
    for k in range(len(finished) - 1, -1, -1):
        head[k] = at
        at += len(finished[k])
        for i in finished[k]:
            place[i] = k
    follows, sibling = [-1] * (n + 1), [-1] * n
    for i in range(n):
        end = i + length[i]
        sibling[i], follows[end] = follows[end], i
    order, k, i = [0] * n, 0, follows[n]
    while True:
        while i >= 0:
            p = place[i]
            order[head[p]] = i
            head[p] += 1
            i = sibling[i]
        if k == n:
            return order
        i = follows[order[k]]
        k += 1
