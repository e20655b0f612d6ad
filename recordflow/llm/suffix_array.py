"""Suffix arrays by grouping suffixes, in linear time and without recursion."""

from __future__ import annotations

from collections.abc import Sequence


def _grouped(text: Sequence[int]) -> tuple[list[int], list[int]]:
    """The group of every suffix, and its previous suffix of a lower group (-1: none).

    Suffixes end up in one group if they begin with the same Lyndon word. At
    first they are grouped by their first symbol. Groups are then visited
    from the highest down. Each suffix i of a group extends the word of the
    nearest suffix before it that is in a lower group, prev(i), so the
    suffixes pointed at rise above the rest of their own group, by how often
    they are pointed at. A group is named by its first place in the order.
    """
    size = len(text)
    members: dict[int, list[int]] = {}
    by_symbol: dict[int, list[int]] = {}
    for place, symbol in enumerate(text):
        by_symbol.setdefault(symbol, []).append(place)
    group, count, start_of_end, start = [0] * size, {}, {}, 0
    for symbol in sorted(by_symbol):
        found = by_symbol[symbol]
        for place in found:
            group[place] = start
        members[start], count[start] = found, len(found)
        start_of_end[start + len(found)] = start
        start += len(found)
    previous, end = [-1] * size, size
    while end:
        here = start_of_end[end]
        pointed: dict[int, int] = {}
        for place in sorted(i for i in members[here] if group[i] == here):
            before = place - 1
            while before >= 0 and group[before] >= here:
                before = previous[before]
            previous[place] = before
            if before >= 0:
                pointed[before] = pointed.get(before, 0) + 1
        risen: dict[tuple[int, int], list[int]] = {}
        for place, times in pointed.items():
            risen.setdefault((times, group[place]), []).append(place)
        for (_, old), found in sorted(risen.items(), reverse=True):
            if len(found) == count[old]:
                continue
            last = old + count[old]
            new = last - len(found)
            count[old] -= len(found)
            start_of_end[new], start_of_end[last] = old, new
            members[new], count[new] = found, len(found)
            for place in found:
                group[place] = new
        end = here
    return group, previous


def suffix_array(text: Sequence[int]) -> list[int]:
    """The starts of all suffixes of ``text`` in order.

    The last symbol must be smaller than all others. The method is that of
    Baier, "Linear-time Suffix Sorting" (2016). With the groups known, the
    order is emitted from the front: whenever a suffix has its place, the one
    before it, and along the pointers those whose word it ends, take the next
    free places of their groups.
    """
    if not text:
        return []
    group, previous = _grouped(text)
    free = list(range(len(text)))
    placed = [False] * len(text)
    order = [-1] * len(text)
    order[0], placed[len(text) - 1] = len(text) - 1, True
    for at in range(len(text)):
        place = order[at] - 1
        while place >= 0 and not placed[place]:
            order[free[group[place]]] = place
            free[group[place]] += 1
            placed[place] = True
            place = previous[place]
    return order


def common_prefixes(text: Sequence[int], order: Sequence[int]) -> list[int]:
    """Symbols that each suffix in ``order`` shares with the one before it (Kasai et al., 2001)."""
    rank = [0] * len(text)
    for at, place in enumerate(order):
        rank[place] = at
    shared, length = [0] * len(text), 0
    for place, at in enumerate(rank):
        if at == 0:
            length = 0
            continue
        other = order[at - 1]
        while place + length < len(text) and other + length < len(text) and text[place + length] == text[other + length]:
            length += 1
        shared[at] = length
        length = max(length - 1, 0)
    return shared
