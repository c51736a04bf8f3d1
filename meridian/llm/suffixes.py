"""Sort byte strings of one length by deep-shallow sorting.

The first bytes are sorted by multikey quicksort: every group of strings that are
equal so far is split by their next bytes, eight at a time and all groups at once.
Groups that are still together after ``SHALLOW`` bytes are likely to stay so for
long. They are ordered in a blind trie, which looks only at the bytes where its
strings part.
"""

from __future__ import annotations

import numpy as np

SHALLOW = 32


class _BlindTrie:
    """A node is [depth, {byte: node}]; a leaf is the list of equal strings."""

    def __init__(self, data: bytes, first: int):
        self.data, self.value = data, {first: int.from_bytes(data[first], "big")}
        self.root: list = [first]

    def add(self, new: int) -> None:
        string, node = self.data[new], self.root
        while node and isinstance(node[-1], dict):  # blindly down, to a string that shares what can be shared
            node = node[1].get(string[node[0]]) or next(iter(node[1].values()))
        value = int.from_bytes(string, "big")
        apart = value ^ self.value[node[0]]
        if not apart:
            node.append(new)
            return
        shared = len(string) - (apart.bit_length() + 7) // 8
        self.value[new] = value
        old, above = self.data[node[0]][shared], None
        node = self.root
        while isinstance(node[-1], dict) and node[0] < shared:
            above, node = node, node[1][string[node[0]]]
        if isinstance(node[-1], dict) and node[0] == shared:
            node[1][string[shared]] = [new]
            return
        fork = [shared, {old: node, string[shared]: [new]}]
        if above:
            above[1][string[above[0]]] = fork
        else:
            self.root = fork

    def ordered(self) -> list[int]:
        out, waiting = [], [self.root]
        while waiting:
            node = waiting.pop()
            if isinstance(node[-1], dict):
                waiting += [node[1][b] for b in sorted(node[1], reverse=True)]
            else:
                out += node
        return out


def deep_shallow_sort(strings: np.ndarray, groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order the rows of ``strings`` (bytes, a multiple of eight wide) within their
    ``groups``. Returns the order, and for each place in it how many bytes the string
    shares with the one before; -1 where a group starts."""
    words = np.ascontiguousarray(strings).view(">u8").astype(np.uint64)
    order = np.argsort(groups, kind="stable")
    starts = np.diff(groups[order], prepend=groups[order][:1] - 1) != 0 if len(order) else np.zeros(0, bool)
    group = np.cumsum(starts)
    for word in range(min(SHALLOW // 8, words.shape[1])):
        part = np.lexsort((words[order, word], group))
        order, group = order[part], group[part]
        value = words[order, word]
        group = np.cumsum(np.concatenate([[True], (group[1:] != group[:-1]) | (value[1:] != value[:-1])])) if len(order) else group
    if strings.shape[1] > SHALLOW and len(order):
        edges = np.flatnonzero(np.diff(group, prepend=group[0] - 1, append=group[-1] + 1))
        for low, high in zip(edges[:-1], edges[1:]):
            if high - low > 1:
                rows = order[low:high]
                trie = _BlindTrie([strings[r, SHALLOW:].tobytes() for r in rows], 0)
                for i in range(1, len(rows)):
                    trie.add(i)
                order[low:high] = rows[trie.ordered()]
    ranked = strings[order]
    differ = ranked[1:] != ranked[:-1]
    shared = np.where(differ.any(axis=1), differ.argmax(axis=1), strings.shape[1]) if len(order) > 1 else np.zeros(0, int)
    shared[groups[order][1:] != groups[order][:-1]] = -1
    return order, np.concatenate([[-1], shared]).astype(np.int32)[: len(order)]
