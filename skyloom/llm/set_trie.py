"""A prefix tree of ordered sets that finds which of them are similar."""

from __future__ import annotations

import numpy as np


class _Node:
    """A run of elements that all sets below share, and bounds on those sets."""

    __slots__ = ("run", "children", "sets", "tail", "least", "most", "one", "mixed")

    def __init__(self, run, tail: int, size: int, one: int):
        self.run, self.children, self.sets = run, {}, []
        #: Most elements of a set after this run; smallest and largest size; a set, and whether others aren't linked to it.
        self.tail, self.least, self.most, self.one, self.mixed = tail, size, size, one, False


class SimilarSets:
    """Groups sets whose Jaccard similarity is at least ``percent`` hundredths, directly or through others.

    The elements of all sets get one order, most shared first, so that similar
    sets start alike and lie on one path.  A look-up walks the tree with the
    overlap so far, which all sets below a node have in common, and leaves a
    branch when the elements that remain can't lift it to what is needed, or
    when all sets there are in the group already.
    """

    def __init__(self, percent: int):
        self.percent = percent
        self.parents: list[int] = []

    def find(self, one: int) -> int:
        while self.parents[one] != one:
            self.parents[one] = one = self.parents[self.parents[one]]
        return one

    def _join(self, one: int, other: int) -> None:
        a, b = self.find(one), self.find(other)
        self.parents[max(a, b)] = min(a, b)

    def group(self, elements: list[np.ndarray], sizes: list[int]) -> list[int]:
        """The first member of each set's group.  ``sizes`` may count elements that no other set has."""
        self.parents = list(range(len(elements)))
        every, back, counts = np.unique(np.concatenate(elements), return_inverse=True, return_counts=True)
        place = np.empty(len(every), np.int64)
        place[np.argsort(-counts, kind="stable")] = np.arange(len(every))
        shared = int((counts > 1).sum())
        ordered = np.split(place[back], np.cumsum([len(x) for x in elements])[:-1])
        self.marks = np.zeros(shared + 1, bool)
        root = _Node(np.zeros(0, np.int64), 0, 0, 0)
        for one in np.argsort(sizes, kind="stable").tolist():
            runs = np.sort(ordered[one])
            runs = runs[:np.searchsorted(runs, shared)]  # what only this set has can't overlap
            self.marks[runs] = True
            self._look_up(root, one, runs, sizes)
            self.marks[runs] = False
            self._insert(root, one, runs, sizes[one])
        return [self.find(k) for k in range(len(elements))]

    def _look_up(self, root: _Node, one: int, runs: np.ndarray, sizes: list[int]) -> None:
        size, percent = sizes[one], self.percent
        stack = [(child, 0) for child in root.children.values()]
        if not root.children:
            return
        while stack:
            node, overlap = stack.pop()
            if 100 * min(size, node.most) < percent * max(size, node.least):
                continue
            if not node.mixed and self.find(node.one) == self.find(one):
                continue
            overlap += int(np.count_nonzero(self.marks[node.run]))
            left = min(len(runs) - int(np.searchsorted(runs, node.run[-1], "right")), node.tail)
            if (100 + percent) * (overlap + left) < percent * (size + node.least):
                continue
            for other in node.sets:
                if (100 + percent) * overlap >= percent * (size + sizes[other]):
                    self._join(one, other)
            # Branches that go on with an element of this set come off the stack first.
            stack += sorted(((child, overlap) for child in node.children.values()), key=lambda x: self.marks[x[0].run[0]])

    def _insert(self, node: _Node, one: int, runs: np.ndarray, size: int) -> None:
        if not len(runs):
            return
        at = 0
        while True:
            child = node.children.get(int(runs[at]))
            if child is None:
                child = node.children[int(runs[at])] = _Node(runs[at:], 0, size, one)
                child.sets.append(one)
                return
            length = min(len(child.run), len(runs) - at)
            differ = child.run[:length] != runs[at:at + length]
            same = int(differ.argmax()) if differ.any() else length
            if same < len(child.run):
                upper = _Node(child.run[:same], child.tail + len(child.run) - same, child.least, child.one)
                upper.most, upper.mixed = child.most, child.mixed
                node.children[int(runs[at])] = upper
                child.run = child.run[same:]
                upper.children[int(child.run[0])] = child
                child = upper
            at += same
            child.tail = max(child.tail, len(runs) - at)
            child.least, child.most = min(child.least, size), max(child.most, size)
            child.mixed = child.mixed or self.find(child.one) != self.find(one)
            if at == len(runs):
                child.sets.append(one)
                return
            node = child
