"""A z-fast trie: finds where a path leaves the trie in logarithmic time, from hashed handles alone."""

from __future__ import annotations

from collections.abc import Hashable, Iterator, Sequence
from typing import NamedTuple


def fattest(low: int, high: int) -> int:
    """The number in ``(low, high]`` that most twos divide."""
    return high & (-1 << ((low ^ high).bit_length() - 1))


class Branch:
    """A compacted node: depths ``low + 1`` to ``high`` of ``path``, none of which branches or ends a path but the last."""

    __slots__ = ("first", "fresh", "high", "leaves", "low", "members", "parent", "path", "sizes")

    def __init__(self, parent: Branch | None, path: Sequence, sizes: Sequence[int], low: int, high: int) -> None:
        self.parent, self.path, self.sizes, self.low, self.high = parent, path, sizes, low, high
        self.members, self.leaves, self.first, self.fresh = 0, 0, None, None


class Prefix(NamedTuple):
    """What the trie holds of one prefix: ``total`` sizes of its members' parts from its last one
    on, and ``own`` sizes of the different prefixes from it on that count as fresh."""

    key: Hashable
    parent: Hashable
    depth: int
    size: int
    first: int
    members: int
    total: int
    own: int
    leaves: int


def _least(a: int | None, b: int | None) -> int | None:
    return b if a is None else a if b is None else min(a, b)


class ZFastTrie:
    """Paths given as the keys of their prefixes: equal prefixes have equal keys, and no others.

    A branch is filed under its handle, the key at the fattest of its depths. A search tries the
    fattest depth between what is known to match and the path's end, and so needs one lookup per
    bit of the path's length, not one per prefix.
    """

    def __init__(self, root: Hashable) -> None:
        self.root = Branch(None, [root], [0], -1, 0)
        self.handles: dict[Hashable, Branch] = {}
        self.starts: dict[Hashable, Branch] = {}
        self.held = 0

    def _file(self, branch: Branch) -> None:
        self.handles[branch.path[fattest(branch.low, branch.high) - 1]] = branch
        self.starts[branch.path[branch.low]] = branch

    def exit_of(self, path: Sequence) -> tuple[Branch, int]:
        """The deepest branch that ``path`` enters, and the depth up to which both agree."""
        found, low, high = self.root, 0, len(path)
        while low < high:
            depth = fattest(low, high)
            branch = self.handles.get(path[depth - 1])
            if branch is None:
                high = depth - 1
            else:
                found, low = branch, branch.high
        agreed = self._agreed(found, path)
        if agreed == found.high and agreed < len(path):
            # The path may end or turn off before the handle of the next branch.
            below = self.starts.get(path[agreed])
            if below is not None:
                return below, self._agreed(below, path)
        return found, agreed

    @staticmethod
    def _agreed(branch: Branch, path: Sequence) -> int:
        low, high = max(branch.low, 0), min(branch.high, len(path))
        while low < high:
            middle = (low + high + 1) // 2
            if branch.path[middle - 1] == path[middle - 1]:
                low = middle
            else:
                high = middle - 1
        return low

    def _cut(self, branch: Branch, depth: int) -> Branch:
        """Split ``branch`` below ``depth`` and return the new branch above."""
        del self.handles[branch.path[fattest(branch.low, branch.high) - 1]]
        above = Branch(branch.parent, branch.path, branch.sizes, branch.low, depth)
        branch.parent, branch.low = above, depth
        self._file(above)
        self._file(branch)
        return above

    def insert(self, name: int, path: Sequence, sizes: Sequence[int], fresh: int | None = None, leaf: bool = False) -> None:
        """Add a path of member ``name``. Its prefixes from depth ``fresh`` on count as fresh; ``leaf`` counts it as a leaf."""
        branch, agreed = self.exit_of(path)
        if agreed < branch.high:
            branch = self._cut(branch, agreed)
        if agreed < len(path):
            branch = Branch(branch, path, sizes, agreed, len(path))
            self._file(branch)
            self.held += len(path) - agreed
        branch.members += 1
        branch.leaves += leaf
        branch.first = _least(branch.first, name)
        branch.fresh = _least(branch.fresh, fresh)

    def prefixes(self) -> Iterator[Prefix]:
        """Every prefix, with what lies below it added up. The trie is used up."""
        sums = {self.root: [0, 0]}
        for branch in sorted(self.starts.values(), key=lambda b: -b.high):
            total, own = sums.pop(branch, (0, 0))
            for depth in range(branch.high, branch.low, -1):
                size = branch.sizes[depth - 1]
                total += branch.members * size
                own += size if branch.fresh is not None and depth >= branch.fresh else 0
                parent = branch.path[depth - 2] if depth > 1 else self.root.path[0]
                yield Prefix(branch.path[depth - 1], parent, depth, size, branch.first, branch.members, total, own, branch.leaves)
            above = branch.parent
            above.members += branch.members
            above.leaves += branch.leaves
            above.first, above.fresh = _least(above.first, branch.first), _least(above.fresh, branch.fresh)
            sums[above] = [a + b for a, b in zip(sums.get(above, (0, 0)), (total, own), strict=True)]
        root, (total, own) = self.root, sums[self.root]
        if root.members:
            yield Prefix(root.path[0], None, 0, 0, root.first, root.members, total, own, root.leaves)
