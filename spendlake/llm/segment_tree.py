"""Segment tree over a document's pre-tokens, tracking code point and token counts."""

from collections.abc import Sequence
from operator import add


class TokenTree:
    """Segment tree in which each leaf covers a few whole pre-tokens or is empty.

    Both lists use a binary heap layout: node 1 is the root, and node `n` holds the sum of nodes
    `2n` and `2n + 1`.
    """

    def __init__(self, chars: list[int], tokens: list[int]):
        self.chars, self.tokens = chars, tokens

    @classmethod
    def from_leaves(cls, chars: Sequence[int], tokens: Sequence[int]) -> "TokenTree":
        """Build a tree from per-leaf code point and token counts."""
        return cls(_build_sum_tree(chars), _build_sum_tree(tokens))

    def locate(self, position: int) -> tuple[int, int, int]:
        """Return the index and text start and end of the leaf at, or nearest to, `position`."""
        position = max(0, min(position, self.chars[1] - 1))
        node, start = 1, 0
        while 2 * node < len(self.chars):
            node *= 2
            if position >= start + self.chars[node]:
                start += self.chars[node]
                node += 1
        return node - len(self.chars) // 2, start, start + self.chars[node]

    def overwrite(
        self, first: int, last: int, chars: list[int], tokens: list[int]
    ) -> None:
        """Replace leaves `first` to `last` inclusive. Earlier leaves keep their indices.

        Only ancestor sums are updated, unless the leaf count grows, which rebuilds the tree.
        """
        num_leaves = len(self.chars) // 2
        low, high = num_leaves + first, num_leaves + last
        padding = [0] * (high + 1 - low - len(chars))
        self.chars[low : high + 1] = chars + padding
        self.tokens[low : high + 1] = tokens + padding
        if len(self.chars) > 2 * num_leaves:
            self.chars = _build_sum_tree(self.chars[num_leaves:])
            self.tokens = _build_sum_tree(self.tokens[num_leaves:])
            return
        while low > 1:
            low, high = low // 2, high // 2
            for node in range(low, high + 1):
                self.chars[node] = self.chars[2 * node] + self.chars[2 * node + 1]
                self.tokens[node] = self.tokens[2 * node] + self.tokens[2 * node + 1]


def _build_sum_tree(leaves: Sequence[int]) -> list[int]:
    level = list(leaves)
    while level and not level[-1]:
        level.pop()
    level += [0] * (2 ** max(len(level) - 1, 0).bit_length() - len(level))
    heap = level
    while len(level) > 1:
        level = list(map(add, level[::2], level[1::2]))
        heap = level + heap
    return [0, *heap]
