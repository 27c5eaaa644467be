"""A compressed radix trie that stores the minimum identifier and a count for each byte string."""

from collections.abc import Iterator

_BLOCK = 64


class Node:
    """A trie node for the prefix `key[:depth]`. A nonzero `count` marks the end of a complete key.

    Edge labels are index ranges into an inserted key, so each distinct key is stored only once.
    """

    def __init__(self, key: bytes, depth: int):
        self.key = key
        self.depth = depth
        self.children: dict[int, Node] = {}
        self.smallest: tuple | None = None
        self.count = 0


class PatriciaTrie:
    """A trie in which keys share a terminal node only if they are byte-for-byte equal."""

    # Approximate memory overhead of the two nodes that inserting a new key can create.
    BYTES_PER_STRING = 700

    def __init__(self):
        self.root = Node(b"", 0)
        self.held_bytes = 0

    def insert(self, key: bytes, identifier: tuple, count: int = 1) -> None:
        """Insert `count` occurrences of `key`, where `identifier` is their minimum identifier."""
        node = self.root
        while node.depth < len(key):
            next_byte = key[node.depth]
            child = node.children.get(next_byte)
            if child is None:
                child = node.children[next_byte] = Node(key, len(key))
            else:
                prefix_len = _find_first_mismatch(
                    key, child.key, node.depth, min(len(key), child.depth)
                )
                if prefix_len < child.depth:
                    split_node = node.children[next_byte] = Node(key, prefix_len)
                    split_node.children[child.key[prefix_len]] = child
                    child = split_node
            node = child
        if not node.count:
            node.key, node.smallest = key, identifier
            self.held_bytes += len(key) + self.BYTES_PER_STRING
        node.smallest = min(node.smallest, identifier)
        node.count += count

    def drain(self) -> Iterator[Node]:
        """Yield all terminal nodes depth-first and clear the trie."""
        stack, self.root, self.held_bytes = [self.root], Node(b"", 0), 0
        while stack:
            node = stack.pop()
            stack.extend(node.children.values())
            node.children = {}
            if node.count:
                yield node


def _find_first_mismatch(left: bytes, right: bytes, start: int, end: int) -> int:
    """Return the first index in `[start, end)` where the bytes differ, or `end` if all match."""
    for block_start in range(start, end, _BLOCK):
        block_end = min(block_start + _BLOCK, end)
        if (a := left[block_start:block_end]) != (b := right[block_start:block_end]):
            xor_bit_length = (int.from_bytes(a) ^ int.from_bytes(b)).bit_length()
            return block_end - (xor_bit_length + 7) // 8
    return end
