"""A double-array trie (Aoe, 1989) with vectorised prefix matching at every position of a text."""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import groupby

import numpy as np

_ROOT = 0


@dataclass(frozen=True)
class DoubleArrayTrie:
    """A trie where ``child = base[node] + symbol`` is a transition if ``check[child] == node``.

    ``symbols`` maps the keys' code points to 1-based ids. ``value`` is -1 for non-terminal nodes.
    """

    symbols: np.ndarray
    base: np.ndarray
    check: np.ndarray
    value: np.ndarray
    longest: int

    @classmethod
    def build(cls, entries: Mapping[str, int]) -> "DoubleArrayTrie":
        """Build a trie from non-empty keys, using first-fit allocation for each node's children."""
        alphabet = {
            char: n for n, char in enumerate(sorted(set("".join(entries))), start=1)
        }
        occupied = bytearray([1]) + bytes(len(alphabet) + 1)
        base, check, value = {}, {}, {}
        stack = [(_ROOT, 0, sorted(entries))]
        while stack:
            node, depth, keys = stack.pop()
            if keys and len(keys[0]) == depth:
                value[node] = entries[keys.pop(0)]
            if not keys:
                continue
            children = {
                n: list(group)
                for n, group in groupby(keys, lambda k: alphabet[k[depth]])
            }
            min_symbol, slot = min(children), _ROOT
            while True:
                slot = occupied.index(0, slot + 1)
                occupied += bytes(max(slot + len(alphabet) + 1 - len(occupied), 0))
                if not any(occupied[slot - min_symbol + symbol] for symbol in children):
                    break
            base[node] = slot - min_symbol
            for symbol, child_keys in children.items():
                child = base[node] + symbol
                occupied[child], check[child] = 1, node
                stack.append((child, depth + 1, child_keys))

        def to_dense(sparse: dict[int, int], size: int, default: int) -> np.ndarray:
            array = np.full(size, default, np.int32)
            array[list(sparse)] = list(sparse.values())
            return array

        # Each array ends with an unused sentinel slot that out-of-range lookups are clipped to.
        symbol_by_code = {ord(char): symbol for char, symbol in alphabet.items()}
        return cls(
            to_dense(symbol_by_code, max(symbol_by_code, default=0) + 2, 0),
            *(
                to_dense(sparse, len(occupied) + 1, -1)
                for sparse in (base, check, value)
            ),
            longest=max(map(len, entries), default=1),
        )

    def matches(
        self, char_codes: np.ndarray, max_lengths: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield (length, start positions, values) for keys found in ``char_codes``, shortest first.

        ``max_lengths`` is the maximum match length allowed at each position.
        """
        symbols = self.symbols.take(char_codes, mode="clip")
        starts = np.arange(len(char_codes))
        nodes = np.full(len(char_codes), _ROOT, np.int32)
        for length in range(1, self.longest + 1):
            children = self.base.take(nodes) + symbols.take(
                starts + (length - 1), mode="clip"
            )
            is_child = self.check.take(children, mode="clip") == nodes
            is_active = is_child & (max_lengths.take(starts) >= length)
            active = np.flatnonzero(is_active)
            starts = starts.take(active)
            nodes = children.take(active)
            values = self.value.take(nodes)
            terminals = np.flatnonzero(values >= 0)
            yield length, starts.take(terminals), values.take(terminals)
