"""A segment tree over a text's pre-tokens, for maintaining an exact token count as the text is edited."""

import re
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np

TokenCounter = Callable[[list[str]], Sequence[int]]


class TokenTree(NamedTuple):
    """Character and token sums in binary heap layout: node 1 is the root, and node n has children 2n and 2n + 1.

    The leaves fill the second half of each list. A leaf is a run of whole pre-tokens, or empty. Leaves are split
    between a non-whitespace character and a space or newline, where a byte-level tokenizer always starts a new
    pre-token. The leaf token counts therefore sum to the text's token count, as long as no edit touches the two
    characters around a leaf boundary.
    """

    chars: list[int]
    tokens: list[int]

    @classmethod
    def over(cls, leaf_chars: Sequence[int], leaf_tokens: Sequence[int]) -> "TokenTree":
        return cls(_build_sum_tree(leaf_chars), _build_sum_tree(leaf_tokens))

    def locate(self, position: int) -> tuple[int, int]:
        """Return the leaf containing `position` and its start offset. The end of the text maps to the last leaf."""
        node, start = 1, 0
        while 2 * node < len(self.chars):
            node *= 2
            if position >= start + self.chars[node]:
                start += self.chars[node]
                node += 1
        return node, start

    def surroundings(self, start: int, end: int) -> tuple[range, int, int]:
        """Return the leaves to re-encode when characters `start` to `end` change, and the range they cover."""
        first_leaf, first_leaf_start = self.locate(max(start - 1, 0))
        last_leaf, last_leaf_start = self.locate(end)
        return (
            range(first_leaf, last_leaf + 1),
            first_leaf_start,
            last_leaf_start + self.chars[last_leaf],
        )

    def replace(
        self, leaves: range, leaf_chars: Sequence[int], leaf_tokens: Sequence[int]
    ) -> None:
        """Replace a range of leaves. If the new leaves fit, update only their ancestors; otherwise rebuild the tree."""
        for heap, values in ((self.chars, leaf_chars), (self.tokens, leaf_tokens)):
            if len(values) > len(leaves):
                spliced = [
                    *heap[len(heap) // 2 : leaves.start],
                    *values,
                    *heap[leaves.stop :],
                ]
                heap[:] = _build_sum_tree([value for value in spliced if value])
                continue
            heap[leaves.start : leaves.stop] = [
                *map(int, values),
                *[0] * (len(leaves) - len(values)),
            ]
            low, high = leaves[0], leaves[-1]
            while low > 1:
                low, high = low // 2, high // 2
                heap[low : high + 1] = [
                    heap[2 * node] + heap[2 * node + 1] for node in range(low, high + 1)
                ]


def split_into_leaves(text: str, leaf_chars: int) -> list[str]:
    """Split a text at the first pre-token boundary after every `leaf_chars` characters."""
    return re.findall(rf"(?s).{{1,{leaf_chars}}}.*?(?:(?<=\S)(?=[ \n])|\Z)", text)


def apply_edits(
    text: str,
    tree: TokenTree,
    edits: Sequence[tuple[int, int, str]],
    count_fn: TokenCounter,
    leaf_chars: int,
) -> tuple[str, int]:
    """Apply sorted, non-overlapping (start, end, replacement) edits and update `tree` in place.

    Returns the new text and the number of re-encoded characters. Edits that affect the same leaf are encoded
    together, so no character is encoded twice.
    """
    regions: list[tuple[range, int, int, list]] = []
    for edit in edits:
        leaves, low, high = tree.surroundings(*edit[:2])
        region_edits = []
        if regions and leaves.start < regions[-1][0].stop:
            prev_leaves, low, _, region_edits = regions.pop()
            leaves = range(prev_leaves.start, leaves.stop)
        region_edits.append(edit)
        regions.append((leaves, low, high, region_edits))
    new_leaves = [
        split_into_leaves(
            _apply_edits_to_range(text, low, high, region_edits), leaf_chars
        )
        for _, low, high, region_edits in regions
    ]
    counts = iter(count_fn([leaf for leaves in new_leaves for leaf in leaves]))
    counts_per_region = [[next(counts) for _ in leaves] for leaves in new_leaves]
    # Update from right to left so that the offsets of the remaining regions stay valid.
    for (_, _, _, region_edits), leaves, tokens in reversed(
        list(zip(regions, new_leaves, counts_per_region, strict=True))
    ):
        tree.replace(
            tree.surroundings(region_edits[0][0], region_edits[-1][1])[0],
            list(map(len, leaves)),
            tokens,
        )
    return _apply_edits_to_range(text, 0, len(text), edits), sum(
        len(leaf) for leaves in new_leaves for leaf in leaves
    )


def _apply_edits_to_range(
    text: str, low: int, high: int, edits: Sequence[tuple[int, int, str]]
) -> str:
    parts = []
    for start, end, replacement in edits:
        parts += [text[low:start], replacement]
        low = end
    return "".join([*parts, text[low:high]])


def _build_sum_tree(leaves: Sequence[int]) -> list[int]:
    level = np.zeros(1 << max(len(leaves) - 1, 0).bit_length(), np.int64)
    level[: len(leaves)] = leaves
    levels = [level]
    while len(level) > 1:
        levels.append(level := level[::2] + level[1::2])
    return [0, *np.concatenate(levels[::-1]).tolist()]
