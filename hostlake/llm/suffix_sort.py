"""Task-local routines that build sparse suffix arrays by deep-shallow sorting and use them to find repeated windows.

See Manzini and Ferragina, "Engineering a Lightweight Suffix Array Construction Algorithm" (2004).
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

SHALLOW_DEPTH = 24

_KEY_BYTES = 8


class _TrieNode(NamedTuple):
    """A blind trie node, which stores only where its suffixes differ. A leaf lists the indexes of equal suffixes."""

    depth: int
    children: dict


def deep_shallow_argsort(suffixes: Sequence[bytes]) -> list[int]:
    """Return the indexes that sort ``suffixes`` in lexicographic byte order.

    Multikey quicksort orders them by their first ``SHALLOW_DEPTH`` bytes. It is slow on long common prefixes, so
    each group that is still tied at that depth is sorted with a blind trie.
    """
    order = []
    stack = [(list(range(len(suffixes))), 0)]
    while stack:
        group, depth = stack.pop()
        if len(group) < 2:
            order += group
        elif depth >= SHALLOW_DEPTH:
            order += _blind_trie_argsort(suffixes, group)
        else:
            keys = [suffixes[index][depth : depth + _KEY_BYTES] for index in group]
            pivot = sorted((keys[0], keys[len(keys) // 2], keys[-1]))[1]
            less, equal, greater = [], [], []
            for index, key in zip(group, keys, strict=True):
                (less if key < pivot else equal if key == pivot else greater).append(
                    index
                )
            stack += (greater, depth), (equal, depth + _KEY_BYTES), (less, depth)
    return order


def common_prefix(first: bytes, second: bytes) -> int:
    """Return the length of the longest common prefix (LCP), in bytes."""
    size = min(len(first), len(second))
    return (
        size
        - (
            (int.from_bytes(first[:size]) ^ int.from_bytes(second[:size])).bit_length()
            + 7
        )
        // 8
    )


def find_repeated_windows(
    segments: Sequence[bytes],
    anchors: np.ndarray,
    is_repeated: np.ndarray,
    sizes: np.ndarray,
    length: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the segment index, start and end of each range covered by repeated windows of ``length`` bytes.

    The segments are grouped into buckets of the given ``sizes``. Every window of a segment must contain its anchor,
    and identical windows must have the same anchor offset and bucket. Two windows are then identical if their segments
    match for enough bytes on both sides of the anchor, so only two suffixes per segment need sorting. ``is_repeated``
    flags segments that already represent multiple occurrences; buckets containing only such segments are not sorted.
    """
    bucket_starts = np.cumsum(sizes) - sizes
    needs_sort = (sizes > 1) & ~np.logical_and.reduceat(is_repeated, bucket_starts)
    buckets = list(
        map(
            slice,
            bucket_starts[needs_sort].tolist(),
            (bucket_starts + sizes)[needs_sort].tolist(),
        )
    )
    anchored = list(zip(segments, anchors.tolist(), strict=True))
    fwd_order, fwd_lcp = _build_suffix_and_lcp_arrays(
        [segment[anchor:] for segment, anchor in anchored], buckets
    )
    rev_order, rev_lcp = _build_suffix_and_lcp_arrays(
        [segment[:anchor][::-1] for segment, anchor in anchored], buckets
    )
    rev_rank = np.argsort(rev_order)[fwd_order]
    max_fwd = np.maximum(fwd_lcp, np.roll(fwd_lcp, -1))
    max_rev = np.maximum(rev_lcp, np.roll(rev_lcp, -1))[rev_rank]

    # One flag per window, with a False sentinel before each segment.
    n_windows = np.array([len(segment) - length + 1 for segment in segments])
    offsets = np.cumsum(n_windows + 1) - n_windows
    is_duplicate = np.append(np.repeat(is_repeated, n_windows + 1), False)
    anchor_slots = (offsets + anchors)[fwd_order]
    is_duplicate[offsets - 1] = False
    for lookback in range(max(0, length - max_fwd.max()), max_rev.max() + 1):
        tied = np.flatnonzero((max_rev >= lookback) & (max_fwd >= length - lookback))
        group_keys = (
            np.cumsum(fwd_lcp < length - lookback)[tied] << 32
            | np.cumsum(rev_lcp < lookback)[rev_rank[tied]]
        )
        key_order = np.argsort(group_keys, kind="stable")
        matches = np.flatnonzero(np.diff(group_keys[key_order]) == 0)
        slots = anchor_slots[tied[key_order]] - lookback
        is_duplicate[slots[matches]] = is_duplicate[slots[matches + 1]] = True

    starts, ends = (np.flatnonzero(np.diff(is_duplicate)) + 1).reshape(-1, 2).T
    segment_indexes = np.searchsorted(offsets, starts, side="right") - 1
    return (
        segment_indexes,
        starts - offsets[segment_indexes],
        ends - offsets[segment_indexes] + length - 1,
    )


def _build_suffix_and_lcp_arrays(
    suffixes: Sequence[bytes], buckets: Sequence[slice]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix order, sorted per bucket, and each suffix's LCP length with its predecessor in the bucket."""
    order = list(range(len(suffixes)))
    lcp = [0] * len(suffixes)
    for bucket in buckets:
        order[bucket] = [
            bucket.start + index for index in deep_shallow_argsort(suffixes[bucket])
        ]
        sorted_suffixes = [suffixes[index] for index in order[bucket]]
        lcp[bucket] = 0, *map(common_prefix, sorted_suffixes, sorted_suffixes[1:])
    return np.array(order), np.array(lcp, np.int32)


def _blind_trie_argsort(suffixes: Sequence[bytes], group: list[int]) -> list[int]:
    """Sort the suffix indexes in ``group`` using a blind trie.

    Each insertion checks one byte per node, and does a full comparison only with the leaf that it reaches.
    """
    root_slot = {b"": [group[0]]}
    for index in group[1:]:
        suffix, node, path = suffixes[index], root_slot[b""], [(root_slot, b"")]
        while isinstance(node, _TrieNode):
            symbol = suffix[node.depth : node.depth + 1]
            path.append(
                (
                    node.children,
                    symbol if symbol in node.children else next(iter(node.children)),
                )
            )
            node = node.children[path[-1][1]]
        if (leaf_suffix := suffixes[node[0]]) == suffix:
            node.append(index)
            continue
        depth = common_prefix(leaf_suffix, suffix)
        for siblings, symbol in path:
            node = siblings[symbol]
            if not isinstance(node, _TrieNode) or node.depth > depth:
                node = siblings[symbol] = _TrieNode(
                    depth, {leaf_suffix[depth : depth + 1]: node}
                )
            if node.depth == depth:
                node.children[suffix[depth : depth + 1]] = [index]
                break

    order, stack = [], [root_slot[b""]]
    while stack:
        node = stack.pop()
        if isinstance(node, _TrieNode):
            stack += (
                node.children[symbol] for symbol in sorted(node.children, reverse=True)
            )
        else:
            order += node
    return order
