"""Suffix arrays by grouping on Lyndon prefixes (Baier, "Linear-time suffix sorting", 2016).

The *context* of a suffix is its longest prefix that is a Lyndon word; it ends where the next
smaller suffix starts. The first phase sorts the suffixes into groups of equal context, and the
second sorts within each group. There is no renaming or recursion, and a suffix changes group once
each time it is another suffix's previous smaller suffix, for at most n moves in total.

The groups of one array must be processed sequentially. To vectorize the work with NumPy, many
independent *shards* advance in lockstep, each by one group per step.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from ipanchor.llm.arrays import concat_ranges, find_runs

# Terminates every text. Sorts before all other symbols and before any later sentinel.
END_SENTINEL = 0


class _Step(NamedTuple):
    """One finalized group per shard. Its ``members`` are in text order and form *chains*, in
    which the context repeats consecutively until it reaches a smaller suffix, the chain's exit.
    """

    members: np.ndarray
    chain_lengths: np.ndarray
    exits: np.ndarray


def build_suffix_arrays(symbols: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the concatenated suffix arrays of all shards, as positions in ``symbols``.

    Shard ``i`` spans ``bounds[i]`` to ``bounds[i + 1]`` and contains one or more texts, each
    terminated by ``END_SENTINEL``.
    """
    groups = _SuffixGroups(symbols, bounds)
    steps = _group_by_context(symbols, groups)
    return _order_groups(steps, rank=groups.of)


class _SuffixGroups:
    """Ordered groups of suffixes. Each group owns a range of suffix-array slots and is identified
    by its first slot. Member lists use lazy deletion: suffixes that have moved are skipped on read.
    """

    def __init__(self, symbols: np.ndarray, bounds: np.ndarray):
        count = len(symbols)
        shard_ids = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        order = np.lexsort((symbols, shard_ids.astype(np.min_scalar_type(len(bounds)))))
        self.of = np.empty(count, np.intp)
        self._size = np.empty(count, np.intp)
        self._list_at = np.empty(count, np.intp)
        self._list_length = np.empty(count, np.intp)
        self._ending_at = np.empty(count + 1, np.intp)
        self._lists = np.empty(2 * count, np.intp)
        self._listed = 0
        run_starts, sizes = find_runs(
            shard_ids, symbols[order], np.cumsum(symbols[order] == END_SENTINEL)
        )
        self._create(run_starts, sizes, order, run_starts)
        # Each shard's range of unprocessed slots. The sentinels below it are already sorted.
        self._top = bounds[1:]
        self._floor = bounds[:-1] + np.bincount(
            shard_ids[symbols == END_SENTINEL], minlength=len(self._top)
        )

    def pop_highest(self) -> np.ndarray:
        """Pop the highest remaining group of each shard and return its members in text order."""
        active = self._top > self._floor
        self._top, self._floor = self._ending_at[self._top[active]], self._floor[active]
        lengths = self._list_length[self._top]
        candidates = self._lists[concat_ranges(self._list_at[self._top], lengths)]
        return candidates[self.of[candidates] == np.repeat(self._top, lengths)]

    def promote(self, suffixes: np.ndarray, repeats: np.ndarray) -> None:
        """Move suffixes to new groups just above their old ones, in ascending ``repeats`` order."""
        key = self.of[suffixes] << 32 | repeats
        order = np.argsort(key, kind="stable")
        run_starts, sizes = find_runs(key[order])
        old_groups = key[order[run_starts]] >> 32
        splits, new_group_counts = find_runs(old_groups)
        split_groups = old_groups[splits]
        self._size[split_groups] -= np.add.reduceat(sizes, splits)
        free_slots = split_groups + self._size[split_groups]
        self._ending_at[free_slots[free_slots > split_groups]] = split_groups[
            free_slots > split_groups
        ]
        slots = (
            np.repeat(free_slots - run_starts[splits], new_group_counts) + run_starts
        )
        self._create(slots, sizes, suffixes[order], run_starts)

    def _create(
        self,
        slots: np.ndarray,
        sizes: np.ndarray,
        members: np.ndarray,
        offsets: np.ndarray,
    ) -> None:
        self.of[members] = np.repeat(slots, sizes)
        self._size[slots] = self._list_length[slots] = sizes
        self._ending_at[slots + sizes] = slots
        self._list_at[slots] = self._listed + offsets
        self._lists[self._listed : self._listed + len(members)] = members
        self._listed += len(members)


def _group_by_context(symbols: np.ndarray, groups: _SuffixGroups) -> list[_Step]:
    """Process groups in descending order, appending each group's context to that of its parents.

    A suffix's parent is its previous smaller suffix. Unprocessed suffixes form a doubly linked list
    in text order; all larger ones are already unlinked, so ``prev_suffix`` points to the parent.
    """
    prev_suffix = np.arange(len(symbols)) - 1
    next_suffix = np.arange(len(symbols)) + 1
    steps = []
    while len(members := groups.pop_highest()):
        predecessors = prev_suffix[members]
        bounds = np.flatnonzero(
            np.concatenate([[True], predecessors[1:] != members[:-1], [True]])
        )
        parents = predecessors[bounds[:-1]]
        exits = next_suffix[members[bounds[1:] - 1]]
        next_suffix[parents], prev_suffix[exits] = exits, parents
        steps.append(_Step(members, bounds[1:] - bounds[:-1], exits))
        can_extend = symbols[parents] != END_SENTINEL
        groups.promote(parents[can_extend], steps[-1].chain_lengths[can_extend])
    return steps


def _order_groups(steps: list[_Step], rank: np.ndarray) -> np.ndarray:
    """Sort each group, lowest first, replacing the group ids in ``rank`` with final suffix ranks.

    A member consists of its repeated context followed by its chain's exit. The exit is in a lower
    group and is already ranked, so members sort by repeat count, with ties broken by exit rank.
    """
    for members, chain_lengths, exits in reversed(steps):
        group_ids = rank[members]
        index = np.arange(len(members))
        repeats = np.repeat(np.cumsum(chain_lengths), chain_lengths) - index
        # Repeat counts never exceed the group size, so sort keys cannot overlap across groups.
        order = np.argsort(
            (group_ids + repeats) << 32 | np.repeat(rank[exits], chain_lengths)
        )
        run_starts, sizes = find_runs(group_ids)
        rank[members[order]] = group_ids + index - np.repeat(run_starts, sizes)
    suffixes = np.empty_like(rank)
    suffixes[rank] = np.arange(len(rank))
    return suffixes
