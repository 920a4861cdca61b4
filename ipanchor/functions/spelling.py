"""Blocking keys for edit-distance similarity joins.

If a string is split into any ``edits + 1`` segments, applying ``edits`` edits leaves at least one
unchanged. Every string within the threshold therefore contains one of the segments near its
original position (Li, Deng, Wang and Feng, "Pass-Join", 2011). A shared key is necessary but not
sufficient for a match.

``cuts`` names an array column holding each segment's 0-based start offset, followed by the string
length. Each key is hashed with ``parent``, the key of the group being subdivided.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def piece_keys(text: str, cuts: str, parent: str, edits: int) -> Column:
    """Return one join key for each segment of ``text``."""
    return F.array(
        *[_segment_key(text, cuts, parent, segment, 0) for segment in range(edits + 1)]
    )


def probe_keys(text: str, cuts: str, parent: str, edits: int) -> Column:
    """Return keys matching a segment key of every string within ``edits`` split at ``cuts``."""
    length_diff = F.length(text) - F.col(cuts)[edits + 1]
    # At least one unchanged segment has no more edits on each side than segments on that side.
    probes = [
        F.when(
            F.abs(length_diff - shift) <= edits - segment,
            _segment_key(text, cuts, parent, segment, shift),
        )
        for segment in range(edits + 1)
        for shift in range(-segment, segment + 1)
    ]
    return F.array_distinct(F.array_compact(F.array(*probes)))


def _segment_key(text: str, cuts: str, parent: str, segment: int, shift: int) -> Column:
    start = f"{cuts}[{segment}]"
    end = f"{cuts}[{segment + 1}]"
    substring_sql = (
        f"substring({text}, 1 + greatest({start} + {shift}, 0), {end} - {start})"
    )
    return F.expr(f"xxhash64({parent}, {segment}, {substring_sql})")
