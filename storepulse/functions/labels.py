"""Customer labels derived from revenue sums."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ONLINE, OFFLINE, OMNI = "Online", "Offline", "Omni"
CHANNELS = (ONLINE, OFFLINE, OMNI)


def channel_label(online: Column, offline: Column) -> Column:
    """Omni if both sides sold above 0, else the side that did, else NULL.

    Amounts are tested, not the presence of lines: a customer whose returns
    or free items cancel out gets no label.
    """
    return (
        F.when((online > 0) & (offline > 0), F.lit(OMNI))
        .when(online > 0, F.lit(ONLINE))
        .when(offline > 0, F.lit(OFFLINE))
    )


def pack_labels(labels: list[Column]) -> Column:
    """Channel labels as one number of two bits each, for narrow rows; 0 if none is set."""
    known = F.array(*map(F.lit, CHANNELS))
    return F.aggregate(
        F.array(*reversed(labels)),
        F.lit(0).cast("long"),
        lambda packed, label: packed * 4 + F.coalesce(F.array_position(known, label), F.lit(0).cast("long")),
    )


def packed_label(packed: Column, at: int) -> Column:
    """The label at place ``at`` of those that ``pack_labels`` packed, or NULL."""
    code = F.shiftright(packed, 2 * at).bitwiseAND(F.lit(3).cast("long"))
    return F.get(F.array(*map(F.lit, CHANNELS)), code.cast("int") - 1)


def family_segment(kids: Column, womens: Column, mens: Column) -> Column:
    """Letters K, W, M of the departments with revenue above 0, or NULL."""
    letters = F.concat_ws(
        "",
        F.when(kids > 0, F.lit("K")),
        F.when(womens > 0, F.lit("W")),
        F.when(mens > 0, F.lit("M")),
    )
    return F.when(letters != "", letters)
