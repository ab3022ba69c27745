"""Dropping messages that a stream has read before, however late they come again.

Positions are remembered as ranges of offsets. A topic partition without gaps costs
one range for each block of offsets, so the state grows with gaps, not with messages.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

BLOCK = 1 << 17  # offsets whose ranges are kept together; different blocks are handled in parallel
STATE = "firsts array<bigint>, lasts array<bigint>"


def with_offsets(firsts: np.ndarray, lasts: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ranges [first, last] that cover the given ones and the single ``offsets``; neighbours become one range."""
    begins, ends = np.append(firsts, offsets), np.append(lasts, offsets)
    order = np.argsort(begins, kind="stable")
    begins, ends = begins[order], ends[order]
    opens = np.append(True, begins[1:] > ends[:-1] + 1)
    return begins[opens], ends[np.append(opens[1:], True)]


def is_covered(firsts: np.ndarray, lasts: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """For each offset, whether one of the sorted ranges holds it."""
    place = np.searchsorted(firsts, offsets, "right") - 1
    return (place >= 0) & (offsets <= np.append(lasts, -1)[place])


def first_seen(stream: DataFrame) -> DataFrame:
    """The messages of a stream without those whose (topic, partition, offset) came before.

    Exact for repeats within a batch, in later batches and after a restart. All columns are kept.
    """
    def keep_new(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        firsts, lasts = (np.array(x, dtype=np.int64) for x in (state.get if state.exists else ([], [])))
        for rows in batches:
            rows = rows.drop_duplicates("offset")
            offsets = rows["offset"].to_numpy()
            new = ~is_covered(firsts, lasts, offsets)
            firsts, lasts = with_offsets(firsts, lasts, offsets[new])
            yield rows.loc[new, names]
        state.update((firsts.tolist(), lasts.tolist()))

    names = stream.columns
    blocks = stream.withColumn("_block", F.floor(F.col("offset") / BLOCK))
    return blocks.groupBy("topic", "partition", "_block").applyInPandasWithState(
        keep_new, stream.schema, STATE, "append", GroupStateTimeout.NoTimeout)
