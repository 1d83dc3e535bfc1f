"""Turning scores into probabilities that never fall as the score rises.

The least-squares fit of such a function to 0/1 labels merges neighbouring
scores into blocks as long as a block's share of positive labels is not above
that of the block before. Merging may go in any order, so each range of scores
is merged by itself first, and then the ranges' blocks of each group together.

The shares of the blocks of a range differ and each is a fraction of the rows
in it. Hence n rows leave fewer than 3 * n ** (2 / 3) blocks for each range,
in practice far fewer, and the blocks of a whole group fit one task and those
of all groups can be sent to every task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def merge_blocks(pos: np.ndarray, n: np.ndarray) -> np.ndarray:
    """The first place of each block when ascending scores with ``pos`` of ``n`` positive rows are merged."""
    starts, sums, sizes = [], [], []
    for i, (p, m) in enumerate(zip(pos.tolist(), n.tolist())):
        start = i
        while sums and sums[-1] * m >= p * sizes[-1]:
            start, p, m = starts.pop(), p + sums.pop(), m + sizes.pop()
        starts.append(start)
        sums.append(p)
        sizes.append(m)
    return np.array(starts, np.int64)


def _merged(rows: pd.DataFrame) -> pd.DataFrame:
    starts = merge_blocks(rows["pos"].to_numpy(), rows["n"].to_numpy())
    sums = {c: np.add.reduceat(rows[c].to_numpy(), starts) for c in ("pos", "n")}
    return rows.iloc[starts].assign(**sums)


def _merge_range(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Merges a sorted range batch by batch; the blocks so far go on into the next one."""
    held = None
    for rows in batches:
        if len(rows):
            rows = rows if held is None else pd.concat([held, rows])
            held = pd.concat([_merged(part) for _, part in rows.groupby("key", sort=False, dropna=False)])
    if held is not None:
        yield held


def fit_blocks(counts: DataFrame) -> DataFrame:
    """(key, score, value): the least score and the value of each block, from (key, score, pos, n)
    with one row for each score of a group."""
    spark = counts.sparkSession
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = counts.select("key", "score", "pos", "n").repartitionByRange(ranges, "key", "score").sortWithinPartitions("key", "score")
    schema = ranged.schema
    local = ranged.mapInPandas(_merge_range, schema)
    merged = local.groupBy("key").applyInPandas(lambda rows: _merged(rows.sort_values("score")), schema)
    return merged.select("key", "score", (F.col("pos") / F.col("n")).alias("value"))


def calibrate(rows: DataFrame, blocks: DataFrame, output: str = "calibrated") -> DataFrame:
    """``rows``, which have ``key`` and ``score``, with the value of the block that each score falls
    into; scores below the first block take its value, and groups without blocks have none."""
    known = {key: (part["score"].to_numpy(), part["value"].to_numpy())
             for key, part in blocks.toPandas().sort_values("score").groupby("key")}

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            value = np.full(len(batch), np.nan)
            for key, places in batch.groupby("key").indices.items():
                if key in known:
                    scores, values = known[key]
                    value[places] = values[np.maximum(np.searchsorted(scores, batch["score"].to_numpy()[places], "right") - 1, 0)]
            yield batch.assign(**{output: value})

    found = rows.mapInPandas(run, rows.withColumn(output, F.lit(None).cast("double")).schema)
    return found.withColumn(output, F.when(~F.isnan(output), F.col(output)))
