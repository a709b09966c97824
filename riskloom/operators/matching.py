"""Match each transaction to the next one of a similar amount without an all-pairs comparison.

A join on the key with range conditions on time and amount would compare every pair of a hot key's
transactions. Instead, transactions are bucketed into cells by key, time and amount, large cells are
split into tiles of bounded size, and each tile is matched using a range index in O(n log n) steps.
"""

from collections.abc import Iterator, Sequence
from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.money import exact_share
from riskloom.operators.joins import lookup
from riskloom.sources.scratch import materialize_if_needed

TILE_ROWS = 500_000

_MAX_ID = 2**63 - 1


def range_min_above(
    values: np.ndarray,
    start: np.ndarray,
    stop: np.ndarray,
    floor: np.ndarray,
    none: int,
) -> np.ndarray:
    """For each query, return the minimum of ``values[start:stop]`` above ``floor``, or the sentinel ``none``.

    Values must lie in ``range(none)``. Each range is decomposed into aligned blocks of 1, 2, 4, ... values,
    at most two of each size, and each block is sorted and binary searched.
    """
    result = np.full(len(start), none)
    block_ids = np.arange(len(values))
    while (start < stop).any():
        by_block = np.append(
            np.sort(block_ids * none + values), (len(values) + 1) * none
        )
        for is_odd, boundary in ((start % 2 == 1, start), (stop % 2 == 1, stop - 1)):
            queries = np.flatnonzero(is_odd & (start < stop))
            offset = boundary[queries] * none
            candidates = (
                by_block[
                    np.searchsorted(by_block, offset + floor[queries], side="right")
                ]
                - offset
            )
            result[queries] = np.minimum(result[queries], candidates)
        start = (start + 1) // 2
        stop = stop // 2
        block_ids = block_ids // 2
    return result


def _rebatch_by_group(
    batches: Iterator[pd.DataFrame], keys: list[str]
) -> Iterator[pd.DataFrame]:
    """Rebatch input sorted by ``keys`` so that no group spans two batches."""
    buffer = []
    for batch in batches:
        last_group_start = (batch[keys] == batch[keys].iloc[-1]).all(axis=1).argmax()
        if last_group_start or (
            buffer and (buffer[-1][keys].iloc[-1] != batch[keys].iloc[0]).any()
        ):
            yield pd.concat([*buffer, batch[:last_group_start]])
            buffer = []
        buffer.append(batch[last_group_start:])
    if buffer:
        yield pd.concat(buffer)


def _match_tiles(rows: pd.DataFrame, tile_keys: list[str]) -> pd.DataFrame:
    """Match each probe to the next event in its tile and amount range, dropping unmatched probes."""
    is_probe = rows["is_probe"].to_numpy()
    probes, events = rows[is_probe], rows[~is_probe]
    time_order = np.lexsort((is_probe, rows["turn"], rows["time"]))
    time_rank = np.argsort(time_order)

    amounts = np.unique(events["amount"])
    tile_offset = rows.groupby(tile_keys, sort=False).ngroup().to_numpy() * (
        len(amounts) + 1
    )
    sort_keys = tile_offset[~is_probe] + np.searchsorted(amounts, events["amount"])
    amount_order = np.argsort(sort_keys)
    start, stop = (
        np.searchsorted(
            sort_keys[amount_order],
            tile_offset[is_probe] + np.searchsorted(amounts, probes[bound], side),
        )
        for bound, side in (("low", "left"), ("high", "right"))
    )
    match_rank = range_min_above(
        time_rank[~is_probe][amount_order],
        start,
        stop,
        time_rank[is_probe],
        none=len(rows),
    )
    matches = rows.iloc[time_order[match_rank[match_rank < len(rows)]]]
    match_values = {
        f"match_{name}": matches[name].to_numpy() for name in ("time", "id", "amount")
    }
    return probes[match_rank < len(rows)].assign(**match_values)


def _assign_tiles(rows: DataFrame, cell: Sequence[str]) -> DataFrame:
    """Keep cells with both probes and events, and split them so each probe-event pair shares one ``tile``."""
    is_probe = F.col("is_probe")
    split_counts = rows.groupBy(*cell).agg(
        F.ceil(F.count_if(is_probe) / TILE_ROWS).alias("probe_cuts"),
        F.ceil(F.count_if(~is_probe) / TILE_ROWS).alias("event_cuts"),
    )
    probe_splits = F.col("probe_cuts")
    event_splits = F.col("event_cuts")
    row_offset = F.pmod(F.xxhash64("id"), probe_splits) * event_splits
    column_offset = F.pmod(F.xxhash64("id"), event_splits)
    tiles = F.when(
        is_probe, F.sequence(row_offset, row_offset + event_splits - 1)
    ).otherwise(
        F.sequence(column_offset, probe_splits * event_splits - 1, event_splits)
    )
    candidates = lookup(
        rows, split_counts.where((probe_splits > 0) & (event_splits > 0)), cell, "inner"
    )
    return candidates.select(*rows.columns, F.explode(tiles).alias("tile"))


def match_next_by_amount(
    probes: DataFrame,
    events: DataFrame,
    on: Sequence[str],
    max_delay: int,
    shares: tuple[Fraction, Fraction],
    same_time: bool,
) -> DataFrame:
    """Return the probes that have a matching event, with ``match_time``, ``match_id`` and ``match_amount``.

    If several events match, the earliest is used, with ties broken by the lowest id.

    Args:
        probes: Rows with integer join keys ``on``, an integer ``time``, a unique ``id`` and a positive ``amount``.
        events: Rows with the same columns. These columns must be non-null on both sides.
        max_delay: Maximum time from a probe to its matching event.
        shares: Minimum and maximum event amount, as fractions of the probe's amount.
        same_time: Whether an event at the same time as the probe can match if its id is greater.
    """

    def time_bucket(time: Column) -> Column:
        return F.floor(time / (max_delay + 1))

    def amount_bucket(amount: Column | str) -> Column:
        return F.floor(F.least(F.log2(amount), F.lit(1024.0)))

    input_columns = [*on, "time", "id", "amount"]
    cell = [*on, "period", "size"]
    time, (low, high) = F.col("time"), (
        exact_share(F.col("amount"), share) for share in shares
    )
    tiebreaker = F.col("id") if same_time else F.lit(_MAX_ID)
    bucketed_probes = (
        probes.select(
            *input_columns,
            F.lit(True).alias("is_probe"),
            tiebreaker.alias("turn"),
            low.alias("low"),
            high.alias("high"),
        )
        .withColumn(
            "period",
            F.explode(F.sequence(time_bucket(time), time_bucket(time + max_delay))),
        )
        .withColumn(
            "size", F.explode(F.sequence(amount_bucket("low"), amount_bucket("high")))
        )
    )
    bucketed_events = events.select(*input_columns).withColumns(
        {
            "is_probe": F.lit(False),
            "turn": F.col("id"),
            "period": time_bucket(time),
            "size": amount_bucket("amount"),
        }
    )
    tile_keys = [*cell, "tile"]
    match_columns = ["match_time", "match_id", "match_amount"]

    def match_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for tiles in _rebatch_by_group(batches, tile_keys):
            yield _match_tiles(tiles, tile_keys)[input_columns + match_columns]

    schema = f"{probes.select(input_columns).schema.toDDL()}, match_time bigint, match_id bigint, match_amount double"
    return (
        _assign_tiles(
            materialize_if_needed(
                bucketed_probes.unionByName(bucketed_events, allowMissingColumns=True)
            ),
            cell,
        )
        .repartition(*tile_keys)
        .sortWithinPartitions(*tile_keys)
        .mapInPandas(match_partition, schema)
        .where(F.col("match_time") <= time + max_delay)
        .groupBy(input_columns)
        .agg(F.min(F.struct(*match_columns)).alias("first"))
        .select(*input_columns, "first.*")
    )
