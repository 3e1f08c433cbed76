"""Per-key Cartesian products of short option lists."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from rollbook.operators.frames import project, aggregate_by

_REPARTITION_AFTER_POSITIONS = 3


def combinations(
    options_df: DataFrame, keys: Sequence[str], max_positions: int
) -> DataFrame:
    """Return each key's combinations of one ``option`` per ``place`` as ``choices`` arrays.

    Options are collected into one row per key and exploded one position at a time, so a single plan
    handles any number of keys. Rows are repartitioned before the fan-out becomes large.
    """
    partitioned_df = options_df.repartition(*keys)
    positions_df = aggregate_by(
        partitioned_df, [*keys, "place"], offer="collect_list(option)"
    )
    df = aggregate_by(
        positions_df,
        keys,
        offers="sort_array(collect_list(struct(place, offer))).offer",
    )
    choice_columns = [f"choice_{position}" for position in range(max_positions)]
    for position, column in enumerate(choice_columns):
        if position == _REPARTITION_AFTER_POSITIONS:
            df = df.repartition(*keys, *choice_columns[:position])
        df = df.selectExpr("*", f"explode_outer(get(offers, {position})) AS {column}")
    return project(
        df, *keys, choices=f"slice(array({', '.join(choice_columns)}), 1, size(offers))"
    )
