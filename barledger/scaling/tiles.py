"""Partition a symmetric matrix into tiles to bound the work per task."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from barledger.schemas import SERIES_KEY

TILE_KEY = ["tile_row", "tile_column"]


def replicate_to_tiles(series: DataFrame, num_slices: Column) -> DataFrame:
    """Hash series into ``num_slices`` slices and replicate each to every tile that uses its slice.

    Two series from different slices share exactly one tile, off the diagonal. Two series from the
    same slice must be compared only on the diagonal, where ``tile_row`` equals ``tile_column``.
    """
    sliced = series.withColumn(
        "slice", pmod(xxhash64(*SERIES_KEY), num_slices).cast("int")
    )
    replicated = sliced.withColumn(
        "other", explode(sequence(lit(0), num_slices.cast("int") - 1))
    )
    tile_coords = [least("slice", "other"), greatest("slice", "other")]
    return replicated.withColumns(dict(zip(TILE_KEY, tile_coords))).drop("other")
