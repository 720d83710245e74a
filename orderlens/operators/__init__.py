"""Distributed building blocks used by several analyses."""

from orderlens.operators.ordering import (
    Positioned,
    global_positions,
    interpolated_quantiles,
    order_statistics,
    tile_of,
    value_ranks,
    with_tiles,
)

__all__ = [
    "Positioned",
    "global_positions",
    "interpolated_quantiles",
    "order_statistics",
    "tile_of",
    "value_ranks",
    "with_tiles",
]
