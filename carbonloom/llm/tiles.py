"""Tiled pairwise comparison for groups too large for one task. A tile is a pair of blocks."""

import numpy as np
from pyspark.sql import DataFrame


def replicate_to_tiles(df: DataFrame, num_blocks: str = "blocks") -> DataFrame:
    """Replicate each row to every ``tile`` pairing its ``block`` with one of the first ``num_blocks``."""
    paired = df.selectExpr(
        "*", f"explode(sequence(0L, bigint({num_blocks}) - 1)) AS partner"
    )
    tile_expr = (
        "struct(least(block, partner) AS low, greatest(block, partner) AS high) AS tile"
    )
    return paired.selectExpr(*df.columns, tile_expr)


def get_tile_pairs(
    blocks: np.ndarray, tile: dict
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row indices of a tile's two blocks and a mask that selects each pair once."""
    left = np.flatnonzero(blocks == tile["low"])
    right = np.flatnonzero(blocks == tile["high"])
    return left, right, (left[:, None] < right) | (tile["low"] != tile["high"])


def min_reachable_ids(ids: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the minimum id in each row's connected component.

    ``src`` and ``dst`` are the row indices of the edge endpoints. A tile emits these ids instead
    of its edges, which preserves connectivity with only one row per node.
    """
    order = np.argsort(ids, kind="stable")
    rank = np.argsort(order)
    root = np.arange(len(ids))
    edges = rank[np.stack([src, dst])]
    while edges.size:
        np.minimum.at(root, edges.max(axis=0), edges.min(axis=0))
        while (root[root] != root).any():
            root = root[root]
        edges = root[edges]
        edges = edges[:, edges[0] != edges[1]]
    return ids[order[root[rank]]]
