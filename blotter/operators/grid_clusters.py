"""Connected components of grid cells."""

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.runtime.session import register_pickle_by_value
from blotter.runtime.workspace import checkpoint

register_pickle_by_value(__name__)

# A cell ID packs the row and column, offset to be positive, so IDs sort in (row, column) order.
_AXIS_BITS = 24
_ROW_STRIDE = 1 << _AXIS_BITS
_ORIGIN = _ROW_STRIDE // 2
_FORWARD_NEIGHBOURS = (1, _ROW_STRIDE - 1, _ROW_STRIDE, _ROW_STRIDE + 1)

_TILE_GROWTH_BITS = 4


def with_clusters(cells: DataFrame, tile_bits: int = 8) -> DataFrame:
    """Add ``cluster_row`` and ``cluster_col``, the minimum cell of each connected component.

    ``cells`` must have distinct ``cell_row`` and ``cell_col`` pairs within 8 million of zero. Cells
    are connected through sides and corners (8-connectivity), over paths of any length.

    One task resolves the links inside each square tile, initially ``2 ** tile_bits`` cells wide.
    Only links that cross a tile boundary go on to the next pass, whose tiles are 16 times wider.
    Tile geometry therefore bounds the work per task, and the number of passes is logarithmic in
    the grid's extent, regardless of path length.
    """
    cell_id = (
        (F.col("cell_row").cast("bigint") + _ORIGIN) * _ROW_STRIDE
        + F.col("cell_col")
        + _ORIGIN
    )
    labelled = cells.withColumn("label", cell_id)
    ids = labelled.select(F.col("label").alias("a"))
    offsets = F.explode(F.lit(list(_FORWARD_NEIGHBOURS))).alias("step")
    neighbours = ids.select("a", offsets).select(
        "a", (F.col("a") + F.col("step")).alias("b")
    )
    links = checkpoint(neighbours.join(ids.toDF("b"), "b", "left_semi"))

    while not links.isEmpty():
        tiled = links.withColumn("tile", _tile_id(F.col("a"), tile_bits))
        in_same_tile = F.col("tile") == _tile_id(F.col("b"), tile_bits)
        by_tile = tiled.where(in_same_tile).groupBy("tile")
        roots = checkpoint(
            by_tile.applyInPandas(_find_tile_roots, "node bigint, root bigint")
        )
        labelled = _replace_by_root(labelled, "label", roots)
        links = tiled.where(~in_same_tile).select("a", "b")
        if not links.isEmpty():
            links = _replace_by_root(_replace_by_root(links, "a", roots), "b", roots)
            links = checkpoint(links.distinct())
        tile_bits = min(tile_bits + _TILE_GROWTH_BITS, _AXIS_BITS)

    return labelled.select(
        *cells.columns,
        (F.shiftright("label", _AXIS_BITS) - _ORIGIN).cast("int").alias("cluster_row"),
        (F.col("label") % _ROW_STRIDE - _ORIGIN).cast("int").alias("cluster_col"),
    )


def _tile_id(cell_id: Column, tile_bits: int) -> Column:
    axis_mask = _ROW_STRIDE - (1 << tile_bits)
    return cell_id.bitwiseAND(axis_mask * _ROW_STRIDE + axis_mask)


def _replace_by_root(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    joined = df.join(roots.toDF(column, "root"), column, "left")
    return joined.withColumn(column, F.coalesce("root", column)).drop("root")


def _find_tile_roots(links: pd.DataFrame) -> pd.DataFrame:
    """Run union-find over the links of one tile and return each node's root."""
    parent: dict[int, int] = {}

    def find_root(node: int) -> int:
        while parent.setdefault(node, node) != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    for a, b in zip(links["a"].tolist(), links["b"].tolist()):
        min_root, max_root = sorted((find_root(a), find_root(b)))
        parent[max_root] = min_root
    return pd.DataFrame(
        {"node": list(parent), "root": [find_root(node) for node in parent]}
    )
