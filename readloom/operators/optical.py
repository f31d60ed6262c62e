"""Detection of optical duplicates: duplicate read pairs located close together on the flow cell.

To avoid pairwise comparisons, locations are binned into grid cells small enough that all locations in a cell are
neighbours. Only the bounds of adjacent cells are compared, regardless of how many duplicates a fragment has.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_list, count, struct

from readloom.functions.text import NUMBER_PATTERN, matches
from readloom.operators.components import connected_components
from readloom.operators.duplicates import SET_KEY, pairs_in_sets, read_ends
from readloom.workspace import broadcast_if_small, materialize

PIXEL_DISTANCE = 100


def _extract_flow_cell_locations(tagged_reads: DataFrame, distance: int) -> DataFrame:
    """Parse flow cell locations from read names and assign each pair a grid `cell`, skipping unparseable names."""
    parseable_reads = tagged_reads.filter(
        matches("read_name", f"(?:[^:]*:){{5}}{NUMBER_PATTERN}:{NUMBER_PATTERN}")
    )
    locations = pairs_in_sets(read_ends(parseable_reads)).selectExpr(
        "library_name",
        "read_name",
        f"struct({', '.join(SET_KEY)}, substring_index(read_name, ':', 5) AS tile) AS surface",
        "try_cast(split_part(read_name, ':', 6) AS INT) AS x",
        "try_cast(split_part(read_name, ':', 7) AS INT) AS y",
    )
    cell = f"struct(x div {distance + 1} AS grid_x, y div {distance + 1} AS grid_y, surface) AS cell"
    return locations.selectExpr("library_name", "read_name", "x", "y", cell)


def _filter_same_tile_duplicates(locations: DataFrame) -> DataFrame:
    """Keep only read pairs with a duplicate on the same tile, which drops most rows."""
    group_key = col("cell.surface").alias("surface")
    duplicate_keys = (
        locations.groupBy(group_key).count().filter("count > 1").drop("count")
    )
    return (
        locations.select("*", group_key)
        .join(broadcast_if_small(duplicate_keys), "surface", "left_semi")
        .drop("surface")
    )


def _cells(locations: DataFrame) -> DataFrame:
    """Return each cell's pair count, smallest read name and `outline` (the minimum and maximum y for each x)."""
    y_bounds = locations.groupBy("cell", "x").agg(
        F.min("y").alias("low"),
        F.max("y").alias("high"),
        count("*").alias("size"),
        F.min("read_name").alias("name"),
    )
    return y_bounds.groupBy("cell").agg(
        collect_list(struct("x", "low", "high")).alias("outline"),
        F.sum("size").alias("size"),
        F.min("name").alias("name"),
    )


def _find_cell_edges(cells: DataFrame, distance: int) -> DataFrame:
    """Return graph edges between adjacent cells that contain locations within `distance` of each other."""
    neighbour_offsets = "stack(4, 0, 1, 1, -1, 1, 0, 1, 1) AS (dx, dy)"
    adjacent_cell = "struct(cell.grid_x + dx AS grid_x, cell.grid_y + dy AS grid_y, cell.surface) AS target"
    is_within_distance = f"""exists(outline, a -> exists(other, b ->
        b.x - a.x <= {distance} AND b.low - a.high <= {distance} AND a.low - b.high <= {distance}))"""
    return (
        cells.selectExpr("*", neighbour_offsets)
        .selectExpr("cell AS source", adjacent_cell, "outline")
        .join(cells.selectExpr("cell AS target", "outline AS other"), "target")
        .filter(is_within_distance)
        .select("source", "target")
    )


def find_optical_clusters(
    tagged_reads: DataFrame, distance: int = PIXEL_DISTANCE
) -> DataFrame:
    """Transitively cluster duplicate read pairs within `distance` of each other in x and y, excluding singletons."""
    locations = _filter_same_tile_duplicates(
        materialize(_extract_flow_cell_locations(tagged_reads, distance))
    )
    cells = materialize(_cells(locations))
    labels = connected_components(_find_cell_edges(cells, distance)).withColumnRenamed(
        "node", "cell"
    )

    def with_cluster(df: DataFrame) -> DataFrame:
        return df.join(labels, "cell", "left").withColumn(
            "cluster", coalesce("component", "cell")
        )

    clusters = (
        with_cluster(cells)
        .groupBy("cluster")
        .agg(F.min("name").alias("cluster_name"), F.sum("size").alias("cluster_size"))
        .filter("cluster_size > 1")
    )
    # Materialize the clusters so they get their own shuffle, which lets a skew join split very large clusters.
    members = with_cluster(locations).join(materialize(clusters), "cluster")
    return members.select("library_name", "read_name", "cluster_name", "cluster_size")
