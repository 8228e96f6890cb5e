"""Connected components, for grouping rows that are transitively linked by shared attributes.

Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected component
analysis", 2020). Each iteration merges every node into its lowest-ranked neighbour under a new
random ordering, which shrinks even a path graph by a constant factor. Each task contracts its local
edges first, so most graphs converge in very few iterations. Every iteration is staged, which keeps
query plans short and limits recomputation after an executor failure to one iteration.
"""

from functools import partial

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartferry.operators import component_tasks
from chartferry.operators.columns import map_columns
from chartferry.operators.skew import spread_join
from chartferry.scratch import stage

# Pickle by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(component_tasks)


def build_star_edges(df: DataFrame) -> DataFrame:
    """Build edges connecting the ``node`` values of rows that match on all other columns.

    Each node links only to the minimum node in its group, so a group of n produces n - 1 edges
    instead of all pairs. Rows containing a null never match.
    """
    keys = [name for name in df.columns if name != "node"]
    non_null = df.dropna()
    hubs = non_null.groupBy(*keys).agg(
        F.min("node").alias("other"), F.max("node").alias("last")
    )
    joined = spread_join(non_null, hubs.filter("other < last"), keys)
    return joined.filter("node != other").select("node", "other").distinct()


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component`` (the minimum node id) and component ``size``.

    ``edges`` must have two non-null bigint columns, and every endpoint must be in ``nodes``.
    """
    parent_maps: list[DataFrame] = []
    while not parent_maps or not edges.isEmpty():
        parents, contracted = _contract(edges, seed=len(parent_maps))
        parent_maps.append(parents)
        edges = stage(contracted)

    roots = parent_maps.pop()
    for parent_map in reversed(parent_maps):
        joined = spread_join(
            parent_map, roots.toDF("parent", "later"), "parent", "left"
        )
        roots = stage(map_columns(joined, "node", parent=F.coalesce("later", "parent")))

    sizes = roots.groupBy("parent").agg(
        F.min("node").alias("lowest"), F.count("*").alias("size")
    )
    return map_columns(
        nodes.join(spread_join(roots, sizes, "parent"), "node", "left"),
        *nodes.columns,
        component=F.coalesce("lowest", "node"),
        size=F.coalesce("size", F.lit(1)),
    )


def _contract(edges: DataFrame, seed: int) -> tuple[DataFrame, DataFrame]:
    """Contract the graph once, returning each node's ``parent`` and the edges between parents."""
    find_local_roots = partial(component_tasks.local_roots, seed)
    star_edges = stage(
        edges.mapInArrow(find_local_roots, "node bigint, root bigint, rank bigint")
    )
    parents = stage(
        star_edges.groupBy("node").agg(F.min_by("root", "rank").alias("parent"))
    )
    root_edges = star_edges.join(parents, "node").select("root", "parent").distinct()
    parent_edges = spread_join(
        root_edges, parents.toDF("root", "other"), "root", keys_like=star_edges
    )
    canonical_edges = parent_edges.selectExpr(
        "least(parent, other) AS low", "greatest(parent, other) AS high"
    )
    return parents, canonical_edges.filter("low != high").distinct()
