"""Connected components by hooking and pointer jumping."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmart.llm.joins import broadcast_or_salted_join
from gridmart.sources.storage import materialize


def find_connected_components(
    edges: DataFrame, roots: DataFrame | None = None
) -> DataFrame:
    """Return a materialized mapping from `node` to `root`, the smallest id in its component.

    `edges` has the columns `node` and `other`. Pass a previous result as `roots` to update it
    incrementally. Root nodes have no row of their own. Each iteration hooks every node to its
    smallest neighbour and contracts the trees, so the number of iterations is logarithmic.
    """
    while not (edges := materialize(_contract_edges(edges, roots))).isEmpty():
        new_roots = _compress_paths(
            edges.groupBy("node").agg(F.min("other").alias("root"))
        )
        if roots is not None:
            new_roots = materialize(
                map_to_roots(roots, "root", new_roots).unionByName(new_roots)
            )
        roots = new_roots
    return edges.toDF("node", "root") if roots is None else roots


def map_to_roots(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    """Replace the ids in `column` with their roots."""
    joined = broadcast_or_salted_join(
        df, roots.selectExpr(f"node AS {column}", "root AS _root"), column, "left"
    )
    return joined.withColumn(column, F.coalesce("_root", column)).select(df.columns)


def _contract_edges(edges: DataFrame, roots: DataFrame | None) -> DataFrame:
    if roots is not None:
        edges = map_to_roots(map_to_roots(edges, "node", roots), "other", roots)
    endpoints = F.greatest("node", "other").alias("node"), F.least(
        "node", "other"
    ).alias("other")
    return edges.filter(F.col("node") != F.col("other")).select(*endpoints).distinct()


def _compress_paths(parents: DataFrame) -> DataFrame:
    parents = materialize(parents)
    while not broadcast_or_salted_join(
        parents, parents.selectExpr("node AS root"), "root", "left_semi"
    ).isEmpty():
        parents = materialize(map_to_roots(parents, "root", parents))
    return parents
