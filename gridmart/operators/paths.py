"""Following parent links to any depth, by pointer doubling.

In every pass each node learns where its current target points, so the distance it has covered
doubles: a chain of a million links takes twenty passes. A pass keeps one row per node and is
written to the shared folder, so plans stay short and a lost executor costs at most one pass.
"""

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from gridmart.operators.frames import alias_columns, union_all
from gridmart.operators.joins import broadcast_if_small
from gridmart.operators.skew import lookup_join
from gridmart.sources.storage import materialize


def find_roots(links: DataFrame) -> DataFrame:
    """The `root` and `depth` of every `node` in (`node`, `parent`) links that have no loop.

    Roots have no link and get no row. A node leaves the search as soon as it has found its root.
    """
    searching = links.select(
        "node", F.col("parent").alias("root"), F.lit(1).alias("depth")
    )
    found = []
    while True:
        known = union_all([searching.withColumn("is_open", F.lit(True)), *found])
        onward = known.select(
            F.col("node").alias("root"),
            F.struct("root", "depth", "is_open").alias("onward"),
        )
        advanced = lookup_join(searching, onward, "root", "left").select(
            "node",
            F.coalesce("onward.root", "root").alias("root"),
            (F.col("depth") + F.coalesce("onward.depth", F.lit(0))).alias("depth"),
            F.coalesce("onward.is_open", F.lit(False)).alias("is_open"),
        )
        advanced, progress = _checkpoint_with_counts(
            advanced, still_open=F.count_if("is_open")
        )
        found.append(advanced.filter(~F.col("is_open")))
        if not progress["still_open"]:
            return union_all(found).drop("is_open")
        searching = advanced.filter("is_open").drop("is_open")


def trace_paths(nodes: DataFrame) -> DataFrame:
    """Follow (`node`, `parent`, `weight`) rows upward, and add up what hangs below each node.

    A parent is null or a node. Returns per node the `root` at which its path ends, the `depth`
    below it, and whether the path runs `in_loop` instead. `dependents` and `dependent_weight`
    cover every node whose path includes this one, itself too, each once.
    """
    # After k passes: `target` is 2^k links up, or null past the root; `last` and `depth` say how
    # far the path was followed; `lowest` is its smallest node; the totals reach 2^k levels down.
    state = nodes.select(
        "node",
        *alias_columns(
            target=F.col("parent"),
            last=F.coalesce("parent", "node"),
            depth=F.isnotnull("parent").cast("long"),
            lowest=F.col("node"),
            dependents=F.lit(1).cast("long"),
            dependent_weight=F.col("weight").cast("long"),
            weight=F.col("weight").cast("long"),
        ),
    )
    state = materialize(state, "paths")
    targeted_before = None
    while True:
        state, counts = _checkpoint_with_counts(
            _double_pointers(state),
            searching=F.count("target"),
            targeted=F.count_if("is_targeted"),
            relabelled=F.count_if("is_relabelled"),
        )
        # Once the set of targets stops shrinking, it is exactly the nodes that lie on loops.
        only_loops_left = counts["targeted"] == targeted_before
        if not counts["searching"] or (only_loops_left and not counts["relabelled"]):
            return _with_cycle_totals(state)
        targeted_before = counts["targeted"]


def _double_pointers(state: DataFrame) -> DataFrame:
    onward = state.select(
        F.col("node").alias("target"),
        F.struct("target", "last", "depth", "lowest").alias("onward"),
    )
    from_below = (
        state.filter(F.isnotnull("target"))
        .groupBy(F.col("target").alias("node"))
        .agg(
            F.sum("dependents").alias("more"),
            F.sum("dependent_weight").alias("more_weight"),
        )
    )
    # Finished nodes look up themselves, as a null key would send them all to one task.
    has_target = F.isnotnull("own_target")
    aimed = {"own_target": F.col("target"), "target": F.coalesce("target", "node")}
    advanced = lookup_join(state.withColumns(aimed), onward, "target")
    return advanced.join(from_below, "node", "left").select(
        "node",
        "onward.target",
        "onward.last",
        "weight",
        *alias_columns(
            depth=F.col("depth")
            + F.when(has_target, F.col("onward.depth")).otherwise(0),
            lowest=F.least("lowest", "onward.lowest"),
            dependents=F.col("dependents") + F.coalesce("more", F.lit(0)),
            dependent_weight=F.col("dependent_weight")
            + F.coalesce("more_weight", F.lit(0)),
            is_targeted=F.isnotnull("more"),
            is_relabelled=F.col("onward.lowest") < F.col("lowest"),
        ),
    )


def _with_cycle_totals(state: DataFrame) -> DataFrame:
    """A node on a loop is on the path of all that leads into the loop, named by its lowest node."""
    in_loop = F.isnotnull("target")
    on_loop = state.filter(in_loop & F.col("is_targeted")).select("node", "lowest")
    loop_totals = (
        state.filter(in_loop)
        .groupBy(F.col("target").alias("node"))
        .agg(F.count("*").alias("size"), F.sum("weight").alias("weight"))
        .join(on_loop, "node")
        .groupBy("lowest")
        .agg(F.sum("size").alias("loop_size"), F.sum("weight").alias("loop_weight"))
    )
    loops = on_loop.join(
        broadcast_if_small(materialize(loop_totals, "loops")), "lowest"
    )
    return state.join(loops, "node", "left").select(
        "node",
        *alias_columns(
            root=F.when(~in_loop, F.col("last")),
            depth=F.when(~in_loop, F.col("depth")),
            in_loop=in_loop,
            dependents=F.coalesce("loop_size", "dependents"),
            dependent_weight=F.coalesce("loop_weight", "dependent_weight"),
        ),
    )


def _checkpoint_with_counts(
    state: DataFrame, **counts: Column
) -> tuple[DataFrame, dict[str, int]]:
    """Write a pass out, and take the counts that decide on the next one from the same job."""
    progress = Observation()
    return (
        materialize(state.observe(progress, *alias_columns(**counts)), "paths"),
        progress.get,
    )
