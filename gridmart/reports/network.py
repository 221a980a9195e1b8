"""Supply network reports: feeder dependencies and outage propagation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmart.operators.frames import alias_columns
from gridmart.operators.joins import asof_join
from gridmart.operators.paths import find_roots, trace_paths
from gridmart.operators.skew import lookup_join
from gridmart.sources.storage import materialize
from gridmart.warehouse.model import FACT_OUTAGES
from gridmart.warehouse.star import StarSchema

CASCADE_WINDOW_SECONDS = 15 * 60


def supply_paths(feeders: DataFrame) -> DataFrame:
    """Find each feeder's grid supply point and count its downstream feeders and customers.

    An unregistered upstream feeder is treated as null and ends the path.
    """
    edges = feeders.select("feeder_id", "upstream_feeder_id", "customers_connected")
    parent_lookup = feeders.selectExpr(
        "feeder_id AS upstream_feeder_id", "feeder_id AS parent"
    )
    nodes = lookup_join(edges, parent_lookup, "upstream_feeder_id", "left").select(
        "parent",
        *alias_columns(
            node=F.col("feeder_id"), weight=F.coalesce("customers_connected", F.lit(0))
        ),
    )
    return trace_paths(nodes).select(
        alias_columns(
            feeder_id=F.col("node"),
            source_feeder_id=F.col("root"),
            hops=F.col("depth").cast("int"),
            in_loop=F.col("in_loop"),
            dependent_feeders=F.col("dependents"),
            dependent_customers=F.col("dependent_weight"),
        )
    )


def outage_cascades(
    star: StarSchema, feeders: DataFrame, within_seconds: int = CASCADE_WINDOW_SECONDS
) -> DataFrame:
    """Find each outage's upstream trigger and the root outage of its cascade.

    The trigger is the latest outage on the upstream feeder that started strictly earlier, by at
    most `within_seconds`. This ordering keeps cascades acyclic even if the network has cycles.
    """
    facts = star.table(FACT_OUTAGES).select("outage_id", "feeder_id", "start_datetime")
    outages = materialize(facts, "outages")
    triggers = materialize(
        _find_trigger_links(outages, feeders, within_seconds), "triggers"
    )
    roots = find_roots(triggers)
    descendant_counts = materialize(
        roots.groupBy("root").agg(F.count("*").alias("knock_ons")), "cascades"
    )
    outages_with_roots = (
        outages.select(F.col("outage_id").alias("node"))
        .join(triggers, "node", "left")
        .join(roots, "node", "left")
        .withColumn("root", F.coalesce("root", "node"))
    )
    return lookup_join(outages_with_roots, descendant_counts, "root", "left").select(
        alias_columns(
            outage_id=F.col("node"),
            trigger_outage_id=F.col("parent"),
            root_outage_id=F.col("root"),
            depth=F.coalesce("depth", F.lit(0)),
            cascade_size=F.coalesce("knock_ons", F.lit(0)) + 1,
        )
    )


def _find_trigger_links(
    outages: DataFrame, feeders: DataFrame, within_seconds: int
) -> DataFrame:
    """Return (`node`, `parent`) edges from each cascading outage to its trigger."""
    feeders_with_upstream = feeders.filter(
        F.col("upstream_feeder_id") != F.col("feeder_id")
    )
    edges = feeders_with_upstream.select("feeder_id", "upstream_feeder_id")
    upstream_faults = outages.groupBy(
        alias_columns(
            upstream_feeder_id=F.col("feeder_id"), fault_start=F.col("start_datetime")
        )
    ).agg(F.min("outage_id").alias("parent"))
    matched = asof_join(
        lookup_join(outages, edges, "feeder_id"),
        upstream_faults,
        ["upstream_feeder_id"],
        "start_datetime",
        "fault_start",
        strictly_earlier=True,
        within_seconds=within_seconds,
    )
    return matched.filter(F.isnotnull("parent")).select(
        F.col("outage_id").alias("node"), "parent"
    )
