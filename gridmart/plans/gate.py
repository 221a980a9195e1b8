"""All-or-nothing ingestion: each delivery is either staged or rejected in full."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmart.functions.logic import null_to_false
from gridmart.operators.frames import union_all
from gridmart.operators.joins import broadcast_if_small
from gridmart.session import map_concurrently
from gridmart.warehouse.model import Fact
from gridmart.warehouse.star import REASON, StarSchema

DELIVERY_KEY = ("dataset", "sender", "received_on")


def stage_deliveries(
    star: StarSchema, clean_dfs: Mapping[Fact, DataFrame], staging_dir: str
) -> DataFrame:
    """Validate all deliveries, stage the accepted ones and return the validation results.

    A delivery is the set of rows from one sender for one dataset on one day. It is rejected if any
    row violates a column or uniqueness constraint. Rows with an unknown date or sender are
    excluded from all deliveries. Each dataset is staged to a subdirectory of `staging_dir` in a
    single write, so it is never partially staged. `staging_dir` must be new, because staged rows
    are never overwritten.
    """
    validated_dfs = {
        fact: _validate_delivery_rows(star, fact, reports)
        for fact, reports in clean_dfs.items()
    }
    results_df = union_all(_verdicts(fact, df) for fact, df in validated_dfs.items())
    results_df.write.parquet(f"{staging_dir}/verdicts")
    stored_results_df = star.spark.read.schema(results_df.schema).parquet(
        f"{staging_dir}/verdicts"
    )
    rejected_keys_df = broadcast_if_small(
        stored_results_df.filter(~F.col("accepted")).select(*DELIVERY_KEY)
    )

    def stage_accepted_rows(fact: Fact) -> None:
        accepted_df = validated_dfs[fact].join(
            rejected_keys_df, list(DELIVERY_KEY), "left_anti"
        )
        accepted_df.select(clean_dfs[fact].columns).write.parquet(
            f"{staging_dir}/{fact.feed.name}"
        )

    map_concurrently(star.spark, stage_accepted_rows, validated_dfs)
    return stored_results_df


def _validate_delivery_rows(
    star: StarSchema, fact: Fact, clean_df: DataFrame
) -> DataFrame:
    is_unmatched = F.col(REASON).isin(
        [link.reject_as for link in fact.links if link.reject_as]
    )
    key_exprs = (
        F.lit(fact.feed.name),
        F.col(fact.sender.source),
        F.to_date("received_at"),
    )
    return (
        star.screen(fact, clean_df)
        .filter(~null_to_false(is_unmatched))
        .withColumns(dict(zip(DELIVERY_KEY, key_exprs)))
    )


def _verdicts(fact: Fact, validated_df: DataFrame) -> DataFrame:
    row_count = F.count("*")
    invalid_count = F.count(REASON)
    if fact.unique:
        validated_df = validated_df.groupBy(*DELIVERY_KEY, fact.unique).agg(
            row_count.alias("size"),
            F.when(row_count > 1, row_count).otherwise(invalid_count).alias("faulty"),
        )
        row_count = F.sum("size")
        invalid_count = F.sum("faulty")
    return validated_df.groupBy(*DELIVERY_KEY).agg(
        row_count.alias("row_count"),
        invalid_count.alias("bad_rows"),
        (invalid_count == 0).alias("accepted"),
    )
