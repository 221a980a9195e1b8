"""Extend the date dimension and backfill reports quarantined for out-of-range dates."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmart import domain
from gridmart.functions.logic import null_to_false
from gridmart.operators.frames import union_all
from gridmart.session import map_concurrently
from gridmart.sources.batches import BATCH_ID, collect_batch_ids
from gridmart.warehouse import model
from gridmart.warehouse.star import REASON
from gridmart.warehouse.store import RECOVERY_BATCH_MARKER, Warehouse


def extend_calendar(
    warehouse: Warehouse, last_day: date, first_day: date = domain.CALENDAR_START
) -> DataFrame:
    """Add missing dates through `last_day` and reprocess the quarantined reports for those dates.

    Returns the number of facts recovered by this extension, per dataset and day. The operation is
    idempotent and leaves existing facts and keys unchanged.
    """
    warehouse.add_days(first_day, last_day)
    suffix = f"{RECOVERY_BATCH_MARKER}{first_day}.{last_day}"
    map_concurrently(
        warehouse.spark,
        lambda fact: _recover_quarantined_reports(
            warehouse, fact, first_day, last_day, suffix
        ),
        model.FACTS,
    )
    recovered_df = union_all(
        warehouse.table(fact)
        .filter(F.col(BATCH_ID).endswith(suffix))
        .select(F.lit(fact.feed.name).alias("dataset"), "date_key")
        for fact in model.FACTS
    )
    return (
        recovered_df.groupBy("dataset", "date_key")
        .agg(F.count("*").alias("facts_added"))
        .join(warehouse.members(model.DIM_DATE), "date_key")
        .select("dataset", "date_key", "full_date", "facts_added")
    )


def _recover_quarantined_reports(
    warehouse: Warehouse, fact: model.Fact, first_day: date, last_day: date, suffix: str
) -> None:
    """Move reports that now pass validation from quarantine to the fact table.

    Facts are written first, under a deterministic batch ID. If the job fails before the
    quarantine is updated, a rerun overwrites those facts instead of duplicating them.
    """
    quarantine = warehouse.rejects(fact)
    for table in (warehouse.stored(fact), quarantine):
        table.finish_moves()
    in_date_range = F.to_date(fact.date.source).between(str(first_day), str(last_day))
    is_retryable = null_to_false((F.col(REASON) == fact.date.reject_as) & in_date_range)
    source_batch_ids = collect_batch_ids(quarantine.read().filter(is_retryable))
    if not source_batch_ids:
        return
    recovery_batch_ids = [batch_id + suffix for batch_id in source_batch_ids]
    quarantined_df = quarantine.read().filter(F.col(BATCH_ID).isin(source_batch_ids))
    retry_df = quarantined_df.filter(is_retryable).drop(REASON)
    validated_df = warehouse.judge(
        fact, retry_df, warehouse.kept(fact, recovery_batch_ids)
    )
    recovery_df = validated_df.withColumn(BATCH_ID, F.concat(BATCH_ID, F.lit(suffix)))
    warehouse.store_facts(fact, recovery_df, recovery_batch_ids)
    quarantine.replace(
        union_all(
            [
                quarantined_df.filter(~is_retryable),
                validated_df.filter(F.isnotnull(REASON)),
            ]
        ),
        source_batch_ids,
    )
