"""Helpers for starting streaming queries and deduplicating redelivered rows."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gridmart.functions.dates import add_seconds
from gridmart.operators.joins import broadcast_if_small
from gridmart.session import cached
from gridmart.sources.storage import ROW_NUMBER, materialize, passing_folder

# Maximum input size per micro-batch when processing a backlog.
MAX_BATCH_BYTES = 64 * 2**30


def start(
    stream: DataFrame,
    folder: str,
    handler: Callable[[DataFrame, int], None],
    trigger_interval: str | None,
    output_mode: str = "append",
    hold: Callable[[DataFrame], AbstractContextManager[DataFrame]] = cached,
) -> StreamingQuery:
    """Start a query that calls `handler(batch, batch_number)` for each non-empty micro-batch.

    With a `trigger_interval` such as '1 minute', the query runs indefinitely. Otherwise it stops
    after processing the available data. Checkpoints are stored under `folder`, and an interrupted
    batch is replayed with the same number. `hold` persists each batch while the handler runs.
    """

    def process_batch(batch: DataFrame, batch_number: int) -> None:
        with hold(batch) as persisted_batch:
            # count() consumes the whole batch, which a stateful query needs to commit its state.
            if persisted_batch.count():
                handler(persisted_batch, batch_number)

    return (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", f"{folder}/_checkpoint")
        .trigger(
            **(
                {"processingTime": trigger_interval}
                if trigger_interval
                else {"availableNow": True}
            )
        )
        .foreachBatch(process_batch)
        .start()
    )


@contextmanager
def numbered_copy(batch: DataFrame) -> Iterator[DataFrame]:
    """Materialize a batch as a compressed staging table with a `ROW_NUMBER`, deleted on exit.

    Unlike caching, this does not compete with sorts for memory, regardless of batch size.
    """
    numbered_batch = batch.withColumn(ROW_NUMBER, F.monotonically_increasing_id())
    with passing_folder(batch.sparkSession) as temp_dir:
        yield materialize(numbered_batch, "batch", compact=True, within=temp_dir)


def batch_id(batch_number: int) -> str:
    return f"stream-{batch_number}"


def build_arrival_time_filter(batch: DataFrame, margin_seconds: int = 0) -> Column:
    """Build a filter for the batch's `received_at` range, widened by `margin_seconds` at each end.

    Duplicates share an arrival time, so this lets Parquet skip nearly all of a long history.
    """
    bound_exprs = (
        F.min("received_at").cast("string"),
        F.max("received_at").cast("string"),
    )
    min_time, max_time = (
        F.lit(bound).cast("timestamp_ntz") for bound in batch.agg(*bound_exprs).first()
    )
    return F.col("received_at").between(
        add_seconds(min_time, -margin_seconds), add_seconds(max_time, margin_seconds)
    )


def deduplicate_new_rows(
    df: DataFrame, existing: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the distinct rows of `df` whose keys are not in `existing`."""
    return df.distinct().join(
        broadcast_if_small(existing.select(*keys)), list(keys), "left_anti"
    )
