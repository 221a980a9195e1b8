"""Pack tokenised documents into training sequences using Karmarkar-Karp multiway partitioning."""

import math
from collections.abc import Iterator, Sequence
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gridmart.llm.arrays import lengths_to_offsets, lengths_to_run_ids, slice_batches
from gridmart.llm.corpus import get_document_texts
from gridmart.llm.tokens import Encoder
from gridmart.sources.storage import materialize

SEQUENCE_TOKENS = 1024
_CHUNK_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"


def chunk_documents(
    docs: DataFrame,
    tokenizer_path: str | Path,
    capacity: int = SEQUENCE_TOKENS,
    eos_id: int = 0,
) -> DataFrame:
    """Tokenise each document, append `eos_id`, and split it into chunks that fit in a sequence.

    Returns `doc_id`, `start`, `length`, `doc_tokens` and `ids` (little-endian uint32). A null or
    empty text yields one chunk containing only `eos_id`, and long texts are never truncated.
    Irregular document ids and extra columns follow the package conventions. The tokenizer file
    is read on the driver and broadcast, so executors don't need access to it.
    """
    tokenizer_json = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text("utf-8")
    )

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(tokenizer_json.value)
        for batch in slice_batches(batches):
            rows = []
            for doc_id, text in zip(
                batch["doc_id"].to_pylist(), batch["text"].to_pylist()
            ):
                ids = np.array([*encoder.encode(text), eos_id], "<u4")
                start = 0
                for length in compute_chunk_lengths(len(ids), capacity):
                    rows.append(
                        (
                            doc_id,
                            start,
                            length,
                            len(ids),
                            ids[start:][:length].tobytes(),
                        )
                    )
                    start += length
            column_names = ["doc_id", "start", "length", "doc_tokens", "ids"]
            yield pa.record_batch(list(map(pa.array, zip(*rows))), column_names)

    return get_document_texts(docs).mapInArrow(chunk_batches, _CHUNK_SCHEMA)


def compute_chunk_lengths(num_tokens: int, capacity: int) -> list[int]:
    """Split a token count into full chunks, a half chunk if enough is left, and the remainder.

    Half chunks pair up exactly, and Karmarkar-Karp balances short remainders far better than
    long ones.
    """
    num_full, remainder = divmod(num_tokens, capacity)
    half = capacity // 2 if remainder > capacity // 2 else 0
    return [capacity] * num_full + [
        length for length in (half, remainder - half) if length
    ]


def pack_chunks(
    chunks: DataFrame, capacity: int = SEQUENCE_TOKENS, pieces_per_group: int = 2048
) -> DataFrame:
    """Assign each chunk a `sequence_id` and an `offset`, filling sequences contiguously from 0.

    `chunks` must have `doc_id`, `start` and `length`. Other columns pass through, but existing
    `sequence_id` and `offset` columns are replaced. Chunks are hash-partitioned into groups of
    about `pieces_per_group`, so long documents and large sources don't cause skew, and each group
    is packed independently. Ties on length are broken by `doc_id` and `start`, so the result
    doesn't depend on the input partitioning.
    """
    chunks = materialize(chunks.drop("sequence_id", "offset"))
    num_groups = max(1, math.ceil(chunks.count() / pieces_per_group))

    def pack_group(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        group = group.sort_by([("doc_id", "ascending"), ("start", "ascending")])
        bins = pack_bins(group["length"].to_pylist(), capacity)
        group = group.take([item for bin_items in bins for item in bin_items])
        sizes = np.array([len(bin_items) for bin_items in bins])
        bin_ids = lengths_to_run_ids(sizes)
        starts = lengths_to_offsets(group["length"].to_numpy())[:-1]
        group = group.append_column(
            "sequence_id", pa.array(bin_ids * num_groups + key[0].as_py())
        )
        return group.append_column(
            "offset", pa.array(starts - starts[lengths_to_offsets(sizes)[bin_ids]])
        )

    schema = (
        StructType([*chunks.schema]).add("sequence_id", "long").add("offset", "long")
    )
    return chunks.groupBy(
        F.pmod(F.xxhash64("doc_id", "start"), num_groups)
    ).applyInArrow(pack_group, schema)


def build_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Return one row per sequence with its `ids` and the `boundaries` attention must not cross."""
    sorted_chunks = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return packed_chunks.groupBy("sequence_id").agg(
        F.aggregate(
            sorted_chunks["ids"], F.lit(b""), lambda acc, x: F.concat(acc, x)
        ).alias("ids"),
        sorted_chunks["offset"].alias("boundaries"),
    )


def pack_bins(lengths: Sequence[int], capacity: int) -> list[tuple[int, ...]]:
    """Pack items into balanced bins, adding bins until none exceeds `capacity`."""
    if max(lengths) > capacity:
        raise ValueError(
            f"A piece of {max(lengths)} tokens can't fit a sequence of {capacity}."
        )
    full_bins = [(item,) for item, length in enumerate(lengths) if length == capacity]
    items = {item: length for item, length in enumerate(lengths) if length < capacity}
    num_bins = max(1, math.ceil(sum(items.values()) / capacity))
    while True:
        bins = karmarkar_karp(items, num_bins)
        overflow = sum(load - capacity for load, _ in bins if load > capacity)
        if not overflow:
            return full_bins + [members for _, members in bins]
        num_bins += max(math.ceil(overflow / capacity), num_bins // 500)


def karmarkar_karp(
    items: dict[int, int], num_bins: int
) -> list[tuple[int, tuple[int, ...]]]:
    """Partition items into at most `num_bins` balanced bins, returned as (load, items) pairs.

    Each item starts as its own partial partition. The two partials with the largest load spread
    are merged, pairing the heaviest bins with the lightest, until one remains. A partial is a
    heap of only its non-empty bins, so the cost of a merge scales with the smaller side.
    """
    partials = [(-size, item, size, [(size, (item,))]) for item, size in items.items()]
    heapify(partials)
    while len(partials) > 1:
        _, tiebreaker, max_load, bins = heappop(partials)
        _, _, other_max_load, other_bins = heappop(partials)
        if len(bins) < len(other_bins):
            bins, other_bins = other_bins, bins
        num_empty = num_bins - len(bins)
        lightest = [
            (0, ()) if rank < num_empty else heappop(bins)
            for rank in range(len(other_bins))
        ]
        for (load, members), (other_load, other_members) in zip(
            lightest, sorted(other_bins, reverse=True)
        ):
            heappush(bins, (load + other_load, members + other_members))
            max_load = max(max_load, other_max_load, load + other_load)
        spread = max_load - (bins[0][0] if len(bins) == num_bins else 0)
        heappush(partials, (-spread, tiebreaker, max_load, bins))
    return partials[0][3] if partials else []
