"""Word-by-word extension of matched spans into maximal repeats."""

from collections.abc import Callable, Iterable, Iterator
from itertools import islice, takewhile
from operator import eq
from unicodedata import is_normalized, normalize

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from gridmart.llm.arrays import python_values, slice_batches
from gridmart.llm.corpus import with_text
from gridmart.llm.spans import merge_spans
from gridmart.llm.spellings import find_word_boundaries
from gridmart.operators.frames import alias_columns, union_all
from gridmart.operators.skew import salted_join
from gridmart.sources.storage import materialize

# Words compared on each side in the first pass. If all match, extension continues in the next.
_INITIAL_CONTEXT_WORDS = 40
_CONTEXT_GROWTH_FACTOR = 32
# Maximum number of source context words per side in one row or batch of rows.
_ROW_WORDS = 2**16
_SOURCE_FIELD = "source struct<doc_id: long, first: int, last: int>"
_CONTEXT_SCHEMA = f"{_SOURCE_FIELD}, before string, after string"
_EXTENDED_CHAIN_SCHEMA = (
    f"doc_id long, start long, end long, first int, last int, floor int, {_SOURCE_FIELD}, "
    "back boolean, ahead boolean, words int"
)
_SPAN_COLUMNS = ["doc_id", "start", "end", "first", "last"]


def normalised(text: str) -> str:
    return normalize("NFKC", text).casefold()


def find_maximal_repeats(
    matches: DataFrame, documents: DataFrame, min_words: int
) -> DataFrame:
    """Extend `matches` as far as possible and return the spans of at least `min_words` words.

    A match is a span (`doc_id`, `start`, `end`) covering words [`first`, `last`) of its document.
    Its `source` struct locates another occurrence of the same words. A match is extended while the
    words around both occurrences are equal, with no length limit. `back` and `ahead` are false if
    the next word in that direction is known to differ. No text is fetched when both are false.
    """
    can_extend = F.col("back") | F.col("ahead")
    reach = _INITIAL_CONTEXT_WORDS
    chains = materialize(_build_chains(matches), "chains")
    spans_by_pass = [chains.select(_SPAN_COLUMNS)]
    chains = chains.where(can_extend)
    while not chains.isEmpty():
        extended = _extend_chains(_build_comparisons(chains, documents, reach), reach)
        spans_by_pass[-1] = spans_by_pass[-1].union(extended.select(_SPAN_COLUMNS))
        if extended.where(can_extend).isEmpty():
            break
        chains = materialize(
            _close_covered_sides(
                _merge_overlapping_chains(extended), union_all(spans_by_pass)
            ).where(can_extend)
        )
        spans_by_pass.append(chains.select(_SPAN_COLUMNS))
        reach = min(reach * _CONTEXT_GROWTH_FACTOR, _ROW_WORDS)
    merged = union_all(
        merge_spans(spans, *_word_range_aggs()) for spans in spans_by_pass
    )
    return merged.where(F.col("last") - F.col("first") >= min_words).select(
        "doc_id", "start", "end"
    )


def _word_range_aggs() -> list[Column]:
    return alias_columns(first=F.min("first"), last=F.max("last"))


def _merge_aligned_spans(
    spans: DataFrame, offset: str, *extra_aggs: Column
) -> DataFrame:
    """Merge spans that are contiguous in both texts, so only their outer ends are extended."""
    shift = (F.col(offset) - F.col(f"source.{offset}")).alias("shift")
    alignment = F.struct("doc_id", F.col("source.doc_id").alias("source_id"), shift)
    # Break ties at either boundary in favour of a span that can still be extended.
    leftmost = 2 * F.col("start") - F.col("back").cast("long")
    rightmost = 2 * (F.shiftleft("end", 31) + F.col("source.last")) + F.col(
        "ahead"
    ).cast("long")
    source = alias_columns(
        doc_id=F.min("source.doc_id"),
        first=F.min("source.first"),
        last=F.max_by("source.last", rightmost),
    )
    boundary_aggs = alias_columns(
        source=F.struct(source),
        back=F.min_by("back", leftmost),
        ahead=F.max_by("ahead", rightmost),
    )
    merged = merge_spans(
        spans.withColumn("doc_id", alignment),
        *_word_range_aggs(),
        *boundary_aggs,
        *extra_aggs,
    )
    return merged.withColumn("doc_id", F.col("doc_id.doc_id"))


def _build_chains(matches: DataFrame) -> DataFrame:
    # A repeat within one document must not extend backward into its own source.
    floor = F.when(
        F.col("source.doc_id") == F.col("doc_id"), F.col("source.last")
    ).otherwise(0)
    return _merge_aligned_spans(matches, "start").withColumn("floor", floor)


def _merge_overlapping_chains(chains: DataFrame) -> DataFrame:
    """Merge aligned chains that overlap after extension, so no range is compared twice."""
    return _merge_aligned_spans(
        chains, "first", *alias_columns(floor=F.min("floor"), words=F.max("words"))
    )


def _close_covered_sides(chains: DataFrame, known_spans: DataFrame) -> DataFrame:
    """Stop extending a chain in any direction where `known_spans` cover the rest of the text."""
    chains = chains.where(F.col("back") | F.col("ahead"))
    merged = merge_spans(
        known_spans.join(chains, "doc_id", "left_semi"), *_word_range_aggs()
    )
    coverage_aggs = alias_columns(
        head_end=F.max(F.when(F.col("first") == 0, F.col("last")).otherwise(0)),
        tail_start=F.max("first"),
        tail_end=F.max("last"),
    )
    in_tail = (F.col("tail_end") == F.col("words")) & (
        F.col("last") >= F.col("tail_start")
    )
    extension_flags = alias_columns(
        back=F.col("back") & (F.col("first") > F.col("head_end")),
        ahead=F.col("ahead") & ~in_tail,
    )
    with_coverage = chains.join(merged.groupBy("doc_id").agg(*coverage_aggs), "doc_id")
    return with_coverage.select(*_SPAN_COLUMNS, "floor", "source", *extension_flags)


def _build_comparisons(
    chains: DataFrame, documents: DataFrame, reach: int
) -> DataFrame:
    """Join each document's `text` with the `sources` of its chains and their context words.

    Each source appears once per document, however often the document repeats it. A document with
    too many sources for one row is split across several.
    """
    chain = F.struct("start", "end", "first", "last", "floor")
    source_idx = F.row_number().over(Window.partitionBy("doc_id").orderBy("source")) - 1
    requests = materialize(
        chains.repartition("doc_id")
        .groupBy("doc_id", "source")
        .agg(F.collect_list(chain).alias("chains"))
        .withColumn("part", F.floor(source_idx / (_ROW_WORDS // reach))),
        "requests",
    )
    # Force a sort-merge join: repeated text compresses so well that Spark underestimates its size.
    contexts = _fetch_contexts(requests, documents, reach).hint("merge")
    sources = F.collect_list(F.struct("source", "before", "after", "chains")).alias(
        "sources"
    )
    doc_sources = (
        salted_join(requests, contexts, "source").groupBy("doc_id", "part").agg(sources)
    )
    texts = with_text(requests.select("doc_id").distinct(), documents)
    return texts.join(doc_sources.hint("merge"), "doc_id")


def _fetch_contexts(requests: DataFrame, documents: DataFrame, reach: int) -> DataFrame:
    """Fetch up to `reach` words `before` and `after` each distinct source."""

    def extract_contexts(text: str, sources: list[tuple]) -> Iterator[tuple]:
        words = text.split()
        for source in sources:
            _, first, last = source
            contexts = words[max(first - reach, 0) : first], words[last : last + reach]
            yield source, *map(" ".join, contexts)

    doc_sources = requests.groupBy("source.doc_id").agg(
        F.collect_set("source").alias("wanted")
    )
    texts = with_text(materialize(doc_sources, "sources").hint("merge"), documents)
    return _flat_map(
        texts.select("text", "wanted"),
        extract_contexts,
        _CONTEXT_SCHEMA,
        _ROW_WORDS // reach,
    )


def _extend_chains(comparisons: DataFrame, reach: int) -> DataFrame:
    """Extend chains over matching words. A side stays extendable if all `reach` words match."""

    def extend(doc_id: int, text: str, sources: list[tuple]) -> Iterator[tuple]:
        words, (_, boundaries) = _normalise_words(text), find_word_boundaries(text)
        offsets = [*boundaries[::2].tolist(), len(text)]
        for (source_id, source_first, source_last), before, after, chains in sources:
            before = _normalise_words(before)[::-1]
            after = _normalise_words(after)
            for start, end, first, last, floor in chains:
                num_before = _count_matching_words(
                    words, reversed(range(floor, first)), before
                )
                num_after = _count_matching_words(words, range(last, len(words)), after)
                first, last = first - num_before, last + num_after
                start = offsets[first] if num_before else start
                end = offsets[last] if num_after else end
                source = source_id, source_first - num_before, source_last + num_after
                extension_flags = num_before == reach, num_after == reach
                yield doc_id, start, end, first, last, floor, source, *extension_flags, len(
                    words
                )

    texts = comparisons.select("doc_id", "text", "sources")
    return materialize(
        _flat_map(
            texts, extend, _EXTENDED_CHAIN_SCHEMA, _ROW_WORDS // _INITIAL_CONTEXT_WORDS
        ),
        "grown",
    )


def _flat_map(
    df: DataFrame, func: Callable, schema_ddl: str, batch_size: int
) -> DataFrame:
    """Apply `func` to each row's values and emit the resulting tuples in batches of `batch_size`."""
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        input_rows = (
            row
            for batch in slice_batches(batches)
            for row in python_values(batch.to_struct_array())
        )
        output_rows = (result for row in input_rows for result in func(*row))
        while chunk := list(islice(output_rows, batch_size)):
            yield pa.record_batch(
                list(map(pa.array, zip(*chunk), schema.types)), schema=schema
            )

    return df.mapInArrow(process_batches, schema_ddl)


def _normalise_words(text: str) -> list[str]:
    if is_normalized("NFKC", text):
        return text.casefold().split()
    return list(map(normalised, text.split()))


def _count_matching_words(
    words: list[str], places: Iterable[int], context_words: Iterable[str]
) -> int:
    return sum(takewhile(bool, map(eq, context_words, map(words.__getitem__, places))))
