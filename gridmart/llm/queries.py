"""Queries that run the corpus operators with production settings on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmart.llm.chat import format_conversations
from gridmart.llm.corpus import lower_ascii, read
from gridmart.llm.decontamination import find_contamination
from gridmart.llm.exact_dedup import group_exact_duplicates
from gridmart.llm.html_text import extract_main_text
from gridmart.llm.licenses import LicenseIndex
from gridmart.llm.line_dedup import remove_repeated_lines
from gridmart.llm.near_dedup import cluster_near_duplicates
from gridmart.llm.packing import chunk_documents, pack_chunks
from gridmart.llm.suffix_dedup import remove_repeated_strings
from gridmart.llm.tokens import get_tokenizer_path
from gridmart.llm.toxicity import fit_toxicity, is_held_out, score_toxicity

EXACT_DUPLICATES_SQL = """
WITH folded AS (
    SELECT doc_id, translate(
        coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents)
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = max(doc_id) OVER copies AS kept, sha256(text) AS text_sha256
FROM folded
WINDOW copies AS (PARTITION BY text)
"""


def build_checksummed_chunks(docs: DataFrame) -> DataFrame:
    """Split documents into chunks, each with its token ids and their CRC-32 checksum."""
    chunks = chunk_documents(docs, get_tokenizer_path())
    checksum = F.crc32("ids").alias("ids_crc32")
    return chunks.select("doc_id", "start", "length", checksum, "doc_tokens", "ids")


def build_packing_manifest(docs: DataFrame) -> DataFrame:
    """Return each chunk's position in the training sequences, with a checksum instead of ids."""
    return pack_chunks(build_checksummed_chunks(docs).drop("ids"))


def group_case_insensitive_duplicates(docs: DataFrame) -> DataFrame:
    """Group texts that are identical ignoring ASCII case, keeping the highest id per group."""
    return group_exact_duplicates(docs, normalise=lower_ascii, keep=F.max)


def fit_and_score_toxicity(
    docs: DataFrame, labelled_docs: DataFrame, labels: DataFrame
) -> DataFrame:
    """Score `docs` with a model trained on `labelled_docs`, excluding the holdout set."""
    scored = score_toxicity(
        docs, fit_toxicity(labelled_docs, labels.filter(~is_held_out()))
    )
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack all documents into sequences of 1024 tokens."""
    return build_packing_manifest(read(spark, sf_dir, "documents"))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document for toxicity."""
    docs = read(spark, sf_dir, "documents")
    return fit_and_score_toxicity(docs, docs, read(spark, sf_dir, "labels"))


def repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate lines, and matching passages of 20 or more words, keeping first occurrences."""
    return remove_repeated_lines(
        read(spark, sf_dir, "documents"), min_words=20, fold_words=50
    )


def license_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Label each document with the licences it mentions."""
    return LicenseIndex(read(spark, sf_dir, "documents")).summary()


def exact_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Map each document to the one kept from its group of exact duplicates, ignoring ASCII case."""
    return group_case_insensitive_duplicates(read(spark, sf_dir, "documents"))


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List the benchmark items that each document quotes."""
    return find_contamination(
        read(spark, sf_dir, "documents"), read(spark, sf_dir, "benchmark")
    )


def repeated_strings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove duplicated 400-byte substrings and return per-document statistics and a checksum."""
    return remove_repeated_strings(read(spark, sf_dir, "documents")).select(
        "doc_id",
        (F.length("text") + F.col("n_removed")).alias("n_bytes"),
        "n_removed",
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("text", 256).alias("kept_sha256"),
    )


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster."""
    return cluster_near_duplicates(read(spark, sf_dir, "documents"))


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(
        read(spark, sf_dir, "pages").select("page_id", "url", "html")
    )


def chat_transcripts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Format each conversation as a transcript with its loss mask."""
    return format_conversations(read(spark, sf_dir, "conversations"))
