"""Queries that run each corpus operator with production settings on a full table in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from orderloom.llm import (
    chunked_bpe,
    grading,
    jaccard,
    mixing,
    neighbors,
    outliers,
    pseudonyms,
    token_files,
    warc,
)
from orderloom.llm.settings import (
    BYTE_TOKENIZER,
    END_ID,
    WORD_TOKENIZER,
    get_pseudonym_key,
)
from orderloom.llm.tokenizer import get_tokenizer_path
from orderloom.sinks.scratch import scratch_folder
from orderloom.sources.tables import load_table


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbors by inner product for every 20th embedding, excluding itself."""
    vectors = load_table(spark, data_dir, "embeddings")
    return neighbors.find_nearest_neighbors(
        vectors.where("vec_id % 20 = 0"), vectors, k=20
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, then read them back and audit the payloads."""
    output_dir = scratch_folder(spark, "archives")
    warc.write_archives(load_table(spark, data_dir, "pages"), output_dir)
    return warc.audit_payloads(warc.read_archives(output_dir))


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one shuffled epoch, weighting each source by the square root of its size."""
    return mixing.mix_sources(load_table(spark, data_dir, "documents"))


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonymize numeric identifiers, dates and email addresses in all documents."""
    return pseudonyms.pseudonymize(
        load_table(spark, data_dir, "documents"), get_pseudonym_key(spark)
    )


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and read back the corpus as token files, returning each document's offset, token count and checksum."""
    output_dir = scratch_folder(spark, "token_ids")
    docs = load_table(spark, data_dir, "documents")
    token_files.write_token_files(
        docs, output_dir, get_tokenizer_path(WORD_TOKENIZER), END_ID
    )
    return token_files.read_token_files(output_dir).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def text_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's word, symbol and repetition counts, and flag outliers by language and source."""
    return outliers.flag_outlier_documents(load_table(spark, data_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates, linking documents whose five-word shingles have at least 80% Jaccard similarity."""
    return jaccard.find_similarity_groups(load_table(spark, data_dir, "documents"))


def graded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a grader on the labels, then predict each document's expected grade and probability of being clean."""
    docs = load_table(spark, data_dir, "documents")
    grader = grading.train_grader(
        docs, grading.labels_to_grades(load_table(spark, data_dir, "labels"))
    )
    return grading.with_grades(docs, grader).select(
        "doc_id", "expected_grade", "tail_probability", "kept"
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning SHA-256 digests of the token ids and the decoded text."""
    docs = load_table(spark, data_dir, "documents")
    return chunked_bpe.encode_documents(
        docs, get_tokenizer_path(BYTE_TOKENIZER), with_decoded=True
    ).selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )
