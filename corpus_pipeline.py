"""Build a shuffled training dataset of token ids from raw documents. Part of ``orderloom.llm``.

Each stage takes a Spark session, the output of the previous stage, and the directory of the raw tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from orderloom.llm import chunked_bpe, grading, jaccard, mixing, pseudonyms
from orderloom.llm.settings import BYTE_TOKENIZER, get_pseudonym_key
from orderloom.llm.tokenizer import get_tokenizer_path
from orderloom.sinks.scratch import scratch_folder, scratch_scope
from orderloom.sources.tables import load_table

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_clean(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the labels and drop the documents it flags as low quality or toxic."""
    classifier = grading.train_grader(
        docs, grading.labels_to_grades(load_table(spark, sf_dir, "labels"))
    )
    return grading.with_grades(docs, classifier).where("kept").select(*DOCUMENT_COLUMNS)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest id in each group."""
    return jaccard.drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def pseudonymize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pseudonymize PII and recompute ``n_chars``, since spelled-out dates can change length."""
    pseudonymized = pseudonyms.pseudonymize(docs, get_pseudonym_key(spark))
    return pseudonymized.withColumn("n_chars", length("text").cast("long")).select(
        *DOCUMENT_COLUMNS
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample one shuffled epoch, upweighting small sources. Repeated documents keep their original id."""
    return mixing.mix_sources(docs).select(*DOCUMENT_COLUMNS)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row and return ``doc_id``, ``n_tokens`` and the packed token ``ids``."""
    return chunked_bpe.encode_documents(docs, get_tokenizer_path(BYTE_TOKENIZER))


STAGES = [
    ("quality_classifier", keep_clean),
    ("near_duplicates", deduplicate),
    ("pseudonyms", pseudonymize),
    ("source_mixing", mix),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``. Each output stays in shared scratch storage until the next is written."""
    docs = load_table(spark, sf_dir, "documents")
    previous_dir = None
    for name, stage in STAGES:
        output_dir = scratch_folder(spark, name)
        with scratch_scope(spark):
            stage(spark, docs, sf_dir).write.parquet(str(output_dir))
        if previous_dir:
            previous_dir.remove()
        docs = spark.read.parquet(str(output_dir))
        previous_dir = output_dir
    return docs
