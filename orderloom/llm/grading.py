"""An ordinal quality classifier over hashed text features that selects documents by predicted probability."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, when, xxhash64

from orderloom.llm import ordinal
from orderloom.llm.arrays import (
    unflatten_lists,
    distinct,
    flatten_bytes,
    flat_lists,
    hash_strings,
    offsets_to_parent_indices,
    find_run_offsets,
    splitmix64,
)
from orderloom.llm.columns import make_unique_column_name, sanitize_text
from orderloom.llm.ordinal import OrdinalModel, SparseRows
from orderloom.llm.words import hash_shingles, split_words
from orderloom.llm.workers import map_batches, prepare_workers

TOXIC, JUNK, CLEAN = 0, 1, 2

# A word's prefix is also a feature, so the model generalizes to its other inflections.
_STEM_LETTERS = 5
# With fewer hash slots, one of the many rare words in a long text would often collide with a toxic word.
_SLOT_BITS = 31
_N_SLOTS = 1 << _SLOT_BITS
# A metric produces one feature for each threshold it exceeds, so its effect can saturate.
_RATIO_THRESHOLDS = (0.02, 0.05, 0.1, 0.2, 0.35, 0.5, 0.7, 0.9)
_LENGTH_THRESHOLDS = (0, 5, 10, 20, 50, 100, 300, 1000, 3000)
# Non-letter character classes used in word shape features.
_CHARACTER_CLASSES = (string.digits, ".,;:", "!?", "\"'()[]{}-", "#$%&*+/<=>@\\^_`|~")


def labels_to_grades(labels_df: DataFrame) -> DataFrame:
    """Map the ``quality`` and ``toxic`` flags of each ``doc_id`` to a ``grade``; null if a required flag is missing."""
    non_toxic_grade = when(col("quality") == 0, JUNK).when(col("quality") == 1, CLEAN)
    grade = when(col("toxic") == 1, TOXIC).when(col("toxic") == 0, non_toxic_grade)
    return labels_df.select("doc_id", grade.alias("grade"))


def train_grader(
    docs_df: DataFrame,
    ratings_df: DataFrame,
    max_examples: int = 10_000,
    penalties_only: bool = True,
    min_gain: float = 1.0,
    ridge: float = 0.1,
) -> OrdinalModel:
    """Fit a model on ``docs_df`` (``doc_id``, ``text``) joined to ``ratings_df`` (``doc_id``, numeric ``grade``).

    At most ``max_examples`` rated documents are sampled by a hash of their ids. Features are extracted on the
    executors and the model is fitted on the driver. Null grades and ids are ignored, ratings are deduplicated,
    and null text is treated as empty. With no training examples, the model has no grades.

    ``penalties_only`` learns only signals of low quality, so a text cannot offset a defect by being long.
    Disable it for ratings that words can raise, such as educational value.
    """
    rated_df = (
        ratings_df.selectExpr("doc_id", "double(grade) AS grade")
        .dropna()
        .distinct()
        .join(docs_df, "doc_id", "semi")
    )
    sampled_df = rated_df.orderBy(xxhash64("doc_id"), "grade").limit(max_examples)
    examples_df = docs_df.select("doc_id", sanitize_text()).join(
        broadcast(sampled_df), "doc_id"
    )
    examples_df = examples_df.groupBy("doc_id", "grade").agg(
        F.min("text").alias("text")
    )

    def featurize_batch(doc_ids: pa.Array, grades: pa.Array, texts: pa.Array):
        features = extract_hashed_features(texts)
        return doc_ids, grades, unflatten_lists(features.slots, features.edges)

    schema = "doc_id long, grade double, slots array<int>"
    sample = map_batches(examples_df, featurize_batch, schema).toArrow()
    sample = sample.sort_by([("doc_id", "ascending"), ("grade", "ascending")])
    features = SparseRows(*flat_lists(sample["slots"]))
    return ordinal.fit(
        features, sample["grade"].to_numpy(), min_gain, ridge, penalties_only
    )


def with_grades(
    docs_df: DataFrame,
    model: OrdinalModel,
    min_grade: float = CLEAN,
    min_probability: float = 0.5,
) -> DataFrame:
    """Add or replace ``expected_grade``, ``tail_probability`` (``P(grade >= min_grade)``) and ``kept``.

    A document is kept if it contains a word and its tail probability is at least ``min_probability``. Null text
    is treated as empty. A model with no grades returns null scores and keeps every text that contains a word.
    """
    prepare_workers(docs_df.sparkSession)
    output_columns = ["expected_grade", "tail_probability", "kept"]

    @arrow_udf("expected_grade double, tail_probability double, kept boolean")
    def predict_batch(texts: pa.Array) -> pa.Array:
        features = extract_hashed_features(texts)
        grades = model.grades
        has_words = np.diff(features.edges) > 0
        if not len(grades):
            return pa.StructArray.from_arrays(
                [*[pa.nulls(len(texts), pa.float64())] * 2, has_words], output_columns
            )
        probs = model.chances(features)
        tail_probs = probs[:, grades >= min_grade].sum(axis=1)
        return pa.StructArray.from_arrays(
            [probs @ grades, tail_probs, has_words & (tail_probs >= min_probability)],
            output_columns,
        )

    # The UDF is marked nondeterministic only to stop Spark evaluating it twice when filtering on the prediction.
    prediction_col = make_unique_column_name(docs_df, "_verdict")
    scored_df = docs_df.withColumn(
        prediction_col, predict_batch.asNondeterministic()(sanitize_text())
    )
    return scored_df.withColumns(
        {name: col(prediction_col)[name] for name in output_columns}
    ).drop(prediction_col)


def extract_hashed_features(texts: pa.Array) -> SparseRows:
    """Extract word, stem, length, word shape ratio and repetition features from each full text.

    Word features are binary, because a single toxic word matters regardless of text length.
    """
    words = split_words(texts)
    text_indices = offsets_to_parent_indices(words.edges)
    n_words = np.diff(words.edges)
    normalized = pc.utf8_lower(pc.utf8_trim(words.vocabulary, string.punctuation))
    word_hashes, stem_hashes = (
        hash_strings(terms)[words.codes]
        for terms in (normalized, pc.utf8_slice_codeunits(normalized, 0, _STEM_LETTERS))
    )
    features = [
        _pack_keys(text_indices, word_hashes),
        _pack_keys(text_indices, stem_hashes),
    ]

    shape_keys = np.sort(
        _pack_keys(text_indices, _hash_word_shapes(words.vocabulary)[words.codes])
    )
    run_offsets = find_run_offsets(shape_keys)
    shape_keys = shape_keys[run_offsets[:-1]]
    features += _encode_threshold_features(
        shape_keys,
        np.diff(run_offsets) / n_words[shape_keys >> _SLOT_BITS],
        _RATIO_THRESHOLDS,
    )

    text_keys = np.arange(len(texts)) << _SLOT_BITS
    features += _encode_threshold_features(text_keys, n_words, _LENGTH_THRESHOLDS)
    trigram_hashes, offsets = hash_shingles(word_hashes, words.edges, 3)
    # Count consecutive duplicate words, and duplicate trigrams anywhere in the text.
    for slot, keys in enumerate(
        [
            _pack_keys(text_indices, word_hashes, 40),
            np.sort(_pack_keys(offsets_to_parent_indices(offsets), trigram_hashes, 40)),
        ],
        1,
    ):
        n_repeats = np.bincount(
            keys[1:][keys[1:] == keys[:-1]] >> 40, minlength=len(texts)
        )
        features += _encode_threshold_features(
            text_keys + slot, n_repeats / np.maximum(n_words, 1), _RATIO_THRESHOLDS
        )

    feature_keys = distinct(np.concatenate(features))
    offsets = np.append(np.searchsorted(feature_keys, text_keys), len(feature_keys))
    return SparseRows((feature_keys % _N_SLOTS).astype(np.int32), offsets)


def _pack_keys(
    text_indices: np.ndarray, hashes: np.ndarray, bits: int = _SLOT_BITS
) -> np.ndarray:
    """Pack a text index and the top ``bits`` bits of a hash into one integer."""
    return text_indices << bits | (hashes >> np.uint64(64 - bits)).astype(np.int64)


def _encode_threshold_features(
    keys: np.ndarray, values: np.ndarray, thresholds: tuple
) -> list[np.ndarray]:
    keys_by_threshold = (keys[values > threshold] for threshold in thresholds)
    return [
        _pack_keys(
            active_keys >> _SLOT_BITS, splitmix64(active_keys % _N_SLOTS << 8 | i)
        )
        for i, active_keys in enumerate(keys_by_threshold)
    ]


def _hash_word_shapes(words: pa.Array) -> np.ndarray:
    """Hash each word's case and the classes of its first and last characters."""
    class_by_byte = np.zeros(256, np.int64)
    for class_id, characters in enumerate(_CHARACTER_CLASSES, 1):
        class_by_byte[list(characters.encode())] = class_id
    data, offsets = flatten_bytes(words)
    is_upper, is_lower = (
        predicate(words).to_numpy(zero_copy_only=False)
        for predicate in (pc.utf8_is_upper, pc.utf8_is_lower)
    )
    return splitmix64(
        class_by_byte[data[offsets[:-1]]] << 16
        | class_by_byte[data[offsets[1:] - 1]] << 8
        | 2 * is_upper
        | is_lower
    )
