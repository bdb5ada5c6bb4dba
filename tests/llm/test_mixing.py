"""Tests for Poisson source mixing, checked against a reference inverse CDF."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import length, lit, xxhash64

from orderloom.llm import queries
from orderloom.llm.mixing import mix_sources
from tests.llm.support import DOCUMENTS_SCHEMA, documents, with_conflicting_columns
from tests.support import get_final_plan, table


def corpus(spark, **source_sizes: int):
    sources = [source for source, n_docs in source_sizes.items() for _ in range(n_docs)]
    return table(
        spark,
        DOCUMENTS_SCHEMA,
        [(n, "text", "en", source, 4) for n, source in enumerate(sources)],
    )


def inverse_poisson(rate: float, probability: float) -> int:
    count, cdf = 0, 0.0
    while (
        cdf := cdf + math.exp(count * math.log(rate) - rate - math.lgamma(count + 1))
    ) <= probability:
        count += 1
    return count


def test_copy_counts_match_inverse_poisson_cdf_at_low_and_high_rates(
    spark, as_on_a_cluster
):
    docs = corpus(spark, hot=9000, small=998, tiny=2, unwanted=2000)
    rates = {"hot": 3000 / 9000, "small": 6000 / 998, "tiny": 3000 / 2}
    mixed = mix_sources(
        docs, {"hot": 1, "small": 2, "tiny": 1, "absent": 5}, seed=7
    ).toArrow()

    hashes = (
        docs.where("source <> 'unwanted'")
        .select("doc_id", "source", xxhash64(lit(7), "doc_id"))
        .collect()
    )
    expected = [
        (doc_id, copy_index)
        for doc_id, source, doc_hash in hashes
        for copy_index in range(
            inverse_poisson(rates[source], (doc_hash % 2**64 >> 11) / 2**53)
        )
    ]
    assert (
        sorted(zip(mixed["doc_id"].to_pylist(), mixed["copy"].to_pylist(), strict=True))
        == expected
    )
    assert Counter(mixed["source"].to_pylist()) == pytest.approx(
        {"hot": 3000, "small": 6000, "tiny": 3000}, rel=0.06
    )


def test_output_is_globally_shuffled_and_independent_of_partitioning(
    spark, as_on_a_cluster
):
    docs = corpus(spark, large=3600, small=400)
    mixed = mix_sources(docs, epochs=2).toArrow()
    assert mixed == mix_sources(docs.repartition(7), epochs=2).toArrow()
    assert mixed["doc_id"] != mix_sources(docs, epochs=2, seed=1).toArrow()["doc_id"]
    assert mixed["shuffle_key"].to_pylist() == sorted(mixed["shuffle_key"].to_pylist())
    assert mixed.num_rows == pytest.approx(8000, rel=0.04)
    for chunk in np.array_split(mixed["source"].to_numpy(), 4):
        assert np.mean(chunk == "small") == pytest.approx(20 / (60 + 20), abs=0.04)


def test_handles_nulls_duplicates_long_texts_and_conflicting_columns(spark):
    long_doc = (1, "x" * 1_000_000, None, None, None)
    docs = table(
        spark,
        DOCUMENTS_SCHEMA,
        [
            long_doc,
            long_doc,
            (None, None, "en", None, 0),
            (2, None, "en", "void", None),
        ],
    )
    docs = with_conflicting_columns(
        docs, "copy", "rate", "size", "_law", "_run", "_source"
    )
    mixed_df = mix_sources(docs, epochs=9)
    assert mixed_df.columns == [*docs.columns, "shuffle_key"]
    rows = mixed_df.withColumn("text", length("text")).collect()
    assert {(row.doc_id, row.text, row.rate, row["_run"]) for row in rows} == {
        (1, 1_000_000, "mine", "mine"),
        (None, None, "mine", "mine"),
    }
    assert set(Counter(row.copy for row in rows if row.doc_id == 1).values()) == {2}


def test_handles_empty_input_and_non_positive_weights(spark):
    assert mix_sources(documents(spark, [])).count() == 0
    assert mix_sources(documents(spark, ["a"]), {"web": 0}).count() == 0
    with pytest.raises(ValueError, match="weights"):
        mix_sources(documents(spark, ["a"]), {"web": -1})


def test_query_uses_one_shuffle_and_no_python_udfs(spark, data_dirs):
    plan = get_final_plan(queries.mixed_sources(spark, data_dirs["sample"]))
    assert plan.count(" Exchange ") == plan.count("rangepartitioning") == 1
    assert "Python" not in plan and "Arrow" not in plan
