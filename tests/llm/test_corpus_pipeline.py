"""Test the pipeline end to end on a synthetic corpus that exercises every stage."""

from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from orderloom.llm.settings import BYTE_TOKENIZER, PSEUDONYM_KEY_SETTING
from orderloom.llm.tokenizer import get_tokenizer_path
from orderloom.session import temporary_settings
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    generate_text,
    records,
    with_conflicting_columns,
)
from tests.support import table

LABELS_SCHEMA = "doc_id long, quality int, toxic int"


@pytest.fixture
def run(spark, tmp_path):
    def run_pipeline(docs: list[tuple], labels: list[tuple]) -> list[dict]:
        docs_df = with_conflicting_columns(
            table(spark, DOCUMENTS_SCHEMA, docs), "kept", "copy", "component_id", "ids"
        )
        docs_df.write.parquet(str(tmp_path / "documents.parquet"))
        table(spark, LABELS_SCHEMA, labels).write.parquet(
            str(tmp_path / "labels.parquet")
        )
        with temporary_settings(spark, {PSEUDONYM_KEY_SETTING: "made-up key"}):
            return records(corpus_pipeline.run(spark, str(tmp_path)))

    return run_pipeline


def test_applies_every_stage(run):
    # The card number is fake, and "grobnik" is a made-up toxic term.
    clean = [f"{generate_text(seed, 80)} 4111 1111 1111 1111" for seed in range(400)]
    low_quality = [
        generate_text(seed, 80).replace(" ", "### ") for seed in range(400, 440)
    ]
    toxic = [f"{generate_text(seed, 80)} grobnik" for seed in range(440, 480)]
    texts = [
        *clean,
        *(f"{text} 4111 1111 1111 1111" for text in low_quality + toxic),
        None,
        "",
    ]
    texts += [*clean[:30], *(f"Also {text}" for text in clean[30:60])]
    docs = [
        (doc_id, text, None, None if doc_id % 10 else "rare", None)
        for doc_id, text in enumerate(texts)
    ]
    labels = [
        (doc_id, int(not 400 <= doc_id < 440), int(doc_id >= 440))
        for doc_id in range(0, 480, 2)
    ]

    actual = run(docs, labels)
    tokenizer = Tokenizer.from_file(get_tokenizer_path(BYTE_TOKENIZER))
    decoded = {
        row["doc_id"]: tokenizer.decode(np.frombuffer(row["ids"], "<u4").tolist())
        for row in actual
    }
    assert max(decoded) < len(clean)
    assert all(text[:-19] == clean[doc_id][:-19] for doc_id, text in decoded.items())
    (pseudonym,) = {text[-19:] for text in decoded.values()}
    assert pseudonym != clean[0][-19:]
    assert Counter(row["doc_id"] % 10 == 0 for row in actual) == pytest.approx(
        {True: 100, False: 300}, rel=0.25
    )


def test_handles_empty_input(run):
    assert run([], []) == []


def test_stages_handle_nulls_duplicates_and_long_text_and_return_document_columns(
    spark, tmp_path
):
    long_doc = (1, generate_text(1, 100_000), "en", "web", 5)
    rows = [
        long_doc,
        long_doc,
        (None, None, None, None, None),
        (2, "", None, None, None),
        (3, None, "en", "web", 0),
    ]
    docs_df = with_conflicting_columns(
        table(spark, DOCUMENTS_SCHEMA, rows),
        "kept",
        "copy",
        "component_id",
        "n_pseudonyms",
    )
    table(spark, LABELS_SCHEMA, [(1, None, None)]).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    with pytest.warns(UserWarning, match="public key"):
        results = [
            stage(spark, docs_df, str(tmp_path)).toArrow()
            for _, stage in corpus_pipeline.STAGES
        ]
    assert all(result.column_names == docs_df.columns[:5] for result in results[:-1])
    assert [results[stage].num_rows for stage in (0, 1, 2, 4)] == [2, 4, 5, 5]
