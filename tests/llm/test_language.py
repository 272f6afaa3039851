import itertools
import random
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from playshelf.functions.arrow import create_local_df
from playshelf.llm.corpus import DOCUMENTS_SCHEMA
from playshelf.llm.crf import ChainCrf, Chains
from playshelf.llm.language import (
    fit_language_model,
    identify_languages,
    filter_by_language_score,
)
from playshelf.llm.queries import document_languages
from tests.llm.made_up import EDGE_CASE_ROWS, SYLLABLES, generate_text, make_text_df


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [
        (i, generate_text(rng, 80, lang), lang, "web", 0)
        for i, lang in enumerate([*SYLLABLES] * 40)
    ]
    return fit_language_model(
        create_local_df(spark, rows + EDGE_CASE_ROWS, DOCUMENTS_SCHEMA)
    )


def test_posteriors_match_brute_force_enumeration():
    rng = np.random.default_rng(1)
    lengths = [1, 7, 2, 6, 1, 5, 7, 3]
    crf = ChainCrf(rng.normal(0, 2, (3, 5)), rng.normal(0, 2, (3, 3)))
    chains = [rng.integers(5, size=length) for length in lengths]
    expected = []
    for words in chains:
        totals = np.zeros((len(words), 3))
        for labels in map(np.array, itertools.product(range(3), repeat=len(words))):
            score = (
                crf.weights[labels, words].sum()
                + crf.transitions[labels[:-1], labels[1:]].sum()
            )
            totals[range(len(words)), labels] += np.exp(score)
        expected.extend(totals / totals.sum(axis=1, keepdims=True))
    is_first = np.concatenate([np.arange(length) == 0 for length in lengths])
    actual = crf.posteriors(
        Chains(np.concatenate(chains), is_first, np.arange(5), np.arange(6))
    )
    np.testing.assert_allclose(actual, expected, rtol=1e-9)


def test_learned_transitions_favor_same_language(model):
    transitions = model.crf.transitions
    assert model.languages == ["aa", "bb", "cc"]
    assert np.diag(transitions).min() > transitions[~np.eye(3, dtype=bool)].max() + 1


def test_splits_code_switched_text_into_language_spans(spark, model):
    rng = random.Random(2)
    text = f"{generate_text(rng, 30, 'bb')} 1234 {generate_text(rng, 10, 'cc').upper()},\n{generate_text(rng, 10, 'aa')}"
    prediction = identify_languages(make_text_df(spark, [(1, text)]), model).first()
    assert prediction.lang_spans == [("bb", 0, 29), ("cc", 31, 40), ("aa", 41, 50)]
    assert (prediction.lang_pred, prediction.score) == (
        "bb",
        pytest.approx(0.6, abs=0.02),
    )


def test_long_text_is_not_truncated(spark, model):
    text = (
        generate_text(random.Random(3), 1000, "aa") * 200
        + generate_text(random.Random(4), 1000, "cc") * 300
    )
    prediction = (
        identify_languages(make_text_df(spark, [(1, text)]), model).drop("text").first()
    )
    assert (prediction.lang_pred, prediction.score) == (
        "cc",
        pytest.approx(0.6, abs=0.01),
    )


def test_handles_edge_cases_and_column_collisions(spark, model):
    rows = [*EDGE_CASE_ROWS, (7, "12 + 3 = ?", "aa", "web", 10)]
    docs = create_local_df(spark, rows, DOCUMENTS_SCHEMA).withColumn(
        "score", F.lit("x")
    )
    predictions = (
        identify_languages(docs, model)
        .select("text", "lang_pred", "score", "lang_spans")
        .collect()
    )
    assert len(predictions) == 8
    for text, *prediction in predictions:
        assert (prediction == ["und", 0, []]) == (not any(map(str.isalpha, text or "")))
    assert identify_languages(docs.limit(0), model).collect() == []


def test_filter_keeps_only_documents_with_dominant_language(spark, model):
    rng = random.Random(5)
    mixed_text = " ".join(generate_text(rng, 20, lang) for lang in SYLLABLES)
    rows = [
        (1, generate_text(rng, 20, "bb"), None, "own"),
        (2, mixed_text, "aa", "own"),
        (3, "4 5", "aa", "own"),
        (4, *[None] * 3),
    ]
    docs = create_local_df(
        spark, rows, "doc_id bigint, text string, lang string, lang_pred string"
    )
    assert filter_by_language_score(docs, model).collect() == [
        (1, rows[0][1], "bb", "own")
    ]


@pytest.mark.parametrize(
    "rows", [[], [(1, "no label", None, "web", 8), (2, "123", "aa", "web", 3)]]
)
def test_predicts_undetermined_without_labeled_words(spark, rows):
    docs = create_local_df(spark, rows, DOCUMENTS_SCHEMA)
    predictions = identify_languages(docs, fit_language_model(docs)).collect()
    assert [row.lang_pred for row in predictions] == ["und"] * len(rows)


def test_classifies_held_out_documents_without_label_leakage(
    spark, sample_dir, tmp_path
):
    documents = pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    true_labels = {
        row["doc_id"]: row["lang"]
        for row in documents
        if zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0
    }
    relabeled = [
        row | {"lang": "leaked"} if row["doc_id"] in true_labels else row
        for row in documents
    ]
    pq.write_table(pa.Table.from_pylist(relabeled), tmp_path / "documents.parquet")

    predictions = document_languages(spark, str(tmp_path)).collect()
    assert {row.doc_id for row in predictions if row.held_out} == true_labels.keys()
    assert all(row.lang_pred != "leaked" and 0 <= row.score <= 1 for row in predictions)
    assert (
        np.mean(
            [
                row.lang_pred == true_labels[row.doc_id]
                for row in predictions
                if row.held_out
            ]
        )
        >= 0.98
    )
