import random
from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline
from playshelf.functions.arrow import create_local_df
from playshelf.llm.corpus import DOCUMENTS_SCHEMA
from playshelf.storage.scratch import stage
from tests.llm.made_up import EDGE_CASE_ROWS, generate_text, words_of


def test_each_stage_processes_previous_stage_output(spark):
    rng = random.Random(1)
    clean_rows = [
        (i, generate_text(rng, 100, lang), lang, f"source {i % 3}", 0)
        for i, lang in enumerate(["aa", "bb"] * 30)
    ]
    injected_rows = [
        (60, "1 2 3 ### 4", "aa", "source 0", 0),
        (61, clean_rows[0][1], "aa", "source 1", 0),
        (62, clean_rows[1][1] + " pf", "bb", "source 2", 0),
        # The email address is synthetic test data.
        (63, generate_text(rng, 100) + " jo@example.org", "aa", "source 0", 0),
        (64, generate_text(rng, 40_000), "aa", "source 0", 0),
    ]
    extra_cols = dict.fromkeys(
        ["score", "kept", "pii_spans", "size", "length"], F.lit("x")
    )
    docs = input_df = create_local_df(
        spark, clean_rows + injected_rows + EDGE_CASE_ROWS, DOCUMENTS_SCHEMA
    ).withColumns(extra_cols)
    results = []
    for _, transform in corpus_pipeline.STAGES:
        assert docs.dtypes == input_df.dtypes
        docs = stage(transform(spark, docs, "unused"))
        results.append(docs.collect())
    filtered, deduped, masked, mixed, chunks = results

    def count_ids(rows) -> Counter:
        return Counter(row.doc_id for row in rows)

    assert set(range(60)) <= set(count_ids(filtered)) and not {60, 901, 902, 903} & set(
        count_ids(filtered)
    )
    assert count_ids(filtered) - count_ids(deduped) == {61: 1, 62: 1, 904: 1}
    expected = {
        row.doc_id: row.text.replace("jo@example.org", "<EMAIL>") for row in deduped
    }
    assert {row.doc_id: row.text for row in masked} == expected and all(
        row.n_chars == len(row.text) for row in masked
    )
    assert set(mixed) <= set(masked) and max(count_ids(mixed).values()) == 2
    assert (
        sum(len(words_of(row.text)) for row in mixed if row.source == "source 1")
        == 2 * 20 * 100
    )
    assert count_ids(chunk for chunk in chunks if chunk.piece == 0) == count_ids(mixed)


def test_empty_corpus_returns_no_chunks(spark, tmp_path):
    create_local_df(spark, [], DOCUMENTS_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    chunks_df = corpus_pipeline.run(spark, str(tmp_path))
    assert chunks_df.columns == [
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
    ]
    assert chunks_df.collect() == []
