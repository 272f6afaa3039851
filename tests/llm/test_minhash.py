import itertools
import random

import pytest
from pyspark.sql import functions as F

from playshelf.functions.arrow import create_local_df
from playshelf.llm import minhash
from playshelf.llm.corpus import DOCUMENTS_SCHEMA
from playshelf.llm.minhash import (
    MinHashSettings,
    drop_near_duplicates,
    find_near_duplicates,
)
from tests.llm.made_up import (
    EDGE_CASE_ROWS,
    generate_text,
    compute_component_labels,
    make_text_df,
    words_of,
)


def _shingles(text: str) -> set[tuple]:
    words = words_of(text.encode().lower().decode())
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def _replace_random_words(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = str(rng.random())
    return " ".join(words)


def _make_near_duplicate_texts() -> list[str]:
    """Generate near-duplicates around the threshold, a chain of small edits, many exact duplicates and short texts."""
    rng = random.Random(1)
    base_texts = [generate_text(rng, n_words) for n_words in (60, 100, 100, 150, 250)]
    texts = [
        _replace_random_words(rng, base, rng.randint(0, 3))
        for base in base_texts
        for _ in range(25)
    ]
    texts += itertools.accumulate(
        range(12),
        lambda text, _: _replace_random_words(rng, text, 1),
        initial=generate_text(rng, 80),
    )
    texts += [base_texts[0]] * 80 + [generate_text(rng, 40) for _ in range(20)]
    texts += ["A b", "a\n\tB ", "a b c", "É", "é", "x " * 90, "x " * 6]
    exactly_at_threshold = [
        " ".join(f"w{i}" for i in range(n_words)) for n_words in (21, 24)
    ]
    return rng.sample(texts + exactly_at_threshold, len(texts) + 2)


@pytest.mark.parametrize(
    "by_tiles_alone", [False, True], ids=["leaders first", "small tiles alone"]
)
def test_connected_components_match_brute_force(spark, monkeypatch, by_tiles_alone):
    if by_tiles_alone:
        monkeypatch.setattr(
            minhash,
            "_links_to_leaders",
            lambda *_: create_local_df(spark, [], "a bigint, b bigint"),
        )
    texts = _make_near_duplicate_texts()
    shingles = list(map(_shingles, texts))
    pairs = itertools.combinations(range(len(shingles)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if 100 * len(shingles[a] & shingles[b]) >= 85 * len(shingles[a] | shingles[b])
    ]
    roots = compute_component_labels(range(len(shingles)), edges)

    actual = find_near_duplicates(
        make_text_df(spark, enumerate(texts)),
        MinHashSettings(0.85, block_shingles=1500),
    ).collect()
    assert sorted(actual) == [
        (doc_id, len(shingles[doc_id]), root, doc_id == root)
        for doc_id, root in roots.items()
    ]


def test_tensoring_uses_far_fewer_half_keys_than_hash_tables():
    m = MinHashSettings(0.85).n_half_keys
    assert (m, m * (m - 1) // 2) == (20, 190) and MinHashSettings(
        0.8
    ).n_half_keys > m > MinHashSettings(1).n_half_keys == 2


def test_handles_edge_cases_long_texts_and_column_collisions(spark):
    prefix = generate_text(random.Random(2), 150_000)
    rng = random.Random(3)
    texts = {
        1: f"{prefix} {generate_text(rng, 60_000)}",
        2: f"{prefix} {generate_text(rng, 60_000)}",
        5: "ONE two three",
        904: "other",
    }
    rows = [
        *EDGE_CASE_ROWS,
        *(
            (doc_id, text, "aa", "web", 0)
            for doc_id, text in [*texts.items(), (3, texts[1] + " end")]
        ),
    ]
    docs = create_local_df(spark, rows, DOCUMENTS_SCHEMA).withColumns(
        dict.fromkeys(["kept", "row_key", "count"], F.lit("x"))
    )

    actual = (
        find_near_duplicates(docs)
        .drop("n_shingles")
        .orderBy("doc_id", "component_id")
        .collect()
    )
    assert actual == [
        *[
            (None, None, True),
            (None, 5, False),
            (1, 1, True),
            (2, 2, True),
            (3, 1, False),
        ],
        *[(doc_id, doc_id, True) for doc_id in (5, 901, 902, 903, 904, 904, 904)],
    ]
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    deduped_ids = [
        row.doc_id for row in deduped_df.drop("text").orderBy("doc_id").collect()
    ]
    assert deduped_ids == [None, 1, 2, 5, 901, 902, 903, 904, 904]


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(make_text_df(spark, [])).collect() == []
