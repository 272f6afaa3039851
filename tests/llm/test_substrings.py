import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from playshelf.functions.arrow import create_local_df
from playshelf.llm.corpus import DOCUMENTS_SCHEMA
from playshelf.llm.recompression import window_symbols
from playshelf.llm.substrings import remove_duplicate_passages
from tests.llm.made_up import EDGE_CASE_ROWS, generate_text, make_text_df, words_of


@pytest.mark.parametrize("n_distinct_words", [1, 2, 3, 1000])
@pytest.mark.parametrize(
    ("window", "reach"), [(1, 1), (6, 6), (12, 6), (50, 25), (50, 50)]
)
def test_identical_windows_get_same_symbol_regardless_of_context(
    n_distinct_words, window, reach
):
    rng = np.random.default_rng(window)
    vocab = rng.integers(2**64, size=n_distinct_words, dtype=np.uint64)
    source, seen = rng.choice(vocab, 120), {}
    for start in rng.integers(60, size=40):
        words = np.concatenate(
            [
                rng.choice(vocab, start % 9),
                source[start : start + 60],
                rng.choice(vocab, start % 7),
            ]
        )
        for i, (symbol, pos) in enumerate(
            zip(*window_symbols(words, window, reach), strict=True)
        ):
            assert 0 <= pos - i < window
            assert seen.setdefault(
                words[i : i + window].tobytes(), (symbol, pos - i)
            ) == (symbol, pos - i)


def test_adjacent_windows_share_symbols():
    words = np.random.default_rng(1).integers(2**64, size=20_000, dtype=np.uint64)
    assert len(np.unique(window_symbols(words, 50, 25)[0])) < len(words) / 10


@pytest.mark.parametrize("window", [4, 50])
def test_passage_deduplication_matches_brute_force(spark, window):
    rng = random.Random(window)
    sources = [
        generate_text(rng, 400).split(),
        ["a"] * 200,
        ["a", "b"] * 100,
        rng.choices("ab", k=400),
    ]

    def sample_passage() -> str:
        start = rng.randrange(100)
        length = rng.choice([window - 1, window, window + 1, 3 * window])
        return rng.choice([" ", "\n", " \t"]).join(
            rng.choice(sources)[start : start + length]
        )

    texts = [
        " ".join(
            rng.choice([sample_passage(), generate_text(rng, 3, "bb")])
            for _ in range(5)
        )
        for _ in range(150)
    ]
    actual = sorted(
        remove_duplicate_passages(
            make_text_df(spark, enumerate(texts)), window
        ).collect()
    )
    seen = set()
    for row, words in zip(actual, map(words_of, texts), strict=True):
        windows = [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]
        duplicate_starts = [
            start for start, passage in enumerate(windows) if passage in seen
        ]
        removed_positions = {
            start + offset for start in duplicate_starts for offset in range(window)
        }
        seen.update(windows)
        assert (row.n_words, row.n_removed) == (len(words), len(removed_positions))
        assert words_of(row.text) == [
            word for pos, word in enumerate(words) if pos not in removed_positions
        ]
        assert [pos for span in row.removed_spans for pos in range(*span)] == sorted(
            removed_positions
        )


def test_handles_edge_cases_long_text_and_column_collisions(spark):
    long_text = " ".join(map(str, range(300_000)))
    texts = [(1, f"{long_text} a b c"), (2, "Keep\n\nthis:  a\tb c\nand this ")]
    texts += [
        (950, "one two three"),
        (951, "twice the same"),
        (2, "same id, other text"),
    ]
    rows = [
        *EDGE_CASE_ROWS,
        *((doc_id, text, "aa", "web", 0) for doc_id, text in texts),
    ]
    docs = create_local_df(spark, rows, DOCUMENTS_SCHEMA).withColumns(
        dict.fromkeys(["n_words", "text_hash"], F.lit("x"))
    )
    actual = (
        remove_duplicate_passages(docs, 3)
        .select("doc_id", "text", "n_removed", "text_hash")
        .collect()
    )
    changed = {texts[1][1]: ("Keep\n\nthis:  and this ", 3)}
    expected = [
        (doc_id, *(("", 3) if doc_id == 951 else changed.get(text, (text, 0))), "x")
        for doc_id, text, *_ in rows
    ]
    assert sorted(map(tuple, actual), key=repr) == sorted(expected, key=repr)


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_passages(make_text_df(spark, [])).collect() == []
