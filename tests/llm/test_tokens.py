import json
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

from playshelf.functions.arrow import create_local_df
from playshelf.llm.corpus import DOCUMENTS_SCHEMA
from playshelf.llm.queries import token_counts
from playshelf.llm.tokens import DEFAULT_TOKENIZER, Encoder, Vocabulary, count_tokens
from tests.llm.made_up import EDGE_CASE_ROWS

_EDGE_CASE_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\xa0",
    "\x85",
    "\x1c",
    "'",
    "s",
    "re",
    "ll",
    "'d",
    "1",
    "!",
    "<|endoftext|>",
    "<|",
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load()


def _encode_texts(encoder: Encoder, texts: list[str]) -> list[list[int]]:
    ids, offsets = encoder.encode(pa.array(texts))
    return pa.LargeListArray.from_arrays(offsets, ids).to_pylist()


@settings(max_examples=60, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(_EDGE_CASE_FRAGMENTS) | st.text(max_size=3)).map(
            "".join
        ),
        min_size=10,
    )
)
def test_token_ids_match_reference_tokenizer(vocabulary, library, texts):
    assert _encode_texts(Encoder(vocabulary), texts) == [
        library.encode(text).ids for text in texts
    ]


def test_special_tokens_do_not_match_across_text_boundaries(vocabulary, library):
    texts = ["a <|endof", "text|> b", "<|endoftext|>"]
    assert _encode_texts(Encoder(vocabulary), texts) == [
        library.encode(text).ids for text in texts
    ]


def test_encodes_correctly_with_long_pre_tokens_and_full_cache(
    vocabulary, library, monkeypatch
):
    monkeypatch.setattr("playshelf.llm.tokens._MEMO_BYTES", 0)
    encoder = Encoder(vocabulary)
    for texts in (
        ["ab" * 128, "ab" * 129, "zyxw"],
        ["-" * 50_000, "zyxw vuts", " " * 300],
    ):
        assert _encode_texts(encoder, texts) == [
            library.encode(text).ids for text in texts
        ]


def test_whole_token_lookup_excludes_tokens_unreachable_by_merges(tmp_path):
    tokens = [*pre_tokenizers.ByteLevel.alphabet(), "bc", "ab", "abc"]
    merges = [("b", "c"), ("a", "b"), ("ab", "c")]
    tokenizer = Tokenizer(
        models.BPE({token: token_id for token_id, token in enumerate(tokens)}, merges)
    )
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    tokenizer.save(str(tmp_path / "small.json"))

    small_vocab = Vocabulary.load(str(tmp_path / "small.json"))
    assert {b"ab", b"bc", b"abc"} & set(small_vocab.whole_strings.to_pylist()) == {
        b"ab",
        b"bc",
    }
    n_tokens, _, n_whole = Encoder(small_vocab).count(pa.array(["abc", "ab"]))
    assert (n_tokens.tolist(), n_whole.tolist()) == ([2, 1], [0, 1])


def test_rejects_unsupported_tokenizer(library, tmp_path):
    (tmp_path / "other.json").write_text(
        json.dumps(json.loads(library.to_str()) | {"normalizer": {"type": "NFC"}})
    )
    with pytest.raises(ValueError, match="byte-level BPE"):
        Vocabulary.load(str(tmp_path / "other.json"))


def test_handles_edge_cases_long_text_and_column_collisions(spark, vocabulary):
    docs = create_local_df(
        spark,
        [*EDGE_CASE_ROWS, (7, " word" * 2_000_000, "aa", "web", 0)],
        DOCUMENTS_SCHEMA,
    )
    counts_df = count_tokens(docs.withColumn("n_tokens", F.lit("x")), vocabulary)
    assert [row.n_tokens for row in counts_df.drop("text").collect()] == [
        3,
        0,
        0,
        3,
        4,
        4,
        0,
        2_000_000,
    ]
    assert count_tokens(docs.limit(0), vocabulary).collect() == []


def test_sample_token_counts_match_reference_tokenizer(spark, sample_dir, library):
    documents = (
        pq.read_table(f"{sample_dir}/documents.parquet").sort_by("doc_id").to_pydict()
    )
    counts = map(len, library.encode_batch(documents["text"], add_special_tokens=False))
    expected = zip(documents["doc_id"], documents["text"], counts, strict=True)
    actual = sorted(row[:4] for row in token_counts(spark, sample_dir).collect())
    assert actual == [
        (doc_id, len(text.encode()), n, n > 512) for doc_id, text, n in expected
    ]
