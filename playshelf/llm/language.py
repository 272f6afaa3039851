"""Word-level language identification with a conditional random field (CRF).

Labels are only available per document, so code-switched training data is synthesised by splicing
word segments from documents with different labels. Word features are affixes, character
n-grams and the word's frequency rank in each language's lexicon.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playshelf.functions.arrow import Batches, create_local_df, to_ragged_list_array
from playshelf.llm.corpus import temp_column_name, with_struct_fields
from playshelf.llm.crf import ChainCrf, Chains
from playshelf.llm.text import (
    Words,
    combine_hashes,
    iter_text_chunks,
    lengths_to_offsets,
    chunk_slices,
    concat_ranges,
    to_utf8_buffers,
)
from playshelf.operators.ranking import top_n_per_group
from playshelf.storage.scratch import scratch_scope, stage

UNDETERMINED = "und"

_MAX_LANGUAGES = 256
_FEATURE_BITS = 18
_AFFIX_LENGTHS = (2, 3, 4)
# Synthetic training data: mean words per single-language segment, and segments per chain.
_RUN_WORDS, _CHAIN_RUNS = 20, 4

_SPAN_TYPE = pa.struct(
    {"lang": pa.string(), "first_word": pa.int64(), "last_word": pa.int64()}
)
_PREDICTION_SCHEMA = "lang_pred string, score double, lang_spans array<struct<lang string, first_word bigint, last_word bigint>>"


@dataclass(frozen=True)
class Lexicon:
    """Frequent words and the bit length of their frequency rank in each language (0 if out of vocabulary)."""

    words: pa.Array
    rank_bands: np.ndarray


@dataclass(frozen=True)
class LanguageModel:
    """Language identifier with `languages` in CRF label order. Without languages, `lexicon` and `crf` are None."""

    languages: Sequence[str] = ()
    lexicon: Lexicon | None = None
    crf: ChainCrf | None = None


def fit_language_model(
    docs: DataFrame,
    lexicon_size: int = 2000,
    passages_per_language: int = 250,
    passage_chars: int = 240,
) -> LanguageModel:
    """Fit a model on rows with a non-null lang and at least one letter in text. Other columns are ignored.

    Each language's `lexicon_size` most frequent words are computed over all such rows. The CRF is
    fitted on a bounded sample of `passages_per_language` passages per language, each of `passage_chars`
    characters, selected by text hash. If no rows qualify, the model has no languages.
    """
    labelled = docs.select("lang", F.make_valid_utf8("text").alias("text"))
    labelled = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    sample = _sample_passages(labelled, passages_per_language, passage_chars)
    labels = sample["lang"].combine_chunks().dictionary_encode()
    if not len(labels):
        return LanguageModel()
    lexicon = _build_lexicon(labelled, labels.dictionary, lexicon_size)
    chains, passage_ids, _ = _build_chains(sample["passage"].combine_chunks(), lexicon)
    if not len(passage_ids):
        return LanguageModel()

    rng = np.random.default_rng(0)
    segment_ids = (
        np.cumsum(chains.is_first | (rng.random(len(passage_ids)) < 1 / _RUN_WORDS)) - 1
    )
    segment_positions = rng.permutation(segment_ids[-1] + 1)[segment_ids]
    order = np.argsort(segment_positions, kind="stable")
    is_first = np.diff(segment_positions[order] // _CHAIN_RUNS, prepend=-1) > 0
    spliced = chains._replace(words=chains.words[order], is_first=is_first)
    word_labels = labels.indices.to_numpy()[passage_ids[order]]
    crf = ChainCrf.fit(spliced, word_labels, len(labels.dictionary), 2**_FEATURE_BITS)
    return LanguageModel(labels.dictionary.to_pylist(), lexicon, crf)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add lang_pred, score and lang_spans columns, using only each row's text and without a shuffle.

    lang_pred is the language with the highest expected fraction of words, and score is that
    fraction. Ties are broken by name. lang_spans lists contiguous single-language spans by their
    first and last word positions. The result is 'und' with score 0 and no spans if the text is null
    or has no letters, or if the model has no languages. Rows are scored independently, without
    deduplication or truncation. Empty input returns no rows, and existing columns with the output
    names are overwritten.
    """

    @F.arrow_udf(_PREDICTION_SCHEMA)
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_text_chunks(batches):
            yield _predict_languages(texts, model)

    return with_struct_fields(docs, predict(F.make_valid_utf8("text")))


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.65
) -> DataFrame:
    """Keep documents whose dominant language scores at least `min_score`, preserving the input columns.

    Rows whose text is null or has no letters are dropped. A null lang is filled with the prediction.
    """
    row_col = temp_column_name()
    scored = identify_languages(
        docs.select(F.struct("*").alias(row_col), "text"), model
    )
    filtered = scored.where((F.size("lang_spans") > 0) & (F.col("score") >= min_score))
    labelled_row = F.col(row_col).withField(
        "lang", F.coalesce(F.col(row_col)["lang"], "lang_pred")
    )
    return filtered.select(labelled_row.alias(row_col)).select(f"{row_col}.*")


def _sample_passages(labelled: DataFrame, n_passages: int, n_chars: int) -> pa.Table:
    """Return a sorted (lang, passage) sample. A hash prefilter limits ranking to a small multiple of `n_passages` texts."""
    text_hash = F.shiftrightunsigned(F.xxhash64("text"), 1)
    lang_counts = (
        labelled.groupBy("lang")
        .agg(F.approx_count_distinct(text_hash))
        .limit(_MAX_LANGUAGES + 1)
        .collect()
    )
    if len(lang_counts) > _MAX_LANGUAGES:
        raise ValueError(f"lang has more than {_MAX_LANGUAGES} values")
    lang_counts = F.broadcast(
        create_local_df(
            labelled.sparkSession, lang_counts, "lang string, n_texts bigint"
        )
    )
    candidates = labelled.join(lang_counts, "lang").where(
        text_hash / 2.0**63 < 2 * n_passages / F.col("n_texts")
    )

    random_passage = F.substring(
        "text",
        (text_hash % F.greatest(F.length("text") - n_chars, F.lit(1))).cast("int") + 1,
        n_chars,
    )
    fallback_passage = F.regexp_extract("text", rf"(?s)\p{{L}}.{{0,{n_chars - 1}}}", 0)
    passage = F.when(random_passage.rlike(r"\p{L}"), random_passage).otherwise(
        fallback_passage
    )
    passages = candidates.select("lang", passage.alias("passage")).distinct()
    sample = top_n_per_group(
        passages, ["lang"], [F.xxhash64("passage")], n_passages
    ).toArrow()
    return sample.sort_by([("lang", "ascending"), ("pos", "ascending")])


def _build_lexicon(labelled: DataFrame, languages: pa.Array, size: int) -> Lexicon:
    def count_words(batches: Batches) -> Batches:
        for batch in batches:
            for label, language in enumerate(languages):
                texts = batch["text"].filter(pc.equal(batch["lang"], language))
                for chunk in chunk_slices(texts, 8 * 2**20):
                    vocab, codes = Words.of(texts[chunk]).distinct()
                    words = _normalize_words(vocab).cast(pa.string())
                    counts = np.bincount(codes)
                    yield pa.record_batch(
                        {
                            "label": np.full(len(counts), label),
                            "word": words,
                            "n": counts,
                        }
                    )

    counts = labelled.mapInArrow(
        count_words, "label bigint, word string, n bigint"
    ).where("word != ''")
    # Drop words seen only once or twice, which would enter the lexicon just for being in the training sample.
    word_counts = (
        counts.groupBy("label", "word").agg(F.sum("n").alias("n")).where("n > 2")
    )
    with scratch_scope(labelled.sparkSession):
        top_words = _top_words_per_label(stage(word_counts), size).toArrow()
    words = (
        top_words["word"].combine_chunks().cast(pa.large_string()).dictionary_encode()
    )
    rank_bands = np.zeros((len(words.dictionary) + 1, len(languages)), np.uint8)
    rank_bands[words.indices.to_numpy(), top_words["label"].to_numpy()] = np.frexp(
        top_words["pos"].to_numpy()
    )[1]
    return Lexicon(words.dictionary, rank_bands)


def _top_words_per_label(word_counts: DataFrame, size: int) -> DataFrame:
    """Return the `size` most frequent words per label, pruning candidates with a count histogram before ranking."""
    banded = word_counts.withColumn("band", F.floor(8 * F.log2("n")))
    n_above = F.sum("count").over(
        Window.partitionBy("label").orderBy(F.desc("band"))
    ) - F.col("count")
    top_bands = (
        banded.groupBy("label", "band")
        .count()
        .withColumn("n_above", n_above)
        .where(F.col("n_above") < size)
    )
    # Safe to broadcast: 64-bit counts yield at most 512 bands per label.
    candidates = banded.join(F.broadcast(top_bands), ["label", "band"], "left_semi")
    return top_n_per_group(candidates, ["label"], [F.desc("n"), "word"], size)


def _predict_languages(texts: pa.Array, model: LanguageModel) -> pa.StructArray:
    label_names = pa.array([*model.languages, UNDETERMINED])
    text_labels = np.full(len(texts), len(model.languages))
    scores = np.zeros(len(texts))
    spans = pa.array([], _SPAN_TYPE)
    n_spans = np.zeros(len(texts), np.int64)
    chains, text_ids, word_positions = (
        _build_chains(texts, model.lexicon) if model.languages else (None, (), ())
    )
    if len(text_ids):
        posteriors = model.crf.posteriors(chains)
        expected_counts = np.array(
            [np.bincount(text_ids, column) for column in posteriors.T]
        )
        scored_ids = text_ids[chains.is_first]
        text_labels[scored_ids] = expected_counts[:, scored_ids].argmax(axis=0)
        scores[scored_ids] = expected_counts[:, scored_ids].max(
            axis=0
        ) / expected_counts[:, scored_ids].sum(axis=0)

        word_labels = posteriors.argmax(axis=1)
        span_starts = np.flatnonzero(
            chains.is_first | (np.diff(word_labels, prepend=-1) != 0)
        )
        span_ends = np.append(span_starts[1:], len(word_labels)) - 1
        fields = [
            label_names.take(word_labels[span_starts]),
            word_positions[span_starts],
            word_positions[span_ends],
        ]
        spans = pa.StructArray.from_arrays(fields, _SPAN_TYPE.names)
        n_spans = np.bincount(text_ids[span_starts], None, len(texts))
    predictions = [
        label_names.take(text_labels),
        scores,
        to_ragged_list_array(spans, n_spans),
    ]
    return pa.StructArray.from_arrays(predictions, ["lang_pred", "score", "lang_spans"])


def _build_chains(
    texts: pa.Array, lexicon: Lexicon
) -> tuple[Chains, np.ndarray, np.ndarray]:
    """Build one chain per text from words containing a letter. Also return each word's text index and position in it."""
    words = Words.of(texts)
    vocab, codes = words.distinct()
    normalized = _normalize_words(vocab).dictionary_encode()
    codes = normalized.indices.to_numpy()[codes]
    word_indices = np.flatnonzero(
        pc.binary_length(normalized.dictionary).to_numpy()[codes]
    )
    text_ids = words.owners[word_indices]
    chains = Chains(
        codes[word_indices],
        np.diff(text_ids, prepend=-1) > 0,
        *_extract_features(normalized.dictionary, lexicon),
    )
    return chains, text_ids, word_indices - words.offsets[text_ids]


def _normalize_words(words: pa.Array) -> pa.Array:
    """Strip non-letter characters from each word and lowercase it."""
    is_non_alpha = pc.invert(pc.utf8_is_alpha(words))
    stripped = pc.replace_substring_regex(words.filter(is_non_alpha), r"\PL+", "")
    return pc.utf8_lower(pc.replace_with_mask(words, is_non_alpha, stripped))


def _extract_features(
    words: pa.Array, lexicon: Lexicon
) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of hashed features and the per-word offsets into it."""
    lengths = pc.utf8_length(words).to_numpy()
    # Pad each word with one leading and two trailing zeros to mark word boundaries in the n-grams.
    left_bounds = lengths_to_offsets(lengths + 3)[:-1]
    right_bounds = left_bounds + lengths + 1
    codepoints = np.zeros(lengths.sum() + 3 * len(words), np.uint64)
    codepoints[concat_ranges(left_bounds + 1, lengths)] = np.frombuffer(
        to_utf8_buffers(words)[0].tobytes().decode().encode("utf-32-le"), "<u4"
    )

    word_features, prefix, suffix = [], 1, 2
    for length in range(1, max(_AFFIX_LENGTHS) + 1):
        prefix = combine_hashes(
            codepoints[np.minimum(left_bounds + length, right_bounds)], prefix
        )
        suffix = combine_hashes(
            codepoints[np.maximum(right_bounds - length, left_bounds)], suffix
        )
        word_features += [prefix, suffix] if length in _AFFIX_LENGTHS else []
    rank_bands = lexicon.rank_bands[
        pc.index_in(words, lexicon.words).fill_null(-1).to_numpy()
    ].astype(np.uint64)
    word_features += [
        combine_hashes(bands, 3 + label) for label, bands in enumerate(rank_bands.T)
    ]

    ngram_starts = concat_ranges(left_bounds, lengths + 1)
    ngram_hashes = [0]
    for step in range(3):
        ngram_hashes.append(
            combine_hashes(codepoints[ngram_starts + step], ngram_hashes[-1])
        )

    offsets = lengths_to_offsets(len(word_features) + 3 * (lengths + 1))
    is_ngram = np.ones(offsets[-1], bool)
    is_ngram[offsets[:-1, None] + np.arange(len(word_features))] = False
    hashes = np.empty(offsets[-1], np.uint64)
    hashes[is_ngram], hashes[~is_ngram] = (
        np.stack(ngram_hashes[1:], axis=1).ravel(),
        np.stack(word_features, axis=1).ravel(),
    )
    return (hashes >> 64 - _FEATURE_BITS).view(np.int64), offsets
