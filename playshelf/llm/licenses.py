"""Licence detection using the Dice coefficient over word bigrams, with Spark built-in functions and no shuffle.

A licence is usually a small part of a document, so matching is done per passage: sentences, lines,
paragraphs, consecutive lines or paragraphs containing licence keywords, and the full text.

Two exact bounds prune most comparisons. A Dice coefficient of t requires set sizes within a
factor of (2 - t) / t. It also requires matching t / (2 - t) of the template's bigrams, so a passage must
contain one of a few anchor words, chosen so that the bigrams without them fall short of that fraction.
"""

import json
import re
from collections.abc import Sequence
from itertools import chain, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playshelf.functions.columns import evaluate_once
from playshelf.llm.arrays import let
from playshelf.llm.corpus import temp_column_name
from playshelf.llm.license_templates import TEMPLATES, Template

# Templates are embedded in the query plan sent to every task, so cap their total size.
_MAX_TEMPLATE_CHARS = 8_000_000

# Normalisation of lowercase text strips copyright statements and the subject of a notice, then replaces synonyms.
_NOISE_PATTERN = (
    r"(?:copyright|©|\(c\))[ ©(c)]{0,8}[0-9]{4}[^\n.]{0,200}?(?=all rights|[\n.]|$)"
    r"|\bthis [a-z]+ is (?=[a-z]+ under\b)"
    r"|(?<=\bunder )the terms of\b"
)
_SYNONYMS = {
    "licence": "license",
    "licenced": "licensed",
    "released": "licensed",
    "distributed": "licensed",
    "https": "http",
}
_WORD_PATTERN = r"[a-z0-9]+"

# These words are too common in English text to be useful anchors.
_STOP_WORDS = {
    "a",
    "an",
    "and",
    "as",
    "by",
    "for",
    "in",
    "is",
    "it",
    "of",
    "on",
    "or",
    "that",
    "the",
    "this",
    "to",
}
_LONG_WORD_LENGTH = 8

_SENTENCE_END = r"(?<=[^.]{3}[.!?])\s+"
_LINE_END = r"\n"
_PARAGRAPH_END = r"\n[^\p{L}\p{N}\n]*+\n"
_TEMPLATES_SCHEMA = (
    "array<struct<license string, family string, size int, bigrams array<string>>>"
)


def scan_licenses(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES, min_dice: float = 0.8
) -> DataFrame:
    """Add a `licenses` array of (license, family, dice), plus license, license_family and license_dice for the top match.

    Each passage matches its most similar template if the score is at least `min_dice`. Matches are
    deduplicated by licence and sorted by shared bigram count, descending, so a full licence outranks
    a preceding 'All rights reserved'. Ties are broken by Dice score, then name. Null, empty or unmatched
    text yields an empty array and nulls. Rows are scanned independently, without truncation and
    regardless of their other columns. Empty input returns no rows, and existing columns with the
    output names are overwritten.
    """
    if not 0 < min_dice <= 1:
        raise ValueError("min_dice must lie between 0 and 1")
    if sum(len(template.text) for template in templates) > _MAX_TEMPLATE_CHARS:
        raise ValueError(
            f"the templates have more than {_MAX_TEMPLATE_CHARS} characters; scan for them in parts"
        )
    min_ratio = min_dice / (2 - min_dice) - 1e-9
    bigram_sets = [_template_bigrams(template) for template in templates]
    anchors = {
        anchor
        for bigrams in bigram_sets
        for anchor in _select_anchor_words(bigrams, min_ratio)
    }
    anchors |= {word for word, canonical in _SYNONYMS.items() if canonical in anchors}
    entries = [
        {
            "license": t.license,
            "family": t.family,
            "size": len(bigrams),
            "bigrams": sorted(map(" ".join, bigrams)),
        }
        for t, bigrams in zip(templates, bigram_sets, strict=True)
        if bigrams
    ]
    template_array = F.from_json(F.lit(json.dumps(entries)), _TEMPLATES_SCHEMA)

    def find_best_match(bigrams: Column) -> Column:
        def score_template(template: Column) -> Column:
            def build_match(n_shared: Column) -> Column:
                dice = 2 * n_shared / (n_bigrams + template["size"])
                sort_keys = (-dice).alias("minus_dice"), (-n_shared).alias(
                    "minus_shared"
                )
                return F.when(
                    dice >= min_dice, F.struct(*sort_keys, *_license_columns(template))
                )

            return let(
                F.size(F.array_intersect(bigrams, template["bigrams"])), build_match
            )

        n_bigrams = F.size(bigrams)
        candidates = F.filter(
            template_array,
            lambda template: template["size"].between(
                n_bigrams * min_ratio, n_bigrams / min_ratio
            ),
        )
        return F.array_min(F.transform(candidates, score_template))

    def key_by_overlap(match: Column) -> Column:
        sort_keys = match["minus_shared"].alias("minus_shared"), match[
            "minus_dice"
        ].alias("minus_dice")
        return F.struct(
            *sort_keys,
            F.struct(
                *_license_columns(match), (-match["minus_dice"]).alias("dice")
            ).alias("finding"),
        )

    findings_col = temp_column_name()
    passages = let(
        F.lower(F.make_valid_utf8("text")),
        lambda text: _extract_candidate_passages(text, sorted(anchors)),
    )
    matches = F.array_compact(
        F.transform(
            passages, lambda passage: let(_passage_bigrams(passage), find_best_match)
        )
    )
    docs = docs.withColumn(
        findings_col,
        evaluate_once(F.sort_array(F.transform(matches, key_by_overlap))["finding"]),
    )
    findings = F.col(findings_col)
    top_finding = F.get(findings_col, 0)
    licenses = F.filter(
        findings,
        lambda finding, i: F.array_position(findings["license"], finding["license"])
        == i + 1,
    )
    columns = {
        "license": top_finding["license"],
        "license_family": top_finding["family"],
        "license_dice": top_finding["dice"],
    }
    return docs.withColumns({**columns, "licenses": licenses}).drop(findings_col)


def _extract_candidate_passages(text: Column, anchors: list[str]) -> Column:
    """Return the distinct passages of a lowercase text that contain an anchor word."""

    def has_anchor(passage: Column) -> Column:
        return F.exists(
            F.regexp_extract_all(passage, F.lit(anchor_pattern), 0),
            lambda word: word.isin(anchors),
        )

    def merge_anchored_parts(separator: str) -> Column:
        parts = F.transform(
            F.split(text, separator),
            lambda part: F.when(has_anchor(part), part).otherwise("\0"),
        )
        return F.split(F.array_join(parts, "\n"), "\0")

    # Match any long word for the anchor lookup. List the few short anchors explicitly to skip all other short words.
    alternatives = [
        f"[a-z0-9]{{{_LONG_WORD_LENGTH},}}+",
        *(word for word in anchors if len(word) < _LONG_WORD_LENGTH),
    ]
    anchor_pattern = f"(?<![a-z0-9])(?:{'|'.join(alternatives)})(?![a-z0-9])"
    parts = [
        F.split(text, separator)
        for separator in (_SENTENCE_END, _LINE_END, _PARAGRAPH_END)
    ]
    # Also split on sentence and line ends together, to isolate sentences next to a line without a full stop.
    parts.append(F.split(text, f"{_SENTENCE_END}|{_LINE_END}"))
    passages = F.array_distinct(
        F.concat(
            F.array(text),
            *parts,
            merge_anchored_parts(_LINE_END),
            merge_anchored_parts(_PARAGRAPH_END),
        )
    )
    return F.when(has_anchor(text), F.filter(passages, has_anchor)).otherwise(F.array())


def _passage_bigrams(passage: Column) -> Column:
    def to_bigrams(words: Column) -> Column:
        next_words = F.slice(words, 2, F.size(words))
        return F.array_distinct(
            F.transform(next_words, lambda word, i: F.concat_ws(" ", words[i], word))
        )

    synonyms = F.create_map(*map(F.lit, chain(*_SYNONYMS.items())))
    words = F.regexp_extract_all(
        F.regexp_replace(passage, _NOISE_PATTERN, " "), F.lit(_WORD_PATTERN), 0
    )
    return let(
        F.transform(
            words, lambda word: F.coalesce(F.try_element_at(synonyms, word), word)
        ),
        to_bigrams,
    )


def _template_bigrams(template: Template) -> set[tuple[str, str]]:
    words = re.findall(
        _WORD_PATTERN, re.sub(_NOISE_PATTERN, " ", template.text.lower())
    )
    return set(pairwise(_SYNONYMS.get(word, word) for word in words))


def _select_anchor_words(bigrams: set[tuple[str, str]], min_ratio: float) -> list[str]:
    """Greedily select anchors, longest first and stop words last, until too few uncovered bigrams remain for a match."""
    anchors, uncovered = [], bigrams
    for word in sorted(
        set(chain(*bigrams)), key=lambda word: (word in _STOP_WORDS, -len(word), word)
    ):
        if len(uncovered) < min_ratio * len(bigrams):
            break
        anchors.append(word)
        uncovered = {bigram for bigram in uncovered if word not in bigram}
    return anchors


def _license_columns(record: Column) -> tuple[Column, Column]:
    return record["license"].alias("license"), record["family"].alias("family")
