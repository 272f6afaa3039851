"""Detect and redact PII using built-in Spark functions, without a shuffle.

Regular expressions find candidate spans, validators such as Luhn and mod-97 check them, and nearby
context words raise or lower each span's score.
"""

import codecs
import operator
import re
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playshelf.functions.columns import evaluate_once
from playshelf.llm.arrays import let, prefix_scan
from playshelf.llm.corpus import temp_column_name
from playshelf.llm.pii_kinds import BASE_RECOGNIZERS, EXTRA_RECOGNIZERS, PiiRecognizer

# Context window in characters before and after a span, and the score adjustment for a context word.
_CONTEXT_BEFORE, _CONTEXT_AFTER = 40, 20
_CONTEXT_WEIGHT = 0.35

_SPAN_FIELDS = ("kind", "start", "end", "score")


def find_pii(
    docs: DataFrame,
    recognizers: Sequence[PiiRecognizer] = (*BASE_RECOGNIZERS, *EXTRA_RECOGNIZERS),
    min_score: float = 0.5,
    output_col: str = "pii_spans",
) -> DataFrame:
    """Add an array of PII spans (kind, start, end, score), sorted by start.

    Offsets are zero-based code points, with an exclusive end. Each recognizer's matches are leftmost
    and non-overlapping, and those that fail validation are dropped. Unless its recognizer sets
    `always`, a span must also reach `min_score` and is dropped if contained in another span; for
    identical spans, the earlier recognizer takes precedence.

    Null and empty texts yield an empty array, and long texts are not truncated. Each row is searched
    independently, regardless of its other columns. Empty input returns no rows, and an existing
    `output_col` column is overwritten.
    """
    prefilters = list(dict.fromkeys(rec.needs for rec in recognizers))

    def find_candidates(text: Column) -> Column:
        def run_recognizers(hits: Column) -> Column:
            span_arrays = (
                F.when(hits[prefilters.index(rec.needs)], _find_spans(text, rec, i))
                for i, rec in enumerate(recognizers)
            )
            return F.flatten(F.array_compact(F.array(*span_arrays)))

        return let(
            F.array(
                *(
                    reduce(operator.or_, map(text.contains, strings))
                    for strings in prefilters
                )
            ),
            run_recognizers,
        )

    spans_col = temp_column_name()
    candidates = let(F.make_valid_utf8("text"), find_candidates)
    accepted = F.filter(
        candidates, lambda span: ~span["is_optional"] | (span["score"] >= min_score)
    )
    spans = F.col(spans_col)
    outer_spans = let(
        _running_max_end(spans),
        lambda max_ends: F.filter(
            spans, lambda s, i: ~s["is_optional"] | (s["end"] > max_ends[i])
        ),
    )
    result = F.transform(
        outer_spans,
        lambda span: F.struct(*(span[name].alias(name) for name in _SPAN_FIELDS)),
    )
    return (
        docs.withColumn(spans_col, evaluate_once(F.sort_array(accepted)))
        .withColumn(output_col, evaluate_once(result))
        .drop(spans_col)
    )


def redact_pii(
    docs: DataFrame,
    recognizers: Sequence[PiiRecognizer] = (*BASE_RECOGNIZERS, *EXTRA_RECOGNIZERS),
    min_score: float = 0.5,
) -> DataFrame:
    """Replace each `find_pii` span with a placeholder such as <EMAIL>, redacting overlapping spans together.

    All rows and other columns are preserved. Texts without spans, including nulls, are unchanged.
    """
    spans_col = temp_column_name()
    spans = F.col(spans_col)

    def mask_spans(utf32_text: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            # The decoder strips one leading byte order mark, so prepend one.
            segment = F.substring(utf32_text, 4 * start + 1, 4 * (end - start))
            return F.decode(F.concat(F.lit(codecs.BOM_UTF32_BE), segment), "UTF-32")

        def render_gap_and_mask(span: Column, i: Column) -> Column:
            mask = F.concat(F.lit("<"), F.upper(span["kind"]), F.lit(">"))
            return F.when(
                span["end"] > max_ends[i],
                F.concat(slice_text(max_ends[i], span["start"]), mask),
            )

        tail = slice_text(
            F.element_at(max_ends, -1), F.shiftright(F.length(utf32_text), 2)
        )
        return F.concat(F.array_join(F.transform(spans, render_gap_and_mask), ""), tail)

    # UTF-32 allows constant-time indexing, whereas UTF-8 would be scanned from the start for every span.
    encoded = F.encode(F.make_valid_utf8("text"), "UTF-32")
    redacted = let(
        encoded,
        lambda utf32_text: let(
            _running_max_end(spans), lambda max_ends: mask_spans(utf32_text, max_ends)
        ),
    )
    text = F.when(F.size(spans) > 0, redacted).otherwise(F.col("text"))
    return (
        find_pii(docs, recognizers, min_score, spans_col)
        .withColumn("text", evaluate_once(text))
        .drop(spans_col)
    )


def _find_spans(text: Column, recognizer: PiiRecognizer, precedence: int) -> Column:
    """Return one recognizer's validated spans, or null if nothing matches. Spans sort by start, longest first.

    Spark returns matches without offsets, so offsets are prefix sums of the match and gap lengths.
    """

    def build_spans(matches: Column, gaps: Column, ends: Column) -> Column:
        def build_span(match: Column, i: Column) -> Column:
            before = F.substring(gaps[i], -_CONTEXT_BEFORE, _CONTEXT_BEFORE)
            context = F.concat_ws(
                " ", before, F.substring(gaps[i + 1], 1, _CONTEXT_AFTER)
            )
            polarity = _has_context_word(
                context, recognizer.for_words
            ) - _has_context_word(context, recognizer.against_words)
            record = F.struct(
                (ends[i] - F.length(match)).alias("start"),
                (-F.length(match)).alias("shortness"),
                F.lit(precedence).alias("precedence"),
                F.lit(recognizer.name).alias("kind"),
                ends[i].alias("end"),
                F.greatest(
                    F.lit(0.0),
                    F.least(F.lit(1.0), recognizer.score + _CONTEXT_WEIGHT * polarity),
                ).alias("score"),
                F.lit(not recognizer.always).alias("is_optional"),
            )
            return (
                F.when(recognizer.confirm(match), record)
                if recognizer.confirm
                else record
            )

        return F.array_compact(F.transform(matches, build_span))

    def locate_matches(matches: Column) -> Column:
        def locate_from_gaps(gaps: Column) -> Column:
            segment_lengths = F.transform(
                matches, lambda match, i: F.length(gaps[i]) + F.length(match)
            )
            ends = let(
                segment_lengths,
                lambda lengths: prefix_scan(
                    lengths, lambda total, length: total + length
                ),
            )
            return let(
                ends, lambda end_offsets: build_spans(matches, gaps, end_offsets)
            )

        return F.when(
            F.size(matches) > 0,
            let(F.split(text, recognizer.pattern), locate_from_gaps),
        )

    return let(F.regexp_extract_all(text, F.lit(recognizer.pattern), 0), locate_matches)


def _has_context_word(context: Column, prefixes: Sequence[str]) -> Column:
    """Return 1 if any word in `context` starts with one of `prefixes`, else 0."""
    pattern = rf"(?iu)(?<!\p{{L}})(?:{'|'.join(map(re.escape, prefixes))})"
    return context.rlike(pattern).cast("int") if prefixes else F.lit(0)


def _running_max_end(spans: Column) -> Column:
    """Return an array whose entry i is the maximum end of the spans before span i; the last covers all spans."""
    max_ends = let(
        spans["end"],
        lambda ends: prefix_scan(ends, lambda acc, end: F.greatest(acc, end)),
    )
    return F.concat(F.array(F.lit(0)), max_ends)
