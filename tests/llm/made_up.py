"""Synthetic data and helpers for the corpus tests."""

import random
import re
from collections.abc import Iterable

from playshelf.functions.arrow import create_local_df

SYLLABLES = {
    "aa": "th er in on an re ed ing ly st".split(),
    "bb": "sch ein keit ung ge ver ü ß tz pf".split(),
    "cc": "ка ро ни ст ов ель мя жд".split(),
}

# Covers nulls in every column, empty and whitespace-only text, and a duplicate row.
EDGE_CASE_ROWS = [
    (None, "one two three", "aa", "web", 13),
    (901, None, "aa", "web", None),
    (902, "", None, "web", 0),
    (903, " \t\n", "bb", None, 3),
    (904, "twice the same", "aa", "books", 14),
    (904, "twice the same", "aa", "books", 14),
    (None, None, None, None, None),
]


def make_text_df(spark, rows: Iterable[tuple]):
    return create_local_df(spark, rows, "doc_id bigint, text string").repartition(3)


def generate_text(rng: random.Random, n_words: int, lang: str = "aa") -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def compute_component_labels(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
