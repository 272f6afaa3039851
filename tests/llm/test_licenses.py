import random
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from playshelf.functions.arrow import create_local_df
from playshelf.llm.corpus import DOCUMENTS_SCHEMA
from playshelf.llm.license_templates import TEMPLATES, read_templates
from playshelf.llm.licenses import scan_licenses
from playshelf.llm.queries import document_licenses
from tests.llm.made_up import (
    EDGE_CASE_ROWS,
    get_physical_plan,
    generate_text,
    make_text_df,
)


def _get_license_text(name: str) -> str:
    return max(
        (template.text for template in TEMPLATES if template.license == name), key=len
    )


def _dice_coefficient(left: str, right: str) -> float:
    a, b = (
        set(zip(words, words[1:], strict=False))
        for words in (left.split(), right.split())
    )
    return 2 * len(a & b) / (len(a) + len(b))


def test_detects_embedded_notices_and_full_license_texts(spark):
    expected = {
        "This project is released under the terms of the MIT licence.": ["MIT"],
        "See below. Licensed under CC BY-NC-SA 4.0. Thanks.": ["CC-BY-NC-SA-4.0"],
        "// SPDX-License-Identifier: LGPL-2.1": ["LGPL-2.1"],
        "Licensed under the GNU General Public\nLicense, version 2.": ["GPL-2.0"],
        _get_license_text("MIT").replace("Software", "Work", 2): ["MIT"],
        re.sub("(?m)^", " * ", _get_license_text("Apache-2.0")): ["Apache-2.0"],
        f"Copyright (c) 2020 Some One. All rights reserved.\n\n{_get_license_text('BSD-3-Clause')}": [
            "BSD-3-Clause",
            "LicenseRef-All-Rights-Reserved",
        ],
        "Licensed under the Frobnicate License.": [],
        "She reserved a table and renewed her driving license at MIT.": [],
    }
    padding = generate_text(random.Random(1), 300) + ".\n\n"
    docs = make_text_df(
        spark, enumerate(f"{padding}{text}\n\n{padding}" for text in expected)
    )
    actual = (
        scan_licenses(docs)
        .orderBy("doc_id")
        .select("license", "licenses.license")
        .collect()
    )
    assert actual == [
        (names[0] if names else None, names) for names in expected.values()
    ]


def test_every_template_matches_itself(spark):
    docs = make_text_df(spark, enumerate(template.text for template in TEMPLATES))
    actual = (
        scan_licenses(docs)
        .orderBy("doc_id")
        .select("license", "license_family", "license_dice")
        .collect()
    )
    assert actual == [(template.license, template.family, 1) for template in TEMPLATES]


@pytest.mark.parametrize("min_dice", [0.5, 0.8])
def test_pruning_bounds_cause_no_false_negatives(spark, tmp_path, min_dice):
    rng = random.Random(2)
    template_texts = [generate_text(rng, n_words) for n_words in (3, 6, 10, 20, 40, 80)]
    for i, text in enumerate(template_texts):
        (tmp_path / f"made-up-{i}.txt").write_text(text)
    texts = []
    for words in map(str.split, template_texts * 60):
        start = rng.randrange(len(words))
        words[start : start + rng.randint(0, len(words) // 2)] = generate_text(
            rng, rng.randint(0, len(words) // 2)
        ).split()
        texts.append(" ".join(words))

    scanned_df = scan_licenses(
        make_text_df(spark, enumerate(texts)), read_templates(str(tmp_path)), min_dice
    )
    best_scores = [
        max(_dice_coefficient(text, template) for template in template_texts)
        for text in texts
    ]
    actual = [row.license_dice for row in scanned_df.orderBy("doc_id").collect()]
    assert actual == [dice if dice >= min_dice else None for dice in best_scores]


def test_handles_edge_cases_long_text_and_column_collisions(spark):
    long_text = (
        generate_text(random.Random(3), 100_000)
        + " " * 100_000
        + "\n" * 50_000
        + "Licensed under CC0 1.0"
    )
    docs = create_local_df(
        spark, [*EDGE_CASE_ROWS, (1, long_text, "aa", "web", 0)], DOCUMENTS_SCHEMA
    ).withColumn("license", F.lit(7))
    actual = scan_licenses(docs).select("license", F.size("licenses")).collect()
    assert actual == [(None, 0)] * len(EDGE_CASE_ROWS) + [("CC0-1.0", 1)]
    assert scan_licenses(docs.limit(0)).collect() == []


def test_flags_sample_documents_with_notices_without_udf_or_shuffle(spark, sample_dir):
    documents = pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    expected_ids = {
        row["doc_id"]
        for row in documents
        if re.search("(?i)licen[cs]e|rights.{1,4}reserved", row["text"])
    }
    scanned_df = document_licenses(spark, sample_dir)
    assert (
        {row.doc_id for row in scanned_df.collect() if row.license}
        == expected_ids
        != set()
    )
    assert not re.search("Python|Arrow|Pandas|Exchange", get_physical_plan(scanned_df))
