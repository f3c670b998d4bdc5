import re
from random import Random

import pytest

from swaptally.llm.license_notices import COMMON_NOTICES, LicenseTemplate
from swaptally.llm.licenses import find_licenses
from swaptally.llm.queries import license_notices
from tests.builders import create_df, values
from tests.comparison import get_physical_plan, fetch_sql_records
from tests.llm.texts import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_random_text,
    with_conflicting_columns,
)


def shingles(text):
    words = re.findall(r"[^\W_]+", text.lower())
    return set(zip(words, words[1:], words[2:]))


def test_detects_all_sample_notices_without_python_udfs(spark, sample_dir):
    license_by_phrase = {
        "GNU General Public License, version 3": "GPL-3.0",
        "All rights reserved": "Proprietary",
        "CC BY-NC 4.0": "CC-BY-NC-4.0",
        "under the MIT License": "MIT",
        "under the Apache License, Version 2.0": "Apache-2.0",
    }
    expected = {
        (row["doc_id"], license)
        for row in fetch_sql_records(sample_dir, "FROM documents")
        for license in [
            name for phrase, name in license_by_phrase.items() if phrase in row["text"]
        ]
        or [None]
    }
    result = license_notices(spark, sample_dir)
    assert {(row.doc_id, row.license) for row in result.collect()} == expected
    assert not any(
        node in get_physical_plan(result)
        for node in ("Python", "InArrow", "NestedLoop")
    )


def test_each_notice_matches_its_license_at_any_offset(spark):
    cases = [
        (notice, offset)
        for notice in COMMON_NOTICES
        for offset in (0, 1, 7, 15, 16, 33)
    ]
    texts = [
        f"{generate_random_text(1, offset)}\n{notice.text.upper()}\nthe end"
        for notice, offset in cases
    ]
    matches = collect_by_id(find_licenses(documents(spark, texts)))
    for i, (notice, offset) in enumerate(cases):
        assert tuple(matches[i])[1:5] == (notice.license, notice.category, 1.0, offset)


def test_license_variants_are_distinguished_by_later_clauses(spark):
    def get_full_text(license):
        return max(
            (notice.text for notice in COMMON_NOTICES if notice.license == license),
            key=len,
        )

    # The copyright holder's name is fictional.
    def fill_template(text):
        return re.sub(
            r"\d\.", "*", re.sub(r"(?i)the\scopyright\sholders?", "Example Works", text)
        )

    variants = [f"BSD-{clauses}-Clause" for clauses in (2, 3, 4)]
    cases = [(name, fill_template(get_full_text(name))) for name in variants]
    cases += [
        (name, get_full_text(name).partition(":")[2]) for name in ["MIT", *variants]
    ]
    restriction = "The Software shall be used for Good, not Evil. THE SOFTWARE IS"
    cases += [("JSON", get_full_text("MIT").replace("THE SOFTWARE IS", restriction))]
    matches = collect_by_id(
        find_licenses(documents(spark, [text for _, text in cases]))
    )
    assert [matches[i].license for i in range(len(cases))] == [
        name for name, _ in cases
    ]
    assert matches[len(cases) - 1].category == "restricted"


def test_corrupted_notices_match_only_at_or_above_containment_threshold(spark):
    rng = Random(4)
    notice = LicenseTemplate("Made-up", "restricted", generate_random_text(5, 60))
    texts = []
    for seed in range(150):
        words = notice.text.split()
        for i in rng.sample(range(60), rng.randrange(8)):
            words[i] = "smudge"
        texts.append(
            f"{generate_random_text(seed + 10, rng.randrange(70))} {' '.join(words)}"
        )
    containment_scores = [
        len(shingles(text) & shingles(notice.text)) / 58 for text in texts
    ]
    matches = find_licenses(documents(spark, texts), [notice])
    expected = [
        (i, score if score >= 0.8 else None)
        for i, score in enumerate(containment_scores)
    ]
    assert values(matches, "doc_id", "containment") == expected


def test_distant_notice_fragments_do_not_match(spark):
    words = generate_random_text(5, 60).split()
    fragmented_text = " ".join([*words[:32], generate_random_text(6, 500), *words[28:]])
    matches = find_licenses(
        documents(spark, [fragmented_text]),
        [LicenseTemplate("Made-up", "", " ".join(words))],
    )
    assert values(matches, "license") == [(None,)]


def test_handles_edge_case_rows_and_multiple_notices(spark):
    multi_license_text = f"{generate_random_text(1, 30_000)} All rights reserved. {generate_random_text(2)} Released under the MIT License."
    rows = [(i, text, None, None) for i, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [(20, multi_license_text, None, None)] * 2 + [
        (None, "all rights reserved", None, None)
    ]
    matches = find_licenses(
        with_conflicting_columns(create_df(spark, rows, DOCUMENTS_SCHEMA))
    )
    assert values(matches, "doc_id", "license", "first_word", "last_word") == [
        (None, "Proprietary", 0, 2),
        *((i, None, None, None) for i in range(len(EDGE_CASE_TEXTS))),
        (20, "MIT", 30_084, 30_087),
        (20, "Proprietary", 30_000, 30_002),
    ]
    assert find_licenses(documents(spark, [])).isEmpty()


@pytest.mark.parametrize("templates", [[], [LicenseTemplate("Short", "", "two words")]])
def test_rejects_invalid_templates(spark, templates):
    with pytest.raises(ValueError):
        find_licenses(documents(spark, []), templates)
