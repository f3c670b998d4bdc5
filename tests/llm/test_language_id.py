import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from swaptally.llm import language_id
from swaptally.llm.language_id import (
    LanguageProfiles,
    drop_unknown_languages,
    identify_languages,
    learn_profiles,
)
from swaptally.llm.queries import predicted_languages
from tests.builders import create_df, values
from tests.comparison import fetch_sql_records
from tests.llm.texts import (
    DOCUMENTS_SCHEMA,
    collect_sorted_rows,
    collect_by_id,
    documents,
    generate_random_text,
    with_conflicting_columns,
)

SOFT, HARD = "aeilmn", "kptuzö"


@pytest.fixture(scope="module")
def profiles(spark):
    rows = [
        (1, generate_random_text(1, 900, SOFT), "soft", None),
        (2, generate_random_text(2, 900, HARD), "hard", None),
    ]
    rows += [
        (3, generate_random_text(3, 900, "жщю"), None, None),
        (4, None, "mute", None),
        (5, "7", "mute", None),
    ]
    return learn_profiles(create_df(spark, rows, DOCUMENTS_SCHEMA))


def test_predicts_language_of_held_out_sample_documents(spark, sample_dir):
    predictions = collect_by_id(predicted_languages(spark, sample_dir))
    labels = fetch_sql_records(sample_dir, "SELECT doc_id, lang FROM documents")
    held_out_rows = [
        row for row in labels if zlib.crc32(str(row["doc_id"]).encode()) % 3 == 1
    ]
    assert len(predictions) == len(labels) and all(
        0 <= row.score <= 1 for row in predictions.values()
    )
    assert {doc_id for doc_id, row in predictions.items() if row.held_out} == {
        r["doc_id"] for r in held_out_rows
    }
    assert (
        np.mean(
            [
                predictions[row["doc_id"]].lang_pred == row["lang"]
                for row in held_out_rows
            ]
        )
        >= 0.98
    )


def test_texts_without_letters_are_undetermined_and_long_texts_are_not_truncated(
    spark, profiles
):
    mostly_hard = f"{generate_random_text(5, 3000, SOFT)} {generate_random_text(6, 30_000, HARD).upper()}"
    texts = [None, "", "12 + 34 😀 ́", "Lime", mostly_hard, "жщю"]
    predictions = collect_by_id(
        identify_languages(with_conflicting_columns(documents(spark, texts)), profiles)
    )
    assert list(profiles.ngrams) == ["hard", "soft"]
    assert [predictions[i].lang_pred for i in range(6)] == [
        *["und"] * 3,
        "soft",
        "hard",
        "hard",
    ]
    assert [predictions[i].score > 0 for i in range(6)] == [
        False,
        False,
        False,
        True,
        True,
        False,
    ]
    assert predictions[0]["a.b"] == "my a.b"


def test_distance_is_sum_of_ngram_rank_differences():
    text = pa.array(["Abra, cadabra!  Ab"])
    padded = " " + " ".join(re.findall("[a-z]+", "abra, cadabra!  ab")) + " "
    ngrams = Counter(
        padded[i : i + n] for n in (1, 2, 3) for i in range(len(padded) - n + 1)
    )
    del ngrams[" "]
    _, counts = language_id._count_ngrams(text, np.array([0]))
    assert sorted(counts) == sorted(ngrams.values())

    profile = language_id._document_profiles(text).values
    max_distance = len(profile) * language_id.LANGUAGE_NGRAMS
    perturbed_profile = np.array([profile[2], profile[1], profile[0], *profile[3:-1]])
    assert LanguageProfiles({"xx": profile}).identify(text)["score"] == 1
    score = LanguageProfiles({"xx": perturbed_profile}).identify(text)["score"]
    assert score == pytest.approx(
        1 - (2 + 2 + language_id.LANGUAGE_NGRAMS) / max_distance
    )


def test_filter_keeps_allowed_languages_and_preserves_columns(spark, profiles):
    soft_rows = [(None, generate_random_text(7, 60, SOFT), "wrong", None)] * 2
    hard_rows = [(2, generate_random_text(8, 60, HARD), None, "web")]
    unknown_rows = [
        (3, generate_random_text(9, 60, "qwxyjh"), "soft", None),
        (4, None, "soft", None),
    ]

    def make_docs(rows):
        return with_conflicting_columns(create_df(spark, rows, DOCUMENTS_SCHEMA))

    docs = make_docs(soft_rows + hard_rows + unknown_rows)
    assert drop_unknown_languages(docs, profiles).columns == docs.columns
    assert collect_sorted_rows(
        drop_unknown_languages(docs, profiles)
    ) == collect_sorted_rows(make_docs(soft_rows + hard_rows))
    assert collect_sorted_rows(
        drop_unknown_languages(docs, profiles, ["hard"])
    ) == collect_sorted_rows(make_docs(hard_rows))


def test_empty_profiles_predict_undetermined_and_drop_no_rows(spark):
    empty_profiles = learn_profiles(documents(spark, []))
    docs = documents(spark, ["some text"])
    assert values(identify_languages(docs, empty_profiles), "lang_pred", "score") == [
        ("und", 0)
    ]
    assert drop_unknown_languages(docs, empty_profiles).count() == 1
    assert identify_languages(documents(spark, []), empty_profiles).isEmpty()
