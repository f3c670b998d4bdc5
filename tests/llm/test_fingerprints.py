from random import Random

from pyspark.sql import functions as F

from swaptally.llm import fingerprints
from swaptally.llm.fingerprints import (
    compare_versions,
    fingerprint_difference,
    paragraph_digest,
)
from tests.builders import create_df, only
from tests.comparison import get_physical_plan
from tests.llm.texts import EDGE_CASE_TEXTS, generate_random_text

PAIRS_SCHEMA = "old string, new string"


def lines(numbers):
    return [f"paragraph {number}" for number in numbers]


def compare_text_pairs(spark, *pairs):
    return compare_versions(create_df(spark, pairs, PAIRS_SCHEMA), "old", "new")


def digests_of(column):
    return F.sort_array(F.transform(column, paragraph_digest))


def test_peeling_recovers_exact_paragraph_diff_at_any_size(spark):
    rng, rows = Random(2), []
    for n_common, n_removed, n_added in [
        (0, 0, 1),
        (900, 2, 3),
        (5, 300, 0),
        (40, 700, 900),
    ] + [[rng.randrange(25) for _ in range(3)] for _ in range(150)]:
        texts = lines(rng.sample(range(10**6), n_common + n_removed + n_added))
        old = texts[: n_removed + n_common]
        new = texts[n_removed:]
        rows.append(
            ("\n".join(old), "\n".join(new), old[:n_removed], new[n_common:], n_common)
        )
    pairs = create_df(
        spark,
        rows,
        f"{PAIRS_SCHEMA}, gone array<string>, came array<string>, common int",
    )
    result = compare_versions(pairs, "old", "new")
    result_rows = result.select(
        "difference", *map(digests_of, ["gone", "came"]), "common"
    ).collect()
    for difference, removed, added, n_common in result_rows:
        assert (difference.removed, difference.added) == (removed, added)
        assert difference.likeness == n_common / (n_common + len(removed) + len(added))
    assert [row.difference.attempts > 1 for row in result_rows[:4]] == [
        False,
        False,
        True,
        True,
    ]
    assert not any(
        node in get_physical_plan(result) for node in ("Exchange", "Python", "InArrow")
    )


def test_stored_fingerprints_decode_small_diffs_and_return_null_for_large_diffs(spark):
    long_text = "\n".join(lines(range(2000)))
    small_edit = f"{long_text}\nan afterthought"
    large_edit = "\n".join(lines(range(1000)))
    stored = compare_text_pairs(spark, (long_text, small_edit), (long_text, large_edit))
    difference = fingerprint_difference("old_fingerprint", "new_fingerprint")
    decoded, undecodable = stored.select(
        difference, "difference", "old_fingerprint"
    ).collect()
    assert (
        tuple(decoded[0]) == ([], decoded.difference.added)
        and len(decoded.difference.added) == 1
    )
    assert undecodable[0] is None and len(undecodable.old_fingerprint) < 1000


def test_lookup_paragraphs_resolves_digests_to_changed_paragraphs(spark):
    pairs = [("z\nkept\n a \nz", "new\nkept"), (None, "only"), ("same", "same")]
    changed = compare_text_pairs(spark, *pairs).select(
        fingerprints.lookup_paragraphs("old", "difference.removed"),
        fingerprints.lookup_paragraphs("new", "difference.added"),
        fingerprints.lookup_paragraphs("old", "difference.added"),
        fingerprints.lookup_paragraphs("old", F.lit(None).cast("array<long>")),
    )
    assert list(map(tuple, changed.collect())) == [
        (["z", "a"], ["new"], [], None),
        ([], ["only"], [], None),
        ([], [], [], None),
    ]


def test_equivalent_edge_case_texts_have_equal_fingerprints(spark):
    pairs = [(text, text) for text in EDGE_CASE_TEXTS] + [
        (None, " \n"),
        ("a\nb\na", " b \r\n\na"),
    ]
    for row in compare_text_pairs(spark, *pairs).collect():
        assert row.old_fingerprint == row.new_fingerprint
        assert tuple(row.difference) == ([], [], 1, 1.0)
    assert only(compare_text_pairs(spark, (None, "text"))).difference.likeness == 0


def test_long_line_is_split_into_multiple_paragraphs(spark):
    line = generate_random_text(1, 2000)[: 10 * fingerprints.PARAGRAPH_CHARS]
    assert (
        0.7
        < only(
            compare_text_pairs(spark, (line, f"{line[:-5]}ending"))
        ).difference.likeness
        < 1
    )


def test_overwrites_conflicting_columns_and_handles_empty_input(spark):
    df = create_df(
        spark,
        [("a", "b", "mine", "mine")] * 2,
        f"{PAIRS_SCHEMA}, difference string, x string",
    )
    first, second = compare_versions(df, "old", "new").collect()
    assert first == second and first.x == "mine" and first.difference.likeness == 0
    assert compare_text_pairs(spark).isEmpty()
