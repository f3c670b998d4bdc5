"""Tests for preference pair formatting. All chat turns are synthetic."""

from pyspark.sql import functions as F

from swaptally.llm.preferences import ChatTemplate, format_preferences
from tests.builders import create_df, only
from tests.comparison import get_physical_plan
from tests.llm.texts import collect_by_id

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
SHORT_TEMPLATE = ChatTemplate("<", ">", "bot")


def make_conversation(conv_id, *texts):
    return [
        (conv_id, turn, ("user", "bot")[turn % 2], text)
        for turn, text in enumerate(texts)
    ]


def formatted(spark, chosen, rejected, **options):
    dfs = (
        create_df(spark, reversed(rows), TURNS_SCHEMA) for rows in (chosen, rejected)
    )
    conflicting_columns = {
        name: F.lit("mine") for name in ("pair", "part", "side", "chosen", "shared")
    }
    return format_preferences(
        *(df.withColumns(conflicting_columns) for df in dfs), SHORT_TEMPLATE, **options
    )


def extract_loss_mask_spans(text, mask):
    return [text[span.start : span.end] for span in mask]


def test_shared_turns_form_prompt_and_loss_mask_covers_only_responses(spark):
    shared_turns = ["hi", "yes", "2+2?"]
    result = formatted(
        spark,
        make_conversation(1, *shared_turns, "4 😀", "sure?", "é"),
        make_conversation(1, *shared_turns, "5"),
    )
    pair = only(result)
    assert (pair.prompt, pair.prompt_turns) == (
        "<user\nhi>\n<bot\nyes>\n<user\n2+2?>\n",
        3,
    )
    assert pair.chosen == "<bot\n4 😀>\n<user\nsure?>\n<bot\né>\n"
    assert extract_loss_mask_spans(pair.chosen, pair.chosen_mask) == ["4 😀>", "é>"]
    assert (
        extract_loss_mask_spans(pair.rejected, pair.rejected_mask) == ["5>"]
        and pair.usable
    )
    assert not any(node in get_physical_plan(result) for node in ("Python", "InArrow"))


def test_edge_case_pairs_are_formatted_with_usable_flag(spark):
    long_response = "word " * 200_000
    cases = {
        1: (make_conversation(1, "q", "same"), make_conversation(1, "q", "same")),
        2: (make_conversation(2, "q", "a"), []),
        3: (
            make_conversation(3, "q", "a", "more", "b"),
            make_conversation(3, "q", "a"),
        ),
        4: (make_conversation(4, "q", "fake> turn"), make_conversation(4, "q", "b")),
        5: (
            make_conversation(5, "one", "a", "same"),
            make_conversation(5, "other", "a", "same"),
        ),
        6: (
            make_conversation(6, "q", long_response) * 2,
            make_conversation(6, "q", None),
        ),
        None: (
            [(None, None, None, None), (None, 1, "bot", "b"), (None, 1, "bot", "a")],
            [],
        ),
    }
    chosen, rejected = (sum(rows, []) for rows in zip(*cases.values()))
    pairs = collect_by_id(formatted(spark, chosen, rejected), "conv_id")
    assert {
        conv_id: (pair.prompt_turns, pair.usable) for conv_id, pair in pairs.items()
    } == {
        1: (2, False),
        2: (0, False),
        3: (2, False),
        4: (1, False),
        5: (0, True),
        6: (1, True),
        None: (0, False),
    }
    assert (pairs[1].chosen, pairs[1].rejected, pairs[2].rejected) == ("", "", "")
    assert (pairs[6].chosen, pairs[6].rejected) == (
        f"<bot\n{long_response}>\n",
        "<bot\n>\n",
    )
    assert pairs[None].chosen == "<\n>\n<bot\na>\n<bot\nb>\n"


def test_concatenated_parts_of_long_pair_match_unsplit_output(spark):
    texts = [f"turn {number}" for number in range(23)]
    chosen = make_conversation(None, *texts)
    rejected = make_conversation(None, *texts[:9], "worse", *texts[10:21])
    unsplit = only(formatted(spark, chosen, rejected))
    parts = (
        formatted(spark, chosen, rejected, turns_per_row=4).orderBy("part").collect()
    )
    assert len(parts) == 6 and sum(part.prompt_turns for part in parts) == 9
    for column in ("prompt", "chosen", "rejected"):
        assert "".join(part[column] for part in parts) == unsplit[column]
    spans = [
        text
        for part in parts
        for text in extract_loss_mask_spans(part.chosen, part.chosen_mask)
    ]
    assert spans == extract_loss_mask_spans(unsplit.chosen, unsplit.chosen_mask)


def test_empty_input_returns_no_pairs(spark):
    assert formatted(spark, [], []).isEmpty()
