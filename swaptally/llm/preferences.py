"""Format pairs of chosen and rejected conversations for preference training."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swaptally.functions.columns import alias_columns
from swaptally.llm.expressions import or_empty, make_struct
from swaptally.operators.joins import broadcast_join_if_small, lookup_join, union_all

TURNS_PER_ROW = 1024


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders each turn as `opening`, role, newline, text, `closing`, newline."""

    opening: str = "<|im_start|>"
    closing: str = "<|im_end|>"
    trained_role: str = "assistant"

    def render(self, turns: Column) -> Column:
        """Render the turns as a single string."""

        def render_turn(turn: Column) -> Column:
            return F.concat(
                self._header(turn), turn["text"], F.lit(f"{self.closing}\n")
            )

        return F.array_join(F.transform(turns, render_turn), "")

    def mask(self, turns: Column) -> Column:
        """Return the loss mask for `render`: spans of the trained role's text and closing markers.

        Each span has a `start` and an exclusive `end`, as zero-based code point offsets.
        """

        def add_turn(acc: Column, turn: Column) -> Column:
            start = acc["length"] + F.length(self._header(turn))
            end = start + F.length(turn["text"]) + len(self.closing)
            appended = F.array_append(acc["spans"], make_struct(start=start, end=end))
            spans = F.when(turn["role"] == self.trained_role, appended).otherwise(
                acc["spans"]
            )
            return make_struct(length=end + 1, spans=spans)

        initial = make_struct(
            length=F.lit(0), spans=F.array().cast("array<struct<start:int, end:int>>")
        )
        return F.aggregate(turns, initial, add_turn)["spans"]

    def is_imitated_in(self, turns: Column) -> Column:
        """Check whether any turn's text contains a template marker, which could spoof a turn."""
        return F.exists(
            turns["text"],
            lambda text: text.contains(self.opening) | text.contains(self.closing),
        )

    def _header(self, turn: Column) -> Column:
        return F.concat(F.lit(self.opening), turn["role"], F.lit("\n"))


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_row: int = TURNS_PER_ROW,
) -> DataFrame:
    """Split each conversation pair into a shared prompt and chosen and rejected completions.

    Both inputs have `conv_id`, `turn` (zero-based), `role` and `text`. The result has `conv_id`,
    `part`, `prompt`, `prompt_turns`, the completions `chosen` and `rejected` with their
    `chosen_mask` and `rejected_mask`, and `usable`, which is true if both masks are non-empty and
    no text contains a template marker. The prompt is the longest common prefix of turns, compared
    by role and text. A pair is normally one row with part 0. Pairs longer than `turns_per_row`
    turns are split into further parts, whose prompts and completions continue the previous ones.
    This bounds row size without truncation.

    A null role or text is treated as empty, and a null turn number sorts first. Ties on turn
    number are ordered by role and text, and duplicate rows are dropped. Rows with a null id form
    one conversation. If both sides are identical, both completions are empty, and a missing side
    has no turns. Other columns are ignored, and empty inputs give an empty result.
    """
    sides = {"chosen": chosen, "rejected": rejected}
    turns = union_all(
        _prepare_turns(df, side, turns_per_row) for side, df in sides.items()
    )
    first_parts = _align_turn_chunks(turns.where("part = 0"))
    # Only later parts need a join to check whether the two sides diverged in an earlier part.
    long_pairs = turns.where("part > 0").select("pair_hash").distinct()
    parts = _align_turn_chunks(
        broadcast_join_if_small(turns, long_pairs, ["pair_hash"], "left_semi")
    )
    divergence_points = (
        parts.where("differs").groupBy("pair").agg(F.min("part").alias("fork"))
    )
    later_parts = lookup_join(
        parts.where("part > 0"), divergence_points, ["pair"], "left"
    )
    later_parts = later_parts.withColumn(
        "shared", F.expr("if(fork < part, 0, shared)")
    ).drop("fork")

    def get_completion(side: str) -> Column:
        return F.slice(side, F.col("shared") + 1, F.size(side))

    output_cols = alias_columns(
        prompt=template.render(F.slice("chosen", 1, F.col("shared"))),
        prompt_turns="shared",
        chosen=template.render(get_completion("chosen")),
        rejected=template.render(get_completion("rejected")),
        chosen_mask=template.mask(get_completion("chosen")),
        rejected_mask=template.mask(get_completion("rejected")),
        usable=~template.is_imitated_in(F.concat("chosen", "rejected")),
    )
    rendered = first_parts.unionByName(later_parts).select(
        "pair.conv_id", "part", *output_cols
    )
    both_have_spans = (F.size("chosen_mask") > 0) & (F.size("rejected_mask") > 0)
    return rendered.withColumn("usable", F.col("usable") & both_have_spans)


def _prepare_turns(df: DataFrame, side: str, turns_per_row: int) -> DataFrame:
    return df.select(
        *alias_columns(
            pair=F.struct("conv_id"),
            pair_hash=F.xxhash64("conv_id"),
            part=F.greatest(F.floor(F.col("turn") / turns_per_row), F.lit(0)),
            side=F.lit(side),
            turn=make_struct(
                number="turn",
                said=make_struct(role=or_empty("role"), text=or_empty("text")),
            ),
        )
    )


def _align_turn_chunks(turns: DataFrame) -> DataFrame:
    """Group turns by `pair` and `part`, adding the `shared` prefix length and a `differs` flag."""

    def collect_sorted_turns(side: str) -> Column:
        side_turns = F.collect_set(F.when(F.col("side") == side, F.col("turn")))
        return F.sort_array(side_turns)["said"].alias(side)

    matches = F.zip_with(
        "chosen", "rejected", lambda left, right: left.eqNullSafe(right)
    )
    prefix_length = (
        F.array_position(F.array_append(matches, False), False).cast("int") - 1
    )
    # Repartition first, since collecting turns map-side would not reduce the shuffle size.
    return (
        turns.repartition("pair", "part")
        .groupBy("pair", "part")
        .agg(collect_sorted_turns("chosen"), collect_sorted_turns("rejected"))
        .withColumns(
            {"shared": prefix_length, "differs": F.col("chosen") != F.col("rejected")}
        )
    )
