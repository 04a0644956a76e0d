"""Format preference pairs as a shared prompt and two completions with loss masks."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.runtime import evaluate_once, union_all

SIDES = ("chosen", "rejected")

_SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"


@dataclass(frozen=True)
class ChatTemplate:
    """The format of a turn: ``open``, role, ``after_role``, text, ``close`` and ``after_turn``.

    Defaults to ChatML. The loss mask covers the text and ``close`` of turns by ``trained_roles``.
    """

    open: str = "<|im_start|>"
    after_role: str = "\n"
    close: str = "<|im_end|>"
    after_turn: str = "\n"
    trained_roles: tuple[str, ...] = ("assistant",)
    missing_role: str = "unknown"

    def render(self, turns: Column) -> Column:
        """Render an array of turns as a single string."""

        def render_turn(turn: Column) -> Column:
            header = F.concat(F.lit(self.open), turn["role"], F.lit(self.after_role))
            return F.concat(header, turn["text"], F.lit(self.close + self.after_turn))

        return F.array_join(F.transform(turns, render_turn), "")

    def mask(self, turns: Column) -> Column:
        """Return the half-open code point spans of ``render(turns)`` that contribute to the loss."""

        def accumulate_spans(acc: Column, turn: Column) -> Column:
            start = (
                acc["at"] + len(self.open + self.after_role) + F.length(turn["role"])
            )
            end = start + F.length(turn["text"]) + len(self.close)
            extended_spans = F.concat(
                acc["spans"], F.array(F.struct(start, end)).cast(_SPANS_TYPE)
            )
            spans = F.when(
                turn["role"].isin(*self.trained_roles), extended_spans
            ).otherwise(acc["spans"])
            return F.struct(
                (end + len(self.after_turn)).alias("at"), spans.alias("spans")
            )

        initial = F.struct(
            F.lit(0).cast("long").alias("at"),
            F.array().cast(_SPANS_TYPE).alias("spans"),
        )
        return F.aggregate(turns, initial, accumulate_spans, lambda acc: acc["spans"])


def union_preference_turns(chosen: DataFrame, rejected: DataFrame) -> DataFrame:
    """Union chosen and rejected turns, labelled by ``side``, as input for ``format_preferences``."""
    return union_all(
        turns.select("conv_id", F.lit(side).alias("side"), "turn", "role", "text")
        for side, turns in zip(SIDES, (chosen, rejected))
    )


def format_preferences(
    turns: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Build one example per ``conv_id`` from rows of ``side``, ``turn``, ``role`` and ``text``.

    ``prompt`` is the longest common prefix of the two sides, compared by role and text, and has
    ``n_prompt_turns`` turns. ``chosen`` and ``rejected`` hold the remaining turns, so the prompt
    plus a completion is that side's full conversation. ``chosen_mask`` and ``rejected_mask`` are
    each completion's loss spans. ``status`` is ``identical`` if the sides are equal, ``no_answer``
    if either loss mask is empty, and ``ok`` otherwise.

    Turn numbers are used only for ordering: nulls sort first, and ties are broken by role, then
    text. Duplicate rows are removed. Null text is treated as empty, and a null role becomes the
    template's ``missing_role``. A side with no rows is an empty conversation. Rows with a null
    ``conv_id`` or a side not in ``SIDES`` are dropped, other columns are ignored, and empty input
    returns no rows. Text is never truncated.

    Uses a single shuffle with map-side deduplication. Each group is one example, so its size is
    bounded by its output row, regardless of how many examples share the same turns.
    """
    role = F.coalesce("role", F.lit(template.missing_role)).alias("role")
    turn = F.struct("turn", role, F.coalesce("text", F.lit("")).alias("text"))
    turns_by_side = {
        side: F.collect_set(F.when(F.col("side") == side, turn)) for side in SIDES
    }
    pairs = (
        turns.filter(F.col("conv_id").isNotNull() & F.col("side").isin(*SIDES))
        .groupBy("conv_id")
        .agg(
            *(
                F.sort_array(side_turns).alias(side)
                for side, side_turns in turns_by_side.items()
            )
        )
        .withColumn(
            "shared",
            evaluate_once(_common_prefix_length(F.col("chosen"), F.col("rejected"))),
        )
    )
    completions = {
        side: F.slice(side, F.col("shared") + 1, F.size(side)) for side in SIDES
    }
    examples = pairs.select(
        "conv_id",
        F.col("shared").alias("n_prompt_turns"),
        template.render(F.slice("chosen", 1, F.col("shared"))).alias("prompt"),
        *(
            template.render(completion).alias(side)
            for side, completion in completions.items()
        ),
        *(
            template.mask(completion).alias(f"{side}_mask")
            for side, completion in completions.items()
        ),
    )
    status = (
        F.when(F.col("chosen") == F.col("rejected"), "identical")
        .when(F.least(F.size("chosen_mask"), F.size("rejected_mask")) == 0, "no_answer")
        .otherwise("ok")
    )
    return examples.withColumn("status", status)


def _common_prefix_length(left: Column, right: Column) -> Column:
    def is_same_turn(a: Column, b: Column) -> Column:
        return a["role"].eqNullSafe(b["role"]) & a["text"].eqNullSafe(b["text"])

    matches = F.concat(F.zip_with(left, right, is_same_turn), F.array(F.lit(False)))
    return (F.array_position(matches, False) - 1).cast("int")
