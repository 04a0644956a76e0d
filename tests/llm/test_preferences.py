"""Tests for preference pair formatting. All chat turns are synthetic."""

from skyledger.llm.preferences import (
    ChatTemplate,
    format_preferences,
    union_preference_turns,
)
from tests.compare import get_physical_plan
from tests.llm.corpus import collect_by_key, with_conflicting_columns

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def run_format_preferences(spark, chosen, rejected, **options):
    side_dfs = (
        spark.createDataFrame(rows, TURNS_SCHEMA) for rows in (chosen, rejected)
    )
    turns_df = union_preference_turns(
        *(with_conflicting_columns(df, "side") for df in side_dfs)
    )
    invalid_side_df = turns_df.selectExpr(
        "99L", "explode(array('other', NULL))", "turn", "role", "text"
    )
    input_df = with_conflicting_columns(
        turns_df.union(invalid_side_df), "chosen", "prompt", "shared", "status"
    )
    return collect_by_key(
        format_preferences(input_df.coalesce(2), **options), "conv_id"
    )


def extract_masked_spans(row, side):
    return [row[side][span.start : span.end] for span in row[f"{side}_mask"]]


def test_prompt_is_common_prefix_and_loss_mask_covers_only_later_responses(spark):
    prompt_turns = [
        (1, 0, "user", "Hi"),
        (1, 1, "assistant", "Hello"),
        (1, 2, "user", "2+2?"),
    ]
    chosen = [*prompt_turns, (1, 3, "assistant", "4 😀")]
    chosen += [(1, 4, "user", "Ta"), (1, 5, "assistant", "Bye")]
    rejected = [*prompt_turns, (1, 3, "assistant", "5"), (1, 4, "user", "Ta")]
    row = run_format_preferences(spark, chosen[::-1], rejected)[1]
    assert (row.n_prompt_turns, row.status) == (3, "ok")
    assert row.prompt == "".join(
        f"<|im_start|>{role}\n{text}<|im_end|>\n" for _, _, role, text in prompt_turns
    )
    assert (
        row.rejected
        == "<|im_start|>assistant\n5<|im_end|>\n<|im_start|>user\nTa<|im_end|>\n"
    )
    assert extract_masked_spans(row, "chosen") == ["4 😀<|im_end|>", "Bye<|im_end|>"]
    assert extract_masked_spans(row, "rejected") == ["5<|im_end|>"]


def test_turn_numbers_are_used_only_for_ordering(spark):
    chosen = [(1, 0, "user", "q"), (1, 1, "bot", "a")]
    rejected = [(1, 10, "user", "q"), (1, 30, "user", "a"), (1, 40, "bot", "b")]
    template = ChatTemplate("[", "] ", "$", "", trained_roles=("bot",))
    row = run_format_preferences(spark, chosen, rejected, template=template)[1]
    assert (row.prompt, row.chosen, row.rejected) == (
        "[user] q$",
        "[bot] a$",
        "[user] a$[bot] b$",
    )
    assert extract_masked_spans(row, "rejected") == ["b$"]


def test_handles_nulls_ties_duplicates_and_unpaired_conversations(spark):
    edge_cases = [
        (1, None, None, None),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (None, 0, "user", "x"),
    ]
    long_text = "word " * 200_000
    rows = run_format_preferences(
        spark, [*edge_cases, *edge_cases, (2, 0, "assistant", long_text)], edge_cases
    )
    assert rows.keys() == {1, 2}
    assert (rows[1].status, rows[1].n_prompt_turns, rows[1].chosen) == (
        "identical",
        3,
        "",
    )
    assert rows[1].prompt.startswith(
        "<|im_start|>unknown\n<|im_end|>\n<|im_start|>user\na"
    )
    assert (rows[2].status, rows[2].prompt, rows[2].rejected) == ("no_answer", "", "")
    assert extract_masked_spans(rows[2], "chosen") == [long_text + "<|im_end|>"]


def test_handles_empty_input_and_plan_has_one_shuffle_and_no_python_udfs(
    spark, sample_dir
):
    assert run_format_preferences(spark, [], []) == {}
    turns_df = spark.read.parquet(f"{sample_dir}/conversations.parquet")
    plan = get_physical_plan(
        format_preferences(union_preference_turns(turns_df, turns_df))
    )
    assert (
        plan.count(") Exchange") == 1 and "Python" not in plan and "Arrow" not in plan
    )
