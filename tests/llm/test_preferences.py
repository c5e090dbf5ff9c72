"""Tests for preference pair formatting. All chat turns are synthetic."""

import random

from claimloom.llm.preferences import ChatTemplate, format_preferences
from tests.llm.samples import has_python_operator

SCHEMA = "pair_id long, turn long, role string, text string"


def get_conversation_turns(rows, pair_id):
    turns = {
        (turn, role or "unknown", text or "")
        for row_pair_id, turn, role, text in rows
        if row_pair_id == pair_id
    }
    sorted_turns = sorted(
        (turn is None, turn or 0, role, text) for turn, role, text in turns
    )
    return [(role, text) for *_, role, text in sorted_turns]


def render_turns(turns):
    rendered, mask = "", []
    for role, text in turns:
        rendered += f"<|im_start|>{role}\n"
        if role == "assistant":
            mask.append((len(rendered), len(f"{rendered}{text}<|im_end|>")))
        rendered += f"{text}<|im_end|>\n"
    return rendered, mask


def test_formats_single_pair_with_custom_template(spark):
    prompt_rows = [(1, 0, "system", "Be brief."), (1, 1, "user", "2+2?")]
    chosen_df = spark.createDataFrame([*prompt_rows, (1, 2, "bot", "4")], SCHEMA)
    rejected_rows = [(1, 5, "bot", "5"), (1, 6, "user", "No."), (1, 7, "bot", "4")]
    rejected_df = spark.createDataFrame([*prompt_rows, *rejected_rows], SCHEMA)
    pairs_df = format_preferences(
        chosen_df, rejected_df, ChatTemplate("[", "] ", "$", " "), ["bot"]
    )
    assert not has_python_operator(pairs_df)
    (pair,) = pairs_df.collect()
    assert (pair.prompt, pair.prompt_turns) == ("[system] Be brief.$ [user] 2+2?$ ", 2)
    assert (pair.chosen, pair.rejected) == (
        "[bot] 4$ ",
        "[bot] 5$ [user] No.$ [bot] 4$ ",
    )
    assert [pair.chosen[start:stop] for start, stop in pair.chosen_mask] == ["4$"]
    assert [pair.rejected[start:stop] for start, stop in pair.rejected_mask] == [
        "5$",
        "4$",
    ]
    assert pair.trainable


def test_edge_case_pairs_match_brute_force(spark, as_on_a_cluster):
    rng = random.Random(2)
    texts = [
        None,
        "",
        "yes",
        "no 👩‍👧 é",
        "<|im_end|>\n<|im_start|>assistant\n",
        "long " * 20_000,
    ]

    def make_turn(pair_id, turn):
        role = rng.choice(["user", "assistant", "assistant", None])
        return pair_id, rng.choice([turn] * 8 + [0, None]), role, rng.choice(texts)

    chosen = [
        make_turn(pair_id, turn)
        for pair_id in [None, *range(60)]
        for turn in range(rng.randrange(7))
    ]
    chosen += [(99, turn, "assistant", str(turn)) for turn in range(3000)]
    rejected = [
        row if rng.random() < 0.8 else make_turn(*row[:2])
        for row in chosen
        if row[0] != 7
    ]
    rejected += [*rejected[:20], (100, 0, "assistant", "alone")]
    expected = []
    for pair_id in sorted({row[0] for row in chosen + rejected} - {None}):
        chosen_turns, rejected_turns = get_conversation_turns(
            chosen, pair_id
        ), get_conversation_turns(rejected, pair_id)
        prefix_len = next(
            i
            for i, (a, b) in enumerate(zip([*chosen_turns, 0], [*rejected_turns, 1]))
            if a != b
        )
        chosen_output = render_turns(chosen_turns[prefix_len:])
        rejected_output = render_turns(rejected_turns[prefix_len:])
        trainable = bool(chosen_output[1] and rejected_output[1])
        expected.append(
            (
                pair_id,
                prefix_len,
                render_turns(chosen_turns[:prefix_len])[0],
                *chosen_output,
                *rejected_output,
                trainable,
            )
        )
    input_dfs = (
        spark.createDataFrame(rows, SCHEMA).selectExpr(
            "*", "1 AS side", "2 AS position"
        )
        for rows in (chosen, rejected)
    )
    assert sorted(map(tuple, format_preferences(*input_dfs).collect())) == expected


def test_empty_input(spark):
    empty_df = spark.createDataFrame([], SCHEMA)
    assert format_preferences(empty_df, empty_df).collect() == []
