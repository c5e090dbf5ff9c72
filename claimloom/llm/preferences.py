"""Format chosen and rejected conversations as a shared prompt and two completions with loss masks.

Uses only built-in expressions and a single shuffle on ``pair_id``. Conversation content is never a
shuffle key, so a first turn or conversation shared by many pairs does not cause skew.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    dense_rank,
    expr,
    length,
    lit,
    sort_array,
    struct,
    when,
)

SIDES = ("chosen", "rejected")
UNKNOWN_ROLE = "unknown"


class ChatTemplate(NamedTuple):
    """Turn format: ``opening`` + role + ``after_role`` + text + ``closing`` + ``separator``."""

    opening: str = "<|im_start|>"
    after_role: str = "\n"
    closing: str = "<|im_end|>"
    separator: str = "\n"


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    trained_roles: Sequence[str] = ("assistant",),
) -> DataFrame:
    """Return one row per ``pair_id`` from two tables of turns (``turn``, ``role`` and ``text``).

    ``prompt`` is the rendered common prefix of both conversations, ``prompt_turns`` turns long.
    ``chosen`` and ``rejected`` are the rendered completions. ``chosen_mask`` and ``rejected_mask``
    list the completion spans included in the loss: the text and closing marker of every turn whose
    role is in ``trained_roles``. Spans are 0-based ``start`` and ``stop`` character offsets. They
    are computed from lengths, so template markers inside the text cannot shift them. A pair is
    ``trainable`` if both completions have at least one span.

    Turns are ordered by ``turn`` with nulls last, then by role and text; turn numbers need not
    match between the sides. Duplicate rows count once. A null role defaults to 'unknown' and null
    text to an empty string. Turns with a null ``pair_id`` are dropped. Identical conversations have
    empty completions, and a pair with only one side has an empty prompt. Other columns are ignored.
    """
    pair_window = Window.partitionBy("pair_id")
    position = col("position")
    first_mismatch = F.min(
        when(~col("chosen").eqNullSafe(col("rejected")), position)
    ).over(pair_window)
    is_shared = coalesce(position < first_mismatch, lit(True))
    turns = _align_turns(chosen, rejected).withColumn("shared", is_shared)
    running_window = pair_window.orderBy(position).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )

    prompt = _concat_in_order(
        when(col("shared"), _render_turn(col("chosen"), template))
    )
    agg_exprs = [count_if("shared").alias("prompt_turns"), prompt.alias("prompt")]
    for side in SIDES:
        turn = col(side)
        completion_turn = when(~col("shared"), _render_turn(turn, template))
        stop = F.sum(length(completion_turn)).over(running_window) - len(
            template.separator
        )
        start = stop - length(turn["text"]) - len(template.closing)
        is_trained = ~col("shared") & turn["role"].isin(*trained_roles)
        span = when(is_trained, struct(start.alias("start"), stop.alias("stop")))
        turns = turns.withColumn(f"{side}_span", span)
        mask = sort_array(collect_list(f"{side}_span"))
        agg_exprs += [
            _concat_in_order(completion_turn).alias(side),
            mask.alias(f"{side}_mask"),
        ]
    is_trainable = expr("size(chosen_mask) > 0 AND size(rejected_mask) > 0")
    return (
        turns.groupBy("pair_id").agg(*agg_exprs).withColumn("trainable", is_trainable)
    )


def _align_turns(chosen: DataFrame, rejected: DataFrame) -> DataFrame:
    """Align ``chosen`` and ``rejected`` turns by pair and ``position``, with null if missing."""
    chosen_turns, rejected_turns = (
        turns.filter("pair_id IS NOT NULL").select(
            "pair_id",
            lit(side).alias("side"),
            "turn",
            coalesce("role", lit(UNKNOWN_ROLE)).alias("role"),
            coalesce("text", lit("")).alias("text"),
        )
        for side, turns in zip(SIDES, (chosen, rejected))
    )
    sort_keys = (asc_nulls_last("turn"), "role", "text")
    position = dense_rank().over(
        Window.partitionBy("pair_id", "side").orderBy(*sort_keys)
    )
    ranked = (
        chosen_turns.union(rejected_turns)
        .repartition("pair_id")
        .withColumn("position", position)
    )
    side_turns = (when(col("side") == side, struct("role", "text")) for side in SIDES)
    return ranked.groupBy("pair_id", "position").agg(
        *(F.max(turn).alias(side) for side, turn in zip(SIDES, side_turns))
    )


def _render_turn(turn: Column, template: ChatTemplate) -> Column:
    header = (lit(template.opening), turn["role"], lit(template.after_role))
    return concat(*header, turn["text"], lit(template.closing + template.separator))


def _concat_in_order(text: Column) -> Column:
    sorted_texts = sort_array(collect_list(struct("position", text.alias("piece"))))
    return array_join(sorted_texts["piece"], "")
