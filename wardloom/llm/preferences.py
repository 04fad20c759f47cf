"""Format chosen and rejected conversations for preference training using column expressions."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardloom.llm.corpus import MAX_LONG, text_or_empty
from wardloom.operators.skew import salted_join


@dataclass(frozen=True)
class ChatTemplate:
    """Turn delimiters (ChatML by default) and the roles included in the training loss."""

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    end_of_turn: str = "<|im_end|>"
    after_turn: str = "\n"
    trained_roles: Sequence[str] = ("assistant",)

    def render(self, role: Column, text: Column) -> Column:
        """Render a turn as text."""
        suffix = F.lit(self.end_of_turn + self.after_turn)
        return F.concat(
            F.lit(self.before_role), role, F.lit(self.after_role), text, suffix
        )

    def mask(self, role: Column, text: Column) -> Column:
        """Build the per-character loss mask for the output of `render`.

        The mask is 1 for a trained role's text and end-of-turn marker, and 0 elsewhere.
        """
        mask_bit = F.when(role.isin(*self.trained_roles), "1").otherwise("0")
        return F.concat(
            F.repeat(
                F.lit("0"), F.length(role) + len(self.before_role + self.after_role)
            ),
            F.repeat(mask_bit, F.length(text) + len(self.end_of_turn)),
            F.lit("0" * len(self.after_turn)),
        )


CHAT_ML = ChatTemplate()


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    template: ChatTemplate = CHAT_ML,
    turns_per_row: int = 4_096,
) -> DataFrame:
    """Render each conversation pair as a shared prompt and two completions with loss masks.

    Both inputs have ``conv_id``, ``turn``, ``role`` and ``text``. Turns are numbered from 0, and a
    pair diverges at the first turn that differs. Returns ``conv_id``, ``part``, ``prompt``,
    ``chosen``, ``rejected``, the `ChatTemplate.mask` of both completions, the turn count of each
    section, and ``usable``, which is true if both completions have a turn from a trained role. A
    conversation produces one row (part 0) unless it exceeds ``turns_per_row``, in which case it is
    split so that no task has to hold all of it. Concatenate its rows in ``part`` order to
    reconstruct each column.

    Null texts become empty and null roles become ``unknown``. Null turn numbers sort last, in the
    same part as the last numbered turn. Null ids form one conversation. Duplicate rows count once;
    different turns with the same number are ordered by role and text. An identical pair has only a
    prompt, and an unmatched conversation has no prompt; neither is usable. Long texts are not
    truncated. Other columns are ignored, and empty inputs produce an empty result.
    """
    turns = _turns(chosen, True).unionByName(_turns(rejected, False))
    with_divergence = salted_join(
        turns, _find_divergence_turns(turns, template), ["conversation"]
    )

    in_prompt = F.col("fork").isNull() | (F.col("turn") < F.col("fork"))
    sections = {
        "prompt": in_prompt & F.col("is_chosen"),
        "chosen": ~in_prompt & F.col("is_chosen"),
        "rejected": ~in_prompt & ~F.col("is_chosen"),
    }
    clamped_turn = F.greatest(F.least("turn", "last_turn"), F.lit(0))
    part = F.call_function("div", clamped_turn, F.lit(turns_per_row))
    turn_struct = F.struct("turn", "role", "text")
    section_aggs = (
        F.sort_array(F.collect_set(F.when(in_section, turn_struct)))
        for in_section in sections.values()
    )
    grouped = with_divergence.groupBy("conversation", part, "usable").agg(*section_aggs)
    grouped = grouped.toDF("conversation", "part", "usable", *sections)

    def format_section(section: str, formatter) -> Column:
        return F.array_join(
            F.transform(section, lambda turn: formatter(turn.role, turn.text)), ""
        )

    return grouped.select(
        "conversation.conv_id",
        "part",
        *(format_section(name, template.render).alias(name) for name in sections),
        *(
            format_section(name, template.mask).alias(f"{name}_mask")
            for name in ("chosen", "rejected")
        ),
        *(F.size(name).alias(f"n_{name}_turns") for name in sections),
        "usable",
    )


def _turns(df: DataFrame, is_chosen: bool) -> DataFrame:
    # Wrap the id in a struct to make the join key null-safe.
    return df.select(
        F.struct("conv_id").alias("conversation"),
        F.coalesce(F.col("turn").cast("long"), F.lit(MAX_LONG)).alias("turn"),
        F.coalesce(F.col("role").cast("string"), F.lit("unknown")).alias("role"),
        text_or_empty().alias("text"),
        F.lit(is_chosen).alias("is_chosen"),
    )


def _find_divergence_turns(turns: DataFrame, template: ChatTemplate) -> DataFrame:
    """Find each conversation's first turn present on only one side, shuffling digests instead of texts."""
    distinct_turns = turns.groupBy(
        "conversation", "turn", "role", F.sha2("text", 256)
    ).agg(
        F.bool_or("is_chosen").alias("in_chosen"),
        F.bool_or(~F.col("is_chosen")).alias("in_rejected"),
    )

    def max_turn_where(condition: Column) -> Column:
        return F.max(F.when(condition, F.col("turn")))

    divergence = F.min(
        F.when(F.col("in_chosen") != F.col("in_rejected"), F.col("turn"))
    )
    is_trained = F.col("role").isin(*template.trained_roles)
    has_trained_turn = [
        max_turn_where(is_trained & F.col(side)) >= divergence
        for side in ("in_chosen", "in_rejected")
    ]
    return distinct_turns.groupBy("conversation").agg(
        divergence.alias("fork"),
        F.coalesce(max_turn_where(F.col("turn") < MAX_LONG), F.lit(0)).alias(
            "last_turn"
        ),
        F.coalesce(has_trained_turn[0] & has_trained_turn[1], F.lit(False)).alias(
            "usable"
        ),
    )
