"""Tests for preference pair formatting. All chat turns are synthetic."""

import random
from collections import defaultdict

from tests.helpers import assert_same_rows, create_df, get_physical_plan, tuples
from tests.llm.samples import with_clashing_columns
from wardloom.llm.preferences import ChatTemplate, format_preferences

SHORT_TEMPLATE = ChatTemplate("<", ">", "$", "/", trained_roles=("a",))
TEXT_COLUMNS = ("prompt", "chosen", "rejected", "chosen_mask", "rejected_mask")


def formatted(spark, chosen, rejected, *options):
    schema = "conv_id bigint, turn bigint, role string, text string"
    input_dfs = (
        with_clashing_columns(create_df(spark, schema, rows))
        for rows in (chosen, rejected)
    )
    return format_preferences(*input_dfs, *options)


def test_shared_prefix_becomes_prompt_and_loss_mask_covers_only_responses(spark):
    prompt_turns = [(1, 0, "system", "Be brief."), (1, 1, "user", "2+2?")]
    pair_df = formatted(
        spark,
        [*prompt_turns, (1, 2, "assistant", "4")],
        [(1, 2, "assistant", "😀😀"), *prompt_turns],
    )
    row = pair_df.first()
    assert row.prompt == (
        "<|im_start|>system\nBe brief.<|im_end|>\n<|im_start|>user\n2+2?<|im_end|>\n"
    )
    assert row.chosen == "<|im_start|>assistant\n4<|im_end|>\n" and row.usable
    char_flags = zip(row.rejected, row.rejected_mask, strict=True)
    assert "".join(char for char, flag in char_flags if flag == "1") == "😀😀<|im_end|>"
    assert not any(
        node in get_physical_plan(pair_df)
        for node in ("EvalPython", "InArrow", "InPandas")
    )


def test_random_pairs_match_brute_force_with_and_without_chunking(shuffling):
    def render(turns):
        return "".join(f"<{role}>{text}$/" for role, text in turns)

    def build_loss_mask(turns):
        return "".join(
            f"000{str(int(role == 'a')) * (len(text) + 1)}0" for role, text in turns
        )

    def generate_turns():
        return [
            (rng.choice("au"), rng.choice(["", "x", "éy"]))
            for _ in range(rng.randint(0, 5))
        ]

    rng = random.Random(1)
    inputs = ([], [])
    expected = []
    for conv_id in range(200):
        shared_turns = [
            ("u", "long " * 300_000 if conv_id == 0 else "hi"),
            *generate_turns(),
        ]
        chosen, rejected = (
            shared_turns + generate_turns(),
            shared_turns + generate_turns(),
        )
        for rows, turns in zip(inputs, (chosen, rejected), strict=True):
            rows += [(conv_id, i, *turn) for i, turn in enumerate(turns)] * rng.randint(
                1, 2
            )
        prefix_len = max(
            i
            for i in range(min(len(chosen), len(rejected)) + 1)
            if chosen[:i] == rejected[:i]
        )
        completions = chosen[prefix_len:], rejected[prefix_len:]
        usable = all("1" in build_loss_mask(completion) for completion in completions)
        expected.append(
            (
                conv_id,
                *map(render, (chosen[:prefix_len], *completions)),
                *map(build_loss_mask, completions),
                usable,
            )
        )

    unchunked_df = formatted(shuffling, *inputs, SHORT_TEMPLATE)
    assert_same_rows(unchunked_df.select("conv_id", *TEXT_COLUMNS, "usable"), expected)
    parts = defaultdict(list)
    for row in (
        formatted(shuffling, *inputs, SHORT_TEMPLATE, 3).orderBy("part").collect()
    ):
        assert row.n_prompt_turns + row.n_chosen_turns <= 3
        parts[row.conv_id].append([row[name] for name in TEXT_COLUMNS])
    reassembled = [
        (key, *map("".join, zip(*rows, strict=True))) for key, rows in parts.items()
    ]
    assert_same_rows(reassembled, [row[:-1] for row in expected])


def test_handles_nulls_tied_turns_and_unpaired_conversations(spark):
    chosen = [
        (None, 0, None, None),
        (None, None, "a", "x"),
        (2, 0, "a", "b"),
        (2, 0, "a", "a"),
    ]
    rejected = [(None, 0, "unknown", ""), (None, None, "a", "y")]
    rejected += [(2, 0, "a", "a"), (3, 0, "a", "z")]
    assert_same_rows(
        formatted(spark, chosen, rejected, SHORT_TEMPLATE).select(
            "conv_id", "part", *TEXT_COLUMNS[:3], "usable"
        ),
        [
            (None, 0, "<unknown>$/", "<a>x$/", "<a>y$/", True),
            (2, 0, "", "<a>a$/<a>b$/", "<a>a$/", True),
            (3, 0, "", "", "<a>z$/", False),
        ],
    )


def test_empty_inputs_return_no_pairs(spark):
    assert tuples(formatted(spark, [], [])) == []
