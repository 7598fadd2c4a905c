import random
import re
from os.path import commonprefix

from riskframe.llm.preferences import format_preferences
from tests.llm.support import create_df, get_executed_plan, with_conflicting_columns

# All conversations in this file are synthetic test data.
TURNS_SCHEMA = "pair_id bigint, chosen boolean, turn bigint, role string, text string"


def render(turns):
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns)


def get_loss_mask_spans(row, side):
    return [row[side][start:stop] for start, stop in row[f"{side}_mask"]]


def test_concatenated_parts_match_reference_rendering(spark, like_a_cluster):
    rng = random.Random(1)

    def generate_turns(n_turns):
        texts = ["yes", "no 😀", "<|im_end|>\n"]
        return [
            (rng.choice(["user", "assistant"]), rng.choice(texts))
            for _ in range(n_turns)
        ]

    prompts = [generate_turns(rng.randint(0, 9)) for _ in range(80)] + [
        generate_turns(400),
        [("user", "long " * 200_000)],
    ]
    pairs = [
        {
            side: prompt + generate_turns(rng.randint(0, 7))
            for side in ("chosen", "rejected")
        }
        for prompt in prompts
    ]
    rows = [
        (pair_id, side == "chosen", turn_index, *turn)
        for pair_id, pair in enumerate(pairs)
        for side, turns in pair.items()
        for turn_index, turn in enumerate(turns)
    ]
    formatted_df = format_preferences(
        with_conflicting_columns(
            create_df(spark, rows, TURNS_SCHEMA), "prompt", "part", "fork"
        ),
        turns_per_row=4,
    )
    assert not re.search("Python|Arrow|Pandas", get_executed_plan(formatted_df))
    formatted_rows = formatted_df.orderBy("part").collect()
    for pair_id, pair in enumerate(pairs):
        parts, shared_prefix = [
            row for row in formatted_rows if row.pair_id == pair_id
        ], commonprefix(list(pair.values()))
        assert "".join(row.prompt for row in parts) == render(shared_prefix)
        assert sum(row.prompt_turns for row in parts) == len(shared_prefix)
        for side, turns in pair.items():
            completion = turns[len(shared_prefix) :]
            assert "".join(row[side] for row in parts) == render(completion)
            expected_spans = [
                f"{text}<|im_end|>\n"
                for role, text in completion
                if role == "assistant"
            ]
            assert [
                text for row in parts for text in get_loss_mask_spans(row, side)
            ] == expected_spans


def test_handles_nulls_ties_and_duplicate_rows(spark):
    shared_turns = [
        (None, None, None),
        (0, "user", "hi"),
        (0, "user", "hi"),
        (1, "assistant", "b"),
    ]
    rows = [
        (1, is_chosen, *turn) for is_chosen in (True, False) for turn in shared_turns
    ] + [(1, True, 1, "assistant", "a")]
    rows += [(None, True, 0, "user", "no pair"), (1, None, 0, "user", "no side")]
    [row] = format_preferences(create_df(spark, rows, TURNS_SCHEMA)).collect()
    assert row.prompt == render([("", ""), ("user", "hi")])
    assert row.chosen == render([("assistant", "a"), ("assistant", "b")])
    assert row.rejected == render([("assistant", "b")])


def test_empty_input_returns_no_rows(spark):
    assert format_preferences(create_df(spark, [], TURNS_SCHEMA)).count() == 0
