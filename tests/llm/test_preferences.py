"""Tests for formatting and tokenizing preference pairs. All chat turns are synthetic."""

import random

import pytest
from tokenizers import Tokenizer

from starcast.llm.preferences import (
    SIDES,
    ChatTemplate,
    format_preferences,
    tokenize_preferences,
)
from starcast.llm.tokens import resolve_tokenizer_path
from tests.llm.support import random_prose, with_conflicting_columns
from tests.support import create_df

TURNS_SCHEMA = "pair_id bigint, side string, turn bigint, role string, text string"
SIMPLE_TEMPLATE = ChatTemplate("<", ">", ".")


def render_turns(turns: list[tuple]) -> str:
    return "".join(f"<{role}>{text}." for role, text in turns)


@pytest.mark.parametrize("page_turns", [1024, 2])
def test_prompts_and_completions_match_brute_force(spark, page_turns):
    rng = random.Random(0)

    def random_turns() -> list[tuple]:
        roles = ["user", "assistant"]
        texts = ["yes", "nö 😀", "", "<assistant>no."]
        return [(rng.choice(roles), rng.choice(texts)) for _ in range(rng.randrange(5))]

    pairs = [
        (prefix + random_turns(), prefix + random_turns())
        for prefix in (random_turns() for _ in range(80))
    ]
    rows = [
        (pair_id, side, turn_index, *turn)
        for pair_id, pair in enumerate(pairs)
        for side, turns in zip(SIDES, pair)
        for turn_index, turn in enumerate(turns)
    ]
    actual = sorted(
        format_preferences(
            create_df(spark, rng.sample(rows, len(rows)), TURNS_SCHEMA),
            SIMPLE_TEMPLATE,
            page_turns,
        ).collect()
    )
    for pair_id, pair in enumerate(pairs):
        pages = [row for row in actual if row.pair_id == pair_id]
        prefix_length = max(
            length
            for length in range(min(map(len, pair)) + 1)
            if pair[0][:length] == pair[1][:length]
        )
        assert sum(page.prompt_turns for page in pages) == prefix_length
        assert "".join(page.prompt for page in pages) == render_turns(
            pair[0][:prefix_length]
        )
        assert all(page.differs == (pair[0] != pair[1]) for page in pages)
        for side, turns in zip(SIDES, pair):
            assert "".join(page[side] for page in pages) == render_turns(
                turns[prefix_length:]
            )
            span_texts = [
                page[side][start:end]
                for page in pages
                for start, end in page[f"{side}_spans"]
            ]
            assert span_texts == [
                f"{text}."
                for role, text in turns[prefix_length:]
                if role == "assistant"
            ]


def test_handles_nulls_duplicates_and_empty_input(spark):
    long_text = random_prose(0, 20_000)
    rows = [
        (None, side, turn, role, None)
        for side in SIDES
        for turn, role in ((None, None), (0, "user"), (0, "user"))
    ]
    rows += [(1, "chosen", 3, "assistant", text) for text in (long_text, "A")] + [
        (2, None, 0, "user", "x")
    ]
    turns_df = with_conflicting_columns(create_df(spark, rows, TURNS_SCHEMA))
    result_df = (
        format_preferences(turns_df, SIMPLE_TEMPLATE)
        .orderBy("pair_id", "page")
        .select("differs", "prompt", *SIDES)
    )
    assert [tuple(row) for row in result_df.collect()] == [
        (False, "<unknown>.<user>.", "", ""),
        (True, "", f"<assistant>A.<assistant>{long_text}.", ""),
    ]
    assert (
        tokenize_preferences(
            format_preferences(turns_df.limit(0)),
            resolve_tokenizer_path("byte_bpe_50k.json"),
        ).collect()
        == []
    )


def test_repeated_turns_are_counted_per_side(spark):
    turn_numbers = {"chosen": [None, 0, 1, 5], "rejected": [0, 2]}
    rows = [
        (1, side, turn, "user", "again")
        for side in SIDES
        for turn in turn_numbers[side]
    ]
    (row,) = format_preferences(
        create_df(spark, rows, TURNS_SCHEMA), SIMPLE_TEMPLATE
    ).collect()
    assert (row.prompt, row.chosen, row.rejected) == (
        "<user>again." * 2,
        "<user>again." * 2,
        "",
    )


def test_loss_masks_cover_exactly_the_assistant_tokens(spark):
    conversations = {"chosen": ["Hi", "Hello 😀", "More?", "Sure"], "rejected": ["Hi"]}
    rows = [
        (1, side, n, ("user", "assistant")[n % 2], text)
        for side in SIDES
        for n, text in enumerate(conversations[side])
    ]
    tokenizer_path = resolve_tokenizer_path("byte_bpe_50k.json")
    (row,) = tokenize_preferences(
        format_preferences(create_df(spark, rows, TURNS_SCHEMA)), tokenizer_path
    ).collect()
    decode = Tokenizer.from_file(tokenizer_path).decode
    assert decode(row.prompt_ids) == row.prompt == "<|im_start|>user\nHi<|im_end|>\n"
    assert (
        decode(row.chosen_ids) == row.chosen
        and row.rejected_ids == row.rejected_mask == []
    )
    target_ids = [
        token
        for token, is_target in zip(row.chosen_ids, row.chosen_mask, strict=True)
        if is_target
    ]
    assert decode(target_ids) == "Hello 😀<|im_end|>\nSure<|im_end|>\n"
