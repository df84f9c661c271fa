"""Test that word-by-word encoding produces the same token IDs as the tokenizers library does on full texts."""

import json
import sys
from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from starcast.llm import tokens
from starcast.llm.tokens import TokenEncoder, resolve_tokenizer_path
from tests.llm.support import random_prose

VOCABULARIES = ["word_bpe_49k.json", "byte_bpe_50k.json"]
WHITESPACE_CHARS = [
    character
    for character in map(chr, range(sys.maxunicode + 1))
    if character.isspace()
]
TEXT_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "a",
    "The",
    "'s",
    "'",
    "12",
    "~",
    "é",
    "\u0301",
    "я",
    "語",
    "😀",
    "\x00",
    "<|endoftext|>",
]
TEXT_FRAGMENTS += [".", ",", "?", "A", "J", "\u030c", "Σ", "'S", "<|ENDOFTEXT|>"]
texts = st.lists(
    st.just(" ") | st.sampled_from(TEXT_FRAGMENTS) | st.sampled_from(WHITESPACE_CHARS),
    max_size=20,
).map("".join)


@cache
def definition_of(vocabulary: str) -> str:
    return Path(resolve_tokenizer_path(vocabulary)).read_text(encoding="utf-8")


library_of = cache(Tokenizer.from_str)
encoder_of = cache(TokenEncoder)


def assert_matches_reference(
    encoder: TokenEncoder, tokenizer_json: str, batch: list[str]
) -> None:
    expected = [
        library_of(tokenizer_json).encode(text, add_special_tokens=False).ids
        for text in batch
    ]
    sliced = pa.array(["before ", *batch, " after"], pa.string())[1:-1]
    assert [row.tolist() for row in encoder.encode(sliced)] == expected


@pytest.mark.parametrize("vocabulary", VOCABULARIES)
@settings(max_examples=400, deadline=None, derandomize=True, database=None)
@given(batch=st.lists(texts, max_size=5))
def test_mixed_words_and_whitespace_match_reference(vocabulary, batch):
    assert_matches_reference(
        encoder_of(definition_of(vocabulary)), definition_of(vocabulary), batch
    )


@pytest.mark.parametrize("vocabulary", VOCABULARIES)
def test_word_cache_respects_byte_limit(vocabulary, monkeypatch):
    monkeypatch.setattr(tokens, "_REMEMBERED_BYTES", 10_000)
    encoder = TokenEncoder(definition_of(vocabulary))
    for text in ("x" * 20_000, *(random_prose(seed, 100) for seed in range(10))):
        assert_matches_reference(encoder, definition_of(vocabulary), [text])
    assert 1_000 < encoder._known.nbytes + encoder._known_ids.values.nbytes <= 10_000


def test_case_and_punctuation_variants_share_one_cache_entry():
    encoder = TokenEncoder(definition_of("word_bpe_49k.json"))
    assert_matches_reference(
        encoder,
        definition_of("word_bpe_49k.json"),
        ["word Word WORD word, Word. word."],
    )
    assert sorted(encoder._known.to_pylist()) == [",", ".", "word"]


@settings(max_examples=400, deadline=None, derandomize=True, database=None)
@given(
    words=st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=4).map("".join), max_size=10
    )
)
def test_words_with_trailing_punctuation_match_reference(words):
    tokenizer_json = definition_of("word_bpe_49k.json")
    assert_matches_reference(
        encoder_of(tokenizer_json),
        tokenizer_json,
        [f"{word}{suffix}" for word in words for suffix in (".", "Z,", "s!")],
    )


@pytest.mark.parametrize(
    "change", ["keeps case", "keeps marks", "added word", "added abbreviation"]
)
def test_variants_are_not_merged_when_tokenizer_distinguishes_them(change):
    config = json.loads(definition_of("word_bpe_49k.json"))
    added_tokens = config["added_tokens"]
    config |= {
        "keeps case": {"normalizer": {"type": "NFC"}},
        "keeps marks": {"pre_tokenizer": {"type": "WhitespaceSplit"}},
        "added word": {
            "added_tokens": [
                *added_tokens,
                added_tokens[0] | {"id": 49_408, "content": "STOP"},
            ]
        },
        "added abbreviation": {
            "added_tokens": [
                *added_tokens,
                added_tokens[0] | {"id": 49_408, "content": "etc."},
            ]
        },
    }[change]
    assert_matches_reference(
        TokenEncoder(json.dumps(config)),
        json.dumps(config),
        ["Stop, STOP stop etc. Etc."],
    )


def test_multi_word_token_falls_back_to_full_text_encoding():
    config = json.loads(definition_of("byte_bpe_50k.json"))
    config["added_tokens"].append(
        config["added_tokens"][0] | {"id": 50_257, "content": "two words"}
    )
    assert_matches_reference(
        TokenEncoder(json.dumps(config)), json.dumps(config), ["say two words now", ""]
    )
