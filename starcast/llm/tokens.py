"""Token ids of texts, from a vocabulary file of the tokenizers library."""

import os
from collections.abc import Callable, Sequence
from functools import cached_property
from itertools import batched, chain
from pathlib import Path
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from starcast.llm.ragged import Ragged
from starcast.llm.sharing import share
from starcast.llm.text import CLOSING_MARKS, Words

ID_TYPE = np.dtype("<u4")
_MAX_FILE_BYTES = 256 * 2**20
# What a worker spends on remembering words and their ids; enough for about 400,000 of them.
_REMEMBERED_BYTES = 16 * 2**20
_WORDS_PER_CALL = 200
# Stands between the words that are encoded in one call.
_SEPARATOR = " ~ "
_PROBE = "It's  a probe,\tof\rthe\nspaces\x0bin\x0call 12 345 words .\n\n Été "
_NO_IDS = Ragged.of_lengths(np.empty(0, ID_TYPE), [])


class TokenEncoder:
    """Encodes batches of texts without special tokens, truncation or padding.

    Most tokenizers never merge across the start of a word, and so give a text the ids of its words.
    Each distinct word is then encoded once and remembered, which is several times faster.
    """

    def __init__(self, definition: str):
        self._definition = definition
        self._known = pa.array([], pa.large_string())
        self._known_ids = _NO_IDS

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # A task has one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _drops_spaces(self) -> bool:
        whole, separator = self._each([_PROBE, _SEPARATOR])
        return (
            np.array_equal(whole, self._each(_PROBE.split()).values)
            and len(separator) == 1
        )

    @cached_property
    def _sees_bare_words(self) -> bool:
        """Whether "Word," reaches the model as "word" and ",", so that a word's spellings are remembered once."""
        normalizer = self._tokenizer.normalizer
        first_step = self._tokenizer.pre_tokenizer
        added = self._tokenizer.get_added_tokens_decoder().values()
        may_touch = any(
            token.content[-1] in ascii_letters + CLOSING_MARKS for token in added
        )
        if (
            may_touch
            or normalizer is None
            or first_step is None
            or not self._drops_spaces
        ):
            return False
        parts = [
            (letter * 3, mark) for letter in ascii_letters for mark in CLOSING_MARKS
        ]
        seen = first_step.pre_tokenize_str(
            normalizer.normalize_str(" ".join(map("".join, parts)))
        )
        return [piece for piece, _ in seen] == [
            part.lower() for part in chain.from_iterable(parts)
        ]

    @cached_property
    def _split(self) -> Callable[[pa.Array], Words] | None:
        """A way to cut texts into words that changes no id, if one is known for the tokenizer."""
        if self._drops_spaces:
            return Words.split
        first_step = self._tokenizer.pre_tokenizer
        added = self._tokenizer.get_added_tokens_decoder().values()
        is_byte_level = (
            isinstance(first_step, ByteLevel)
            and first_step.use_regex
            and not first_step.add_prefix_space
        )
        takes_spaces = any(
            " " in token.content or token.lstrip or token.rstrip for token in added
        )
        return (
            Words.spaced
            if is_byte_level and self._tokenizer.normalizer is None and not takes_spaces
            else None
        )

    def encode(self, texts: pa.Array, end_id: int | None = None) -> Ragged:
        """The ids of each text, followed by `end_id` if one is given."""
        if self._split:
            words = self._split(texts)
            ids = words.index.expand(
                self._word_ids(words.vocabulary.cast(self._known.type))
            )
        else:
            ids = Ragged.stacked(
                [_NO_IDS, *(self._each([text]) for text in texts.to_pylist())]
            )
        if end_id is None:
            return ids
        return Ragged.of_lengths(
            np.insert(ids.values, ids.bounds[1:], end_id), ids.lengths + 1
        )

    def _each(self, texts: Sequence[str]) -> Ragged:
        rows = [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]
        return Ragged.of_lengths(
            np.fromiter(chain.from_iterable(rows), ID_TYPE), list(map(len, rows))
        )

    def _word_ids(self, words: pa.Array) -> Ragged:
        if not self._sees_bare_words:
            return self._remembered_ids(words)
        bare = Words.bare(words)
        return bare.index.expand(self._remembered_ids(bare.vocabulary))

    def _remembered_ids(self, words: pa.Array) -> Ragged:
        """The ids of distinct words. These are hashed and the known ones looked up, since they are fewer."""
        places = pc.index_in(self._known, words)
        rows = np.full(len(words), -1)
        rows[places.drop_null().to_numpy()] = np.flatnonzero(places.is_valid())
        new = words.filter(rows < 0)
        rows[rows < 0] = len(self._known) + np.arange(len(new))
        calls = batched(new.to_numpy(zero_copy_only=False), _WORDS_PER_CALL)
        ids = Ragged.stacked([self._known_ids, *map(self._encode_words, calls)])
        if self._known.nbytes + new.nbytes + ids.values.nbytes <= _REMEMBERED_BYTES:
            self._known, self._known_ids = pa.concat_arrays([self._known, new]), ids
        return ids.take(rows)

    def _encode_words(self, words: Sequence[str]) -> Ragged:
        """As one text where a separator can tell the words apart, since every text has a cost of its own."""
        if self._drops_spaces:
            ids = self._each([_SEPARATOR.join(["", *words, ""])]).values
            cuts = np.flatnonzero(ids == ids[0])
            if len(cuts) == len(words) + 1:
                return Ragged(ids[ids != ids[0]], cuts - np.arange(len(cuts)))
        return self._each(words)


def broadcast_encoder(tokenizer_file: str) -> Broadcast:
    """An Encoder that each worker loads once. Only the submitting machine needs the file."""
    file = Path(tokenizer_file)
    if file.stat().st_size > _MAX_FILE_BYTES:
        raise ValueError(f"{file} is too large for a vocabulary")
    return share(TokenEncoder(file.read_text(encoding="utf-8")))


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """A vocabulary file in `folder`, or else in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
