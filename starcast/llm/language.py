"""Language identification with bit-sliced Bloom filters over character n-grams.

Each language has a Bloom filter of its characteristic n-grams. The filters share their hash functions
and are interleaved by slot, so one probe returns a bitmask covering all languages. A text is assigned
the language with the most hits, after correcting for each filter's false positive rate.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, lit, struct

from starcast.llm.ragged import Ragged
from starcast.llm.sharing import share
from starcast.llm.text import (
    GOLDEN_GAMMA,
    Batches,
    Words,
    preaggregate_counts,
    to_code_points,
    map_chunks,
    mix_hashes,
    make_text_udf,
    whole_text,
)
from starcast.storage.scratch import materialize

UNDETERMINED = "und"
MAX_LANGUAGES = 256
NGRAM_SIZES = (2, 4)
_NUM_HASHES = 3
# Probes use double hashing on the two 32-bit halves of a hash.
_MIN_SLOT_BITS, _MAX_SLOT_BITS = 21, 32


def word_ngrams(vocabulary: pa.Array) -> Ragged:
    """Hash each word's character n-grams that contain a letter. Case is ignored and non-letters act as boundaries."""
    space = pa.scalar(" ", vocabulary.type)
    separator = pa.scalar("", vocabulary.type)
    characters = to_code_points(
        pc.binary_join_element_wise(space, pc.utf8_lower(vocabulary), space, separator)
    )
    letters = np.where(
        np.strings.isalpha(characters.values.view("<U1")), characters.values, 0
    ).astype(np.uint64)
    remaining = np.repeat(characters.bounds[1:], characters.lengths) - np.arange(
        len(letters)
    )
    rolling_hashes, hashes_by_size = letters, []
    for size in range(2, max(NGRAM_SIZES) + 1):
        rolling_hashes = rolling_hashes * GOLDEN_GAMMA + np.roll(letters, 1 - size)
        if size in NGRAM_SIZES:
            hashes_by_size.append(rolling_hashes * (remaining >= size))
    ngrams = Ragged(
        np.column_stack(hashes_by_size).ravel(), characters.bounds * len(hashes_by_size)
    )
    ngrams = ngrams.where(ngrams.values != 0)
    return ngrams.holding(mix_hashes(ngrams.values))


@dataclass(frozen=True)
class LanguageBloomFilters:
    """Bit-sliced Bloom filters: `masks[slot]` has one bit per language; `false_rates` are false positive rates."""

    languages: list[str]
    masks: np.ndarray
    false_rates: np.ndarray

    def lookup(self, ngrams: np.ndarray) -> np.ndarray:
        """Return, for each n-gram, a bitmask of the languages that may contain it."""
        slots = (
            (ngrams + (ngrams >> 32) * probe) & (len(self.masks) - 1)
            for probe in range(_NUM_HASHES)
        )
        return np.bitwise_and.reduce(
            [self.masks.take(slot.view(np.int64), axis=0) for slot in slots]
        )

    def shares(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's n-gram count and its hit rate per language, corrected for false positives."""
        words = Words.split(texts)
        ngrams = word_ngrams(words.vocabulary)
        masks = self.lookup(ngrams.values)
        ngram_counts = words.each(ngrams.lengths).reduce()
        hit_rates = np.zeros((len(texts), len(self.languages)))
        for bit, false_rate in enumerate(self.false_rates):
            hits = words.each(
                ngrams.holding(_has_bit(masks, bit)).reduce(dtype=np.int32)
            ).reduce(dtype=np.int64)
            hit_rates[:, bit] = (hits / np.maximum(ngram_counts, 1) - false_rate) / max(
                1 - false_rate, 1e-9
            )
        return ngram_counts, hit_rates

    def identify(self, text: Column | str = "text") -> Column:
        """Return a struct column of the predicted language and its n-gram hit rate, from 0 to 1.

        Ties are broken by language name. The result is UNDETERMINED with score 0 if the text has no
        letters or no languages were fitted.
        """
        if not self.languages:
            return struct(lit(UNDETERMINED).alias("lang"), lit(0.0).alias("score"))
        broadcast_filters = share(self)
        labels = [*self.languages, UNDETERMINED]

        def predict_language(texts: pa.Array) -> pa.Array:
            ngram_counts, hit_rates = broadcast_filters.value.shares(texts)
            predictions = pa.array(labels).take(
                np.where(ngram_counts > 0, hit_rates.argmax(axis=1), len(labels) - 1)
            )
            return pa.StructArray.from_arrays(
                [predictions, hit_rates.max(axis=1).clip(0, 1)], ["lang", "score"]
            )

        return make_text_udf(predict_language, "lang string, score double")(text)


def fit_language_filters(
    documents: DataFrame,
    slot_bits: int | None = None,
    min_ratio: float = 0.25,
    *,
    false_rate: float = 0.01,
    max_bytes: int = 2**27,
) -> LanguageBloomFilters:
    """Count the n-grams of every `text` with a non-null `lang`, and build Bloom filters of 2 ** slot_bits slots.

    An n-gram is added to a language's filter if its relative frequency there is at least `min_ratio` times
    its maximum across languages. Otherwise, quotations and label noise would put every n-gram in every
    filter as the corpus grows.

    Only the filters are collected to the driver. Unless `slot_bits` is given, they are sized so that the
    language with the most n-grams stays within the false positive rate `false_rate`, and a ValueError is
    raised if that would exceed `max_bytes`.
    """
    if not 0 < false_rate < 1:
        raise ValueError(f"false_rate must lie between 0 and 1, got {false_rate}")
    labelled = documents.filter(col("lang").isNotNull()).select(
        "lang", whole_text().alias("text")
    )
    counts = map_chunks(
        labelled, _count_ngrams, "lang string, gram bigint, count bigint"
    )
    counts = materialize(
        counts.groupBy("lang", "gram").agg(F.sum("count").alias("count"))
    )
    totals = sorted(counts.groupBy("lang").sum("count").take(MAX_LANGUAGES + 1))
    if len(totals) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")

    slot_bytes = max(1, -(-len(totals) // 8))
    language_rows = [(lang, total, bit) for bit, (lang, total) in enumerate(totals)]
    languages = documents.sparkSession.createDataFrame(
        language_rows, "lang string, total bigint, bit int"
    )
    slot_exprs = (
        f"((gram & {2**32 - 1}) + {probe} * shiftrightunsigned(gram, 32))"
        for probe in range(_NUM_HASHES)
    )
    selected_ngrams = materialize(
        counts.join(broadcast(languages), "lang")
        .selectExpr(
            "gram",
            "bit",
            "count / total / max(count / total) OVER (PARTITION BY gram) AS ratio",
        )
        .filter(col("ratio") >= min_ratio)
        .select("gram", "bit")
    )
    if slot_bits is None:
        max_ngrams = (
            selected_ngrams.groupBy("bit").count().agg(F.max("count")).first()[0] or 0
        )
        slot_bits = _required_slot_bits(max_ngrams, slot_bytes, false_rate, max_bytes)
    cells = (
        selected_ngrams.selectExpr(
            "bit", f"explode(array({', '.join(slot_exprs)})) AS slot"
        )
        .selectExpr(f"slot % {2**slot_bits} * {8 * slot_bytes} + bit AS position")
        .groupBy(expr("position DIV 64 AS cell"))
        .agg(expr("bit_or(shiftleft(1L, int(position % 64))) AS bits"))
        .toArrow()
    )
    bitset = np.zeros(2**slot_bits * slot_bytes // 8, "<i8")
    bitset[cells["cell"].to_numpy()] = cells["bits"].to_numpy()
    masks = bitset.view(np.uint8).reshape(-1, slot_bytes)
    false_rates = np.array(
        [_has_bit(masks, bit).mean() ** _NUM_HASHES for bit in range(len(totals))]
    )
    return LanguageBloomFilters([lang for lang, _ in totals], masks, false_rates)


def _required_slot_bits(
    num_ngrams: int, slot_bytes: int, false_rate: float, max_bytes: int
) -> int:
    """Return log2 of the required slot count, using the Bloom filter sizing formula."""
    num_slots = math.ceil(
        -_NUM_HASHES * num_ngrams / math.log1p(-(false_rate ** (1 / _NUM_HASHES)))
    )
    bits = max((num_slots - 1).bit_length(), _MIN_SLOT_BITS)
    byte_limit = min(max_bytes, 2**_MAX_SLOT_BITS * slot_bytes)
    if 2**bits * slot_bytes > byte_limit:
        raise ValueError(
            f"filters for {num_ngrams} n-grams of one language at a false rate of {false_rate} take {2**bits * slot_bytes} "
            f"bytes, but at most {byte_limit} can be broadcast; raise max_bytes or false_rate, or learn fewer languages"
        )
    return bits


def _has_bit(masks: np.ndarray, bit: int) -> np.ndarray:
    return (masks[:, bit // 8] >> (bit % 8)) & 1


def _count_ngrams(chunks: Batches) -> Batches:
    def count_for_language(chunk: pa.RecordBatch, lang: pa.Scalar) -> pa.Table:
        words = Words.split(chunk["text"].filter(pc.equal(chunk["lang"], lang)))
        ngrams = word_ngrams(words.vocabulary)
        weights = np.bincount(words.index.values, minlength=len(ngrams)).repeat(
            ngrams.lengths
        )
        encoded = pa.array(ngrams.values.view(np.int64)).dictionary_encode()
        counts = np.bincount(encoded.indices.to_numpy(), weights).astype(np.int64)
        return pa.table(
            {
                "lang": pa.repeat(lang, len(counts)),
                "gram": encoded.dictionary,
                "count": counts,
            }
        )

    return preaggregate_counts(
        count_for_language(chunk, lang)
        for chunk in chunks
        for lang in chunk["lang"].unique()
    )
