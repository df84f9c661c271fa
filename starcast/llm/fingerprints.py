"""Weighted MinHash document fingerprints using improved consistent weighted sampling (Ioffe, 2010).

A text is a bag of terms weighted by term frequency. Each sample selects a term and a quantized weight,
using random numbers that depend only on the term and the sample index. The samples of two texts collide
with probability sum(min(weights)) / sum(max(weights)), their generalised Jaccard similarity.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import length, lit, sequence, size, substring

from starcast.llm.ragged import Ragged
from starcast.llm.text import (
    GOLDEN_GAMMA,
    Words,
    hash_strings,
    mix_hashes,
    make_text_udf,
    to_binary,
    whole_text,
)

SAMPLE_DTYPE = np.dtype("<u4")
_FIELD_BITS = 21


def weighted_minhash(
    term_hashes: np.ndarray, weights: np.ndarray, bags: Ragged, samples: int
) -> np.ndarray:
    """Return a 32-bit hash of the selected term and quantized weight per bag and sample; zeros for empty bags.

    `bags` holds indices into the parallel arrays of term hashes and positive weights, so random variates
    are generated only once for a (term, weight) pair that appears in many bags.
    """
    log_weights = np.log(weights).astype(np.float32)
    short_hashes = (term_hashes >> 32).astype(np.uint32)
    # Rows are (hash, sort key). Viewed as uint64 they order by key, and the minimum keeps its hash in the low bits.
    candidates = np.empty((len(term_hashes), 2), SAMPLE_DTYPE)
    signatures = np.empty((len(bags), samples), SAMPLE_DTYPE)
    seeds = np.arange(1, 2 * samples + 1, dtype=np.uint64).reshape(-1, 2) * GOLDEN_GAMMA
    for sample, (first_seed, second_seed) in enumerate(seeds):
        first_bits = mix_hashes(term_hashes + first_seed)
        second_bits = mix_hashes(term_hashes + second_seed)
        step_size = _gamma_variates(first_bits)
        offset = _uniform_variates(first_bits, 2)
        quantized = np.floor(log_weights / step_size + offset)
        candidates[:, 0] = short_hashes + quantized.astype(np.int32).view(np.uint32)
        candidates[:, 1] = (
            _gamma_variates(second_bits) * np.exp(step_size * (offset - quantized - 1))
        ).view(np.uint32)
        signatures[:, sample] = bags.holding(
            candidates.view("<u8").ravel().take(bags.values)
        ).reduce(np.minimum)
    return signatures


def _uniform_variates(bits: np.ndarray, field: int) -> np.ndarray:
    """Return uniform variates in the open interval (0, 1), from one of three fields of 64 random bits."""
    integers = (bits >> (_FIELD_BITS * field)).astype(np.int32) & (2**_FIELD_BITS - 1)
    return (integers.astype(np.float32) + 0.5) * 2.0**-_FIELD_BITS


def _gamma_variates(bits: np.ndarray) -> np.ndarray:
    """Return Gamma(2, 1) variates, each the sum of two exponential variates."""
    return -np.log(_uniform_variates(bits, 0) * _uniform_variates(bits, 1))


def compute_signatures(texts: pa.Array, samples: int) -> np.ndarray:
    """Return the weighted MinHash signatures, with one row of samples per text."""
    words = Words.terms(texts)
    bags, counts = words.index.counted()
    encoded_pairs = pa.array(bags.values << 32 | counts).dictionary_encode()
    term_ids, term_freqs = np.divmod(encoded_pairs.dictionary.to_numpy(), 2**32)
    bags = bags.holding(encoded_pairs.indices.to_numpy().astype(np.intp))
    return weighted_minhash(
        hash_strings(words.vocabulary)[term_ids], term_freqs, bags, samples
    )


def fingerprint_texts(*texts: Column | str, samples: int = 64) -> Column:
    """Return an array column with one binary fingerprint per input text column.

    Terms are lowercased runs of letters and digits. Equal texts have equal fingerprints, as do all texts
    without terms. Columns passed in the same call reuse the random variates for their common terms.
    """

    def compute_fingerprints(*columns: pa.Array) -> pa.Array:
        encoded = pa.concat_arrays(columns).dictionary_encode()
        row_major_indices = (
            encoded.indices.to_numpy().reshape(len(columns), -1).T.ravel()
        )
        fingerprints = to_binary(compute_signatures(encoded.dictionary, samples)).take(
            row_major_indices
        )
        return pa.ListArray.from_arrays(
            np.arange(0, len(fingerprints) + 1, len(columns)), fingerprints
        )

    return make_text_udf(compute_fingerprints, "array<binary>")(
        texts[0], *map(whole_text, texts[1:])
    )


def fingerprint_text(text: Column | str = "text", samples: int = 64) -> Column:
    """Return the binary fingerprint of a single text column."""
    return fingerprint_texts(text, samples=samples)[0]


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Estimate generalised Jaccard similarity as the fraction of matching samples in two fingerprint columns."""
    sample_bytes = SAMPLE_DTYPE.itemsize
    starts = sequence(lit(1), length(left), lit(sample_bytes))
    matches = F.filter(
        starts,
        lambda start: substring(left, start, sample_bytes)
        == substring(right, start, sample_bytes),
    )
    return size(matches) / size(starts)
