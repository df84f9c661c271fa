"""A text quality classifier trained by positive-unlabelled (PU) learning on trusted documents and web text.

Unlabelled text is a mixture of positive (good) and negative (bad) documents. Given an estimate of the
class prior, the loss on the negatives is the loss on the mixture minus the prior times the loss on the
trusted documents, so no negative examples are needed. Training minimises this unbiased risk and keeps
the negative-class term from going below zero, where it would overfit (Kiryo et al., 2017).
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64

from starcast.llm.ragged import Ragged
from starcast.llm.text import (
    Batches,
    Words,
    preaggregate_counts,
    to_code_points,
    from_binary,
    mix_hashes,
    hash_ngrams,
    make_text_udf,
    to_binary,
)

SIGNALS = (
    "word_length",
    "short_words",
    "upper_case_words",
    "capitalised_words",
    "plain_words",
    "words_without_letters",
    "sentence_ends",
    "letters",
    "symbols",
    "commonest_word",
    "distinct_words",
    "repeated_trigrams",
    "line_breaks",
)
SAMPLE_SIZE = 10_000
# Distances from the center, in units of `Norm.spread`, at which a signal's features become active.
_SPLINE_KNOTS = (1, 2, 4)
# Word count at which sampling noise affects a signal about as much as writing style does.
_NOISY_WORDS = 30
_WEIGHT_DECAY = 1e-3
_TRAINING_STEPS = 300
# Corpus statistics round values to this many decimals to bound the histogram size.
_DECIMALS = 4

# Distinct values in ascending order, and the number of texts with each value.
Histogram = tuple[np.ndarray, np.ndarray]
# Maps rows of signals to rows of low-cardinality values.
MetricFunction = Callable[[np.ndarray], np.ndarray]
# Builds a corpus-wide histogram for each output column of a metric function.
HistogramBuilder = Callable[[MetricFunction], list[Histogram]]


def signals(texts: pa.Array) -> np.ndarray:
    """Return each text's word count followed by its SIGNALS, which are language-agnostic word and character ratios."""
    words = Words.split(texts)
    characters = to_code_points(words.vocabulary)
    is_letter = characters.holding(np.strings.isalpha(characters.values.view("<U1")))
    is_symbol = characters.holding(~np.strings.isalnum(characters.values.view("<U1")))
    word_lengths = characters.lengths
    letter_counts = is_letter.reduce(dtype=np.int64)
    distinct_words, counts = words.index.counted()

    def sum_per_text(per_word: np.ndarray | pa.Array) -> np.ndarray:
        return distinct_words.holding(
            np.asarray(per_word)[distinct_words.values] * counts
        ).reduce()

    n_words = np.maximum(words.index.lengths, 1)
    n_characters = np.maximum(sum_per_text(word_lengths), 1)
    trigrams = hash_ngrams(
        words.each(mix_hashes(np.arange(len(word_lengths), dtype=np.uint64))), 3
    )
    return np.column_stack(
        [
            words.index.lengths,
            np.log(n_characters / n_words),
            sum_per_text(word_lengths <= 3) / n_words,
            sum_per_text(pc.utf8_is_upper(words.vocabulary)) / n_words,
            sum_per_text(pc.utf8_is_title(words.vocabulary)) / n_words,
            sum_per_text(letter_counts == word_lengths) / n_words,
            sum_per_text(letter_counts == 0) / n_words,
            sum_per_text(
                np.isin(_last_value_per_row(characters), [ord(mark) for mark in ".?!"])
            )
            / n_words,
            sum_per_text(letter_counts) / n_characters,
            sum_per_text(is_symbol.reduce(dtype=np.int64)) / n_characters,
            np.maximum(distinct_words.holding(counts).reduce(np.maximum) - 1, 0)
            / n_words,
            np.log1p(distinct_words.lengths) / np.log1p(n_words),
            (trigrams.lengths - trigrams.distinct().lengths) / n_words,
            pc.count_substring(texts, "\n").to_numpy() / n_words,
        ]
    )


def _last_value_per_row(rows: Ragged) -> np.ndarray:
    return np.append(0, rows.values)[rows.bounds[1:]]


@dataclass(frozen=True)
class Norm:
    """The median (`center`) and robust scale (`spread`) of each signal in a sample."""

    center: np.ndarray
    spread: np.ndarray

    @classmethod
    def of(cls, rows: np.ndarray, coverage: float) -> "Norm":
        """Fit so that the fraction `coverage` of the rows lies within two spreads of the center."""
        center = np.median(rows[:, 1:], axis=0)
        return cls(
            center,
            np.maximum(
                np.quantile(np.abs(cls(center, 1).offsets(rows)), coverage, axis=0) / 2,
                0.02,
            ),
        )

    @classmethod
    def of_corpus(cls, build_histograms: HistogramBuilder, coverage: float) -> "Norm":
        """Fit like `of`, but from histograms, for a corpus that is too large to collect to the driver."""
        value_histograms = build_histograms(lambda rows: rows[:, 1:].round(_DECIMALS))
        center = np.array([_quantile(histogram, 0.5) for histogram in value_histograms])
        deviation_histograms = build_histograms(
            lambda rows: np.abs(cls(center, 1).offsets(rows)).round(_DECIMALS)
        )
        return cls(
            center,
            np.maximum(
                [
                    _quantile(histogram, coverage) / 2
                    for histogram in deviation_histograms
                ],
                0.02,
            ),
        )

    def offsets(self, rows: np.ndarray) -> np.ndarray:
        """Return each signal's deviation from the center in units of `spread`, shrunk toward zero for short texts."""
        return (
            (rows[:, 1:] - self.center)
            / self.spread
            * np.sqrt(rows[:, :1] / (rows[:, :1] + _NOISY_WORDS))
        )

    def distances(self, rows: np.ndarray) -> np.ndarray:
        """Return a feature between 0 and 1 for each combination of signal, direction and knot."""
        offsets = self.offsets(rows)
        return np.hstack(
            [
                np.tanh(np.maximum(sign * offsets / knot - 1, 0))
                for sign in (1, -1)
                for knot in _SPLINE_KNOTS
            ]
        )


@dataclass(frozen=True)
class QualityModel:
    """A logistic model over the distances of a text's signals from the trusted and unlabelled distributions.

    Distance from the trusted distribution can only lower the score, and distance from the unlabelled one
    can only raise it. These monotonic constraints keep the model reliable with only a few dozen trusted
    texts. `prior` is the estimated fraction of good documents in the unlabelled data.
    """

    norms: tuple[Norm, ...]
    weights: np.ndarray
    prior: float

    @classmethod
    def fit(
        cls, trusted: DataFrame, unlabelled: DataFrame, sample_size: int = SAMPLE_SIZE
    ) -> "QualityModel":
        """Fit the weights on at most `sample_size` distinct texts from each table, sampled by hash.

        The unlabelled `Norm` and the class prior are computed over all unlabelled texts.
        Duplicates count once. If either table has no words there is nothing to learn, and texts score 0.5.
        """
        # Import locally: this class is pickled for the executors with all it references, and scratch state cannot be.
        from starcast.storage.scratch import materialize, scratch_scope

        with scratch_scope(unlabelled.sparkSession):
            corpus = materialize(_compute_distinct_signals(unlabelled))
            sample = _collect_signals(corpus.orderBy("key").limit(sample_size))
            return cls.of_signals(
                _sample_signals(trusted, sample_size),
                sample,
                partial(_histograms_from_table, corpus),
            )

    @classmethod
    def of_signals(
        cls,
        trusted: np.ndarray,
        unlabelled: np.ndarray,
        build_histograms: HistogramBuilder | None = None,
    ) -> "QualityModel":
        """Fit on precomputed signals. If `unlabelled` is a sample, `build_histograms` aggregates the full corpus."""
        trusted, unlabelled = (
            trusted[trusted[:, 0] > 0],
            unlabelled[unlabelled[:, 0] > 0],
        )
        if not len(trusted) or not len(unlabelled):
            return cls((), np.zeros(1), 1.0)
        build_histograms = build_histograms or partial(
            _histograms_from_rows, unlabelled
        )
        norms = Norm.of(trusted, 0.95), Norm.of_corpus(build_histograms, 0.75)
        positive = _build_features(trusted, norms)
        mixture = _build_features(unlabelled, norms)
        # Prior estimation only needs good texts ranked first. These two weight vectors are too simple to overfit the sample.
        typicality_weights = (
            np.arange(positive.shape[1]) <= positive.shape[1] // 2
        ).astype(np.float32)
        feature_histograms = build_histograms(
            lambda rows: _build_features(rows, norms).astype(float).round(2)
        )
        means = [
            np.average(values, weights=counts) for values, counts in feature_histograms
        ]
        contrast_weights = np.maximum(positive.mean(axis=0) - means, 0).astype(
            np.float32
        )
        estimates = [
            (
                *_estimate_corpus_prior(trusted, build_histograms, norms, candidate),
                candidate,
            )
            for candidate in (typicality_weights, contrast_weights)
        ]
        prior, _, initial_weights = min(estimates, key=itemgetter(1))
        initial_weights = initial_weights / max(2 * initial_weights.max(), 1e-6)
        initial_weights[0] -= np.quantile(positive @ initial_weights, 0.05)
        weights = _descend(
            lambda weights: non_negative_risk(positive, mixture, weights, prior)[1],
            initial_weights,
        )
        return cls(norms, weights, prior)

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        logits = (_build_features(rows, self.norms) * self.weights).sum(
            axis=1, dtype=np.float64
        )
        return np.where(rows[:, 0] > 0, _sigmoid(logits), 0.0)

    def score(self, text: Column | str = "text") -> Column:
        """Return a quality score from 0 to 1, where higher is better. A text with no words scores 0."""
        return make_text_udf(
            lambda texts: pa.array(self.probabilities(signals(texts))), "double"
        )(text)


def sample_trusted_documents(
    documents: DataFrame, labels: DataFrame, sample_size: int = SAMPLE_SIZE
) -> DataFrame:
    """Return the texts of at most `sample_size` documents labelled with `quality` 1. Other labels are ignored."""
    positive_ids = (
        labels.filter("quality = 1")
        .select("doc_id")
        .intersect(documents.select("doc_id").dropna())
    )
    sampled_ids = positive_ids.orderBy(xxhash64("doc_id")).limit(sample_size)
    return documents.join(broadcast(sampled_ids), "doc_id", "left_semi").select("text")


def _sample_signals(documents: DataFrame, size: int) -> np.ndarray:
    keyed = documents.select(xxhash64("text").alias("key"), "text")
    max_key = (
        keyed.select("key")
        .distinct()
        .orderBy("key")
        .limit(size)
        .agg(F.max("key"))
        .first()[0]
    )
    if max_key is None:
        return np.empty((0, 1 + len(SIGNALS)))
    return _collect_signals(
        _compute_distinct_signals(keyed.filter(col("key") <= max_key))
    )


def _compute_distinct_signals(documents: DataFrame) -> DataFrame:
    signals_udf = make_text_udf(lambda texts: to_binary(signals(texts)), "binary")
    return documents.select(
        xxhash64("text").alias("key"), signals_udf("text").alias("signals")
    ).distinct()


def _collect_signals(measured: DataFrame) -> np.ndarray:
    rows = measured.toArrow().sort_by("key")["signals"]
    return from_binary(rows, "f8") if len(rows) else np.empty((0, 1 + len(SIGNALS)))


def _histograms_from_rows(rows: np.ndarray, measure: MetricFunction) -> list[Histogram]:
    """Build a histogram for each output column of `measure`, excluding texts with no words."""
    return [
        np.unique(column, return_counts=True)
        for column in measure(rows[rows[:, 0] > 0]).T
    ]


def _histograms_from_table(
    measured: DataFrame, measure: MetricFunction
) -> list[Histogram]:
    def count_values(batches: Batches) -> Batches:
        return preaggregate_counts(
            pa.table(
                {
                    "place": np.full(len(values), column_index),
                    "value": values.astype(float),
                    "count": counts,
                }
            )
            for batch in filter(len, batches)
            for column_index, (values, counts) in enumerate(
                _histograms_from_rows(from_binary(batch["signals"], "f8"), measure)
            )
        )

    bins = measured.select("signals").mapInArrow(
        count_values, "place bigint, value double, count bigint"
    )
    bins = bins.groupBy("place", "value").sum("count").toArrow().sort_by("value")
    column_indices, values, counts = (column.to_numpy() for column in bins.columns)
    return [
        (values[column_indices == index], counts[column_indices == index])
        for index in np.unique(column_indices)
    ]


def _quantile(histogram: Histogram, q: float) -> float:
    values, counts = histogram
    rank = q * (counts.sum() - 1)
    low, high = values[
        np.searchsorted(counts.cumsum(), [np.floor(rank), np.ceil(rank)], "right")
    ]
    return low + (high - low) * (rank % 1)


def _build_features(rows: np.ndarray, norms: tuple[Norm, ...]) -> np.ndarray:
    """Build the feature matrix: an intercept column followed by the signed distances from each `Norm`."""
    distances = (sign * norm.distances(rows) for sign, norm in zip((-1, 1), norms))
    return np.column_stack([np.ones(len(rows)), *distances]).astype(np.float32)


def estimate_prior(
    trusted_scores: np.ndarray,
    unlabelled_scores: np.ndarray,
    error_probability: float = 0.1,
) -> tuple[float, float]:
    """Return the class prior of the unlabelled texts and its upper bound, by best-bin estimation (Garg et al., 2021).

    Above a threshold that only good texts reach, the ratio of the two samples' tail fractions equals the
    prior. The threshold is chosen to minimise the upper confidence bound on that ratio.
    """
    thresholds = np.unique(trusted_scores)
    bin_indices = (
        np.searchsorted(thresholds, scores, "right")
        for scores in (trusted_scores, unlabelled_scores)
    )
    return _estimate_best_bin(
        [np.bincount(bins, minlength=len(thresholds) + 1) for bins in bin_indices],
        error_probability,
    )


def _estimate_corpus_prior(
    trusted: np.ndarray,
    build_histograms: HistogramBuilder,
    norms: tuple[Norm, ...],
    weights: np.ndarray,
) -> tuple[float, float]:
    """Compute the equivalent of `estimate_prior` over a full corpus scored with `weights`."""

    def compute_scores(rows: np.ndarray) -> np.ndarray:
        return (_build_features(rows, norms) * weights).sum(
            axis=1, dtype=np.float64, keepdims=True
        )

    thresholds, trusted_counts = np.unique(compute_scores(trusted), return_counts=True)
    [(bin_indices, counts)] = build_histograms(
        lambda rows: np.searchsorted(thresholds, compute_scores(rows), "right")
    )
    return _estimate_best_bin(
        [
            np.append(0, trusted_counts),
            np.bincount(bin_indices.astype(int), counts, len(thresholds) + 1),
        ]
    )


def _estimate_best_bin(
    bin_counts: list[np.ndarray], error_probability: float = 0.1
) -> tuple[float, float]:
    """Estimate the prior and its upper bound from trusted and unlabelled counts, binned by number of thresholds reached."""
    trusted_tail, unlabelled_tail = (
        1 - counts.cumsum()[:-1] / counts.sum() for counts in bin_counts
    )
    error_margin = sum(
        np.sqrt(np.log(4 / error_probability) / (2 * counts.sum()))
        for counts in bin_counts
    )
    upper_bounds = (unlabelled_tail + error_margin) / trusted_tail
    return min(
        float((unlabelled_tail / trusted_tail)[upper_bounds.argmin()]), 1.0
    ), float(upper_bounds.min())


def non_negative_risk(
    positive: np.ndarray, mixture: np.ndarray, weights: np.ndarray, prior: float
) -> tuple[float, np.ndarray]:
    """Return the non-negative PU risk and the gradient to descend.

    If the negative-class risk is below zero, its gradient is reversed to push it back up.
    """
    pos_risk, pos_grad = _sigmoid_loss(positive, weights, 1)
    pos_as_neg_risk, pos_as_neg_grad = _sigmoid_loss(positive, weights, -1)
    mixture_risk, mixture_grad = _sigmoid_loss(mixture, weights, -1)
    neg_risk = mixture_risk - prior * pos_as_neg_risk
    neg_grad = mixture_grad - prior * pos_as_neg_grad
    return prior * pos_risk + max(neg_risk, 0.0), prior * pos_grad + (
        neg_grad if neg_risk >= 0 else -neg_grad
    )


def _sigmoid_loss(
    rows: np.ndarray, weights: np.ndarray, label: int
) -> tuple[float, np.ndarray]:
    """Return the mean sigmoid loss against `label` and its gradient. The loss is bounded, so it tolerates label noise."""
    losses = _sigmoid(-label * (rows @ weights))
    return float(losses.mean()), -label * (losses * (1 - losses)) @ rows / len(rows)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2


def _descend(
    gradient_fn: Callable[[np.ndarray], np.ndarray], weights: np.ndarray
) -> np.ndarray:
    """Run Adam with a decaying learning rate. All weights except the intercept are L2-regularised and non-negative."""
    weights = weights.copy()
    first_moment = 0.0
    second_moment = 0.0
    for step in range(1, _TRAINING_STEPS + 1):
        grad = gradient_fn(weights)
        grad[1:] += _WEIGHT_DECAY * weights[1:]
        first_moment = 0.9 * first_moment + 0.1 * grad
        second_moment = 0.99 * second_moment + 0.01 * grad**2
        weights -= (
            0.1
            * (1 - step / _TRAINING_STEPS)
            * first_moment
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
        )
        weights[1:] = np.maximum(weights[1:], 0)
    return weights
