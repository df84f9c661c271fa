import numpy as np
import pyarrow as pa
import pytest

from starcast.llm import queries
from starcast.llm.quality import (
    Norm,
    QualityModel,
    estimate_prior,
    non_negative_risk,
    signals,
    sample_trusted_documents,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    read_input_rows,
    random_prose,
    random_words,
)
from tests.support import create_df

# Generators of synthetic, deliberately corrupted text.
CORRUPTIONS = [
    lambda words: " ".join(f"{word.upper()}!!" for word in words),
    lambda words: " | ".join(words),
    lambda words: " ".join(words[:3] * (len(words) // 3)),
]


def high_quality_texts(seeds: range) -> list[str]:
    return [random_prose(seed, 40 + seed % 200) for seed in seeds]


def low_quality_texts(seeds: range) -> list[str]:
    return [
        CORRUPTIONS[seed % 3](random_words(seed, 40 + seed % 200)) for seed in seeds
    ]


@pytest.mark.parametrize("good_share", [0.3, 0.85])
def test_detects_low_quality_text_without_negative_labels(good_share):
    unlabelled = high_quality_texts(
        range(1_000, 1_000 + int(600 * good_share))
    ) + low_quality_texts(range(600 - int(600 * good_share)))
    model = QualityModel.of_signals(
        signals(pa.array(high_quality_texts(range(300)))), signals(pa.array(unlabelled))
    )
    assert model.prior == pytest.approx(good_share, abs=0.06)
    assert (
        model.probabilities(signals(pa.array(high_quality_texts(range(5_000, 5_200)))))
        >= 0.5
    ).mean() >= 0.97
    assert (
        model.probabilities(signals(pa.array(low_quality_texts(range(5_000, 5_200)))))
        < 0.5
    ).mean() >= 0.97


def test_clean_corpus_is_classified_as_high_quality():
    model = QualityModel.of_signals(
        signals(pa.array(high_quality_texts(range(300)))),
        signals(pa.array(high_quality_texts(range(300, 900)))),
    )
    assert (
        model.probabilities(signals(pa.array(high_quality_texts(range(5_000, 5_200)))))
        >= 0.5
    ).mean() >= 0.97


def test_estimates_prior_from_overlapping_scores():
    rng = np.random.default_rng(0)
    mixture = np.concatenate([rng.normal(2, 1, 6_000), rng.normal(-1, 1, 4_000)])
    prior, upper_bound = estimate_prior(rng.normal(2, 1, 5_000), mixture)
    assert prior == pytest.approx(0.6, abs=0.04) and upper_bound > 0.6


def test_risk_matches_supervised_risk_and_is_clamped_at_positive_risk():
    positive = np.array([[1.0], [2.0]])
    negative = np.array([[-1.0], [0.5]])
    weights = np.array([1.5])
    losses = 1 / (1 + np.exp(np.concatenate([positive, -negative]) @ weights))
    assert non_negative_risk(positive, np.vstack([positive, negative]), weights, 0.5)[
        0
    ] == pytest.approx(losses.mean())
    assert non_negative_risk(positive, negative, weights, 0.9)[0] == pytest.approx(
        0.9 * losses[:2].mean()
    )


def test_norm_and_prior_are_fitted_on_all_unlabelled_texts(spark):
    trusted = high_quality_texts(range(50))
    unlabelled = high_quality_texts(range(1_000, 1_400)) + low_quality_texts(range(200))
    model = QualityModel.fit(
        documents(spark, trusted),
        documents(spark, [*unlabelled, None, ""]),
        sample_size=50,
    )
    features = signals(pa.array(unlabelled))
    norm = Norm.of(features, 0.75)
    assert model.prior == pytest.approx(
        QualityModel.of_signals(signals(pa.array(trusted)), features).prior
    )
    assert model.norms[1].center == pytest.approx(norm.center, abs=1e-4)
    assert model.norms[1].spread == pytest.approx(norm.spread, abs=1e-4)


def test_handles_edge_cases_and_empty_training_set(spark):
    docs_df = documents(
        spark,
        [
            *EDGE_CASE_TEXTS,
            *EDGE_CASE_TEXTS,
            *high_quality_texts(range(60)),
            *low_quality_texts(range(20)),
        ],
    )
    labels_df = create_df(
        spark,
        [(None, 1), (0, None), (99, 0), *((n, 1) for n in range(20, 80))],
        "doc_id long, quality int",
    )
    assert sample_trusted_documents(docs_df, labels_df, sample_size=7).count() == 7
    trained_model = QualityModel.fit(
        sample_trusted_documents(docs_df, labels_df), docs_df
    )
    untrained_model = QualityModel.fit(docs_df.limit(0), docs_df)
    scores = np.array(
        sorted(
            docs_df.select(
                "doc_id", trained_model.score(), untrained_model.score()
            ).collect()
        )
    )[:, 1:]
    assert (
        ((scores >= 0) & (scores <= 1)).all()
        and not scores[:3].any()
        and (scores[20:, 1] == 0.5).all()
    )
    assert np.array_equal(scores[:10], scores[10:20])


@pytest.mark.parametrize("folder", ["small", "medium"])
def test_held_out_accuracy_on_input_labels(spark, folders, folder):
    scores = {
        row.doc_id: row
        for row in queries.quality_scores(spark, folders[folder]).collect()
    }
    labels = [
        label
        for label in read_input_rows(folders[folder], "labels")
        if scores[label["doc_id"]].held_out
    ]
    assert len(scores) == len(read_input_rows(folders[folder], "documents"))
    for quality in (0, 1):
        predicted = [
            scores[label["doc_id"]].predicted
            for label in labels
            if label["quality"] == quality
        ]
        assert predicted.count(quality) > 0.9 * len(predicted)
