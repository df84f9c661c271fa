import random

import numpy as np
import pyarrow as pa
import pytest

from starcast.llm import queries
from starcast.llm.language import NGRAM_SIZES, fit_language_filters
from tests.llm.support import EDGE_CASE_TEXTS, documents, read_input_rows
from tests.support import create_df

LABELLED_SCHEMA = "lang string, text string"
# Eleven synthetic languages with overlapping alphabets, enough to need a multi-byte bitmask.
ALPHABETS = {
    f"l{i:02}": "abcdefghijklmnopqrstuvwxyzäöüßαβγ"[2 * i :][:7] for i in range(11)
}


def random_language_text(lang: str, seed: int, count: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(ALPHABETS[lang], k=rng.randint(1, 6))) for _ in range(count)
    )


def char_ngrams(text: str) -> list[str]:
    padded = [f" {word} " for word in text.split()]
    return [
        word[i : i + size]
        for word in padded
        for size in NGRAM_SIZES
        for i in range(len(word) - size + 1)
    ]


@pytest.mark.parametrize(
    ("slot_bits", "tolerance"), [(20, 1e-6), (11, 0.2)], ids=["roomy", "crowded"]
)
def test_hit_rates_match_exact_sets_after_false_positive_correction(
    spark, slot_bits, tolerance
):
    training = {lang: random_language_text(lang, 0, 300) for lang in ALPHABETS}
    filters = fit_language_filters(
        create_df(spark, training.items(), LABELLED_SCHEMA), slot_bits, min_ratio=0
    )
    texts = [random_language_text(lang, 1, 400) for lang in ALPHABETS]
    ngram_sets = [set(char_ngrams(text)) for text in training.values()]
    expected = np.array(
        [
            [
                np.mean([ngram in ngram_set for ngram in char_ngrams(text)])
                for ngram_set in ngram_sets
            ]
            for text in texts
        ]
    )
    ngram_counts, hit_rates = filters.shares(pa.array(texts))
    assert ngram_counts.tolist() == [len(char_ngrams(text)) for text in texts]
    assert (
        np.abs(hit_rates - expected).max() < tolerance
        and abs((hit_rates - expected).mean()) < 0.02
    )
    assert hit_rates.argmax(axis=1).tolist() == list(range(len(texts)))
    assert (filters.false_rates.min() > 0.1) == (slot_bits == 11)


def test_filters_grow_for_large_alphabet_or_raise_at_max_bytes(spark):
    # Synthetic text of random CJK ideographs, with about 800,000 distinct n-grams.
    code_points = (
        np.random.default_rng(0).integers(0x4E00, 0x9FA0, (400, 1_000)).tolist()
    )
    rows = [("wide", "".join(map(chr, text))) for text in code_points] + [
        ("l00", random_language_text("l00", 0, 300))
    ]
    training = create_df(spark, rows, LABELLED_SCHEMA)
    assert fit_language_filters(training).false_rates.max() <= 0.01
    with pytest.raises(ValueError, match="raise max_bytes"):
        fit_language_filters(training, max_bytes=2**21)


def test_filters_are_robust_to_label_noise(spark):
    rows = [
        (lang, random_language_text(lang, seed, 300))
        for lang in ("l00", "l05")
        for seed in range(30)
    ]
    rows += [("l00", random_language_text("l05", seed, 300)) for seed in range(2)]
    _, hit_rates = fit_language_filters(create_df(spark, rows, LABELLED_SCHEMA)).shares(
        pa.array([random_language_text("l05", 99, 50)])
    )
    assert hit_rates[0, 0] < 0.15 and hit_rates[0, 1] > 0.9


def test_handles_edge_cases_ties_and_empty_training_set(spark):
    training = create_df(
        spark,
        [("b", "one two"), ("a", "one two"), (None, "x"), ("c", None), ("d", "12")],
        LABELLED_SCHEMA,
    )
    df = documents(spark, [*EDGE_CASE_TEXTS, "12 ... 😀"])
    trained = fit_language_filters(training)
    untrained = fit_language_filters(training.limit(0))
    predictions = sorted(
        df.select("doc_id", trained.identify(), untrained.identify()).collect()
    )
    assert [row[1].lang for row in predictions] == ["und"] * 3 + ["a"] * 7 + ["und"]
    assert predictions[3][1].score == 1 and predictions[0][1].score == 0
    assert {tuple(row[2]) for row in predictions} == {("und", 0.0)}


def test_held_out_accuracy_on_sample_documents(spark, folders):
    labels = {
        row["doc_id"]: row["lang"]
        for row in read_input_rows(folders["medium"], "documents")
    }
    predictions = queries.languages(spark, folders["medium"]).collect()
    assert len(predictions) == len(labels) and all(
        0 <= row.score <= 1 for row in predictions
    )
    assert (
        np.mean(
            [row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out]
        )
        >= 0.98
    )
