"""Detection of benchmark items in training text, using BM25 retrieval and question/answer overlap checks.

The benchmark items are indexed, and every passage of every document is run as a query. Terms are word
n-grams with case and punctuation removed, so a typical passage matches few indexed terms and is pruned
by the first score upper bound. Long word sequences, long answers and short items may score low, so they
are also searched for by exact match. The corpus is scanned once per index and is never shuffled.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_set,
    expr,
    lit,
    pmod,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from starcast.llm.bm25 import Bm25Index, CollectionStatistics
from starcast.llm.phrases import PhraseIndex
from starcast.llm.ragged import Ragged
from starcast.llm.sharing import share
from starcast.llm.text import (
    TERM_CHARACTERS,
    Batches,
    Words,
    to_code_points,
    map_chunks,
    hash_ngrams,
    whole_text,
)
from starcast.plans.joins import broadcast_if_small, lookup
from starcast.storage.scratch import materialize

_LEAKS_SCHEMA = "doc_id bigint, item_id bigint, score double, question_overlap double, answer_overlap double"
_UNSPACED_SCRIPT_PATTERN = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]"
)


@dataclass(frozen=True)
class LeakCriteria:
    """Thresholds that determine whether a benchmark item has leaked into a text.

    Passages are sliding windows of 2 * `stride` terms that start every `stride` terms. Items are indexed
    as entries of at most `stride` terms, so a copied entry always fits within one passage. Entries that
    score at least `min_score` are candidates. An item has leaked if the context around the matching
    passages contains at least the fraction `min_overlap` of the n-grams of its question or of the whole
    item, and at least `min_matches` of the item's n-grams match (or all of them, if it has fewer).

    Regardless of its length, an item has also leaked if a text contains `run_words` consecutive words
    from it, or its entire answer when that is at least `answer_words` words long.

    Items shorter than `min_words` words require an exact match of the item or its question; in scripts
    without spaces, this may be a substring of a longer run of letters. Phrases with fewer than `min_bytes`
    of letters and digits often occur by chance, so they count only if they have multiple words and make up
    the entire text.
    """

    term_words: int = 3
    stride: int = 64
    min_score: float = 0.2
    min_overlap: float = 0.4
    min_matches: int = 8
    min_words: int = 5
    run_words: int = 13
    answer_words: int = 8
    min_bytes: int = 12


class BenchmarkIndex:
    """Searches texts for benchmark items. If an item has no answer, its last quarter is treated as the answer."""

    def __init__(
        self,
        items: pa.Table,
        criteria: LeakCriteria,
        statistics: CollectionStatistics | None = None,
    ):
        questions, answers = (
            items[name].combine_chunks() for name in ("question", "answer")
        )
        self._rule = criteria
        self._ids = items["item_id"].to_pylist()
        self._words = _hash_item_words(questions, answers)
        lengths = self._words.lengths
        question_lengths = Words.terms(questions).index.lengths
        self._answer_starts = np.where(
            question_lengths < lengths, question_lengths, lengths - lengths // 4
        )

        entries, self._item_of = _entries(self._words, criteria)
        self._index = Bm25Index(entries, statistics=statistics)

        # Exact-match phrases: all windows of `run_words` words, long answers, short items and their questions.
        item_starts = self._words.bounds[:-1]
        answer_lengths = lengths - self._answer_starts
        run_starts = Ragged.ranges(
            item_starts, np.maximum(lengths - criteria.run_words + 1, 0)
        )
        long_answers = np.flatnonzero(
            (answer_lengths >= criteria.answer_words)
            & (answer_lengths < criteria.run_words)
        )
        self._is_short = lengths < criteria.min_words
        question_bytes, answer_bytes = (
            pc.binary_length(_normalize_characters(part)).to_numpy()
            for part in (questions, answers)
        )
        self._is_slight = self._is_short & (
            question_bytes + answer_bytes < criteria.min_bytes
        )
        short_items = np.flatnonzero(
            self._is_short & ((lengths > 1) | ~self._is_slight)
        )
        short_questions = np.flatnonzero(
            self._is_short
            & (question_lengths < lengths)
            & (question_bytes >= criteria.min_bytes)
        )
        spans = Ragged.ranges(
            np.concatenate(
                [
                    run_starts.values,
                    (item_starts + self._answer_starts)[long_answers],
                    item_starts[short_items],
                    item_starts[short_questions],
                ]
            ),
            np.concatenate(
                [
                    np.full(len(run_starts.values), criteria.run_words),
                    answer_lengths[long_answers],
                    lengths[short_items],
                    question_lengths[short_questions],
                ]
            ),
        )
        self._phrase_items = np.concatenate(
            [run_starts.owners, long_answers, short_items, short_questions]
        )
        self._phrases = PhraseIndex(
            spans.holding(self._words.values[spans.values]), criteria.run_words
        )

        is_unspaced = (
            _has_unspaced_script(questions)
            & (question_lengths < criteria.min_words)
            & (question_bytes >= criteria.min_bytes)
        )
        self._unspaced_items = np.flatnonzero(is_unspaced)
        self._unspaced = PhraseIndex(
            _to_character_symbols(questions.take(self._unspaced_items)),
            criteria.run_words,
        )

    def leaks(
        self, texts: pa.Array
    ) -> Iterator[tuple[int, int | None, float, float, float]]:
        """Yield (text row, item id, best score, question overlap, answer overlap) for each leak."""
        criteria = self._rule
        words = Words.terms(texts).hashes()
        passage_starts = defaultdict(set)
        scores = defaultdict(float)
        exact_matches = set()
        for row, start, query in self._queries(hash_ngrams(words, criteria.term_words)):
            for entry_id, score in self._index.search(query, criteria.min_score):
                pair = row, self._item_of.item(entry_id)
                passage_starts[pair].add(start)
                scores[pair] = max(scores[pair], score)
        for row, start, phrase_id in self._phrases.find(words):
            item = self._phrase_items.item(phrase_id)
            if not self._is_slight[item] or len(words[row]) == len(self._words[item]):
                passage_starts[row, item].add(start - start % criteria.stride)
                exact_matches.add((row, item))
        substring_matches = self._unspaced_copies(texts)
        for row, item in sorted(passage_starts.keys() | substring_matches):
            starts, end_offset = (
                passage_starts[row, item],
                3 * criteria.stride + criteria.term_words,
            )
            contexts = [
                words[row][max(start - criteria.stride, 0) : start + end_offset]
                for start in starts
            ]
            meets_overlap, question_overlap, answer_overlap = self._verify(
                item, contexts or [words[row]]
            )
            if (row, item) in substring_matches:
                yield row, self._ids[item], 1.0, 1.0, answer_overlap
            elif meets_overlap or (row, item) in exact_matches:
                score = (
                    1.0
                    if self._is_short[item]
                    else scores[row, item] or self._score(item, words[row], starts)
                )
                yield row, self._ids[item], min(
                    score, 1.0
                ), question_overlap, answer_overlap

    def _unspaced_copies(self, texts: pa.Array) -> set[tuple[int, int]]:
        """Return (row, item) pairs for character-level matches of questions in scripts without spaces."""
        if not len(self._unspaced_items):
            return set()
        rows = np.flatnonzero(_has_unspaced_script(texts))
        matches = self._unspaced.find(_to_character_symbols(texts.take(rows)))
        return {
            (rows.item(row), self._unspaced_items.item(phrase_id))
            for row, _, phrase_id in matches
        }

    def _score(self, item: int, words: np.ndarray, starts: set[int]) -> float:
        """Return the item's best score over the passages at `starts`, even if it is below `min_score`."""
        criteria = self._rule
        entry_ids = range(*np.searchsorted(self._item_of, [item, item + 1]))
        terms = hash_ngrams(
            Ragged.of_lengths(words, [len(words)]), criteria.term_words
        ).values
        queries = (
            set(
                self._index.find(terms[start : start + 2 * criteria.stride])[1].tolist()
            )
            for start in starts
        )
        return max(
            (
                self._index.score(query, entry_id)
                for query in queries
                for entry_id in entry_ids
            ),
            default=0.0,
        )

    def _queries(self, terms: Ragged) -> Iterator[tuple[int, int, set[int]]]:
        """Yield (row, start, indexed term ids) per passage, pruning in bulk those that cannot reach `min_score`."""
        stride = self._rule.stride
        positions, term_ids = self._index.find(terms.values)
        passages = Ragged.ranges(
            np.zeros(len(terms), np.int64),
            np.maximum(-(-terms.lengths // stride) - 1, 1),
        )
        rows = passages.owners
        starts = passages.values * stride
        lo = np.searchsorted(positions, terms.bounds[rows] + starts)
        hi = np.searchsorted(
            positions,
            np.minimum(
                terms.bounds[rows] + starts + 2 * stride, terms.bounds[rows + 1]
            ),
        )
        cumulative_bounds = np.concatenate(
            [[0], np.cumsum(self._index.list_max[term_ids])]
        )
        for i in np.flatnonzero(
            cumulative_bounds[hi] - cumulative_bounds[lo] >= self._rule.min_score - 1e-6
        ):
            yield int(rows[i]), int(starts[i]), set(term_ids[lo[i] : hi[i]].tolist())

    def _verify(
        self, item: int, contexts: list[np.ndarray]
    ) -> tuple[bool, float, float]:
        """Return whether n-gram overlap alone indicates a leak, plus the question and answer overlaps."""
        criteria = self._rule
        match_counts = []
        ngram_counts = []
        for part in np.split(self._words[item], [self._answer_starts[item]]):
            n = min(criteria.term_words, len(part))
            ngrams = _ngram_set(part, n)
            match_counts.append(
                len(
                    ngrams
                    & set().union(*(_ngram_set(context, n) for context in contexts))
                )
            )
            ngram_counts.append(len(ngrams))
        question_overlap, answer_overlap = (
            count / max(total, 1) for count, total in zip(match_counts, ngram_counts)
        )
        has_min_matches = sum(match_counts) >= min(
            criteria.min_matches, sum(ngram_counts)
        )
        return (
            has_min_matches
            and max(question_overlap, sum(match_counts) / sum(ngram_counts))
            >= criteria.min_overlap,
            question_overlap,
            answer_overlap,
        )


def _hash_item_words(questions: pa.Array, answers: pa.Array) -> Ragged:
    return Words.terms(
        pc.binary_join_element_wise(questions, answers, pa.scalar(" ", questions.type))
    ).hashes()


def _entries(words: Ragged, criteria: LeakCriteria) -> tuple[Ragged, np.ndarray]:
    """Split the items' terms into index entries, and return them with each entry's item index."""
    terms = hash_ngrams(
        words.where((words.lengths >= criteria.min_words)[words.owners]),
        criteria.term_words,
    )
    segments = Ragged.ranges(
        np.zeros(len(terms), np.int64), -(-terms.lengths // criteria.stride)
    )
    item_indices = segments.owners
    starts = (
        terms.bounds[item_indices]
        + terms.lengths[item_indices]
        * segments.values
        // segments.lengths[item_indices]
    )
    return Ragged(terms.values, np.append(starts, len(terms.values))), item_indices


def _normalize_characters(texts: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(
        pc.utf8_lower(texts), f"[^{TERM_CHARACTERS}]+", ""
    )


def _to_character_symbols(texts: pa.Array) -> Ragged:
    characters = to_code_points(_normalize_characters(texts))
    return characters.holding(characters.values.astype(np.uint64))


def _has_unspaced_script(texts: pa.Array) -> np.ndarray:
    return pc.match_substring_regex(texts, _UNSPACED_SCRIPT_PATTERN).to_numpy(
        zero_copy_only=False
    )


def _ngram_set(words: np.ndarray, n: int) -> set[tuple]:
    words = words.tolist()
    return set(zip(*(words[offset:] for offset in range(n))))


def find_leaks(
    documents: DataFrame,
    items: DataFrame,
    criteria: LeakCriteria = LeakCriteria(),
    *,
    answer: str | None = None,
    index_characters: int = 10_000_000,
) -> DataFrame:
    """Return one row per document and leaked item: doc_id, item_id, score, question_overlap, answer_overlap.

    `items` must have item_id and text columns, plus the column named by `answer` if given. Each index holds
    about `index_characters` characters; larger inputs are hash-partitioned into shards that share global
    term statistics. Items are deduplicated, duplicate documents produce duplicate rows, and null ids are kept.
    """
    answer_col = whole_text(answer) if answer else lit("")
    items = items.select(
        col("item_id").cast("bigint"),
        whole_text().alias("question"),
        answer_col.alias("answer"),
    )
    items = items.distinct()
    total_chars = items.selectExpr(
        "ifnull(sum(length(question) + length(answer) + 1), 1)"
    ).first()[0]
    num_shards = math.ceil(total_chars / index_characters)
    texts = documents.select(col("doc_id").cast("bigint"), whole_text().alias("text"))
    if num_shards == 1:
        return _search_leaks(texts, BenchmarkIndex(items.toArrow(), criteria))
    items = materialize(
        items.withColumn("part", pmod(xxhash64(*items.columns), lit(num_shards)))
    )
    indexes = (
        BenchmarkIndex(
            items.filter(col("part") == shard).toArrow(), criteria, statistics
        )
        for shard, statistics in enumerate(
            _iter_collection_statistics(items, criteria, num_shards)
        )
    )
    return reduce(DataFrame.union, [_search_leaks(texts, index) for index in indexes])


def _iter_collection_statistics(
    items: DataFrame, criteria: LeakCriteria, num_shards: int
) -> Iterator[CollectionStatistics]:
    """Yield the global statistics for the terms of each shard, in order of the `part` column."""

    def split_into_entries(batches: Batches) -> Batches:
        for batch in batches:
            entries, item_indices = _entries(
                _hash_item_words(batch["question"], batch["answer"]), criteria
            )
            distinct_terms = entries.distinct()
            terms = pa.ListArray.from_arrays(
                distinct_terms.bounds, distinct_terms.values.view(np.int64)
            )
            yield pa.record_batch(
                [batch["part"].take(item_indices), entries.lengths, terms],
                ["part", "length", "terms"],
            )

    entries = materialize(
        items.mapInArrow(
            split_into_entries, "part bigint, length bigint, terms array<bigint>"
        )
    )
    totals = entries.selectExpr("count(*)", "ifnull(sum(length), 0)").first()
    postings = entries.selectExpr("part", "explode(terms) AS term")
    doc_freqs = materialize(
        postings.groupBy("term").agg(
            F.count("*").alias("n"), collect_set("part").alias("parts")
        )
    )
    for shard in range(num_shards):
        shard_freqs = (
            doc_freqs.filter(array_contains("parts", shard))
            .select("term", "n")
            .toArrow()
        )
        terms = shard_freqs["term"].to_numpy().view(np.uint64)
        order = np.argsort(terms)
        yield CollectionStatistics(
            *totals, terms[order], shard_freqs["n"].to_numpy()[order]
        )


def _search_leaks(texts: DataFrame, items: BenchmarkIndex) -> DataFrame:
    broadcast_index = share(items)
    arrow_type = to_arrow_type(StructType.fromDDL(_LEAKS_SCHEMA))

    def search_batches(batches: Batches) -> Batches:
        for batch in batches:
            leaks = [
                (batch["doc_id"][row].as_py(), *leak)
                for row, *leak in broadcast_index.value.leaks(batch["text"])
            ]
            yield pa.RecordBatch.from_struct_array(pa.array(leaks, arrow_type))

    leaks = materialize(map_chunks(texts, search_batches, _LEAKS_SCHEMA))
    broadcast_index.unpersist()
    return leaks


def summarize_contamination(documents: DataFrame, leaks: DataFrame) -> DataFrame:
    """Return each document's doc_id, contaminated flag, leaked item count, and maximum score and overlaps.

    Rows with the same doc_id, including null, are treated as one document and get the same result.
    """
    metric_cols = ("score", "question_overlap", "answer_overlap")
    max_metrics = (F.max(name).alias(name) for name in metric_cols)
    leak_stats = leaks.groupBy("doc_id").agg(
        expr("count(DISTINCT array(item_id)) AS n_items"), *max_metrics
    )
    summary = lookup(documents.select("doc_id"), leak_stats, "doc_id").fillna(
        0, ["n_items", *metric_cols]
    )
    return summary.selectExpr(
        "doc_id", "n_items > 0 AS contaminated", "n_items", *metric_cols
    )


def drop_contaminated(documents: DataFrame, leaks: DataFrame) -> DataFrame:
    """Drop documents with leaks, keeping all columns. Rows with the same doc_id, including null, are dropped together."""
    contaminated_ids = broadcast_if_small(leaks.select("doc_id"), leaks.count())
    return documents.join(
        contaminated_ids,
        documents["doc_id"].eqNullSafe(contaminated_ids["doc_id"]),
        "left_anti",
    )
