"""Information-theoretic sanitisation of personal data (based on Sánchez and Batet, 2016).

Masking an address is not enough if the surrounding words co-occur only with that address. The protected
entities are the identifiers and secrets in the corpus. An entity c has information content -log P(c), of
which a term t discloses log(P(c | t) / P(c)). Probabilities come from corpus-wide document frequencies.
Entities are masked, and terms that disclose too much about any entity are generalised or redacted in every text.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    expr,
    first,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from starcast.llm.credentials import SECRET_PREFILTER_PATTERN, find_secrets
from starcast.llm.identifiers import (
    IDENTIFIER_PREFILTER_PATTERN,
    Span,
    normalize_identifier,
    find_identifiers,
)
from starcast.llm.ragged import Ragged
from starcast.llm.sharing import share
from starcast.llm.text import (
    TERM_CHARACTERS,
    Batches,
    Words,
    preaggregate_counts,
    hash_strings,
    map_chunks,
    make_text_udf,
    whole_text,
)
from starcast.plans import joins
from starcast.plans.joins import lookup, skew_join
from starcast.storage.scratch import materialize, materialize_result

REDACTION_PLACEHOLDER = "[REMOVED]"
_TERM_PATTERN = regex.compile(f"[{TERM_CHARACTERS}]+")
_ALPHANUMERIC_CODE_PATTERN = regex.compile(
    f"(?<![{TERM_CHARACTERS}])(?=[A-Za-z]*+[0-9])[A-Za-z0-9]{{8,}}+(?![{TERM_CHARACTERS}])"
)
_SANITISED_SCHEMA = (
    "text string, spans array<struct<kind: string, start: bigint, end: bigint>>"
)
# Caps a prefilter at 16 MB. A saturated filter only passes more false positives to the exact join that follows.
_MAX_PREFILTER_CELLS = 2**21


@dataclass(frozen=True)
class DisclosurePolicy:
    """Limits a term to disclosing at most the fraction `max_disclosure` of an entity's information content.

    A word must co-occur with the entity in `min_texts` distinct texts, since rare words co-occur by chance.
    One text is enough for a word within `near_words` words of an entity, where names and addresses appear,
    and for an alphanumeric code (8 or more characters including a digit), such as an account number or a key.

    `broader` maps lowercase terms to their generalisations, such as a town to its region. A number of 4 to
    8 digits is generalised by masking its second half, e.g. 94110 becomes 94xxx.
    """

    max_disclosure: float = 0.9
    min_texts: int = 2
    broader: Mapping[str, str] = field(default_factory=dict)
    near_words: int = 10

    def forms(self, term: str) -> list[str]:
        """Return the term followed by its generalisations, from most to least specific."""
        forms = [term]
        while (generalised := self._wider(forms[-1])) and generalised not in forms:
            forms.append(generalised)
        return forms

    def _wider(self, term: str) -> str | None:
        is_number = 4 <= len(term) <= 8 and term.isascii() and term.isdigit()
        return self.broader.get(
            term, term[: len(term) // 2].ljust(len(term), "x") if is_number else None
        )

    def term_sets(self, texts: pa.Array) -> Ragged:
        """Return the distinct hashes of each text's terms and their generalisations."""
        words = Words.terms(texts)
        has_mapping = pc.is_in(
            words.vocabulary, pa.array(self.broader.keys(), words.vocabulary.type)
        )
        candidate_indices = np.flatnonzero(
            pc.or_(has_mapping, pc.ascii_is_decimal(words.vocabulary))
        )
        generalised = [
            self.forms(term)[1:]
            for term in words.vocabulary.take(candidate_indices).to_pylist()
        ]
        indices = candidate_indices.repeat([len(forms) for forms in generalised])
        hashes = np.insert(
            _hash_to_int64(words.vocabulary),
            indices,
            _hash_to_int64([form for forms in generalised for form in forms]),
        )
        hashes_by_term = Ragged.of_lengths(
            hashes, 1 + np.bincount(indices, minlength=len(words.vocabulary))
        )
        return words.index.expand(hashes_by_term).distinct()

    def salient(self, text: str, spans: list[Span]) -> str:
        """Return the space-joined terms exempt from `min_texts`: alphanumeric codes and words in or near `spans`."""
        matches = list(_TERM_PATTERN.finditer(text))
        starts = [match.start() for match in matches]
        ends = [match.end() for match in matches]
        is_near = np.zeros(len(matches), bool)
        for span in spans:
            start = bisect_right(ends, span.start)
            stop = bisect_left(starts, span.end)
            is_near[max(start - self.near_words, 0) : stop + self.near_words] = True
        return " ".join(
            [
                *_ALPHANUMERIC_CODE_PATTERN.findall(text),
                *(matches[i][0] for i in np.flatnonzero(is_near)),
            ]
        )

    def rewrite(
        self, text: str, revealing_hashes: Collection[int]
    ) -> tuple[str, list[Span]]:
        """Replace entities and revealing terms, returning the new text and their spans in the original."""
        spans = _find_entities(text)
        edits = [(span.start, span.end, f"[{span.kind.upper()}]") for span in spans]
        if revealing_hashes:
            is_masked = np.zeros(len(text), bool)
            for span in spans:
                is_masked[span.start : span.end] = True
            matches = list(_TERM_PATTERN.finditer(text))
            terms = pc.utf8_lower(
                pa.array([match[0] for match in matches], pa.string())
            )
            for i, (match, term_hash) in enumerate(
                zip(matches, _hash_to_int64(terms).tolist())
            ):
                if (
                    term_hash in revealing_hashes
                    and not is_masked[match.start() : match.end()].all()
                ):
                    forms = self.forms(terms[i].as_py())
                    safe_forms = (
                        form
                        for form, form_hash in zip(
                            forms, _hash_to_int64(forms).tolist()
                        )
                        if form_hash not in revealing_hashes
                    )
                    spans.append(Span("term", *match.span()))
                    edits.append(
                        (*match.span(), next(safe_forms, REDACTION_PLACEHOLDER))
                    )
        parts, cursor = [], 0
        for start, end, replacement in sorted(edits):
            if end > cursor:
                parts += [text[cursor:start], replacement]
                cursor = end
        return "".join(parts) + text[cursor:], spans


def _find_entities(text: str) -> list[Span]:
    return find_identifiers(text) + find_secrets(text)


def _hash_to_int64(strings: pa.Array | Collection[str]) -> np.ndarray:
    return hash_strings(pa.array(strings, pa.string())).view(np.int64)


def sanitise(
    documents: DataFrame, policy: DisclosurePolicy = DisclosurePolicy()
) -> DataFrame:
    """Sanitise the `text` column and add a `spans` column with the replaced ranges of the original text.

    Spans list identifiers by kind and start, then secrets, then terms. Texts with none of these, including nulls,
    are left unchanged. Duplicate rows get identical results, and an existing `spans` column is overwritten.
    """
    arrow_type = to_arrow_type(StructType.fromDDL(_SANITISED_SCHEMA))

    def sanitise_batch(texts: pa.Array, revealing_hashes: pa.Array) -> pa.Array:
        results = [(None, [])] * len(texts)
        for i in {
            *_find_candidate_indices(texts),
            *np.flatnonzero(pc.list_value_length(revealing_hashes)).tolist(),
        }:
            text, spans = policy.rewrite(
                texts[i].as_py(), set(revealing_hashes[i].as_py())
            )
            results[i] = (text if spans else None, spans)
        return pa.array(results, arrow_type)

    def find_occurrences() -> DataFrame:
        texts = documents.select(whole_text().alias("text"))
        return _find_term_occurrences(
            texts, materialize(_find_revealing_terms(texts, policy)), policy
        )

    occurrences = materialize_result(documents.sparkSession, find_occurrences)
    rows = documents.select(struct("*").alias("row"), whole_text().alias("text"))
    sanitised = make_text_udf(sanitise_batch, _SANITISED_SCHEMA)(
        "row.text", coalesce("terms", array())
    )
    updated_row = (
        col("row")
        .withField("text", coalesce("new.text", "row.text"))
        .withField("spans", col("new.spans"))
    )
    return (
        _join_revealing_terms(rows, occurrences)
        .withColumn("new", sanitised)
        .select(updated_row.alias("row"))
        .select("row.*")
    )


def _join_revealing_terms(rows: DataFrame, occurrences: DataFrame) -> DataFrame:
    """Left-join each `row` to the revealing `terms` of its text.

    If there are too many occurrences to broadcast, only rows that pass a hash prefilter are shuffled.
    """
    terms_by_text = occurrences.groupBy("text_key").agg(
        collect_set("term").alias("terms")
    )
    keyed_rows = rows.select("row", xxhash64("text").alias("text_key"))
    if occurrences.count() <= joins.BROADCAST_ROWS:
        return lookup(keyed_rows, broadcast(terms_by_text), "text_key").select(
            "row", "terms"
        )
    might_contain = _build_hash_prefilter(occurrences.select("text_key"))

    def is_candidate(keys: pa.Array) -> pa.Array:
        return pa.array(might_contain(keys.to_numpy()))

    keyed_rows = keyed_rows.withColumn(
        "suspect", arrow_udf(is_candidate, "boolean")("text_key")
    )
    candidates = lookup(keyed_rows.filter("suspect"), terms_by_text, "text_key").select(
        "row", "terms"
    )
    return candidates.unionByName(
        keyed_rows.filter("NOT suspect").select("row"), allowMissingColumns=True
    )


def _find_candidate_indices(texts: pa.Array) -> list[int]:
    return np.flatnonzero(
        pc.match_substring_regex(
            texts, f"{IDENTIFIER_PREFILTER_PATTERN}|{SECRET_PREFILTER_PATTERN}"
        )
    ).tolist()


def _build_hash_prefilter(hashes: DataFrame) -> Callable[[np.ndarray], np.ndarray]:
    """Broadcast a single-hash Bloom filter over a one-column DataFrame of hashes and return its membership test."""
    bitmap = np.zeros(
        min(2 ** hashes.count().bit_length(), _MAX_PREFILTER_CELLS), np.int64
    )
    index_mask = len(bitmap) - 1
    cells = hashes.toDF("hashed").groupBy(
        expr(f"shiftright(hashed, 6) & {index_mask} AS cell")
    )
    cells = cells.agg(expr("bit_or(shiftleft(1L, int(hashed & 63))) AS bits")).toArrow()
    bitmap[cells["cell"].to_numpy()] = cells["bits"].to_numpy()
    broadcast_bitmap = share(bitmap)
    return lambda values: (
        broadcast_bitmap.value[(values >> 6) & index_mask] >> (values & 63) & 1
    ).astype(bool)


def _find_term_occurrences(
    texts: DataFrame, terms: DataFrame, policy: DisclosurePolicy
) -> DataFrame:
    """Return a (`text_key`, `term`) pair of hashes for each text and each of `terms` it contains."""
    might_contain = _build_hash_prefilter(terms)

    def find_candidates(chunks: Batches) -> Batches:
        for chunk in chunks:
            term_sets = policy.term_sets(chunk["text"])
            term_sets = term_sets.where(might_contain(term_sets.values))
            yield pa.record_batch(
                [chunk["text_key"].take(term_sets.owners), term_sets.values],
                ["text_key", "term"],
            )

    candidates = map_chunks(
        texts.withColumn("text_key", xxhash64("text")),
        find_candidates,
        "text_key bigint, term bigint",
    )
    return skew_join(candidates, terms, "term", "left_semi")


def _find_revealing_terms(texts: DataFrame, policy: DisclosurePolicy) -> DataFrame:
    """Return the hash of each `term` that exceeds the disclosure threshold for some entity."""
    mentions = materialize(_extract_entity_mentions(texts, policy))
    text_entities = mentions.selectExpr(
        "text_key", "copies", "explode(entities) AS entity"
    )
    # Entities that occur in the same texts have the same revealing terms, so they are grouped into one subject.
    # A contact directory, for example, counts only once.
    entity_stats = text_entities.groupBy("entity").agg(
        expr("bit_xor(text_key) AS subject"),
        expr("sum(copies) AS with_entity"),
        expr("count(*) AS texts"),
    )
    # Disclosing more than a fraction s of the information content means P(c | t) > P(c) ** (1 - s).
    threshold = F.pow(
        col("with_entity") / max(texts.count(), 1), 1 - policy.max_disclosure
    )
    subjects = materialize(
        skew_join(text_entities, entity_stats, "entity")
        .drop("entity")
        .withColumn("limit", threshold)
        .distinct()
    )

    # For an entity that occurs in only one text, only salient terms can have enough support.
    is_recurring = col("texts") >= min(policy.min_texts, 2)
    recurring_mentions = mentions.join(
        subjects.filter(is_recurring), "text_key", "left_semi"
    )
    other_terms = recurring_mentions.selectExpr(
        "text_key",
        "explode(array_except(terms, salient)) AS term",
        "false AS is_salient",
    )
    salient_terms = mentions.selectExpr(
        "text_key", "explode(salient) AS term", "true AS is_salient"
    )
    terms_with_counts = skew_join(
        other_terms.union(salient_terms),
        _count_document_frequencies(texts, policy),
        "term",
    )
    may_reveal = (is_recurring | col("is_salient")) & expr(
        "with_entity > limit * with_term"
    )
    cooccurrences = skew_join(terms_with_counts, subjects, "text_key").filter(
        may_reveal
    )
    group_keys = ["subject", "term"]
    has_support = f"(count(*) >= {policy.min_texts} OR bool_or(is_salient))"
    associations = cooccurrences.groupBy(*group_keys).agg(
        expr(f"{has_support} AND sum(copies) > max(limit * with_term) AS reveals")
    )
    return associations.filter("reveals").select("term").distinct()


def _extract_entity_mentions(texts: DataFrame, policy: DisclosurePolicy) -> DataFrame:
    """Return one row per distinct text that contains entities.

    The columns are `text_key`, `copies`, and the hash arrays `entities`, `salient` and `terms`.
    """
    array_columns = ["entities", "salient", "terms"]

    def extract_mentions(chunks: Batches) -> Batches:
        for chunk in chunks:
            chunk = chunk.take(
                pa.array(_find_candidate_indices(chunk["text"]), pa.int64())
            )
            text_spans = [
                (text, _find_entities(text)) for text in chunk["text"].to_pylist()
            ]
            chunk = chunk.filter(
                pa.array([bool(spans) for _, spans in text_spans], pa.bool_())
            )
            entity_hashes = (
                _hash_to_int64({normalize_identifier(text, span) for span in spans})
                for text, spans in text_spans
                if spans
            )
            salient_texts = pa.array(
                [policy.salient(text, spans) for text, spans in text_spans if spans],
                pa.string(),
            )
            hash_lists = (
                entity_hashes,
                policy.term_sets(salient_texts),
                policy.term_sets(chunk["text"]),
            )
            columns = [
                pa.array(list(rows), pa.list_(pa.int64())) for rows in hash_lists
            ]
            yield pa.record_batch(
                [chunk["text_key"], *columns], ["text_key", *array_columns]
            )

    schema = ", ".join(
        ["text_key bigint", *(f"{name} array<bigint>" for name in array_columns)]
    )
    mentions = map_chunks(
        texts.withColumn("text_key", xxhash64("text")), extract_mentions, schema
    )
    return mentions.groupBy("text_key").agg(
        count("*").alias("copies"), *(first(name).alias(name) for name in array_columns)
    )


def _count_document_frequencies(
    texts: DataFrame, policy: DisclosurePolicy
) -> DataFrame:
    """Count the documents that contain each term of the corpus."""

    def count_terms(chunk: pa.RecordBatch) -> pa.Table:
        return pa.table(
            pc.value_counts(policy.term_sets(chunk["text"]).values).flatten(),
            ["term", "count"],
        )

    partial_counts = map_chunks(
        texts,
        lambda chunks: preaggregate_counts(map(count_terms, chunks)),
        "term bigint, count bigint",
    )
    return partial_counts.groupBy("term").agg(F.sum("count").alias("with_term"))
