"""Tests for PII and secret redaction. All addresses, numbers and names are synthetic."""

import hashlib
import math
import random
import re
import time
from collections import Counter

import pytest
from hypothesis import given as for_all
from hypothesis import settings
from hypothesis import strategies as st

from starcast.llm import queries
from starcast.llm.credentials import find_secrets
from starcast.llm.identifiers import IDENTIFIER_PREFILTER_PATTERN, find_identifiers
from starcast.llm.sanitisation import DisclosurePolicy, sanitise
from starcast.plans import joins
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    documents,
    read_input_rows,
    with_conflicting_columns,
)

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
TEXT_FRAGMENTS = [
    "a",
    "_",
    "@",
    "b.c",
    ".",
    "1.2.3",
    "0255",
    "256",
    "4111 1111 1111 1111",
    "+1 (555)",
    "0199",
    " ",
    "-",
    "😀",
]


def reference_search(text: str) -> list[tuple]:
    def is_valid(kind: str, match: str) -> bool:
        digits = [int(character) for character in match if character.isdigit()]
        if kind == "ip":
            return all(int(octet) <= 255 for octet in match.split("."))
        if kind == "card":
            luhn_sum = sum(digits[::-2]) + sum(
                2 * digit - 9 * (digit > 4) for digit in digits[-2::-2]
            )
            return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0
        return kind == "email" or 9 <= len(digits) <= 15

    candidates = (
        (kind, match)
        for kind, pattern in PATTERNS.items()
        for match in re.finditer(pattern, text)
    )
    return [
        (kind, *match.span()) for kind, match in candidates if is_valid(kind, match[0])
    ]


@settings(max_examples=600, deadline=None, derandomize=True, database=None)
@for_all(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), min_size=6, max_size=30).map("".join)
)
def test_identifiers_match_reference_regexes(text):
    assert find_identifiers(text) == reference_search(text)
    assert all(
        re.search(IDENTIFIER_PREFILTER_PATTERN, text[start:end])
        for _, start, end in reference_search(text)
    )


@pytest.mark.parametrize("broadcast_rows", [-1, 1_000])
def test_finds_shortest_identifiers_with_and_without_broadcast(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", broadcast_rows)
    shortest_identifiers = {
        "EMAIL": "a@b.c",
        "IP": "1.2.3.4",
        "CARD": "4222222222222",
        "PHONE": "+123456789",
    }
    clean_texts = ["In 2024, 3.5% of 1,200,000 paid +12 @ once", None]
    assert not re.search(IDENTIFIER_PREFILTER_PATTERN, clean_texts[0])
    texts = [
        f"{identifier} has key{kind}0001"
        for kind, identifier in shortest_identifiers.items()
    ]
    rows = sorted(sanitise(documents(spark, texts + clean_texts)).collect())
    assert [row.text for row in rows] == [
        f"[{kind}] has [REMOVED]" for kind in shortest_identifiers
    ] + clean_texts


def test_identifier_search_runs_in_linear_time():
    start = time.process_time()
    for text in (
        "a" * 300_000 + " @",
        "1" * 300_000 + ".2.3.4",
        "1 " * 100_000,
        "a@" * 100_000,
        "+1" + "(" * 200_000,
    ):
        assert find_identifiers(text) == []
    assert time.process_time() - start < 10


def test_quasi_identifiers_are_generalised_or_redacted(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    pii_cases = {
        "Write to Zorbel of Quaxton, 94110: zq@example.org": "Write to [REMOVED] of town, 94xxx: [EMAIL]",
        "😀 ZQ@example.org is zorbel, Quaxton 94110 rare": "😀 [EMAIL] is [REMOVED], town 94xxx [REMOVED]",
        "Write to +1 (555) 010-0199, account ab12cd34": "Write to [PHONE], [REMOVED] [REMOVED]",
        "From 10.0.0.1 with 4111-1111-1111-1111": "[REMOVED] [IP] [REMOVED] [CARD]",
    }
    clean_texts = [
        f"Write to the town of {94200 + i}, it is ab99cd99" for i in range(40)
    ]
    texts = [*pii_cases, *pii_cases, *clean_texts, *EDGE_CASE_TEXTS]
    policy = DisclosurePolicy(
        broader={"quaxton": "quaxshire", "quaxshire": "town", "town": "quaxton-free"}
    )
    result_df = sanitise(with_conflicting_columns(documents(spark, texts)), policy)
    assert result_df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    rows = sorted(result_df.collect())
    assert [row.text for row in rows] == [pii_cases.get(text, text) for text in texts]
    replaced = [texts[1][start:end] for _, start, end in rows[1].spans]
    assert replaced == ["ZQ@example.org", "zorbel", "Quaxton", "94110", "rare"]
    assert {(row.terms, row.text_key) for row in rows} == {("extra", "extra")}


def test_redacts_only_nearby_rare_words_for_identifier_seen_once(spark):
    filler = "and so on " * 4
    texts = [
        f"Quibbling {filler}write to Zorbel of Quaxton, 94110: zq@example.org or Yarvik {filler}dawdling"
    ]
    texts += [f"{filler}write to one of {94200 + i} or two" for i in range(40)]
    masked = f"Quibbling {filler}write to [REMOVED] of [REMOVED], 94xxx: [EMAIL] or [REMOVED] {filler}dawdling"
    assert [
        row.text for row in sorted(sanitise(documents(spark, texts)).collect())
    ] == [masked, *texts[1:]]


@pytest.mark.parametrize("broadcast_rows", [-1, 1_000])
def test_redacts_quasi_identifier_in_documents_without_the_identifier(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", broadcast_rows)
    pii_cases = {
        "Ask Zorbel at zq@example.org": "Ask [REMOVED] at [EMAIL]",
        "Zorbel is zq@example.org": "[REMOVED] is [EMAIL]",
        "Zorbel is at home": "[REMOVED] is at home",
    }
    clean_texts = [f"Ask who is at home in room {i}" for i in range(200)]
    rows = sorted(sanitise(documents(spark, [*pii_cases, *clean_texts])).collect())
    assert [row.text for row in rows] == [*pii_cases.values(), *clean_texts]


def test_redacts_secrets_in_documents_without_identifiers(spark):
    # These credentials are fake test data.
    secret_cases = {
        f'Zorbel has token = "{"0a1b" * 10}"': '[REMOVED] has token = "[SECRET]"',
        "PASSWORD: 'made up phrase'": "PASSWORD: '[SECRET]'",
        "api_key=madeup123": "api_key=[SECRET]",
        "Bearer made.up.456": "Bearer [SECRET]",
        f"has ghp_{'x' * 36} {'2c3d' * 8}": "has [SECRET] [SECRET]",
        "BEGIN PRIVATE KEY-----\nbWFkZSB1cA==\n-----END": "BEGIN PRIVATE KEY-----\n[SECRET]-----END",
    }
    clean_texts = [
        "The secret: begin as the bearer has, and end with a private API key, token or password"
    ] * 20
    rows = sorted(sanitise(documents(spark, [*secret_cases, *clean_texts])).collect())
    assert [row.text for row in rows] == [*secret_cases.values(), *clean_texts]


def test_secret_search_runs_in_linear_time():
    start = time.process_time()
    for text in (
        "token=" * 50_000,
        "token" + " " * 300_000,
        "a1" * 150_000 + "x",
        "PRIVATE KEY-----\nx" * 20_000,
    ):
        assert find_secrets(text) == []
    assert time.process_time() - start < 10


@pytest.mark.parametrize(
    ("share", "min_texts", "near_words"),
    [(0.9, 2, 10), (0.55, 1, 10), (0.9, 2, 0), (0.55, 3, 1)],
)
def test_redacted_terms_match_brute_force_mutual_information(
    spark, share, min_texts, near_words
):
    rng, corpus = random.Random(0), []
    for _ in range(150):
        people = rng.sample(range(15), rng.choice([0, 0, 1, 2]))
        correlated_terms = [
            f"h{person + rng.choice([0, 0, 0, 0, 1])}" for person in people
        ]
        corpus.append(
            (
                [f"p{person}@example.org" for person in people],
                [*correlated_terms, f"w{rng.randrange(60)}"],
            )
        )
    corpus += corpus[:20]
    texts = [" ".join(terms + entities) for entities, terms in corpus]
    doc_freq = Counter(
        token for entities, terms in corpus for token in {*entities, *terms}
    )

    def is_near_identifier(term: str, text: str) -> bool:
        return (
            term
            in [word for word in reversed(text.split()) if "@" not in word][:near_words]
        )

    def discloses(term: str, entity: str) -> bool:
        cooccurrences = [text for text in texts if {term, entity} <= set(text.split())]
        pmi = math.log(
            len(cooccurrences) * len(texts) / doc_freq[term] / doc_freq[entity]
        )
        has_support = len(set(cooccurrences)) >= min_texts or any(
            is_near_identifier(term, text) for text in cooccurrences
        )
        return has_support and pmi > -share * math.log(doc_freq[entity] / len(texts))

    quasi_identifiers = {
        term
        for entities, terms in corpus
        for term in terms
        if any(discloses(term, entity) for entity in entities)
    }
    expected = [
        [term for term in terms if term in quasi_identifiers] for _, terms in corpus
    ]
    policy = DisclosurePolicy(share, min_texts, near_words=near_words)
    rows = sorted(sanitise(documents(spark, texts), policy).collect())
    assert [
        [texts[row.doc_id][s.start : s.end] for s in row.spans if s.kind == "term"]
        for row in rows
    ] == expected
    assert any(expected)


def test_query_reports_identifiers_in_input_documents(spark, folders):
    rows_by_doc_id = {
        row.doc_id: row
        for row in queries.personal_data(spark, folders["small"]).collect()
    }
    for document in read_input_rows(folders["small"], "documents"):
        spans, row = (
            reference_search(document["text"]),
            rows_by_doc_id[document["doc_id"]],
        )
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        assert row.base_sha256 == hashlib.sha256(
            serialized_spans.encode()
        ).hexdigest() and row.spans.startswith(serialized_spans)
        assert [row[f"n_{kind}"] for kind in PATTERNS] == [
            sum(span[0] == kind for span in spans) for kind in PATTERNS
        ]
