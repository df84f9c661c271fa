"""Corpus operators with their production settings, exposed as functions of (spark, data_dir)."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from starcast.llm.decontamination import summarize_contamination, find_leaks
from starcast.llm.identifiers import IDENTIFIER_KINDS
from starcast.llm.language import fit_language_filters
from starcast.llm.near_duplicates import find_near_duplicates
from starcast.llm.packing import pack_documents, explode_pieces
from starcast.llm.quality import QualityModel, sample_trusted_documents
from starcast.llm.sanitisation import sanitise
from starcast.llm.shingles import SimilarityCriteria
from starcast.llm.tables import load_table
from starcast.llm.token_store import read_tokens, write_tokens
from starcast.llm.tokens import resolve_tokenizer_path
from starcast.llm.urls import (
    ALLOW,
    BLOCK,
    UNWANTED_CONTENT_RULES,
    Rule,
    RuleIndex,
    url_host,
    url_path,
)
from starcast.storage.scratch import new_output_path

TOKENIZER_FILENAME = "word_bpe_49k.json"
END_TOKEN_ID = 2
SITE_RULES = (
    Rule.for_site(ALLOW, "org"),
    Rule.for_site(BLOCK, "example.org", "/es/"),
    Rule.for_site(BLOCK, "example.org", "/en/1"),
    Rule.for_site(ALLOW, "com", "/fr/"),
    Rule.for_site(BLOCK, "com", "/de/"),
)


def _is_held_out() -> Column:
    """Flag the third of the documents that is held out from training for evaluation."""
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained only on positive labels and unlabelled documents."""
    documents = load_table(spark, data_dir, "documents")
    trusted = sample_trusted_documents(
        documents, load_table(spark, data_dir, "labels").filter(~_is_held_out())
    )
    model = QualityModel.fit(trusted, documents.filter(~_is_held_out()))
    scored = documents.select(
        "doc_id", _is_held_out().alias("held_out"), model.score().alias("score")
    )
    return scored.selectExpr("*", "int(score >= 0.5) AS predicted")


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, using 85% similarity over three-word shingles."""
    return find_near_duplicates(
        load_table(spark, data_dir, "documents"),
        SimilarityCriteria(shingle_words=3, percent=85),
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each document's language from its text."""
    documents = load_table(spark, data_dir, "documents")
    filters = fit_language_filters(documents.filter(~_is_held_out()))
    predictions = documents.select(
        "doc_id", _is_held_out().alias("held_out"), filters.identify().alias("found")
    )
    return predictions.selectExpr(
        "doc_id", "held_out", "found.lang AS lang_pred", "found.score"
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the PII redacted from each document: identifier counts by kind, a digest of their spans, and all spans."""

    def format_spans(spans_expr: str) -> str:
        return f"array_join(transform({spans_expr}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"

    identifier_spans = f"filter(spans, span -> span.kind IN {IDENTIFIER_KINDS})"
    return sanitise(load_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(spans, span -> span.kind = '{kind}'))) AS n_{kind}"
            for kind in IDENTIFIER_KINDS
        ),
        f"sha2({format_spans(identifier_spans)}, 256) AS base_sha256",
        f"{format_spans('spans')} AS spans",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by the site rule matching its URL, falling back to unwanted-keyword rules."""
    pages = load_table(spark, data_dir, "pages")
    index = RuleIndex.build([*SITE_RULES, *UNWANTED_CONTENT_RULES], pages)
    url_columns = url_host("url").alias("host"), url_path("url").alias("path")
    return pages.select(
        "page_id", *url_columns, index.judge().alias("winner")
    ).selectExpr(
        "* EXCEPT (winner)",
        "if(winner.priority > 0, trim(LEADING '|' FROM winner.pattern), null) AS rule",
        "winner.action AS verdict",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 4,096-token training sequences and return the location of each piece."""
    sequences = pack_documents(
        load_table(spark, data_dir, "documents"),
        resolve_tokenizer_path(TOKENIZER_FILENAME),
        END_TOKEN_ID,
    )
    return explode_pieces(sequences).drop("ids")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether, and to what extent, each document is contaminated with benchmark items."""
    documents = load_table(spark, data_dir, "documents")
    return summarize_contamination(
        documents, find_leaks(documents, load_table(spark, data_dir, "benchmark"))
    )


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all token ids in a random-access encoding, then read back each document's offset, length and checksum."""
    output_path = new_output_path(spark, "token-ids")
    write_tokens(
        load_table(spark, data_dir, "documents"),
        output_path,
        resolve_tokenizer_path(TOKENIZER_FILENAME),
        END_TOKEN_ID,
    )
    return read_tokens(spark, output_path).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )
