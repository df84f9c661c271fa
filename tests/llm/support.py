"""Small test corpora and helpers. All texts, names and numbers in these tests are synthetic."""

import random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from starcast.llm.tokens import resolve_tokenizer_path
from starcast.sources.tables import table_path
from tests.support import create_df

TEXTS_SCHEMA = "doc_id bigint, text string"
SYLLABLES = [
    "ba",
    "den",
    "fi",
    "gor",
    "hu",
    "kel",
    "lo",
    "mi",
    "nar",
    "pe",
    "ru",
    "sa",
    "tin",
    "vo",
    "we",
    "zu",
]
# Column names that the operators also use internally.
CONFLICTING_COLUMNS = [
    "count",
    "label",
    "row",
    "score",
    "spans",
    "terms",
    "text_key",
    "key",
    "set",
    "part",
    "a.b",
]


def random_words(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def random_prose(seed: int, count: int) -> str:
    words = random_words(seed, count)
    return " ".join(
        " ".join(words[i : i + 12]).capitalize() + "." for i in range(0, count, 12)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two\nWORDS",
    "12 345 ~ ... ~~ \x00 a~b",
    "İstanbul ΟΔΟΣ é ́x straße 日本語のテキスト 😀 no break em \x1c\x85",
    "it's <|endoftext|> a<|startoftext|>b don't",
    "x" * 5_000,
    random_prose(0, 30_000),
]


def documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    return create_df(spark, enumerate(texts), TEXTS_SCHEMA)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("extra")))


def read_input_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(table_path(data_dir, table_name)).to_pylist()


def token_ids(
    texts: list[str | None], tokenizer_file: str = "word_bpe_49k.json"
) -> list[list[int]]:
    """Encode each full text with the tokenizers library and append the EOS token ID (2)."""
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_file))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        for text in texts
    ]
