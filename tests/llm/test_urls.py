"""Tests for rule-based URL filtering. All URLs are synthetic."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given as for_all
from hypothesis import settings
from hypothesis import strategies as st

from starcast.llm import queries, queries_sql
from starcast.llm.urls import ALLOW, BLOCK, Rule, RuleIndex
from tests.llm.support import read_input_rows
from tests.support import assert_rows, create_df, run_sql

EDGE_CASE_URLS = [
    None,
    "",
    "example.org/es/",
    "://",
    "http://example.org",
    "http://example.org?x=/es/",
    "HTTP://WWW.EXAMPLE.ORG/es/",
    "http://example.org/ES/",
    "http://notexample.org/es/",
    "http://example.org:80/es/",
    "http://example.org/en/19#x",
    "http://org/",
    "http://É.x.com/de/\n?a",
    "http://x.net/?to=http://y.com/de/",
    "http://x.net/a.com/de/",
    "http://casino.com/fr/",
    "http://casino.net/",
    "http://occasino.net/",
    "http://" + "a." * 20_000 + "com/de/",
]


@pytest.mark.parametrize(
    ("pattern", "matched", "unmatched"),
    [
        (
            "||ads.net^",
            ["ads.net", "x.ads.net/a"],
            ["bads.net/", "ads.network/", "x.com/ads.net/"],
        ),
        (
            "/img/*.gif|",
            ["x/img/a.gif", "x/img/a.gif.gif"],
            ["x/img/a.gif?1", "x/a.gif/img/"],
        ),
        ("^bet^", ["bet.com/", "a-bet/", "x/bet"], ["alphabet.com/", "x/better"]),
        ("a*a*a*a*a*b", ["aaaaab"], ["a" * 5_000]),
    ],
)
def test_pattern_syntax(pattern, matched, unmatched):
    index = RuleIndex([Rule(BLOCK, pattern)], {})
    assert all(map(index.match, matched)) and not any(map(index.match, unmatched))


@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@for_all(
    st.lists(
        st.lists(
            st.sampled_from(["||", "a", "B", "ab", ".", "/", "*", "^", "|"]), max_size=6
        ),
        max_size=8,
    ),
    st.lists(st.text("aBb./?", max_size=8), min_size=10, max_size=10),
)
def test_index_lookup_matches_linear_scan(patterns, urls):
    index = RuleIndex(
        [Rule(BLOCK, "".join(parts)) for parts in patterns], {"a": 5, "b": 1}
    )
    for url in urls:
        assert index.match(url) == next(
            (rule for rule in index.rules if rule.expression.match(url)), None
        )


def test_candidate_rules_are_looked_up_by_rare_tokens(spark):
    rules = [Rule.for_site(BLOCK, f"site{i}.example.com") for i in range(2_000)]
    pages_df = create_df(
        spark, [(f"http://site{i}.example.com/",) for i in range(20)], "url string"
    )
    assert RuleIndex.build(rules, pages_df).candidates("www.site7.example.com/a") == [
        rules[7]
    ]
    assert pages_df.select(RuleIndex.build([], pages_df.limit(0)).judge()).first()[
        0
    ] == (ALLOW, None, None)


def test_block_rule_takes_precedence_on_tie():
    assert (
        RuleIndex([Rule(ALLOW, "/a/"), Rule(BLOCK, "/b/")], {}).match("x/a/b/").action
        == BLOCK
    )


def test_query_matches_reference_sql(spark, folders, tmp_path):
    urls = EDGE_CASE_URLS * 2 + [
        page["url"] for page in read_input_rows(folders["medium"], "pages")
    ]
    pages = pa.table(
        {"page_id": range(len(urls)), "url": urls, "host": urls, "winner": urls}
    )
    pq.write_table(pages, tmp_path / "pages.parquet")
    assert_rows(
        queries.url_verdicts(spark, str(tmp_path)),
        run_sql(queries_sql.URL_VERDICTS_SQL, pages=pages),
    )
