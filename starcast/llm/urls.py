"""URL filtering with pattern rules indexed by their rarest literal token.

A rule can only match a URL that contains all of the rule's complete tokens, so each rule is indexed
by the token that occurs in the fewest URLs. A URL's tokens are looked up in this inverted index,
and only the candidate rules' regular expressions are evaluated, regardless of the rule count.
"""

import re
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    concat,
    explode,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    translate,
)

from starcast.llm.sharing import share
from starcast.llm.text import make_text_udf, whole_text

ALLOW, BLOCK = "allow", "block"
MAX_RULE_CHARACTERS = 50_000_000
_TOKEN_PATTERN = re.compile("[A-Za-z0-9]+")
_URL_PARTS_PATTERN = "(?s)://([^/?#]*)(([^?#]*).*)"
_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


@dataclass(frozen=True)
class Rule:
    """An allow or block action for URLs matching a pattern. Matching starts at the lowercased host.

    In a pattern, `*` is a wildcard, and `^` matches one non-alphanumeric character or either end of
    the URL. A leading `||` anchors to the start of the host or of one of its labels, and a trailing
    `|` anchors to the end. If several rules match, the highest priority wins, then the longest pattern,
    then block over allow, and then the first pattern in lexicographic order.
    """

    action: str
    pattern: str
    priority: int = 0

    def __post_init__(self):
        if self.action not in (ALLOW, BLOCK):
            raise ValueError(f"a rule must {ALLOW} or {BLOCK}, got {self.action!r}")

    @classmethod
    def for_site(cls, action: str, host: str, path: str = "/") -> "Rule":
        """Create a rule for a path prefix on a host and its subdomains. It overrides default-priority rules."""
        return cls(action, f"||{host.lower()}/{path.removeprefix('/')}", priority=1)

    @property
    def tokens(self) -> set[str]:
        """The pattern's tokens that are delimited on both sides, and so occur in every matching URL."""
        padded = f"*{self.pattern}*"
        matches = _TOKEN_PATTERN.finditer(padded)
        return {
            match[0].lower()
            for match in matches
            if "*" not in (padded[match.start() - 1], padded[match.end()])
        }

    @cached_property
    def expression(self) -> re.Pattern:
        """The compiled regex. Each part between wildcards is an atomic group, to avoid catastrophic backtracking."""
        boundary = r"(?:\A|[^A-Za-z0-9]|\Z)"
        body = self.pattern.removeprefix("||")
        parts = [
            boundary.join(map(re.escape, part.split("^")))
            for part in body.removesuffix("|").split("*")
        ]
        parts[-1] += r"\Z" * body.endswith("|")
        gaps = [
            r"(?:[^/?#]*?\.)??" if self.pattern.startswith("||") else ".*?",
            *[".*?"] * len(parts),
        ]
        return re.compile(
            "".join(f"(?>{gap}{part})" for gap, part in zip(gaps, parts)), re.DOTALL
        )


# Keywords that indicate gambling, pornography, drug spam and advertising sites.
UNWANTED_WORDS = (
    "adult",
    "ads",
    "bets",
    "betting",
    "casino",
    "pills",
    "poker",
    "porn",
    "spam",
    "viagra",
    "xxx",
)
UNWANTED_CONTENT_RULES = tuple(Rule(BLOCK, f"^{word}^") for word in UNWANTED_WORDS)


def url_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host, from the first `://` to `/`, `?`, `#` or the end; empty if absent."""
    return translate(
        regexp_extract(whole_text(url), _URL_PARTS_PATTERN, 1),
        _UPPER_CASE,
        _UPPER_CASE.lower(),
    )


def url_path(url: Column | str) -> Column:
    """Extract the path, from the end of the host to `?`, `#` or the end of the URL."""
    return regexp_extract(whole_text(url), _URL_PARTS_PATTERN, 3)


def _normalize_url(url: Column | str) -> Column:
    return concat(url_host(url), regexp_extract(whole_text(url), _URL_PARTS_PATTERN, 2))


class RuleIndex:
    """Inverted index of rules by rarest token. Rules without a complete token are checked against every URL."""

    def __init__(self, rules: Sequence[Rule], url_counts: Mapping[str, int]):
        self.rules = sorted(
            set(rules),
            key=lambda r: (-r.priority, -len(r.pattern), r.action != BLOCK, r.pattern),
        )
        self._by_token = defaultdict(list)
        for rank, rule in enumerate(self.rules):
            rarest = min(
                rule.tokens,
                key=lambda token: (url_counts.get(token, 0), token),
                default=None,
            )
            self._by_token[rarest].append(rank)

    @classmethod
    def build(cls, rules: Sequence[Rule], pages: DataFrame) -> "RuleIndex":
        """Build the index from each token's document frequency in the `url` column. Frequencies affect only speed."""
        if sum(len(rule.pattern) for rule in rules) > MAX_RULE_CHARACTERS:
            raise ValueError(
                f"the rules have over {MAX_RULE_CHARACTERS} characters; apply them as several lists"
            )
        tokens = sorted(set().union(*(rule.tokens for rule in rules)))
        rule_tokens = pages.sparkSession.createDataFrame(
            pa.table({"token": pa.array(tokens, pa.string())})
        )
        token_array = regexp_extract_all(
            lower(_normalize_url("url")), lit(_TOKEN_PATTERN.pattern), 0
        )
        url_tokens = pages.select(explode(array_distinct(token_array)).alias("token"))
        return cls(
            rules,
            dict(
                url_tokens.join(broadcast(rule_tokens), "token")
                .groupBy("token")
                .count()
                .collect()
            ),
        )

    def candidates(self, url: str) -> list[Rule]:
        """Return the candidate rules for a normalized URL (host onward), in order of precedence."""
        tokens = {None, *map(str.lower, _TOKEN_PATTERN.findall(url))}
        return [
            self.rules[rank]
            for rank in sorted(
                rank for token in tokens for rank in self._by_token.get(token, ())
            )
        ]

    def match(self, url: str) -> Rule | None:
        return next(
            (rule for rule in self.candidates(url) if rule.expression.match(url)), None
        )

    def judge(self, url: Column | str = "url") -> Column:
        """Return a struct column with the action, pattern and priority of the highest-precedence matching rule.

        If no rule matches, the action is ALLOW and the other fields are null. A null URL, or one without
        `://`, is treated as an empty string.
        """
        broadcast_index = share(self)
        result_type = pa.struct(
            {"action": pa.string(), "pattern": pa.string(), "priority": pa.int32()}
        )

        def match_batch(urls: pa.Array) -> pa.Array:
            rules = map(broadcast_index.value.match, urls.to_pylist())
            return pa.array(
                [
                    (r.action, r.pattern, r.priority) if r else (ALLOW, None, None)
                    for r in rules
                ],
                result_type,
            )

        return make_text_udf(
            match_batch, "action string, pattern string, priority int"
        )(_normalize_url(url))
