"""Linear-time detection of passwords, access tokens and private keys in text."""

import re

from starcast.llm.identifiers import Span

_SECRET_NAME_PATTERN = r"""(?i:token|secret|pass(?:word|wd|phrase)|(?:api|access|auth|private|secret)[ _-]?key)["']?[ \t]*"""
_TOKEN_PREFIX_PATTERN = r"AKIA|AIza|gh[opsur]_|github_pat_|xox[abprs]-|sk_live_"
_PRIVATE_KEY_MARKER = "PRIVATE KEY-----"
# Matches every text that contains a detectable secret.
SECRET_PREFILTER_PATTERN = rf"{_SECRET_NAME_PATTERN}[:=]|(?i:bearer) |{_TOKEN_PREFIX_PATTERN}|{_PRIVATE_KEY_MARKER}|[0-9A-Fa-f]{{32}}"


def _looks_like_secret(value: str) -> bool:
    return len(value) >= 6 and any(map(str.isdigit, value))


# (pattern, validator) pairs. The last matched capture group contains the secret.
_DETECTORS = (
    (
        re.compile(
            rf"""{_SECRET_NAME_PATTERN}[:=][ \t]*+(?:"([^"\n]++)"|'([^'\n]++)')"""
        ),
        str.strip,
    ),
    (
        re.compile(
            rf"""(?:{_SECRET_NAME_PATTERN}[:=]|(?i:bearer) )[ \t]*+["']?([^\s"',;]++)"""
        ),
        _looks_like_secret,
    ),
    (re.compile(rf"\b((?:{_TOKEN_PREFIX_PATTERN})[A-Za-z0-9_-]{{16,}}+)"), bool),
    (
        re.compile(rf"{_PRIVATE_KEY_MARKER}\s++((?:[^-]++|-(?!----))++)(?=-----END)"),
        bool,
    ),
    # Long hexadecimal keys are indistinguishable from hash digests, so both are flagged.
    (
        re.compile(r"\b([0-9A-Fa-f]{32,}+)\b"),
        lambda value: not value.isdigit() and not value.isalpha(),
    ),
)


def find_secrets(text: str) -> list[Span]:
    """Find values assigned to names such as `password`, tokens and keys in known formats, and long hex keys."""
    spans = {
        Span("secret", *match.span(match.lastindex))
        for pattern, is_valid in _DETECTORS
        for match in pattern.finditer(text)
        if is_valid(match[match.lastindex])
    }
    return sorted(spans)
