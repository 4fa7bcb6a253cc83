"""Regex rules for secret detection. A rule's version changes whenever its definition does."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import astuple, dataclass


@dataclass(frozen=True)
class Rule:
    """A rule that reports the leftmost non-overlapping matches of ``pattern``.

    ``group`` captures the secret, which must have at least ``min_length`` characters. ``hint`` is
    an RE2 prefilter that must match every text with a finding, so other texts can skip the slower
    search. Case folding and character classes are ASCII-only.
    """

    kind: str
    pattern: str
    hint: str
    group: int = 0
    min_length: int = 1

    @property
    def version(self) -> str:
        return f"{self.kind}@{hashlib.sha256(repr(self).encode()).hexdigest()[:8]}"

    def spans(self, text: str) -> Iterator[tuple[int, int]]:
        for match in re.finditer(self.pattern, text, re.ASCII):
            if len(match[self.group]) >= self.min_length:
                yield self.span(match)

    def span(self, match: re.Match[str]) -> tuple[int, int]:
        return match.span(self.group)


class WholeMatchRule(Rule):
    """A rule whose spans cover the entire match rather than only the secret's capture group."""

    def span(self, match: re.Match[str]) -> tuple[int, int]:
        return match.span()


BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)"""
        r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        hint="(?i)passw|secret|token|api_?key",
        group=2,
        min_length=6,
    ),
    Rule("access", "AKIA[A-Z0-9]+", hint="AKIA", min_length=20),
    Rule("hex", "[0-9a-f]{24,}", hint="[0-9a-f]{24}"),
)

# The published formats of common credentials.
FORMAT_RULES = (
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]*+(?:-----END [A-Z ]{0,31}-----)?",
        hint="PRIVATE KEY-----",
    ),
    Rule("jwt", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}", hint=r"\.eyJ"),
    Rule(
        "url_password", r"://[^\s:/@]++:([^\s/@]++)@", hint="@", group=1, min_length=4
    ),
    Rule("bearer", r"\bBearer +([\w.~+/-]{20,}=*)", hint="Bearer ", group=1),
    Rule(
        "service_key",
        r"\b(?:gh[pousr]_[A-Za-z0-9]{36,}|xox[abprs]-[A-Za-z0-9-]{10,}"
        r"|[sr]k_live_[A-Za-z0-9]{16,})",
        hint="gh[pousr]_|xox[abprs]-|k_live_",
    ),
)

RULES = BASE_RULES + FORMAT_RULES

# In reports an assignment's span includes the key name, while redaction replaces only the value.
REPORT_RULES = (WholeMatchRule(*astuple(RULES[0])), *RULES[1:])
