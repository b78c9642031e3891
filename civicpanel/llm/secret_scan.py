"""Finding and removing credentials with a trigram index.

The index is partitioned by document: a task indexes each batch that it reads, intersects the postings
that a rule's pattern requires and runs the pattern on the remaining texts alone. A rule that requires no
trigram reads every text. Neither postings nor texts are shuffled.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicpanel.llm.batches import arrow_schema, over_texts
from civicpanel.llm.trigrams import TrigramIndex, query_for

_SPANS = "array<struct<kind: string, start: long, end: long>>"
Span = tuple[str, int, int]


@dataclass(frozen=True)
class Rule:
    """A kind of secret: the leftmost non-overlapping matches whose ``group`` has ``shortest`` characters or more."""

    kind: str
    pattern: str
    shortest: int = 1
    group: int = 0


# Assigned passwords and keys, cloud access keys and long hexadecimal strings.
_ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
BASE_RULES = (
    Rule("assign", _ASSIGNMENT, shortest=6, group=2),
    Rule("access", r"AKIA[A-Z0-9]+", shortest=20),
    Rule("hex", r"[0-9a-f]{24,}"),
)
# Published formats of keys and tokens.
FORMAT_RULES = (
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?:[\sA-Za-z0-9+/=]++-----END [A-Z ]{11,31}-----)?",
    ),
    Rule("github", r"\bgh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("google", r"\bAIza[\w-]{35}"),
    Rule("stripe", r"\b[rs]k_live_[A-Za-z0-9]{16,}"),
    Rule("jwt", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    Rule("bearer", r"(?i)\bauthorization: *bearer +[\w.~+/=-]{16,}"),
    Rule("url_password", r"://[^\s:/@]++:[^\s/@]++@"),
)
RULES = BASE_RULES + FORMAT_RULES


def find_secrets(documents: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Add ``spans``: the ``kind``, ``start`` and ``end`` of every secret, in code points, the end exclusive.

    Spans are ordered by start, and those that tie by the order of the rules; kinds may overlap. A null
    or empty text has none, and a long one is searched to its end. Rows are scanned one by one, so null
    ids and repeated rows pass through. An existing ``spans`` is replaced; an empty table stays empty.
    """
    scanner = _Scanner(rules)
    kind = arrow_schema(f"spans {_SPANS}").field(0).type
    return documents.withColumn(
        "spans", over_texts(lambda texts: pa.array(scanner.spans(texts), kind), _SPANS)
    )


def redact_secrets(
    documents: DataFrame, rules: Sequence[Rule] = RULES, mask: str = "[REDACTED]"
) -> DataFrame:
    """The same rows and columns, with ``mask`` in place of each span that :func:`find_secrets` gives.

    Overlapping spans share one mask. A text without secrets is unchanged, also if it is null.
    """
    scanner = _Scanner(rules)

    def changed(texts: pa.Array) -> pa.Array:
        found = zip(texts, scanner.spans(texts))
        return pa.array(
            [
                _masked(text.as_py(), spans, mask) if spans else None
                for text, spans in found
            ],
            pa.string(),
        )

    return documents.withColumn(
        "text", F.coalesce(over_texts(changed, "string"), "text")
    )


def listed(spans: Column) -> Column:
    """Spans as text, like ``assign:4:22,hex:30:62``."""
    return F.array_join(
        F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        ),
        ",",
    )


class _Scanner:
    def __init__(self, rules: Sequence[Rule]):
        self._searches = [
            (rule, re.compile(rule.pattern, re.ASCII), query_for(rule.pattern))
            for rule in rules
        ]
        self._trigrams = {
            gram for _, _, query in self._searches for gram in query.trigrams()
        }

    def spans(self, texts: pa.Array) -> list[list[Span]]:
        index = TrigramIndex(texts, self._trigrams)
        strings = texts.to_pylist()
        found: list[list[Span]] = [[] for _ in strings]
        for rule, pattern, query in self._searches:
            for candidate in index.search(query).tolist():
                for match in pattern.finditer(strings[candidate]):
                    if len(match[rule.group] or "") >= rule.shortest:
                        found[candidate].append((rule.kind, *match.span()))
        return [sorted(spans, key=lambda span: span[1]) for spans in found]


def _masked(text: str, spans: list[Span], mask: str) -> str:
    parts, done = [], 0
    for _, start, end in spans:
        if start >= done:
            parts += [text[done:start], mask]
        done = max(done, end)
    return "".join(parts) + text[done:]
