"""Test trigram-indexed secret scanning against a full scan. All credentials here are fake test values."""

import hashlib
import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from civicpanel.llm import jobs
from civicpanel.llm.secret_scan import RULES, find_secrets, redact_secrets
from civicpanel.llm.trigrams import MATCH_ALL, TrigramIndex, build_trigram_query
from tests.checks import assert_same_rows
from tests.llm import corpus

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
BASE_RULES = [
    ("assign", ASSIGNMENT_PATTERN, 2, 6),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]
EDGE_CASE_TEXTS = [
    "😀 PassWord = 'hunter22' and API_KEY:abcdef and apikey=abcde",
    'token = "' + "0a" * 20 + '"',
    "token=token = abcdefg",
    "to\u212aen=abcdefgh ſecret=abcdefgh",
    "AKIA" + "X" * 15 + " AKIA" + "X" * 16 + " akia" + "X" * 16,
    "f" * 23 + " " + "f" * 24 + " " + "F" * 24,
    "pass",
    "word=abcdefgh",
    corpus.generate_prose(1, 20_000) + " secret: at_the_very_end",
]
SECRET_EXAMPLES = {
    "private_key": "-----BEGIN RSA PRIVATE KEY-----\nbWFkZSB1cA==\n-----END RSA PRIVATE KEY-----",
    "github": "ghp_" + "X" * 36,
    "slack": "xoxb-" + "X" * 12,
    "google": "AIza" + "X" * 35,
    "stripe": "sk_live_" + "X" * 16,
    "jwt": "eyJXXXXXXXX.eyJXXXXXXXX.XXXXXXXX",
    "bearer": "Authorization: Bearer " + "X" * 16,
    "url_password": "://someone:madeup@",
}


def _expected_report(doc_id, text):
    spans = sorted(
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, pattern, group, min_length) in enumerate(BASE_RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    joined_spans = ",".join(span[2] for span in spans)
    counts = [sum(span[1] == n for span in spans) for n in range(3)]
    return (
        doc_id,
        *counts,
        hashlib.sha256(joined_spans.encode()).hexdigest(),
        joined_spans,
    )


def test_spans_match_full_scan(spark, corpus_dir):
    expected = [
        _expected_report(row["doc_id"], row["text"])
        for row in corpus.read_rows(corpus_dir)
    ]
    assert_same_rows(jobs.secret_spans(spark, corpus_dir), expected)


def test_base_rule_edge_cases(spark, tmp_path):
    source_dir = corpus.write_tables(
        tmp_path,
        documents=[corpus.make_document(*row) for row in enumerate(EDGE_CASE_TEXTS)],
    )
    actual = jobs.secret_spans(spark, source_dir).collect()
    assert_same_rows(
        actual, [_expected_report(*row) for row in enumerate(EDGE_CASE_TEXTS)]
    )
    assert [row.spans for row in actual[:4]] == [
        "assign:2:22,assign:28:42",
        "assign:0:49,hex:9:49",
        "",
        "",
    ]


def test_detects_known_secret_formats(spark):
    documents_df = corpus.with_conflicting_columns(
        corpus.make_documents_df(
            spark, [f"see {text} here" for text in SECRET_EXAMPLES.values()]
        ),
        "spans",
    )
    scanned_df = find_secrets(documents_df)
    assert [row.spans for row in scanned_df.collect()] == [
        [(kind, 4, 4 + len(text))] for kind, text in SECRET_EXAMPLES.items()
    ]
    corpus.assert_conflicting_columns_preserved(scanned_df)


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark):
    redacted_df = redact_secrets(
        corpus.with_conflicting_columns(
            corpus.make_documents_df(spark, [None, "", "plain", *EDGE_CASE_TEXTS[:2]])
        )
    )
    expected = [
        None,
        "",
        "plain",
        "😀 [REDACTED]' and [REDACTED] and apikey=abcde",
        '[REDACTED]"',
    ]
    assert [row.text for row in redacted_df.collect()] == expected
    corpus.assert_conflicting_columns_preserved(redacted_df)


def _search_candidates(pattern, texts):
    query = build_trigram_query(pattern)
    return (
        TrigramIndex(pa.array(texts, pa.string()), query.trigrams())
        .search(query)
        .tolist()
    )


def test_only_hex_rule_requires_full_scan():
    assert [
        rule.kind for rule in RULES if build_trigram_query(rule.pattern) == MATCH_ALL
    ] == ["hex"]


@pytest.mark.parametrize(
    "pattern, expected",
    [
        ("abcd", [0, 1]),
        ("abc.*xyz", [1]),
        ("(abcd|xyz)+", [0, 1, 4]),
        ("caf[éè]", [5]),
        ("xy?z", range(6)),
        ("abc|.", range(6)),
    ],
)
def test_posting_lists_prune_candidates(pattern, expected):
    assert _search_candidates(
        pattern, ["ABCD", "bcd abc xyz", "ab", "cd", "xyz", "café"]
    ) == list(expected)


_ATOMS = st.sampled_from(r"a b ab abc cab B é [ab] [^a] [a-c] . \b (?=a) (?!b)".split())
_PATTERN_TEMPLATES = [
    "{}{}",
    "{}{}",
    "(?:{}|{})",
    "({})?{}",
    "(?:{})+{}",
    "{}(?:{})*",
    "(?i:{}){}",
    "(?:{}){{2,3}}{}",
]
_PATTERNS = st.recursive(
    _ATOMS,
    lambda subpattern: st.builds(
        str.format, st.sampled_from(_PATTERN_TEMPLATES), subpattern, subpattern
    ),
    max_leaves=6,
)


@settings(max_examples=500, deadline=None, derandomize=True, database=None)
@given(_PATTERNS, st.lists(st.text("abcABé ", max_size=10), max_size=20))
def test_index_has_no_false_negatives(pattern, texts):
    matching_indices = {
        index for index, text in enumerate(texts) if re.search(pattern, text, re.ASCII)
    }
    assert matching_indices <= set(_search_candidates(pattern, texts))
