"""All credentials in these tests are fake."""

import hashlib
import random
import re

import numpy as np
import pytest

from octgrove.llm import queries
from octgrove.llm.automata import compile_patterns
from octgrove.llm.documents import read_table
from octgrove.llm.secret_scan import BASE_RULES, scan_secrets
from tests.llm.made_up import documents, make_edge_case_documents

ASSIGNMENT_PATTERN = (
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)
REFERENCE_RULES = [
    ("assign", re.compile(ASSIGNMENT_PATTERN, re.IGNORECASE | re.ASCII), 2, 12),
    ("access", re.compile("AKIA[A-Z0-9]+"), 0, 18),
    ("hex", re.compile("[0-9a-f]+"), 0, 16),
]


def reference_spans(text):
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in REFERENCE_RULES
        for match in pattern.finditer(text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def test_automaton_accepts_at_match_end_positions():
    patterns = [
        "a(b|cb)*c",
        "(?i)B{2,3}a?c",
        "(?:ab){2}",
        "[^a]c{3,}",
        r"c.\x61+",
        "a(|b)(c?b)+a",
    ]
    automaton = compile_patterns(patterns)
    text = "".join(random.Random(0).choices("abc", k=1500))
    accepted = automaton.accepts[automaton.run(np.frombuffer(text.encode(), np.uint8))]
    for pattern, actual in zip(patterns, accepted.T):
        anchored_regex = re.compile(pattern + "$")
        assert list(actual) == [
            bool(anchored_regex.search(text, 0, n + 1)) for n in range(len(text))
        ]


def test_equivalent_patterns_compile_to_minimal_automaton():
    for pattern in ("abb", "(a|b)*(abb|aabb)"):
        assert len(compile_patterns([pattern]).transitions) == 4


@pytest.mark.parametrize(
    "pattern", ["a*", "(a", "a)", "^a", r"a\b", "a+?", "(?=a)b", r"(a)\1"]
)
def test_rejects_unsupported_patterns(pattern):
    with pytest.raises(ValueError):
        compile_patterns([pattern])


def test_spans_match_regex_reference(spark):
    parts = [*"password PassWd token api_key APIKEY ſecret".split(), *"==::\"'  \né😀x"]
    parts += ["AKIA", "AKIA", "0123456", "abcdef01", "ZYXWVUT", "token=", "secret: '"]
    rng = random.Random(0)
    rows = [(n, "".join(rng.choices(parts, k=rng.randrange(80)))) for n in range(600)]
    rows += [
        (1, "token=password = 0123456789abc"),
        (2, "é" + "0a" * 40_000),
        *make_edge_case_documents(),
    ]
    rows += [
        (3, "token" + " " * 3000 + "= 0123456789abc"),
        (4, "abcdef01"),
        (5, "abcdef01"),
    ]
    actual = scan_secrets(documents(spark, rows), BASE_RULES).collect()
    expected = [(doc_id, reference_spans(text)) for doc_id, text in rows]
    assert [(doc_id, [*map(tuple, spans)]) for doc_id, spans in actual] == expected
    assert {span[0] for _, spans in expected for span in spans} == {
        "assign",
        "access",
        "hex",
    }


def test_detects_known_secret_formats(spark):
    texts = {
        "private_key": "-----BEGIN RSA PRIVATE KEY-----",
        "web_token": "eyJ" + "x" * 12 + ".eyJ" + "y" * 12 + "." + "z" * 12,
        "url_password": "db://reader:made-up@example.org",
        "github_token": "ghp_" + "X" * 36,
        "slack_token": "xoxb-" + "made-up-" * 3,
    }
    actual = scan_secrets(
        documents(spark, enumerate([*texts.values(), "ghp_short"]))
    ).collect()
    assert [span.kind for row in actual for span in row.secrets] == list(texts)


def test_empty_input(spark):
    assert scan_secrets(documents(spark, []), BASE_RULES).collect() == []


def test_findings_and_digests_match_reference_on_sample_data(spark, data_dir):
    texts = dict(
        read_table(spark, data_dir, "documents").select("doc_id", "text").collect()
    )
    for row in queries.secret_findings(spark, data_dir).collect():
        spans = reference_spans(texts.pop(row.doc_id))
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        counts = [sum(span[0] == rule[0] for span in spans) for rule in REFERENCE_RULES]
        assert row[1:] == (
            *counts,
            hashlib.sha256(serialized.encode()).hexdigest(),
            serialized,
        )
    assert not texts
