"""Tests for secret scanning and redaction. All credentials in this file are fake."""

from __future__ import annotations

import hashlib

import pytest

from linkset.llm import redact_secrets, scan_secrets
from linkset.llm.queries import secret_spans
from linkset.llm.secrets import find_secrets
from tests.comparison import assert_rows_equal
from tests.llm.corpus import generate_text

KEY = "AKIA" + "MADEUP01" * 2
HEX = "0123456789abcdef01234567"


def detected_secrets(text: str) -> list[tuple[str, str]]:
    return [
        (secret.kind, text[secret.start : secret.end]) for secret in find_secrets(text)
    ]


@pytest.mark.parametrize(
    "text, expected",
    [
        ("é API_KEY' :  'abc.de", [("assign", "abc.de")]),
        ("token=abcde", []),
        (f"x{KEY} {KEY[:-1]}", [("access", KEY)]),
        (f"{HEX}g{HEX[:-1]}", [("hex", HEX)]),
        (f"secret={HEX}", [("assign", HEX), ("hex", HEX)]),
        ("ſecret=abcdefgh", []),
    ],
)
def test_patterns_match_and_enforce_minimum_lengths(text, expected):
    assert detected_secrets(text) == expected


@pytest.mark.parametrize(
    "line",
    [
        'password = "p@ss w0rd!"',
        "const dbPwd: string = `p@ss w0rd!`;",
        '{"db": {"client_secret": "p@ss w0rd!"}}',
        "$config['private-key'] => 'p@ss w0rd!'",
        'authToken := "p@ss w0rd!"',
        "db:\n  password: |-\n    p@ss w0rd!\n  user: r00t-user",
        'script: |\r\n  echo start\r\n  pwd = "p@ss w0rd!"',
        'It\'s in the note: passphrase = """p@ss w0rd!"""',
    ],
)
def test_detects_literals_across_syntaxes(line):
    assert detected_secrets(line) == [("literal", "p@ss w0rd!")]


@pytest.mark.parametrize(
    "text, values",
    [
        ('a = "Zx9!kq27"\nb = a\npassword = b', ["Zx9!kq27"]),
        ('a = "old1!val"\na = "Zx9!kq27"\npwd = a\na = "new2!val"', ["Zx9!kq27"]),
        ('a = "Zx9!"\nb = "kq27"\ntoken = a + b', ["Zx9!", "kq27"]),
        ('a = "Zx9!"\na += "kq27"\ntoken = a', ["Zx9!", "kq27"]),
        ("DB_PASSWORD=${BASE}\nBASE=Zx9!kq27", ["Zx9!kq27"]),
        ('k = "Zx9!kq27"\nheaders = {"Authorization": f"Bearer {k}"}', ["Zx9!kq27"]),
        ("base: &pw Zx9!kq27\ndb:\n  password: *pw", ["Zx9!kq27"]),
        ('a = "Zx9!kq27"\n' + "a = a + a\n" * 500 + "pwd = a", ["Zx9!kq27"]),
        ("a = b\nb = a\npwd = a", []),
        ("password: ${b}\nb: ${a}\na: abcD3fghZ", ["abcD3fghZ"]),
    ],
)
def test_constants_are_propagated_to_sensitive_names(text, values):
    assert detected_secrets(text) == [("propagated", value) for value in values]


@pytest.mark.parametrize(
    "text",
    [
        'greeting = "Zx9!kq27"',
        'password_hint = "Zx9!kq27"',
        'pwd = "<your password>"',
        'pwd = "********"',
        "pwd = ${FROM_THE_ENVIRONMENT1}",
        'pwd = read_it2("prompt")',
        'if pwd == "Zx9!kq27": pass',
        "Her credentials: impeccable.",
        pytest.param(
            "pwd " + "a:" * 50_000 + " " + "a=" * 50_000 + "(", id="long chains"
        ),
    ],
)
def test_ignores_non_secret_assignments(text):
    assert detected_secrets(text) == []


def test_scanning_and_redaction_handle_edge_case_rows(table):
    long_text = generate_text(1, 100_000)
    rows = [
        (1, None, None, "x"),
        (None, "", 0, "y"),
        (3, f"{long_text} {KEY}", 1, None),
    ]
    rows += [(4, f"𝄞 <pwd>Zx9!kq27</pwd> token={HEX}", 2, "z")] * 2
    docs = table(rows, "doc_id long, text string, n_chars int, secrets string")
    token_secrets = [("assign", 28, 52, "token", 1), ("hex", 28, 52, None, 1)]
    duplicate_doc_results = [(4, [("literal", 7, 15, "pwd", 0.7), *token_secrets])]
    long_doc_result = (
        3,
        [("access", len(long_text) + 1, len(long_text) + 21, None, 1)],
    )
    scanned = [(row.doc_id, row.secrets) for row in scan_secrets(docs).collect()]
    assert scanned == [(1, []), (None, []), long_doc_result, *duplicate_doc_results * 2]

    redacted_rows = [(3, f"{long_text} #", len(long_text) + 2, None)]
    redacted_rows += [(4, "𝄞 <pwd>#</pwd> token=#", 22, "z")] * 2
    assert_rows_equal(redact_secrets(docs, mark="#"), rows[:2] + redacted_rows)
    assert (
        scan_secrets(docs.limit(0)).count()
        == redact_secrets(docs.limit(0)).count()
        == 0
    )


def test_digest_assignment_span_starts_at_keyword(spark, table, tmp_path):
    docs = table(
        [(1, f"𝄞 my_token = '{HEX}' secret=short"), (2, None)],
        "doc_id long, text string",
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    rows = [(1, 1, 0, 1, "assign:5:38,hex:14:38"), (2, 0, 0, 0, "")]
    expected = [
        (*row, hashlib.sha256(spans.encode()).hexdigest(), spans)
        for *row, spans in rows
    ]
    assert_rows_equal(secret_spans(spark, str(tmp_path)), expected)
