"""Tests for secret scanning. All credentials are fake and grant no access."""

import hashlib
import random
import re

import pyarrow.parquet as pq
import pytest

from tests.helpers import create_arrow_table, assert_same_rows, tuples
from tests.llm.samples import documents, read_sample_rows
from wardloom.llm import jobs
from wardloom.llm.assignments import find_sensitive_literals

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
SECRET_PATTERNS = [
    ("assign", ASSIGNMENT_PATTERN, 2, 8),
    ("access", "AKIA[A-Z0-9]+", 0, 16),
    ("hex", "[0-9a-f]+", 0, 32),
]
FRAGMENTS = [
    *(
        "password",
        "Token",
        "API_KEY",
        "apikey",
        "ſecret",
        "toKen",
        "pass_phrase",
        "x",
        "😀",
    ),
    *(
        "=",
        " = ",
        ":",
        '"',
        "'",
        " ",
        "\n",
        "+",
        "${x}",
        "<pwd>",
        "</pwd>",
        "\\",
        "(",
        "]",
    ),
    *("AKIA", "MADEUP123456", "0123456789abcdef", "abc", "Zx9!q"),
]
# Dummy test value, not a real private key.
PEM = r"-----BEGIN PRIVATE KEY-----\nTWFkZSB1cA==\n-----END PRIVATE KEY-----\n"


def brute_force_scan(doc_id, text):
    spans = sorted(
        (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
        for rank, (kind, pattern, group, min_length) in enumerate(SECRET_PATTERNS)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    counts = (sum(span[1] == rank for span in spans) for rank in range(3))
    return (
        doc_id,
        *counts,
        hashlib.sha256(",".join(span[2] for span in spans).encode()).hexdigest(),
    )


@pytest.mark.parametrize(
    ("source", "literals"),
    [
        ('db_pwd = "Zx9!q#Lm2"', ["Zx9!q#Lm2"]),
        ("const clientSecret: string = 'Zx9!q#Lm2';", ["Zx9!q#Lm2"]),
        ('{"user": "Zx9!q#Lm1", "passPhrase": "Zx9!q\\"Lm2"}', ['Zx9!q\\"Lm2']),
        ('os.environ["PGPASSWORD"] = b"Zx9!q#Lm2"', ["Zx9!q#Lm2"]),
        ("db:\n  auth: Zx9+q/Lm2==\n  port: 54325432", ["Zx9+q/Lm2=="]),
        ("tool --signing-key=Zx9qLm2Yt --out=Zx9qLm2Yu", ["Zx9qLm2Yt"]),
        ("https://example.org/?a=1&access_key=Zx9qLm2Yt&b=2", ["Zx9qLm2Yt"]),
        ("<db><password>Zx9!q#Lm2</password></db>", ["Zx9!q#Lm2"]),
        ('a := "Zx9!q#Lm2"\nb := a\ntoken := b', ["Zx9!q#Lm2"]),
        (
            'head = "Zx9"; tail = "!q#"; secret = head + tail + "Lm2"',
            ["Zx9", "!q#", "Lm2"],
        ),
        ('PART=Zx9qLm2\nexport API_KEY="${PART}-77"', ["Zx9qLm2", "-77"]),
        ('a = "Zx9!q#Lm1"\na = "Zx9!q#Lm2"\npassword = a', ["Zx9!q#Lm2"]),
        ("It's set as pwd = \"Zx9!q#Lm2\", isn't it?", ["Zx9!q#Lm2"]),
        ('link = "Server=db;Pwd=Zx9!q#Lm2;"', ["Zx9!q#Lm2"]),
        ('colour = "Zx9!q#Lm2"', []),
        (
            'password_file = "/run/keys/db1"; public_key = "Zx9!q#Lm2"; monkey = "Zx9!q#Lm2"',
            [],
        ),
        ('password = read("Zx9!q#Lm2"); token = settings.other_token', []),
        (
            'password = "<your password>"; secret = "${FROM_VAULT}"; token = "xxxxxxxxxxxx"',
            [],
        ),
        ('if password == "Zx9!q#Lm2": pass', []),
        ('The secret: nobody knows. The key: "to be kind to all"', []),
    ],
)
def test_detects_literals_assigned_to_sensitive_names(source, literals):
    findings = sorted(find_sensitive_literals(source))
    assert [source[finding.start : finding.end] for finding in findings] == literals


@pytest.mark.parametrize(
    ("source", "literals"),
    [
        ('{"Authorization": "Bearer Zx9qLm2Yt"}', ["Bearer Zx9qLm2Yt"]),
        ('passphrase = "several words 42"', ["several words 42"]),
        ('words = "only plain words"; pwd = words', ["only plain words"]),
        (f'{{"private_key": "{PEM}"}}', [PEM]),
        ('curl -H "Authorization: Basic Zx9+qLm2Yt=="', ["Zx9+qLm2Yt=="]),
        ('t = "Zx9qLm2Yt"; authorization = "Bearer " + t', ["Zx9qLm2Yt"]),
        ('auth = f"Bearer {unknown}"\nAuthorization: Bearer $UNKNOWN', []),
        (
            "auth=basic user=alice123 pwd=Zx9qLm2Yt\nauth: basic\nZx9qLm2Yu",
            ["Zx9qLm2Yt"],
        ),
        ('key = "several words 42"; signature = "Kind regards, Team 7"', []),
    ],
)
def test_values_with_spaces_are_ignored_only_for_low_confidence_names(source, literals):
    findings = sorted(find_sensitive_literals(source))
    assert [source[finding.start : finding.end] for finding in findings] == literals


@pytest.mark.parametrize(
    "unit", ["a=a+a\n", '"\\', "'", "<a>", "${", "a:", "key=x{", " ", "a="]
)
def test_scans_long_adversarial_input_in_linear_time(unit):
    source = f'a = "Zx9!q#Lm1"\n{unit * 30_000}\npwd = "Zx9!q#Lm2"'
    assert "Zx9!q#Lm2" in [
        source[finding.start : finding.end]
        for finding in find_sensitive_literals(source)
    ]


def test_job_matches_brute_force_scan(spark, sample_dir, tmp_path):
    rng = random.Random(2)
    rows = [
        (-i, "".join(rng.choices(FRAGMENTS, k=rng.randint(3, 80))))
        for i in range(1, 4000)
    ]
    rows += [*read_sample_rows(sample_dir), (9000, None)]
    pq.write_table(
        create_arrow_table("doc_id bigint, text string", rows),
        tmp_path / "documents.parquet",
    )
    results = tuples(jobs.secret_scan(spark, str(tmp_path)))
    text_by_id = dict(rows)
    assert all(any(row[column] for row in results) for column in (1, 2, 3))
    assert_same_rows(
        [row[:5] for row in results], [brute_force_scan(*row) for row in rows]
    )
    for doc_id, *_, spans in results:
        findings = find_sensitive_literals(text_by_id[doc_id] or "")
        assert all(f":{finding.start}:{finding.end}" in spans for finding in findings)
