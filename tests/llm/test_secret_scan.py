"""Tests for secret span detection and classification. All credentials in this file are fake."""

import hashlib
import random
import re
import string

import pytest

from chartferry.llm.queries import secret_spans
from chartferry.llm.secret_scan import scan_secrets
from tests.comparison import to_multiset
from tests.llm.texts import EDGE_CASE_TEXTS

ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
MANUAL_KEY = "Zq8MadeUp4Kw2Lr7Tx5Vb9Nc3"
OWN_KEY = "Hy6MadeUp1Pd8Sf3Gj5Wm2Qa7"


def find_baseline_spans(text):
    matches = [
        *(
            (m, "assign")
            for m in re.finditer(ASSIGNMENT_PATTERN, text or "", re.I | re.A)
            if len(m[2]) >= 6
        ),
        *(
            (m, "access")
            for m in re.finditer("AKIA[A-Z0-9]+", text or "")
            if len(m[0]) >= 20
        ),
        *((m, "hex") for m in re.finditer("[0-9a-f]+", text or "") if len(m[0]) >= 24),
    ]
    return [
        (kind, *match.span())
        for match, kind in sorted(matches, key=lambda x: x[0].start())
    ]


def run_secret_scan(spark, rows):
    docs = spark.createDataFrame(rows, "repo long, owner string, text string").coalesce(
        3
    )
    name_collision_df = docs.selectExpr("*", "1 AS row", "2 AS secrets", "3 AS kind")
    return scan_secrets(name_collision_df, owner="owner", repository="repo")


def test_sample_corpus_matches_brute_force(spark, sample_export, sample_texts):
    expected = []
    for doc_id, text in sample_texts:
        spans = find_baseline_spans(text)
        counts = [
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        ]
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        expected.append(
            (doc_id, *counts, hashlib.sha256(serialized.encode()).hexdigest())
        )
    result_df = secret_spans(spark, sample_export)
    assert to_multiset(result_df.select(result_df.columns[:5])) == to_multiset(expected)
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Arrow|Pandas", plan)


def test_baseline_spans_in_random_texts_match_brute_force(spark):
    rng = random.Random(4)
    parts = [
        "token",
        "API_KEY",
        "paſswd",
        "Secret",
        "=",
        " : ",
        '"',
        "abc",
        "made.up",
        " ",
        "😀é\n",
    ]
    parts += [
        "AKIA",
        "MADEUP12",
        "0123456789ab",
        "deadbeefcafe",
        "token=",
        "Password = '",
    ]
    random_texts = [
        "".join(rng.choices(parts, k=rng.choice([3, 12, 400]))) for _ in range(300)
    ]
    rows = [
        (None, None, text)
        for text in [*EDGE_CASE_TEXTS, *random_texts, *random_texts[:20]]
    ]
    actual = [
        (row.text, tuple((s.kind, s.start, s.end) for s in row.secrets if s.is_base))
        for row in run_secret_scan(spark, rows).collect()
    ]
    assert to_multiset(actual) == to_multiset(
        (text, tuple(find_baseline_spans(text))) for _, _, text in rows
    )
    assert {span[0] for _, spans in actual for span in spans} == {
        "assign",
        "access",
        "hex",
    }


@pytest.mark.usefixtures("like_a_cluster")
def test_owner_count_distinguishes_examples_from_live_secrets(spark):
    rows = [
        (n, f"owner{n % 9}", f"see {MANUAL_KEY} token=manual123") for n in range(300)
    ]
    rows += [(n, "one", f"use {OWN_KEY} here") for n in range(40)] * 2
    rows += [(1, "two", f"password=changeme1 {OWN_KEY[:-7]}Example")]
    actual = {
        (
            r.redacted_text,
            *((s.kind, s.verdict, s.n_owners, s.n_repositories) for s in r.secrets),
        )
        for r in run_secret_scan(spark, rows).collect()
    }
    assert actual == {
        (f"see {MANUAL_KEY} [REDACTED]", ("assign", "example", 9, 300)),
        ("use [REDACTED] here", ("random", "live", 1, 40)),
        (f"[REDACTED] {OWN_KEY[:-7]}Example", ("assign", "placeholder", 1, 1)),
    }


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark):
    digits = "0123456789abcdef" * 2
    cases = {
        f'é😀 token = "{digits}" ñ {digits}': 'é😀 [REDACTED]" ñ [REDACTED]',
        f"ghp_{'madeup' * 4} ends": "[REDACTED] ends",
        "token=short": "token=short",
        "plain": "plain",
        None: None,
    }
    actual = run_secret_scan(spark, [(1, "a", text) for text in cases]).collect()
    assert {row.text: row.redacted_text for row in actual} == cases
    assert {(row.row, row.kind) for row in actual} == {(1, 3)}


def test_redacts_long_texts_with_one_large_secret_or_many_secrets(spark):
    rows = [(1, "a", "a" * 3_000_000), (2, "a", "é token=madeup1 " * 50_000)]
    result_df = (
        run_secret_scan(spark, rows)
        .sort("repo")
        .selectExpr("size(secrets)", "redacted_text")
    )
    assert result_df.collect() == [
        (1, "[REDACTED]"),
        (50_000, "é [REDACTED] " * 50_000),
    ]


def test_empty_input_returns_no_rows(spark):
    assert run_secret_scan(spark, []).count() == 0


def test_redacts_random_keys_but_not_long_identifiers(spark):
    identifiers = [
        "class AbstractHttp2ConnectionHandlerBuilder {",
        "https://example.org/wiki/List_of_Presidents_since_1900",
        "getX509CertFromPkcs12KeyStoreV2()",
        "IMG_20240115_093000_Edited-2",
        "npm_package_devDependencies_typescript hf_hub_download_with_retries",
    ]
    rng = random.Random(5)
    alphabet = string.ascii_letters + string.digits
    keys = [
        "".join(rng.choices(alphabet, k=rng.randint(24, 48))) + "7" for _ in range(300)
    ]
    actual = run_secret_scan(
        spark, [(n, "a", text) for n, text in enumerate([*identifiers, *keys])]
    ).collect()
    redacted = {row.text for row in actual if row.redacted_text != row.text}
    assert redacted <= set(keys) and len(redacted) >= 0.97 * len(keys)
