"""Test secret scanning against a Python regex reference. All credentials here are fake."""

from __future__ import annotations

import hashlib
import random
import re
import string

import pytest

from tests.llm.corpora import (
    assert_no_python_udfs,
    documents,
    edge_case_documents,
    run_sql_on_documents,
)
from tests.support import assert_rows_equal, sorted_rows
from tunelode.llm import queries
from tunelode.llm.corpus import read_corpus_table
from tunelode.llm.secret_scan import (
    RandomnessModel,
    build_training_samples,
    scan_secrets,
)
from tunelode.session import create_small_dataframe

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
PATTERNS = {
    "assign": (ASSIGNMENT_PATTERN, 2, 6),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}
FRAGMENTS = [
    *(
        "token",
        "API_KEY",
        "passwd",
        "ſecret",
        "Secret'",
        ":",
        " = ",
        "=",
        '"',
        " ",
        "\n",
        "é",
    ),
    *(
        "\U0001f3b5",
        "AKIA",
        "MADEUP12",
        "0123456789ab",
        "cafe",
        "x.y",
        "token:",
        "apikey='",
    ),
]
IDENTIFIERS = [
    "internationalization",
    "getUserAccountBalance",
    "MAXIMUM_RETRY_ATTEMPTS",
    "usr/local/share/applications",
    "customer-order-history-2024",
    "AbstractSingletonFactoryBean",
    "20240117093000000000",
    "------------------------",
]


def pattern_spans(
    text: str | None, whole_matches: bool = False
) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span(0 if whole_matches else group))
        for kind, (pattern, group, min_length) in PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def model(spark, sample_dir) -> RandomnessModel:
    return RandomnessModel.fit(
        build_training_samples(read_corpus_table(spark, sample_dir, "documents"))
    )


def test_pattern_spans_match_python_regex(spark):
    rng = random.Random(1)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randint(1, 60))) for _ in range(400)]
    texts += [
        "token:token:abcdefgh",
        "token=" + "0a" * 12,
        "\U0001f3b5 passwd=madeup " * 20_000,
    ]
    rows = [*edge_case_documents(), *enumerate(texts, 100)]
    single_class_rows = [("abc", False), (None, True), ("Zq7", None)]
    samples_df = create_small_dataframe(
        spark, single_class_rows, "token string, is_random boolean"
    )
    untrained_model = RandomnessModel.fit(samples_df)
    actual = scan_secrets(documents(spark, rows), untrained_model).collect()
    assert_rows_equal(actual, [(doc_id, pattern_spans(text)) for doc_id, text in rows])


def test_model_distinguishes_unseen_random_strings_from_identifiers(spark, model):
    rng = random.Random(2)
    alphabets = [
        string.ascii_letters + string.digits,
        string.ascii_uppercase + "234567",
    ]
    keys = [
        "".join(rng.choices(alphabet, k=40))
        for alphabet in alphabets
        for _ in range(100)
    ]
    rows = list(enumerate(f"é {token}, then" for token in [*keys, *IDENTIFIERS]))
    spans_by_doc = dict(scan_secrets(documents(spark, rows), model).collect())
    detected_count = sum(
        spans_by_doc[doc_id] == [("random", 2, 42)] for doc_id in range(len(keys))
    )
    assert detected_count >= 0.95 * len(keys)
    assert [text for doc_id, text in rows[len(keys) :] if spans_by_doc[doc_id]] == []


def test_random_string_inside_pattern_span_is_reported_once(spark, model):
    key = "q7Zx9KfT2mWv8RjB4nYc6HdL3pGs"
    [row] = scan_secrets(
        documents(spark, [(1, f"secret={key} {key}")]), model
    ).collect()
    assert row.spans == [("assign", 7, 35), ("random", 36, 64)]


def test_job_reports_pattern_matches_without_flagging_clean_documents(
    spark, sample_dir
):
    expected = []
    for doc_id, text in sorted_rows(
        run_sql_on_documents("SELECT doc_id, text FROM documents", sample_dir)
    ):
        spans = pattern_spans(text, whole_matches=True)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in PATTERNS]
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(serialized_spans.encode()).hexdigest(),
                serialized_spans,
            )
        )
    result_df = queries.secret_scan(spark, sample_dir)
    assert_no_python_udfs(result_df)
    assert_rows_equal(result_df, expected)


def test_job_assignment_spans_start_at_keyword(spark, tmp_path):
    text = "\U0001f3b5 Token = 'madeup' secret=short api_key:" + "0a" * 12
    documents(spark, [(1, text)]).write.parquet(str(tmp_path / "documents.parquet"))
    serialized_spans = "assign:2:17,assign:32:64,hex:40:64"
    digest = hashlib.sha256(serialized_spans.encode()).hexdigest()
    assert_rows_equal(
        queries.secret_scan(spark, str(tmp_path)),
        [(1, 2, 0, 1, digest, serialized_spans)],
    )
