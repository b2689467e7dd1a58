"""Tests for PII detection and redaction. All addresses and card, account and ID numbers are synthetic or published samples."""

import hashlib
import re
import time

import pytest
from hypothesis import given
from hypothesis import strategies as st

from replaylake.llm import jobs, personal_data
from replaylake.llm.personal_data import (
    Recognizer,
    find_personal_data,
    redact_personal_data,
)
from replaylake.llm.rows import read_corpus_table
from tests.compare import assert_rows_equal
from tests.llm.corpus import documents, edge_case_documents


def extract_digits(text: str) -> list[int]:
    return [int(character) for character in text if character in "0123456789"]


def is_luhn_valid(digits: list[int]) -> bool:
    return (
        sum(digits[-1::-2])
        + sum([0, 2, 4, 6, 8, 1, 3, 5, 7, 9][digit] for digit in digits[-2::-2])
    ) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda value: True),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda value: 16 <= len(extract_digits(value)) <= 19
        and is_luhn_valid(extract_digits(value)),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 8 <= len(extract_digits(value)) <= 15,
    ),
}

# Maps each input text to its expected spans as (kind, matched text, score).
EXAMPLES = {
    "🙂 ann@mail.example.org_bo@x.example": [
        ("email", "ann@mail.example.org", 0.85),
        ("email", "_bo@x.example", 1.0),
    ],
    "client 192.0.2.007, not 192.0.2.256.1": [("ip", "192.0.2.007", 1.0)],
    "version 1.2.3.4": [("ip", "1.2.3.4", 0.5)],
    "4111 1111 1111 1111 or 4111-1111-1111-1112": [
        ("card", "4111 1111 1111 1111", 0.8)
    ],
    "order 4111111111111111": [("card", "4111111111111111", 0.5)],
    "4111111111111111 4111111111111111": [],
    "Call +1 (202) 555-0143.": [("phone", "+1 (202) 555-0143", 1.0)],
    "Konto DE89 3704 0044 0532 0130 00 BIC": [
        ("iban", "DE89 3704 0044 0532 0130 00", 1.0)
    ],
    "GB82WEST12345698765432 or GB83WEST12345698765432": [
        ("iban", "GB82WEST12345698765432", 0.9)
    ],
    "BE68 5390 0754 7034 EUR": [("iban", "BE68 5390 0754 7034", 0.9)],
    "Amex 3782 822463 10005": [("short_card", "3782 822463 10005", 0.9)],
    "tracking 378282246310005": [],
    "at 2001:db8::8a2e:370:7334, not 2001:db8:1:2": [
        ("ipv6", "2001:db8::8a2e:370:7334", 0.7)
    ],
    "NIR 2 55 08 14 168 025 38": [
        ("french_insurance_number", "2 55 08 14 168 025 38", 0.9)
    ],
    "12345678Z, X1234567L y 12345678A": [
        ("spanish_id", "12345678Z", 0.6),
        ("spanish_id", "X1234567L", 0.6),
    ],
    "SSN: 123-45-6789 or 000-45-6789": [("social_security_number", "123-45-6789", 0.7)],
    "part 123-45-6789": [],
    "(202) 555-0143 is my phone": [("local_phone", "(202) 555-0143", 0.6)],
    "phone order 555-0143": [],
    f"phone{' ' * 60}555-0143{' ' * 21}telling": [],
    "née le 29.02.1988, pas 29.02.1989": [("birth_date", "29.02.1988", 0.6)],
    "call on 2026-08-20": [],
}


def find_reference_matches(text: str) -> list[tuple]:
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


FRAGMENTS = [
    *"a@._-+ ()é0",
    "12",
    "256",
    "x.y",
    "@b.c",
    "1.2.",
    "4111111111111111",
    "4111 ",
    "+49 30 ",
]


@given(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join))
def test_optimized_patterns_match_reference_rules(text):
    recognizers = [
        recognizer
        for recognizer in personal_data.CORE_RECOGNIZERS
        if re.search(recognizer.cue, text)
    ]
    assert [
        span[:3] for recognizer in recognizers for span in recognizer.spans(text)
    ] == find_reference_matches(text)


def test_validates_checksums_and_scores_by_context(spark):
    texts = list(EXAMPLES)
    spans_by_doc = dict(
        find_personal_data(documents(spark, list(enumerate(texts)))).collect()
    )
    actual = {
        text: [
            (kind, text[start:end], score)
            for kind, start, end, score in spans_by_doc[i]
        ]
        for i, text in enumerate(texts)
    }
    assert actual == EXAMPLES


@pytest.mark.parametrize(
    "filler", ["a", "1", "1.", "1 ", "a@", "+1", "1:", "AB12", "0"]
)
def test_adversarial_input_runs_in_linear_time(filler):
    text = filler * 300_000 + ".0.0.0, ann@example.org"
    start_time = time.perf_counter()
    spans = [
        span
        for recognizer in personal_data.RECOGNIZERS
        for span in recognizer.spans(text)
    ]
    assert (
        "email",
        len(text) - 15,
        len(text),
        0.85,
    ) in spans and time.perf_counter() - start_time < 20


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = [
        (row[0], row[1] and f"{row[1]} a@b.example") for row in edge_case_documents()
    ]
    result_df = find_personal_data(documents(spark, rows)).selectExpr(
        "doc_id", "spans.end"
    )
    assert_rows_equal(
        result_df, [(doc_id, [len(text)] if text else []) for doc_id, text in rows]
    )
    assert find_personal_data(documents(spark, [])).collect() == []


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark):
    clean_rows = [row[:2] for row in edge_case_documents()]
    docs_df = documents(
        spark,
        [
            (1, "é 10.0.0.1@host.example, +4111111111111111@x.example; 10.0.0.2."),
            *clean_rows,
        ],
    )
    redacted_df = redact_personal_data(docs_df)
    assert redacted_df.columns == docs_df.columns
    assert_rows_equal(
        redacted_df.select("doc_id", "text"),
        [(1, "é <EMAIL>, <EMAIL>; <IP>."), *clean_rows],
    )


def test_supports_custom_recognizer_and_min_score(spark):
    badge_recognizer = Recognizer(
        "badge",
        "B[0-9]{3}",
        0.6,
        lambda value: int(value[1:]) % 7 == 0,
        supporting="badge",
    )
    docs_df = documents(spark, [(1, "badge B014"), (2, "B014"), (3, "badge B015")])
    result_df = find_personal_data(
        docs_df, [badge_recognizer], min_score=0.9
    ).selectExpr("doc_id", "spans.start")
    assert_rows_equal(result_df, [(1, [6]), (2, []), (3, [])])


def test_job_matches_reference_rules(spark, test_data):
    data_dir, expected = f"{test_data}/sf0.1", []
    for doc_id, text in (
        read_corpus_table(spark, data_dir).select("doc_id", "text").collect()
    ):
        spans = find_reference_matches(text)
        serialized_spans = ",".join("{}:{}:{}".format(*span) for span in spans)
        kinds = [span[0] for span in spans]
        checksum = hashlib.sha256(serialized_spans.encode()).hexdigest()
        expected.append(
            (
                doc_id,
                *map(kinds.count, REFERENCE_RULES),
                checksum,
                serialized_spans,
                bool(spans),
            )
        )
    assert_rows_equal(jobs.personal_data_spans(spark, data_dir), expected)
