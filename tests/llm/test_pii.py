"""Test PII detection against simple reference regular expressions.

Every address, number and key here is synthetic or a published example.
"""

import time

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hireledger.llm import pii, queries
from tests.comparing import assert_same_rows, records, read_parquet_records
from tests.llm import brute_force
from tests.llm.corpus import LONG_TEXT, EDGE_CASE_ROWS, documents

FRAGMENTS = [
    *"@@..--+ ()a0159é",
    "255",
    "256",
    "x.org",
    "1.2.3",
    "4111 1111 1111 1111",
    "555 0100",
]


def find_pii_spans(text, recognizers=pii.RECOGNIZERS):
    return pii.detect_spans(pa.array([text]), recognizers, pii.THRESHOLD)[0]


def test_sample_spans_match_reference_regexes(spark, sample):
    expected = []
    for row in read_parquet_records(sample, "documents"):
        spans = brute_force.find_core_spans(row["text"])
        kinds = [kind for kind, _, _ in spans]
        counts = {
            f"n_{kind}": kinds.count(kind) for kind in ("email", "ip", "card", "phone")
        }
        digest = brute_force.sha256(
            ",".join(":".join(map(str, span)) for span in spans)
        )
        expected.append({"doc_id": row["doc_id"], **counts, "base_sha256": digest})
    result = queries.personal_data(spark, sample)
    assert_same_rows(result.drop("spans"), expected)
    assert result.filter("spans LIKE '%secret:%'").count() > 0


@settings(max_examples=1500, deadline=None, derandomize=True, database=None)
@given(st.lists(st.sampled_from([*FRAGMENTS, " version "]), max_size=14).map("".join))
def test_linear_time_patterns_match_reference_regexes(text):
    assert [
        span[:3] for span in find_pii_spans(text, pii.CORE_RECOGNIZERS)
    ] == brute_force.find_core_spans(text)


@pytest.mark.parametrize(
    ("text", "kinds"),
    [
        ("4111-1111-1111-1111", ["card"]),
        ("4111-1111-1111-1112", []),
        ("GB82 WEST 1234 5698 7654 32", ["iban"]),
        ("NL91ABNA0417164300", ["iban"]),
        ("NL92ABNA0417164300", []),
        ("2001:db8::8a2e:370:7334", ["ipv6"]),
        ("at 2024:10:05", []),
        ("SSN: 123-45-6789", ["ssn"]),
        ("part 123-45-6789", []),
        ("SSN: 666-45-6789", []),
        ("call (202) 555-0100", ["local_phone"]),
        ("call +1 (202) 555-0100", ["phone"]),
        ("order 202-555-0100", []),
        ('token = "0123456789abcdef0123456789abcdef"', ["secret"]),
        ("commit 0123456789abcdef0123456789abcdef", []),
        ("1.2.3.4@x.example", ["email", "ip"]),
    ],
)
def test_validators_and_context_filter_matches(text, kinds):
    assert [span.kind for span in find_pii_spans(text)] == kinds


@pytest.mark.parametrize(
    "iban", ["BE68 5390 0754 7034", "ES91 2100 0418 4502 0005 1332"]
)
@pytest.mark.parametrize(
    "after", ["BIC ABCDESBB", "EUR 25", "2024 RENT", "500", "{iban}"]
)
def test_iban_span_excludes_trailing_tokens_resembling_iban_groups(iban, after):
    text = f"pay {iban} {after.format(iban=iban)}"
    ibans = [
        text[span.start : span.end]
        for span in find_pii_spans(text)
        if span.kind == "iban"
    ]
    assert ibans == [iban] * text.count(iban)


def test_detects_iban_after_token_resembling_iban_prefix():
    assert [span[:3] for span in find_pii_spans("FY24 NL91 ABNA 0417 1643 00")] == [
        ("iban", 5, 27)
    ]


def test_context_words_raise_or_lower_score():
    scores = [
        find_pii_spans(f"{word} 10.0.0.1")[0].score
        for word in ("version", "see", "server")
    ]
    assert scores == sorted(set(scores))


@pytest.mark.parametrize("unit", ["a", "1", "1.", "@a", "+1 ", "AB12 ", "abcd:"])
def test_scans_long_repetitive_input_in_linear_time(unit):
    start_time = time.process_time()
    assert (
        find_pii_spans(unit * 100_000 + " and 1.2.3.4 or a@x.example")[-1].kind
        == "email"
    )
    assert time.process_time() - start_time < 3


def test_edge_case_rows_are_fully_scanned_and_redacted(spark):
    rows = [*EDGE_CASE_ROWS, (1, f"😀 {LONG_TEXT} 1.2.3.4@x.example!")]
    docs = documents(spark, rows)
    spans = [
        (row.doc_id, span[:3])
        for row in pii.find_pii(docs).collect()
        for span in row.spans
    ]
    assert spans == [(1, span) for span in brute_force.find_core_spans(rows[-1][1])]
    expected = documents(spark, [*EDGE_CASE_ROWS, (1, f"😀 {LONG_TEXT} <EMAIL>!")])
    assert_same_rows(pii.redact_pii(docs), records(expected))
    assert pii.find_pii(documents(spark, [])).collect() == []
