"""Test column expressions against Python's arithmetic, datetime and JSON implementations."""

import hashlib
import json
import math
from collections import Counter
from datetime import datetime, timedelta
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hireledger.functions import arithmetic, durations, payloads, text, times
from hireledger.functions.irregular_payloads import PAYLOAD_FIELDS
from hireledger.sources.literals import create_literal_df
from tests.awkward import (
    EDGE_CASE_TEXTS,
    START_TIMES,
    TIMESTAMP_STRINGS,
    DELAYS,
    RAW_PAYLOADS,
)
from tests.by_hand import get_json_field, parse_payload, parse_timestamp, compute_seal
from tests.comparing import records

# Each example is one Spark job over a batch of values.
batch_settings = settings(
    max_examples=6, deadline=None, derandomize=True, database=None
)

JSON_VALUES = st.recursive(
    st.none() | st.booleans() | st.integers() | st.floats() | st.text(max_size=5),
    lambda children: (
        st.lists(children, max_size=3)
        | st.dictionaries(st.text(max_size=3), children, max_size=3)
    ),
    max_leaves=6,
)
OFFERS = st.fixed_dictionaries(
    {
        name: st.integers() if name == "salary_inr" else st.text(max_size=6)
        for name in PAYLOAD_FIELDS
    }
).map(lambda offer: {name: offer[name] for name in PAYLOAD_FIELDS})

# A synthetic offer payload and the expected hash prefix for each variant.
OFFER = (
    '{"candidate_id": "c01", "job_id": "JOB-1001", "job_title": "Analyst", "salary_inr": 1000000,'
    ' "offer_date": "2025-01-02T21:00:00", "issuer": "ACME-HR"}'
)
KNOWN_SEALS = {
    OFFER: "24a0e9f07677bea5",
    json.dumps(dict(reversed(json.loads(OFFER).items())), indent=2): "24a0e9f07677bea5",
    OFFER.replace("1000000", "1050000"): "177079ff8a78ea5e",
    OFFER.replace("}", ', "bonus": 1}'): "58a84ae4f18ce9a5",
    OFFER.replace("1000000", '"1000000"'): "4bb24ffd4d497133",
    OFFER.replace("1000000", "1000000.0"): "e4cb9126c52f43d8",
    OFFER.replace("Analyst", "Café"): "fa97c65509c3f8d7",
    OFFER.replace("Analyst", "a, b: $1"): "d3c62dfaafb54d55",
}


def evaluate(spark, rows, schema, column):
    return (
        create_literal_df(spark, rows, schema)
        .select(column)
        .toArrow()
        .column(0)
        .to_pylist()
    )


def offers(spark, raw_payloads):
    return create_literal_df(
        spark, [(payload,) for payload in raw_payloads], "offer_payload STRING"
    )


def round_half_away_from_zero(ratio: Fraction) -> int:
    return int(math.copysign(math.floor(abs(ratio) + Fraction(1, 2)), ratio))


def test_elapsed_time_is_exact_across_dst_and_full_datetime_range(spark):
    pairs = [
        (start, start + sign * delay)
        for start in START_TIMES
        for delay in DELAYS
        for sign in (1, -1)
    ]
    pairs.append((datetime.min, datetime.max))
    expected_micros = [
        (end - start) // timedelta(microseconds=1) for start, end in pairs
    ]
    schema = "a TIMESTAMP_NTZ, b TIMESTAMP_NTZ"
    assert (
        evaluate(spark, pairs, schema, durations.elapsed_micros("a", "b"))
        == expected_micros
    )
    assert evaluate(spark, pairs, schema, durations.rounded_hours("a", "b")) == [
        round_half_away_from_zero(Fraction(value, 36_000_000)) / 100
        for value in expected_micros
    ]


def test_ratio_rounding_matches_exact_arithmetic(spark):
    pairs = [
        (numerator, denominator)
        for numerator in range(-60, 61)
        for denominator in (3, 20, 40, 200)
    ]
    pairs += [(5 * 10**16 + offset, 10**18) for offset in (-1, 0, 1)]
    tenths = [Fraction(10 * numerator, denominator) for numerator, denominator in pairs]
    rows, schema = [*pairs, (1, 0)], "a LONG, b LONG"
    half_up = evaluate(spark, rows, schema, arithmetic.round_ratio_half_up("a", "b"))
    half_even = evaluate(
        spark, rows, schema, arithmetic.round_ratio_half_even("a", "b")
    )
    assert half_up == [
        *(round_half_away_from_zero(value) / 10 for value in tenths),
        None,
    ]
    assert half_even == [*(round(value) / 10 for value in tenths), None]


def test_exact_sum_supports_totals_beyond_64_bits(spark):
    rows = [(2**62 + 1,)] * 9 + [(-7,), (None,)]
    assert evaluate(spark, rows, "x LONG", arithmetic.exact_sum("x")) == [
        9 * (2**62 + 1) - 7
    ]


def test_week_labels_split_at_year_boundary(spark):
    days = [
        datetime(2012, 1, 1, 23) + timedelta(days=offset) for offset in range(15 * 366)
    ]
    labels = evaluate(
        spark, [(day,) for day in days], "t TIMESTAMP_NTZ", times.week_label("t")
    )
    assert labels == [f"{day:%Y-W%W}" for day in days]


def test_iso_timestamp_parsing_is_strict(spark):
    rows = [(value,) for value in TIMESTAMP_STRINGS]
    assert evaluate(spark, rows, "t STRING", times.parse_iso_timestamp("t")) == [
        parse_timestamp(value) for value in TIMESTAMP_STRINGS
    ]


@batch_settings
@given(st.lists(st.datetimes(), min_size=30, max_size=30))
def test_format_iso_timestamp_matches_isoformat(spark, timestamps):
    timestamps = [*timestamps, *START_TIMES]
    formatted = evaluate(
        spark,
        [(t,) for t in timestamps],
        "t TIMESTAMP_NTZ",
        times.format_iso_timestamp("t"),
    )
    assert formatted == [timestamp.isoformat() for timestamp in timestamps]


def test_normalization_only_affects_ascii_letters_and_spaces(spark):
    rows = [(" AbC ",), (" ÉİZ\t ",)]
    assert evaluate(spark, rows, "t STRING", text.trim_and_lower_ascii("t")) == [
        "abc",
        "Éİz\t",
    ]


@batch_settings
@given(st.lists(st.text(max_size=12), min_size=30, max_size=30))
def test_string_escaping_matches_canonical_json(spark, values):
    values = [*values, *EDGE_CASE_TEXTS, "".join(map(chr, range(300)))]
    escaped = evaluate(
        spark, [(v,) for v in values], "t STRING", payloads.json_string("t")
    )
    assert escaped == [json.dumps(value) for value in values]


def test_seals_match_known_hash_prefixes(spark):
    sealed_rows = records(payloads.with_seal(offers(spark, KNOWN_SEALS)))
    assert {
        row["offer_payload"]: row["seal"][:16] for row in sealed_rows
    } == KNOWN_SEALS


@batch_settings
@given(st.lists(OFFERS | JSON_VALUES, min_size=25, max_size=25))
def test_seals_and_terms_do_not_depend_on_json_formatting(spark, values):
    dump_options = (
        {},
        {"ensure_ascii": False},
        {"separators": (",", ":")},
        {"indent": 1},
    )
    json_strings = [
        json.dumps(value, **options) for value in values for options in dump_options
    ]
    extractors = payloads.SEAL, payloads.TERMS, payloads.SALARY_AMOUNT
    extracted_rows = records(
        payloads.with_extracted_columns(
            offers(spark, json_strings + RAW_PAYLOADS), *extractors
        )
    )
    assert Counter(row["offer_payload"] for row in extracted_rows) == Counter(
        json_strings + RAW_PAYLOADS
    )
    for row in extracted_rows:
        payload = row["offer_payload"]
        assert row["seal"] == compute_seal(parse_payload(payload))
        assert row["salary_inr"] == get_json_field(payload, "salary_inr", int)
        assert (row["terms"] or {}).get("job_title") == get_json_field(
            payload, "job_title", str
        )


def test_only_irregular_payloads_use_python_fallback(spark):
    raw_payloads = [*[OFFER] * 50, None, None, "[]", "not JSON"]
    extractor = payloads.PayloadExtractor(
        "route", "'JVM'", lambda payload: "Python", "STRING"
    )
    route_counts_df = (
        payloads.with_extracted_columns(offers(spark, raw_payloads), extractor)
        .groupBy("route")
        .count()
    )
    assert dict(route_counts_df.collect()) == {"JVM": 52, "Python": 2}


def test_standard_layout_seals_handle_escapes_and_numeric_edge_cases(spark):
    escapes = [f"\\u{code_point:04x}" for code_point in (*range(0x101), 0xD800, 0xFFFF)]
    raw_payloads = [
        OFFER.replace("Analyst", escape)
        for escape in (*escapes, "\\/", "\\x", "\\u00E9")
    ]
    raw_payloads += [
        OFFER.replace("1000000", number) for number in ("-0", "01", "-", "9" * 19)
    ]
    for row in records(payloads.with_seal(offers(spark, raw_payloads))):
        assert row["seal"] == compute_seal(parse_payload(row["offer_payload"]))


def test_extreme_payloads_do_not_cause_truncation_or_job_failure(spark):
    long_title = OFFER.replace("Analyst", '\\"x' * 200_000)
    large_integer = "7" * 10_000
    unclosed_arrays = "[" * 500_000
    lone_surrogate = OFFER.replace("Analyst", "\\uD800")
    offers_df = offers(
        spark, [long_title, large_integer, unclosed_arrays, lone_surrogate]
    )
    extracted_df = payloads.with_extracted_columns(
        offers_df, payloads.SEAL, payloads.TERMS
    )
    assert [row["seal"] for row in records(extracted_df)] == [
        compute_seal(parse_payload(long_title)),
        hashlib.sha256(large_integer.encode()).hexdigest(),
        None,
        compute_seal(parse_payload(lone_surrogate)),
    ]


def test_deeply_nested_payloads_are_hashed_correctly(spark):
    def nest_deeply(inner_json, opening="[", closing="]"):
        return opening * 19_000 + inner_json + closing * 19_000

    inner_json = '{"b":[1.0,NaN,{}],"a":"é"}'
    canonical = json.dumps(json.loads(inner_json), sort_keys=True)
    raw_payloads = [
        nest_deeply(inner_json),
        nest_deeply("[]", '{"z":0,"k":', "}"),
        nest_deeply("1,"),
        nest_deeply("1١"),
    ]
    expected = [nest_deeply(canonical), nest_deeply("[]", '{"k": ', ', "z": 0}')]
    seals = [
        row["seal"] for row in records(payloads.with_seal(offers(spark, raw_payloads)))
    ]
    assert seals == [
        *(hashlib.sha256(payload.encode()).hexdigest() for payload in expected),
        None,
        None,
    ]


def test_rounded_hours_rejects_more_than_two_decimals():
    with pytest.raises(ValueError):
        durations.rounded_hours("a", "b", decimals=3)
