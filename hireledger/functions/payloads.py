"""Build, hash and parse offer payloads.

A seal is the SHA-256 hash of the payload's canonical JSON: keys sorted at every depth, a space
after each separator, and everything outside printable ASCII escaped. Spark's JSON functions cannot
produce those bytes: they drop unknown keys or rewrite numbers, so tampering could go undetected.

Nearly all payloads have the standard layout written by `with_payload`. These are matched by a
single regex and parsed entirely in the JVM. Only the remaining rows go to a Python worker, in Arrow
batches. A second scan selects those rows, unless the first pass has already materialized them.
"""

import re
from collections.abc import Callable, Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    concat,
    explode,
    expr,
    lit,
    regexp_replace,
    rlike,
    sha2,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from hireledger.functions import irregular_payloads
from hireledger.functions.irregular_payloads import PAYLOAD_FIELDS, SALARY_FIELD
from hireledger.functions.times import format_iso_timestamp
from hireledger.sources.scratch import materialize

# Two-character escape sequences used in canonical JSON.
_SHORT_ESCAPES = {
    '"': r"\"",
    "\\": r"\\",
    "\n": r"\n",
    "\r": r"\r",
    "\t": r"\t",
    "\b": r"\b",
    "\f": r"\f",
}

# Printable ASCII that needs no escaping. Java matches an explicit list faster than three ranges.
_UNESCAPED_CHAR = (
    "["
    + "".join(rf"\x{c:02x}" for c in range(32, 127) if chr(c) not in _SHORT_ESCAPES)
    + "]"
)

# Patterns for values already in canonical form. A matched integer always fits in 64 bits.
_ESCAPE = r'\\["\\nrtbf]|\\u(?!00(?:0[89acd]|[2-6][0-9a-f]|7[0-9a-e]))[0-9a-f]{4}'
_STRING = rf'("{_UNESCAPED_CHAR}*(?:(?:{_ESCAPE}){_UNESCAPED_CHAR}*)*+")'
_INTEGER = r"(0|-?[1-9][0-9]{0,17})"

_STANDARD_LAYOUT = (
    r"\A\{"
    + ", ?".join(
        f'"{name}": ?{_INTEGER if name == SALARY_FIELD else _STRING}'
        for name in PAYLOAD_FIELDS
    )
    + r"\}\z"
)
# Capturing groups account for a significant share of the matching cost.
_STANDARD_LAYOUT_NONCAPTURING = re.sub(r"\((?!\?)", "(?:", _STANDARD_LAYOUT)
_SORTED_LAYOUT = (
    "{"
    + ", ".join(
        f'"{name}": ${PAYLOAD_FIELDS.index(name) + 1}'
        for name in sorted(PAYLOAD_FIELDS)
    )
    + "}"
)
_TERMS_SCHEMA = ", ".join(
    f"{name} {'BIGINT' if name == SALARY_FIELD else 'STRING'}"
    for name in PAYLOAD_FIELDS
)

STANDARD_SHAPE = [("$", "object")] + [
    (f"$.{name}", "integer" if name == SALARY_FIELD else "string")
    for name in PAYLOAD_FIELDS
]

# Salary sorts last among the standard fields, so the JSON ends with its digits and a closing brace.
_LAST_TOKEN_SQL = "substring_index(_canonical, ' ', -1)"
_SALARY_SQL = f"try_cast(btrim({_LAST_TOKEN_SQL}, '}}') AS BIGINT)"


class PayloadExtractor(NamedTuple):
    """Defines how to extract a column from a payload, with a SQL fast path and a Python fallback.

    `standard` is a SQL expression over `_canonical`, the canonical JSON of a standard payload.
    `irregular` is the Python function for all other payloads, and `result` is its DDL return type.
    """

    column: str
    standard: str
    irregular: Callable[[str], object]
    result: str


# The recomputed payload hash; null if the payload is not valid JSON.
SEAL = PayloadExtractor(
    "seal", "sha2(_canonical, 256)", irregular_payloads.seal, "STRING"
)
# The six payload fields; null unless the payload is an object. Fields of the wrong type are null.
TERMS = PayloadExtractor(
    "terms",
    f"from_json(_canonical, '{_TERMS_SCHEMA}')",
    irregular_payloads.terms,
    _TERMS_SCHEMA,
)
# The salary; null unless it is a 64-bit integer.
SALARY_AMOUNT = PayloadExtractor(
    SALARY_FIELD, _SALARY_SQL, irregular_payloads.salary, "BIGINT"
)
# The canonical JSON split into `head`, `salary` and `tail`, if the salary is a 64-bit integer.
SALARY_TEMPLATE = PayloadExtractor(
    "template",
    "nvl2(_canonical, named_struct("
    f"'head', left(_canonical, length(_canonical) - length({_LAST_TOKEN_SQL})),"
    f" 'salary', {_SALARY_SQL}, 'tail', '}}'), NULL)",
    irregular_payloads.salary_template,
    "head STRING, salary BIGINT, tail STRING",
)
# Distinct JSON paths and value types; null for the standard layout, which has `STANDARD_SHAPE`.
IRREGULAR_SHAPE = PayloadExtractor(
    "shape",
    "NULL",
    irregular_payloads.shape,
    "ARRAY<STRUCT<json_path: STRING, value_type: STRING>>",
)


def json_string(text: str) -> Column:
    """Encode `text` as a canonical JSON string, including the quotes."""
    unescaped_pattern = rf"r'\A{_UNESCAPED_CHAR}*+\z'"
    short_escape_cases = " ".join(
        f"WHEN {ord(c)} THEN r'{escape}'" for c, escape in _SHORT_ESCAPES.items()
    )
    unicode_escape = (
        r"regexp_replace(lower(hex(encode(piece, 'UTF-16BE'))), '....', r'\\u$0')"
    )
    escaped_token = f"if(piece RLIKE {unescaped_pattern}, piece, CASE ascii(piece) {short_escape_cases} ELSE {unicode_escape} END)"
    tokens = f"regexp_extract_all({text}, r'(?s){_UNESCAPED_CHAR}++|.', 0)"
    escaped_text = f"array_join(transform({tokens}, piece -> {escaped_token}), '')"
    return expr(
        f"""concat('"', if({text} RLIKE {unescaped_pattern}, {text}, {escaped_text}), '"')"""
    )


def with_payload(terms_df: DataFrame, issuer: str) -> DataFrame:
    """Add `offer_payload` in the standard layout and its hash, `seal`.

    `terms_df` must have candidate_id, job_id, job_title, salary_inr and offer_generated_time.
    """
    encoded_cols = {
        "_candidate_id": json_string("candidate_id"),
        "_job_id": json_string("job_id"),
        "_job_title": json_string("job_title"),
        "_salary_inr": col(SALARY_FIELD).cast("string"),
        "_offer_date": concat(
            lit('"'), format_iso_timestamp("offer_generated_time"), lit('"')
        ),
        "_issuer": lit(irregular_payloads.to_canonical_json(issuer)),
    }

    def build_json_object(field_names: Iterable[str]) -> Column:
        fields_sql = ", ', ', ".join(
            f"""'"{name}": ', _{name}""" for name in field_names
        )
        return expr(f"concat('{{', {fields_sql}, '}}')")

    output_cols = {
        "offer_payload": build_json_object(PAYLOAD_FIELDS),
        "seal": sha2(build_json_object(sorted(PAYLOAD_FIELDS)), 256),
    }
    return (
        terms_df.withColumns(encoded_cols).withColumns(output_cols).drop(*encoded_cols)
    )


def with_extracted_columns(
    offers_df: DataFrame, *extractors: PayloadExtractor
) -> DataFrame:
    """Add columns extracted from `offer_payload`. All are null if the payload is null.

    `offers_df` is evaluated in two passes, so it should be a plain scan. Neither pass shuffles.
    """
    standard_df = (
        _extract_in_jvm(offers_df, extractors)
        .where("NOT _irregular")
        .drop("_irregular")
    )
    udf_cols = {
        extractor.column: _extract_in_python(extractor) for extractor in extractors
    }
    return standard_df.union(offers_df.where(~is_standard()).withColumns(udf_cols))


def extract_and_filter(
    offers_df: DataFrame, predicate: str, *extractors: PayloadExtractor
) -> DataFrame:
    """Apply `with_extracted_columns` and a selective SQL predicate, scanning `offers_df` once.

    The JVM pass materializes the matching and irregular rows, and only those are processed further.
    """
    prefiltered_df = (
        _extract_in_jvm(offers_df, extractors)
        .where(f"_irregular OR ({predicate})")
        .select(offers_df.columns)
    )
    return with_extracted_columns(materialize(prefiltered_df), *extractors).where(
        predicate
    )


def with_seal(offers_df: DataFrame) -> DataFrame:
    """Add `seal`, recomputed from `offer_payload`; null if the payload is null or invalid JSON."""
    return with_extracted_columns(offers_df, SEAL)


def with_salary(offers_df: DataFrame) -> DataFrame:
    """Add `salary_inr` from the payload; null unless it is a 64-bit integer."""
    return with_extracted_columns(offers_df, SALARY_AMOUNT)


def is_standard() -> Column:
    """Check whether `offer_payload` has the standard layout; null if the payload is null."""
    return rlike("offer_payload", lit(_STANDARD_LAYOUT_NONCAPTURING))


def _extract_in_jvm(
    offers_df: DataFrame, extractors: Iterable[PayloadExtractor]
) -> DataFrame:
    # Irregular payloads are returned unchanged. Wrapping the expression in a generator (explode)
    # stops the optimizer from inlining it into downstream filters.
    canonical_col = regexp_replace("offer_payload", _STANDARD_LAYOUT, _SORTED_LAYOUT)
    return (
        offers_df.withColumn("_canonical", explode(array(canonical_col)))
        .withColumn("_irregular", expr("(_canonical = offer_payload) IS TRUE"))
        .withColumns(
            {e.column: expr(f"if(_irregular, NULL, {e.standard})") for e in extractors}
        )
        .drop("_canonical")
    )


def _extract_in_python(extractor: PayloadExtractor) -> Column:
    result_type = DataType.fromDDL(extractor.result)
    batch_func = irregular_payloads.vectorize(
        extractor.irregular, to_arrow_type(result_type)
    )
    # Marked nondeterministic only to stop the optimizer from inlining it into downstream filters.
    return arrow_udf(batch_func, result_type).asNondeterministic()("offer_payload")
