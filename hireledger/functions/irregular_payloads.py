"""Fallback parsers, run on executors, for the few payloads not in the standard layout."""

import hashlib
import json
import re
import sys
from collections.abc import Callable

import pyarrow as pa
from pyspark import cloudpickle

# Pickle by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Offer payload fields, in storage order.
PAYLOAD_FIELDS = (
    "candidate_id",
    "job_id",
    "job_title",
    "salary_inr",
    "offer_date",
    "issuer",
)
SALARY_FIELD = "salary_inr"

_TYPE_NAMES = {
    dict: "object",
    list: "array",
    str: "string",
    int: "integer",
    float: "float",
    bool: "boolean",
    type(None): "null",
}
_INVALID = Ellipsis
_LONE_SURROGATE = re.compile("[\ud800-\udfff]")


def vectorize(func: Callable, result_type: pa.DataType) -> Callable:
    """Wrap a scalar string function so it operates on Arrow batches."""

    def apply(batch: pa.Array) -> pa.Array:
        original_limit = sys.get_int_max_str_digits()
        sys.set_int_max_str_digits(0)
        try:
            return pa.array(
                [*map(func, batch.to_numpy(zero_copy_only=False))], result_type
            )
        finally:
            sys.set_int_max_str_digits(original_limit)

    return apply


def to_canonical_json(value: object) -> str:
    try:
        return json.dumps(value, sort_keys=True)
    except RecursionError:
        return _canonicalize_deeply_nested(value)


def seal(text: str) -> str | None:
    value = _parse(text)
    return (
        None
        if value is _INVALID
        else hashlib.sha256(to_canonical_json(value).encode()).hexdigest()
    )


def terms(text: str) -> dict | None:
    offer = _parse(text)
    if not isinstance(offer, dict):
        return None
    string_fields = {
        name: _replace_lone_surrogates(offer[name])
        for name in PAYLOAD_FIELDS
        if isinstance(offer.get(name), str)
    }
    return string_fields | {SALARY_FIELD: _extract_salary(offer)}


def salary(text: str) -> int | None:
    return _extract_salary(_parse(text))


def salary_template(text: str) -> tuple[str, int, str] | None:
    offer = _parse(text)
    amount = _extract_salary(offer)
    if amount is None:
        return None
    canonical_json = to_canonical_json(offer)
    salary_end = (
        len(
            to_canonical_json(
                {key: value for key, value in offer.items() if key <= SALARY_FIELD}
            )
        )
        - 1
    )
    return (
        canonical_json[: salary_end - len(str(amount))],
        amount,
        canonical_json[salary_end:],
    )


def shape(text: str) -> list[tuple[str, str]]:
    path_types = set()
    stack = [("$", _parse(text))]
    while stack:
        path, value = stack.pop()
        path_types.add((path, _TYPE_NAMES.get(type(value), "invalid")))
        if isinstance(value, dict):
            stack.extend(
                (f"{path}.{_replace_lone_surrogates(key)}", item)
                for key, item in value.items()
            )
        elif isinstance(value, list):
            stack.extend((f"{path}[]", item) for item in value)
    return sorted(path_types)


def _parse(text: str) -> object:
    try:
        try:
            return json.loads(text)
        except RecursionError:
            return _parse_deeply_nested(text)
    except ValueError:
        return _INVALID


def _parse_deeply_nested(text: str) -> object:
    """Parse JSON with the pure-Python scanner to bypass the C scanner's fixed depth limit."""
    # The Python scanner also accepts non-ASCII digits; encoding to ASCII rejects them.
    decoder = json.JSONDecoder(
        parse_int=lambda digits: int(digits.encode("ascii")),
        parse_float=lambda digits: float(digits.encode("ascii")),
    )
    decoder.scan_once = json.scanner.py_make_scanner(decoder)
    original_limit = sys.getrecursionlimit()
    sys.setrecursionlimit(original_limit + 2 * (text.count("[") + text.count("{")))
    try:
        return decoder.decode(text)
    finally:
        sys.setrecursionlimit(original_limit)


def _canonicalize_deeply_nested(value: object) -> str:
    """Serialize to canonical JSON iteratively, delegating keys and scalars to `json.dumps`."""
    parts, stack = [], [("", value)]
    while stack:
        prefix, value = stack.pop()
        parts.append(prefix)
        if isinstance(value, dict):
            brackets, items = "{}", [
                (f"{json.dumps(key)}: ", value[key]) for key in sorted(value)
            ]
        elif isinstance(value, list):
            brackets, items = "[]", [("", item) for item in value]
        else:
            parts.append("" if value is _INVALID else json.dumps(value))
            continue
        parts.append(brackets[0])
        delimited_items = items[:1] + [
            (f", {key_prefix}", item) for key_prefix, item in items[1:]
        ]
        stack += [(brackets[1], _INVALID), *reversed(delimited_items)]
    return "".join(parts)


def _extract_salary(offer: object) -> int | None:
    amount = offer.get(SALARY_FIELD) if isinstance(offer, dict) else None
    return amount if type(amount) is int and -(2**63) <= amount < 2**63 else None


def _replace_lone_surrogates(text: str) -> str:
    """Replace lone surrogates with '?', as Spark does. JSON allows them, but UTF-8 does not."""
    return _LONE_SURROGATE.sub("?", text)
