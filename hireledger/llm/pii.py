"""PII detection using regex matching, validation and context-based confidence scoring.

Every pattern runs in time linear in the text length, and the job is a single scan with no shuffle.
"""

import ipaddress
import re
import string
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import isnotnull, make_valid_utf8, when

from hireledger.llm.texts import map_texts

THRESHOLD = 0.5
CONTEXT_CHARS = 40
CONTEXT_BONUS = 0.35
CONTEXT_PENALTY = 0.2
# Words that suggest a nearby number is a non-personal identifier.
NEGATIVE_CONTEXT_WORDS = frozenset(
    "build invoice isbn order release serial sku version".split()
)

_SPAN_TYPE = pa.struct(
    {"kind": "string", "start": "int32", "end": "int32", "score": "double"}
)
_BASE_36 = {
    ord(char): str(int(char, 36)) for char in string.digits + string.ascii_letters
}


class Span(NamedTuple):
    """A detected PII span. Offsets are in code points, and `end` is exclusive."""

    kind: str
    start: int
    end: int
    score: float


def _extract_digits(text: str) -> str:
    return re.sub("[^0-9]+", "", text)


def is_card_number(text: str) -> bool:
    """Return whether the text has 12 to 19 digits that pass the Luhn check."""
    digits = _extract_digits(text)
    if not 12 <= len(digits) <= 19:
        return False
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def is_iban(text: str) -> bool:
    """Return whether the text has 15 to 34 characters that pass the ISO 13616 mod-97 check."""
    compact = text.replace(" ", "")
    if not 15 <= len(compact) <= 34:
        return False
    return int((compact[4:] + compact[:4]).translate(_BASE_36)) % 97 == 1


def is_ipv4(text: str) -> bool:
    octets = (octet.lstrip("0") or "0" for octet in text.split("."))
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def is_ipv6(text: str) -> bool:
    try:
        ipaddress.IPv6Address(text)
    except ipaddress.AddressValueError:
        return False
    return True


def is_social_security_number(text: str) -> bool:
    area, group, serial = map(int, text.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


@dataclass(frozen=True)
class Recognizer:
    """Detects one kind of PII.

    `hint` is an RE2 prefilter that must match every text `pattern` matches; only texts that pass
    it are processed in Python. `score` is the base score of a validated match, before the
    surrounding text is checked for the keywords in `context`.
    """

    kind: str
    hint: str
    pattern: str
    confirm: Callable[[str], bool]
    score: float
    context: str

    def proposals(self, text: str) -> Iterator[tuple[int, int]]:
        """Yield leftmost non-overlapping matches. Matches that fail validation are not retried."""
        return (match.span() for match in re.finditer(self.pattern, text))

    def spans(self, text: str) -> Iterator[Span]:
        """Yield the matches that pass validation, scored by their context words."""
        for start, end in self.proposals(text):
            if self.confirm(text[start:end]):
                before = text[max(start - CONTEXT_CHARS, 0) : start]
                words = re.findall(
                    r"[^\W\d_]+", f"{before} {text[end:end + CONTEXT_CHARS]}"
                )
                yield Span(
                    self.kind, start, end, self._score({word.lower() for word in words})
                )

    def _score(self, context_words: set[str]) -> float:
        bonus = CONTEXT_BONUS if context_words.intersection(self.context.split()) else 0
        penalty = CONTEXT_PENALTY if context_words & NEGATIVE_CONTEXT_WORDS else 0
        return round(min(self.score + bonus - penalty, 1.0), 2)


class _EmailRecognizer(Recognizer):
    """Matches from the `@`, then scans back for the local part, avoiding a quadratic search."""

    def proposals(self, text: str) -> Iterator[tuple[int, int]]:
        min_start = 0
        for at_pos, end in super().proposals(text):
            start = min_start + len(
                text[min_start:at_pos].rstrip(string.ascii_letters + "0123456789._%+-")
            )
            if start < at_pos:
                yield start, end
            min_start = end if start < at_pos else at_pos


class _IbanRecognizer(Recognizer):
    """Trims trailing groups until the checksum passes, since words like `BIC` match as a group."""

    def proposals(self, text: str) -> Iterator[tuple[int, int]]:
        pattern, pos = re.compile(self.pattern), 0
        while match := pattern.search(text, pos):
            start, end = match.span()
            while end > start and not self.confirm(text[start:end]):
                end = text.rfind(" ", start, end)
            if end > start:
                yield start, end
            pos = max(end, start + 1)


# High-confidence formats: the context penalty never takes them below the default threshold.
CORE_RECOGNIZERS = (
    _EmailRecognizer(
        kind="email",
        hint="@",
        pattern=r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+",
        confirm=bool,
        score=0.85,
        context="contact correo courriel email mail",
    ),
    Recognizer(
        kind="ip",
        hint=r"[0-9]\.[0-9]+\.[0-9]",
        pattern=r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        confirm=is_ipv4,
        score=0.7,
        context="address client host ip server",
    ),
    Recognizer(
        kind="card",
        hint=r"[0-9](?:[ -]?[0-9]){11}",
        pattern=r"[0-9](?:[ -]?[0-9])++",
        confirm=is_card_number,
        score=0.8,
        context="amex card carte credit debit karte mastercard tarjeta visa",
    ),
    Recognizer(
        kind="phone",
        hint=r"\+[0-9]",
        pattern=r"\+[0-9][ ().0-9-]+[0-9]",
        confirm=lambda text: 9 <= len(_extract_digits(text)) <= 15,
        score=0.75,
        context="call fax mobile phone tel telefon teléfono téléphone",
    ),
)

RECOGNIZERS = (
    *CORE_RECOGNIZERS,
    _IbanRecognizer(
        kind="iban",
        hint=r"[A-Z]{2}[0-9]{2}",
        pattern=r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)\b",
        confirm=is_iban,
        score=0.9,
        context="account bank compte cuenta iban konto transfer",
    ),
    Recognizer(
        kind="ipv6",
        hint=r"[0-9A-Fa-f]{4}:[0-9A-Fa-f]*:",
        pattern=r"(?<![\w:])[0-9A-Fa-f]{4}(?::[0-9A-Fa-f]{0,4}){1,6}:[0-9A-Fa-f]{1,4}\b",
        confirm=is_ipv6,
        score=0.6,
        context="address client host ip ipv server",
    ),
    Recognizer(
        kind="ssn",
        hint=r"[0-9]-[0-9]{2}-[0-9]",
        pattern=r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        confirm=is_social_security_number,
        score=0.4,
        context="security social ssn taxpayer",
    ),
    Recognizer(
        kind="local_phone",
        hint=r"[0-9]{3}[ .-][0-9]{4}",
        pattern=r"(?a)(?<![\w+-])(?<!\d[ .])(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}\b",
        confirm=bool,
        score=0.4,
        context="call fax mobile phone tel telefon teléfono téléphone",
    ),
    Recognizer(
        kind="secret",
        hint=r"[0-9A-Fa-f]{32}",
        pattern=r"\b[0-9A-Fa-f]{32,128}\b",
        confirm=lambda text: len(set(text)) >= 8,
        score=0.3,
        context="apikey bearer key password secret token",
    ),
)


def detect_spans(
    texts: pa.Array, recognizers: Sequence[Recognizer], threshold: float
) -> list[list[Span]]:
    """Return the PII spans of each text, sorted by start offset and then by recognizer order."""
    spans_by_row: list[list[Span]] = [[] for _ in range(len(texts))]
    candidate_rows = np.flatnonzero(
        pc.match_substring_regex(texts, "|".join(r.hint for r in recognizers))
    )
    texts = texts.take(candidate_rows)
    for recognizer in recognizers:
        for row in np.flatnonzero(pc.match_substring_regex(texts, recognizer.hint)):
            spans = recognizer.spans(texts[row].as_py())
            spans_by_row[candidate_rows[row]] += (
                span for span in spans if span.score >= threshold
            )
    return [sorted(spans, key=lambda span: span.start) for spans in spans_by_row]


def find_pii(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Add or replace a `spans` column with the PII detected in each row's full, untruncated text.

    Spans are sorted by start offset, then by recognizer order; spans of different kinds may
    overlap. Null or empty text has no spans. Rows are processed independently, including
    duplicates, and other columns are preserved. Empty input returns an empty result.
    """

    def detect_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            detect_spans(texts, recognizers, threshold), pa.list_(_SPAN_TYPE)
        )

    return_type = "array<struct<kind: string, start: int, end: int, score: double>>"
    return docs.withColumn("spans", _map_valid_texts(detect_batch, return_type))


def redact_pii(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Replace each span that `find_pii` detects in `text` with a tag such as `<EMAIL>`.

    Overlapping spans are merged into one tag with the first span's kind. Null text stays null.
    """

    def redact_batch(texts: pa.Array) -> pa.Array:
        spans = detect_spans(texts, recognizers, threshold)
        return pa.array(map(_redact_spans, texts.to_pylist(), spans), pa.string())

    return docs.withColumn(
        "text", when(isnotnull("text"), _map_valid_texts(redact_batch, "string"))
    )


def _map_valid_texts(
    batch_fn: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    # Use large slices because Arrow recompiles the prefilter patterns for each one.
    return map_texts(batch_fn, return_type, make_valid_utf8("text"), budget=2**23)


def _redact_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += text[cursor : span.start], f"<{span.kind.upper()}>"
        cursor = max(cursor, span.end)
    return "".join(parts) + text[cursor:]
