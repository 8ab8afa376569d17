"""Brute-force reference implementations that compute the operators' expected output."""

import hashlib
import re
from collections import Counter
from itertools import combinations


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def folded(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def get_shingles(text: str | None, width: int) -> set[tuple[str, ...]]:
    tokens = words(folded(text))
    return {
        tuple(tokens[i : i + width]) for i in range(max(len(tokens) - width, 0) + 1)
    } - {()}


def near_duplicates(rows: list[tuple], width: int) -> list[dict]:
    doc_shingles = [(doc_id, get_shingles(text, width)) for doc_id, text in rows]
    components = {doc_id: doc_id for doc_id, _ in rows}
    for (a, shingles_a), (b, shingles_b) in combinations(
        [s for s in doc_shingles if s[0] is not None and s[1]], 2
    ):
        overlap = len(shingles_a & shingles_b)
        if 100 * overlap >= 80 * (len(shingles_a) + len(shingles_b) - overlap):
            min_id, max_id = sorted([components[a], components[b]])
            components = {
                key: min_id if value == max_id else value
                for key, value in components.items()
            }
    return [
        {
            "doc_id": d,
            "n_shingles": len(s),
            "component_id": components[d],
            "kept": components[d] == d,
        }
        for d, s in doc_shingles
    ]


def exact_duplicates(rows: list[tuple]) -> list[dict]:
    ids_by_text: dict[str, list] = {}
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is not None, row[0] or 0))[
        ::-1
    ]:
        ids_by_text.setdefault(folded(text), []).append(doc_id)
    return [
        {
            "doc_id": doc_id,
            "keep_id": ids[0],
            "group_size": len(ids),
            "kept": rank == 0,
            "text_sha256": sha256(text),
        }
        for text, ids in ids_by_text.items()
        for rank, doc_id in enumerate(ids)
    ]


def without_repeated_passages(rows: list[tuple], ngram_size: int) -> list[dict]:
    def get_ngrams(text: str | None) -> list[tuple[str, ...]]:
        tokens = words(text)
        return [
            tuple(tokens[i : i + ngram_size])
            for i in range(len(tokens) - ngram_size + 1)
        ]

    ngram_counts = Counter(ngram for _, text in rows for ngram in get_ngrams(text))
    result = []
    for doc_id, text in rows:
        repeat_starts = [
            i for i, ngram in enumerate(get_ngrams(text)) if ngram_counts[ngram] > 1
        ]
        removed_indices = {
            i + offset for i in repeat_starts for offset in range(ngram_size)
        }
        kept_words = [
            word for i, word in enumerate(words(text)) if i not in removed_indices
        ]
        stats = {
            "n_words": len(kept_words) + len(removed_indices),
            "n_removed": len(removed_indices),
        }
        result.append({"doc_id": doc_id, **stats, "text": " ".join(kept_words)})
    return result


def find_core_spans(text: str | None) -> list[tuple[str, int, int]]:
    def get_digits(matched_text: str) -> list[int]:
        return [int(character) for character in matched_text if character.isdigit()]

    def is_luhn_valid(digits: list[int]) -> bool:
        weighted = (digit * (1 + i % 2) for i, digit in enumerate(reversed(digits)))
        return sum(value - 9 * (value > 9) for value in weighted) % 10 == 0

    pii_rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (r"[0-9]+(\.[0-9]+){3}", lambda m: max(map(int, m.split("."))) <= 255),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda m: 12 <= len(get_digits(m)) <= 19 and is_luhn_valid(get_digits(m)),
        ),
        "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda m: 9 <= len(get_digits(m)) <= 15),
    }
    spans = [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in pii_rules.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])
