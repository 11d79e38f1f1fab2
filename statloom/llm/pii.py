"""PII detection and redaction using regex matching, validation and context-based scoring.

Every pattern runs in time linear in the text length, so a very long document cannot stall a task.
"""

from __future__ import annotations

import ipaddress
import re
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import regex
from pyspark.sql import DataFrame

from statloom.llm.batches import map_texts_to_struct
from statloom.llm.frames import with_struct_fields

MIN_SCORE = 0.5
CONTEXT_CHARACTERS = 48
SUPPORT, DOUBT = 0.3, 0.2

# Context words that raise a span's score, per PII type, in English, German, French and Spanish.
POSITIVE_CONTEXT_WORDS = {
    "email": "email mail contact kontakt courriel correo",
    "ip": "ip ipv6 host server client address adresse dirección",
    "card": "card visa mastercard amex credit debit karte kreditkarte carte tarjeta",
    "phone": "phone tel telephone call mobile fax telefon handy téléphone teléfono móvil",
    "iban": "iban account bank transfer konto compte virement cuenta",
    "ssn": "ssn social security taxpayer",
    "secret": "credentials login auth bearer access private passwort contraseña",
}
# Context words that suggest a false positive for any PII type.
NEGATIVE_CONTEXT_WORDS = (
    "version release build isbn sku order invoice serial placeholder dummy"
)


class Span(NamedTuple):
    """A detected PII span, with zero-based code point offsets and an exclusive end."""

    kind: str
    start: int
    end: int
    score: float
    rule: str


class Rule(NamedTuple):
    """A detection rule for one PII type.

    ``clue`` is a cheap prefilter regex: ``pattern`` only runs on texts that match it. Matches that
    fail ``valid`` are dropped without a retry; the rest get ``score`` as their base score.
    """

    name: str
    kind: str
    clue: str
    pattern: str
    score: float
    valid: Callable[[str], bool] = bool


def passes_luhn(digits: str) -> bool:
    """Return whether a payment card number passes the Luhn checksum."""
    values = [int(digit) for digit in reversed(digits)]
    return (
        sum(values[::2]) + sum(sum(divmod(2 * value, 10)) for value in values[1::2])
    ) % 10 == 0


def passes_mod97(account: str) -> bool:
    """Return whether an IBAN has a valid length and passes the mod-97 checksum."""
    compact = account.replace(" ", "")
    number = "".join(str(int(character, 36)) for character in compact[4:] + compact[:4])
    return 15 <= len(compact) <= 34 and int(number) % 97 == 1


def _extract_digits(match: str) -> str:
    return re.sub("[^0-9]", "", match)


def _is_card(match: str) -> bool:
    digits = _extract_digits(match)
    return 13 <= len(digits) <= 19 and passes_luhn(digits)


def _is_phone(match: str) -> bool:
    return 9 <= len(_extract_digits(match)) <= 15


def _is_ipv4(match: str) -> bool:
    octets = (octet.lstrip("0") for octet in match.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_ipv6(match: str) -> bool:
    try:
        ipaddress.IPv6Address(match)
    except ValueError:
        return False
    return len(re.findall("[^:]+", match)) >= 3


def _is_ssn(match: str) -> bool:
    area, group, serial = map(int, match.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def _looks_random(match: str) -> bool:
    return len(set(match)) >= 6 and bool(_extract_digits(match))


# High-confidence rules. Negative context cannot lower their scores below MIN_SCORE.
# (*SKIP) resumes the search after a failed run, since any later start within it would also fail.
CORE_RULES = (
    Rule(
        "email",
        "email",
        "@",
        r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        0.9,
    ),
    Rule("ipv4", "ip", "[0-9]", r"[0-9]++(*SKIP)(?:\.[0-9]++){3}", 0.75, _is_ipv4),
    Rule("card", "card", "[0-9]", r"[0-9]++(?:[ -][0-9]++)*+", 0.8, _is_card),
    Rule(
        "international_phone",
        "phone",
        r"\+",
        r"\+[0-9][ ().0-9-]+[0-9]",
        0.75,
        _is_phone,
    ),
)
EXTENDED_RULES = (
    Rule(
        "card_among_digits",
        "card",
        "[0-9]",
        r"\b(?:[2-6][0-9]{14,15}|[2-6][0-9]{3}(?:[ -][0-9]{4}){3})\b",
        0.6,
        _is_card,
    ),
    Rule(
        "phone_among_digits",
        "phone",
        r"\+",
        r"\+[0-9]{1,3} ?\([0-9]{3}\) ?[0-9]{3}[ .-][0-9]{4}\b",
        0.6,
    ),
    Rule(
        "national_phone",
        "phone",
        "[0-9]",
        r"(?:\([0-9]{3}\) ?|\b[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}\b"
        r"|\b0[1-9](?:[ ./-]?[0-9]){7,10}\b",
        0.3,
        _is_phone,
    ),
    Rule(
        "ipv6",
        "ip",
        "[0-9]",
        r"(?<![\w:])[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{0,4}){2,7}(?![\w:])",
        0.6,
        _is_ipv6,
    ),
    Rule(
        "iban",
        "iban",
        "[0-9]",
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
        0.8,
        passes_mod97,
    ),
    Rule("ssn", "ssn", "[0-9]", r"\b[0-9]{3}-[0-9]{2}-[0-9]{4}\b", 0.3, _is_ssn),
    Rule("cloud_access_key", "secret", "AKIA", r"\bAKIA[A-Z0-9]{16}\b", 0.8),
    Rule(
        "assigned_secret",
        "secret",
        "[=:]",
        r"""(?i:password|passwd|token|secret|api_?key)["']? ?[=:] ?["']?\K[\w+/-]{8,}+""",
        0.6,
        _looks_random,
    ),
)
RULES = CORE_RULES + EXTENDED_RULES


def detect_pii(
    docs: DataFrame, min_score: float = MIN_SCORE, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Add ``pii_spans``, an array of :class:`Span`, and ``redacted``, the text with PII masked.

    A null or empty text has no spans and is redacted to the empty string. Rows are processed
    independently, so no shuffle is needed.
    """

    def detect_and_redact(texts: list[bytes]) -> tuple:
        decoded = [text.decode(errors="replace") for text in texts]
        spans_per_text = [find_spans(text, min_score, rules) for text in decoded]
        return spans_per_text, list(map(redact, decoded, spans_per_text))

    span_schema = (
        "struct<kind: string, start: int, end: int, score: double, rule: string>"
    )
    return with_struct_fields(
        docs,
        map_texts_to_struct(
            detect_and_redact, f"pii_spans array<{span_schema}>, redacted string"
        ),
    )


def find_spans(
    text: str, min_score: float = MIN_SCORE, rules: Sequence[Rule] = RULES
) -> list[Span]:
    """Return the PII spans in ``text``, sorted by type (in rule order) and then by start offset.

    Spans of different types may overlap. Within a type, the earlier rule takes precedence.
    """
    prefilter_matches = {
        prefilter: re.search(prefilter, text)
        for prefilter in {rule.clue for rule in rules}
    }
    spans: list[Span] = []
    coverage: dict[str, bytearray] = {}
    for rule in rules:
        for span in (
            _find_candidate_spans(text, rule) if prefilter_matches[rule.clue] else ()
        ):
            if span.kind not in coverage:
                coverage[span.kind] = bytearray(len(text))
            if span.score >= min_score and not any(
                coverage[span.kind][span.start : span.end]
            ):
                coverage[span.kind][span.start : span.end] = b"\1" * (
                    span.end - span.start
                )
                spans.append(span)
    kinds = [rule.kind for rule in rules]
    return sorted(spans, key=lambda span: (kinds.index(span.kind), span.start))


def redact(text: str, spans: Sequence[Span]) -> str:
    """Replace each span with ``<KIND>``, merging overlapping spans under the first one's type."""
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"<{span.kind.upper()}>"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])


def _find_candidate_spans(text: str, rule: Rule) -> Iterator[Span]:
    for match in regex.finditer(rule.pattern, text):
        if rule.valid(match[0]):
            start, end = match.span()
            score = rule.score + _context_score_adjustment(text, start, end, rule.kind)
            yield Span(rule.kind, start, end, round(min(score, 1.0), 2), rule.name)


def _context_score_adjustment(text: str, start: int, end: int, kind: str) -> float:
    before = text[max(start - CONTEXT_CHARACTERS, 0) : start]
    context_words = set(
        re.findall(r"\w+", f"{before} {text[end : end + CONTEXT_CHARACTERS]}".lower())
    )
    has_positive = not context_words.isdisjoint(
        POSITIVE_CONTEXT_WORDS.get(kind, "").split()
    )
    has_negative = not context_words.isdisjoint(NEGATIVE_CONTEXT_WORDS.split())
    return SUPPORT * has_positive - DOUBT * has_negative
