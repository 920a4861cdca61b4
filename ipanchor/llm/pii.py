"""Detect e-mail addresses, IP addresses, card numbers and phone numbers, even when obfuscated.

Each text is scanned as is, and again after a cascade of transducers has deobfuscated it.
Each transducer records its edits, so that a match in its output maps back to source offsets.
"""

from __future__ import annotations

import html
import re
import string
import unicodedata
from bisect import bisect_right
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from ipanchor.llm.frames import annotate

PII_KINDS = ("email", "ip", "card", "phone")

_PII_SCHEMA = (
    "pii array<struct<kind: string, start: long, end: long, disguised: boolean>>"
)
_DIGIT_NAMES = "zero one two three four five six seven eight nine".split()
# Cyrillic letters, Greek letters and punctuation, each paired with their ASCII look-alikes.
_HOMOGLYPHS = (
    ("АВЕКМНОРСТХаеорсухіјѕ", "ABEKMHOPCTXaeopcyxijs"),
    ("ΑΒΕΖΗΙΚΜΝΟΡΤΥΧαινορ", "ABEZHIKMNOPTYXaivop"),
    ("‐‑‒–—−。", "------."),
)
_MAILBOX_CHARACTERS = string.ascii_letters + string.digits + "._%+-"

# Each pattern starts with a character that is rare in prose and never restarts inside a run, which
# keeps the search linear in the length of any text.
_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP_PATTERN = re.compile(r"[0-9](?<![0-9]{2})[0-9]*(?:\.[0-9]+){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


class Span(NamedTuple):
    """A PII match from ``start`` (inclusive) to ``end`` (exclusive), in code points."""

    kind: str
    start: int
    end: int
    disguised: bool = False


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Add ``pii``, the ``Span`` of every identifier, ordered as in ``PII_KINDS`` and then by start.

    Plain identifiers are the leftmost non-overlapping matches of each kind that pass validation:
    IP octets up to 255, 16 to 19 card digits with a valid Luhn checksum, 8 to 15 phone digits after
    a plus. Spans found only after decoding escapes, homoglyphs, spelled-out digits or "at" and
    "dot" are added as ``disguised``. They never replace a plain span, so spans may overlap.

    A null or empty text has no spans. Each row is scanned independently and in full, so ids and
    duplicates have no effect.
    """
    return annotate(docs, lambda texts: [find_spans(texts)], _PII_SCHEMA)


def redact_personal_data(docs: DataFrame) -> DataFrame:
    """Like ``find_personal_data``, but also add ``redacted``, with ``[KIND]`` replacing each span.

    Overlapping spans merge into one placeholder, of the kind that starts first. A null text
    becomes an empty string.
    """

    def detect_and_redact(texts: pa.Array) -> list:
        spans_by_row = find_spans(texts)
        return [spans_by_row, list(map(_redact, texts.to_pylist(), spans_by_row))]

    return annotate(docs, detect_and_redact, f"{_PII_SCHEMA}, redacted string")


def find_spans(texts: pa.Array) -> list[list[Span]]:
    """Return the spans of the plain and obfuscated identifiers in each text."""
    sources = texts.to_pylist()
    deobfuscated = list(sources)
    alignments = [[] for _ in sources]
    for transducer in _DEOBFUSCATION_TRANSDUCERS:
        candidate_rows = _matching_row_indices(texts, transducer.cue)
        for row in candidate_rows:
            deobfuscated[row], alignment = transducer.apply(deobfuscated[row])
            if alignment.edits:
                alignments[row].append(alignment)
        texts = pa.array(deobfuscated) if candidate_rows else texts

    spans_by_row = [[] for _ in sources]
    for row in _matching_row_indices(texts, "[0-9@]"):
        spans = {span[:3]: span for span in _find_plain_identifiers(sources[row])}
        for kind, start, end, _ in (
            _find_plain_identifiers(deobfuscated[row]) if alignments[row] else ()
        ):
            for alignment in reversed(alignments[row]):
                start = alignment.source_of(start)[0]
                end = alignment.source_of(end - 1)[1]
            spans.setdefault((kind, start, end), Span(kind, start, end, disguised=True))
        spans_by_row[row] = sorted(
            spans.values(), key=lambda span: (PII_KINDS.index(span.kind), span[1:])
        )
    return spans_by_row


@dataclass(frozen=True)
class Alignment:
    """A transducer's edits in order, as (output start, output end, source start, source end)."""

    edits: list[tuple[int, int, int, int]]

    def source_of(self, position: int) -> tuple[int, int]:
        """Return the source range that produced the output character at ``position``."""
        num_edits = bisect_right(self.edits, position, key=lambda edit: edit[0])
        _, output_end, source_start, source_end = (
            self.edits[num_edits - 1] if num_edits else (0, 0, 0, 0)
        )
        if position < output_end:
            return source_start, source_end
        return (
            source_end + position - output_end,
            source_end + position - output_end + 1,
        )


@dataclass(frozen=True)
class Transducer:
    """Replaces each match of ``pattern`` in a text with the result of ``rewrite``.

    ``cue`` is a vectorized prefilter: every text that matches ``pattern`` must also match it.
    """

    pattern: re.Pattern
    rewrite: Callable[[str], str]
    cue: str
    # Only text inside a match of this pattern is rewritten.
    within: re.Pattern = re.compile(".+", re.DOTALL)

    def apply(self, text: str) -> tuple[str, Alignment]:
        """Return the rewritten ``text`` and its alignment to the source."""
        parts = []
        edits = []
        source_pos = 0
        output_pos = 0
        for region in self.within.finditer(text):
            for match in self.pattern.finditer(text, *region.span()):
                replacement = self.rewrite(match[0])
                if replacement != match[0]:
                    parts += [text[source_pos : match.start()], replacement]
                    output_pos += match.start() - source_pos + len(replacement)
                    edits.append(
                        (output_pos - len(replacement), output_pos, *match.span())
                    )
                    source_pos = match.end()
        return "".join([*parts, text[source_pos:]]), Alignment(edits)


def _normalize_character(character: str) -> str:
    """Map a character to its ASCII equivalent if it has one, dropping invisible characters."""
    if unicodedata.category(character) == "Cf":
        return ""
    if character.isdecimal():
        return str(unicodedata.decimal(character))
    normalized = unicodedata.normalize("NFKC", character).translate(_HOMOGLYPH_TABLE)
    return normalized if normalized.isascii() else character


def _name_to_digit(name: str) -> str:
    return str(_DIGIT_NAMES.index(name.lower()))


def _expand_repeated_digit(phrase: str) -> str:
    return phrase[-1] * (2 if phrase.lower().startswith("double") else 3)


def _ascii_pattern(pattern: str) -> re.Pattern:
    return re.compile(pattern, re.ASCII | re.IGNORECASE)


def _bracketed_word_transducer(word_pattern: str, symbol: str) -> Transducer:
    pattern = rf"[\[({{<] ?(?:{word_pattern}) ?[\])}}>]|_(?:{word_pattern})_"
    return Transducer(
        _ascii_pattern(f" {{0,2}}(?:{pattern}) {{0,2}}"),
        lambda _: symbol,
        f"(?i){pattern}",
    )


_HOMOGLYPH_TABLE = str.maketrans(*map("".join, zip(*_HOMOGLYPHS)))
# Accented Latin letters are left unchanged.
_SUSPECT_CHARACTER_PATTERN = r"[^\x00-\x7F\xC0-\xFF]"
_DIGIT_NAME_PATTERN = rf"\b(?:{'|'.join(_DIGIT_NAMES)})\b"
_SPACED_OCTET_PATTERN = "[0-9](?:[ -][0-9]){0,2}"
_HTML_ENTITY_PATTERN = "&(?:#[0-9]{1,7}|#[xX][0-9a-fA-F]{1,6}|commat|period);"
_REPEATED_DIGIT_PATTERN = r"\b(?:double|triple) [0-9]\b"
_LETTER_TO_DIGIT = {"O": "0", "o": "0", "I": "1", "l": "1"}

_DEOBFUSCATION_TRANSDUCERS = (
    Transducer(re.compile(_HTML_ENTITY_PATTERN), html.unescape, _HTML_ENTITY_PATTERN),
    Transducer(re.compile(r"%40(?=[A-Za-z])"), lambda _: "@", "%40"),
    Transducer(
        re.compile(_SUSPECT_CHARACTER_PATTERN),
        _normalize_character,
        _SUSPECT_CHARACTER_PATTERN,
    ),
    Transducer(
        _ascii_pattern(_DIGIT_NAME_PATTERN),
        _name_to_digit,
        f"(?i){_DIGIT_NAME_PATTERN}",
    ),
    Transducer(
        _ascii_pattern(_REPEATED_DIGIT_PATTERN),
        _expand_repeated_digit,
        f"(?i){_REPEATED_DIGIT_PATTERN}",
    ),
    # These tokens are treated as part of a number only between digits.
    Transducer(
        _ascii_pattern("(?<=[0-9] )oh(?= [0-9])"), lambda _: "0", "(?i)[0-9] oh [0-9]"
    ),
    Transducer(
        _ascii_pattern("(?<=[0-9]) dash (?=[0-9])"),
        lambda _: "-",
        "(?i)[0-9] dash [0-9]",
    ),
    Transducer(
        re.compile("(?<=[0-9])[OoIl](?=[0-9])"),
        _LETTER_TO_DIGIT.get,
        "[0-9][OoIl][0-9]",
    ),
    Transducer(_ascii_pattern(r"\bplus ?(?=[0-9])"), lambda _: "+", "(?i)plus ?[0-9]"),
    _bracketed_word_transducer("at|@", "@"),
    # A bare "at" is common in prose, so rewrite it only before a domain with an obfuscated dot.
    Transducer(
        _ascii_pattern(
            r" at (?=[a-z0-9.-]{1,253}(?: dot | ?[\[({<] ?(?:dot|\.) ?[\])}>]))"
        ),
        lambda _: "@",
        r"(?i)dot|\. ?[\])}>]",
    ),
    Transducer(re.compile("(?<=[a-z0-9]) AT (?=[a-z])"), lambda _: "@", " AT "),
    Transducer(_ascii_pattern(r"\b @ \b"), lambda _: "@", " @ "),
    _bracketed_word_transducer(r"dot|\.", "."),
    Transducer(_ascii_pattern(r"\b dot \b"), lambda _: ".", "(?i) dot "),
    # An IP address that was spelled out digit by digit still has separators inside its octets.
    Transducer(
        re.compile("[ -]"),
        lambda _: "",
        r"\.[0-9]{1,2}[ -][0-9]|[0-9][ -][0-9]{1,2}\.",
        within=re.compile(
            rf"\b{_SPACED_OCTET_PATTERN}(?:\.{_SPACED_OCTET_PATTERN}){{3}}\b"
        ),
    ),
)


def _matching_row_indices(texts: pa.Array, pattern: str) -> list[int]:
    return pc.indices_nonzero(pc.match_substring_regex(texts, pattern)).to_pylist()


def _find_plain_identifiers(text: str) -> Iterator[Span]:
    """Yield the spans of the unobfuscated identifiers in ``text``."""
    min_start = 0
    for match in _DOMAIN_PATTERN.finditer(text):
        start = min_start + len(
            text[min_start : match.start()].rstrip(_MAILBOX_CHARACTERS)
        )
        if start < match.start():
            yield Span("email", start, match.end())
        min_start = match.end() if start < match.start() else match.start()
    for kind, pattern, is_valid in _NUMERIC_DETECTORS:
        for match in pattern.finditer(text):
            if is_valid(match[0]):
                yield Span(kind, *match.span())


def _is_ip(address: str) -> bool:
    octets = [octet.lstrip("0") for octet in address.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(number: str) -> bool:
    digits = [int(character) for character in reversed(number) if character.isdigit()]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone(number: str) -> bool:
    return 8 <= sum(map(str.isdigit, number)) <= 15


_NUMERIC_DETECTORS = (
    ("ip", _IP_PATTERN, _is_ip),
    ("card", _CARD_PATTERN, _is_card),
    ("phone", _PHONE_PATTERN, _is_phone),
)


def _redact(text: str, spans: list[Span]) -> str:
    parts, source_pos = [], 0
    for span in sorted(spans, key=lambda span: span.start):
        if span.start >= source_pos:
            parts += [text[source_pos : span.start], f"[{span.kind.upper()}]"]
        source_pos = max(source_pos, span.end)
    return "".join([*parts, text[source_pos:]])
