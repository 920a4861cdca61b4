"""Test plain and obfuscated PII detection and redaction. All addresses and numbers are synthetic."""

from __future__ import annotations

import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ipanchor.llm.pii import find_personal_data, find_spans, redact_personal_data
from tests.comparing import assert_same_rows
from tests.llm.corpora import make_documents_df, make_edge_case_rows

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
TEXT_FRAGMENTS = [*"a_@.+- ()é\n", "1", "255", "256", "0007", "x@y.z", "1.2"]
TEXT_FRAGMENTS += ["4111 1111", "11111111", " dot "]


def reference_spans(text: str) -> list[tuple]:
    def is_valid(kind: str, match: str) -> bool:
        digits = [int(digit) for digit in re.findall("[0-9]", match)]
        luhn_digits = "".join(
            str(digit * (1 + n % 2)) for n, digit in enumerate(reversed(digits))
        )
        return {
            "email": True,
            "ip": all(int(octet) <= 255 for octet in re.findall("[0-9]+", match)),
            "card": 16 <= len(digits) <= 19 and sum(map(int, luhn_digits)) % 10 == 0,
            "phone": 8 <= len(digits) <= 15,
        }[kind]

    matches = [
        (kind, m)
        for kind, pattern in PATTERNS.items()
        for m in re.finditer(pattern, text)
    ]
    return [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]


@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join))
@settings(deadline=None, database=None, max_examples=1000)
def test_plain_spans_match_reference_regexes(text):
    (spans,) = find_spans(pa.array([text]))
    assert [span[:3] for span in spans if not span.disguised] == reference_spans(text)


@pytest.mark.parametrize(
    ("kind", "disguise"),
    [
        ("email", "kim [at] example [dot] org"),
        ("email", "kim(AT)example(.)org"),
        ("email", "kim dot lee at mail dot example DOT org"),
        ("email", "kim_at_example_dot_org"),
        ("email", "kim @ example.org"),
        ("email", "ｋｉｍ＠ｅｘａｍｐｌｅ．ｏｒｇ"),
        ("email", "kіm@еx​ample.οrg"),
        ("email", "oﬃce@example.ﬁ"),
        ("email", "kim AT example.org"),
        ("email", "&#107;im&#x40;example&period;or&#103;"),
        ("email", "kim%40example.org"),
        ("card", "4111 dash 1l11 dash 11I1 1111"),
        ("phone", "plus one two oh two triple five 01 double four"),
        ("ip", "192[.]0[.]2[.]17"),
        ("ip", "one nine two dot zero dot two dot one seven"),
        ("ip", "١٩٢.٠.٢.١٧"),
        ("card", "four one one one 1111 1111 111 One"),
        ("card", "４１１１–1111 1111–1111"),
        ("phone", "plus one (202) five five five-0142"),
        ("phone", "＋１ 202 555 𝟎𝟏𝟒𝟐"),
    ],
)
def test_obfuscated_identifier_maps_to_original_offsets(kind, disguise):
    prefix = "ﬃ​\U0001f680 nine [dot] lives, write to "
    (spans,) = find_spans(pa.array([f"{prefix}{disguise}, thanks"]))
    assert (kind, len(prefix), len(prefix) + len(disguise), True) in spans


def test_no_false_positives_in_prose():
    texts = [
        "Look at example.org at noon, on the dot of one.",
        "One, two, three: someone weighs eighty-nine plus five.",
        "Привет, это обычный текст. Version 1.2.3 costs 4.50.",
        "ORDER NOW AT EXAMPLE.ORG, %40 off, oh, a double 7 &#0; &#xD800; &#9999999; &#1;",
    ]
    assert find_spans(pa.array(texts)) == [[]] * len(texts)


def test_long_repetitive_input_takes_linear_time():
    fragments = [
        "a",
        "1",
        "1.",
        "a.",
        "@a",
        " ",
        " at ",
        "+1",
        "1 ",
        "one ",
        "​",
        "_at",
    ]
    assert len(
        find_spans(pa.array([fragment * 60_000 + " dot @" for fragment in fragments]))
    ) == len(fragments)


def test_redacts_pii_and_finds_none_in_edge_case_rows(spark):
    pii_text = "Mail kim@example.org or kіm [at] example.org from 192.0.2.1."
    rows = [*make_edge_case_rows(), (1, pii_text), (1, pii_text)]
    result = redact_personal_data(make_documents_df(spark, rows, clashing=True))
    expected = [(doc_id, 0, text or "") for doc_id, text in make_edge_case_rows()]
    expected += [(1, 3, "Mail [EMAIL] or [EMAIL] from [IP].")] * 2
    assert_same_rows(result.selectExpr("doc_id", "size(pii)", "redacted"), expected)


def test_invalid_utf8_and_no_documents(spark):
    invalid_utf8_df = spark.sql("SELECT string(X'FF20') || 'kim@example.org' AS text")
    assert find_personal_data(invalid_utf8_df).first().pii == [("email", 2, 17, False)]
    assert find_personal_data(make_documents_df(spark, [])).collect() == []
