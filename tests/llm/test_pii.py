"""Test PII detection. All addresses, numbers and keys are synthetic or published test values."""

import random
import re

import pytest

from airward.llm.pii import detect_pii
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_corpus,
    with_extra_columns,
)


def extract_digits(text):
    return [int(digit) for digit in re.findall("[0-9]", text)]


def is_luhn_valid(digits):
    return (
        sum(
            sum(divmod(digit << position % 2, 10))
            for position, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda candidate: max(map(int, candidate.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda candidate: 16 <= len(extract_digits(candidate)) <= 19
        and is_luhn_valid(extract_digits(candidate)),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda candidate: 8 <= len(extract_digits(candidate)) <= 15,
    ),
}
MASKING_CASES = {
    "\N{LUNGS} write to a.b@example.com.": "\N{LUNGS} write to [EMAIL].",
    "4111 1111 1111 1111, not 4111 1111 1111 1112": "[CARD], not 4111 1111 1111 1112",
    "GB82 WEST 1234 5698 7654 32 or DE89370400440532013000": "[IBAN] or [IBAN]",
    "GB83 WEST 1234 5698 7654 32": None,
    "Amex 378282246310005": "Amex [SHORT_CARD]",
    "row 378282246310005": None,
    "card order 378282246310005": None,
    "call (202) 555-0143 or +1 (202) 555-0144": "call [LOCAL_PHONE] or [PHONE]",
    "size 202-555-0143": None,
    "SSN 123-45-6789, not 666-45-6789": "SSN [SSN], not 666-45-6789",
    'token = "0123456789abcdef0123456789abcdef"': 'token = "[SECRET]"',
    "commit 0123456789abcdef0123456789abcdef": None,
    "from 2001:db8::1 at 2025:10:15": "from [IPV6] at 2025:10:15",
    "root@192.0.2.1": "[EMAIL]",
}


def test_common_pii_types_match_reference_rules(spark):
    rng = random.Random(1)
    fragments = [
        *"..@@+- (1a_é\n",
        "25",
        "256",
        "007",
        "4111 1111",
        "1.2",
        "b.c",
        "+1 555",
        " version ",
    ]
    texts = [
        "".join(rng.choices(fragments, k=40)) for _ in range(3000)
    ] + EDGE_CASE_TEXTS
    seen_types = set()
    for text, row in zip(
        texts, collect_sorted_by_id(detect_pii(make_corpus(spark, texts))), strict=True
    ):
        expected = [
            (pii_type, *match.span())
            for pii_type, (pattern, is_valid) in REFERENCE_RULES.items()
            for match in re.finditer(pattern, text or "")
            if is_valid(match[0])
        ]
        assert [
            (span["kind"], span["start"], span["end"]) for span in row["pii_spans"]
        ] == expected
        assert expected or row["masked_text"] == text
        seen_types |= {pii_type for pii_type, *_ in expected}
    assert seen_types == set(REFERENCE_RULES)


def test_masking_depends_on_checksums_and_context(spark):
    rows = collect_sorted_by_id(
        detect_pii(
            with_extra_columns(make_corpus(spark, list(MASKING_CASES)), "masked_text")
        )
    )
    assert [row["masked_text"] for row in rows] == [
        masked or text for text, masked in MASKING_CASES.items()
    ]


def test_context_raises_or_lowers_score(spark):
    rows = collect_sorted_by_id(
        detect_pii(
            make_corpus(
                spark, ["version 1.2.3.4", "1.2.3.4", "host 1.2.3.4"], [1, 2, None]
            )
        )
    )
    assert [row["pii_spans"][0]["score"] for row in rows] == pytest.approx(
        [0.5, 0.85, 1]
    )


def test_scans_long_character_runs_in_linear_time(spark):
    text = f"{'a' * 500_000} {'0' * 500_000}.1 {'0' * 9000}.1.1.1 x@example.com"
    (row,) = collect_sorted_by_id(detect_pii(make_corpus(spark, [text])))
    assert [span["kind"] for span in row["pii_spans"]] == ["email", "ip"]


def test_empty_input_returns_no_rows(spark):
    assert detect_pii(make_corpus(spark, [])).count() == 0
