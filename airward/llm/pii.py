"""Detect and mask PII by matching candidate spans with regexes, validating them and scoring them by context."""

import ipaddress
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from airward.llm.frames import sanitize_utf8, with_struct_fields
from airward.llm.tasks import to_struct_array, make_text_udf

CONTEXT_CHARACTERS = 48
CONTEXT_WEIGHT = 0.35
# Words suggesting that a nearby number identifies an object rather than a person.
NON_PII_CONTEXT_WORDS = frozenset(
    "version build release order invoice isbn sku serial checksum commit".split()
)

_SPAN_TYPE = pa.struct(
    [
        ("kind", pa.string()),
        ("start", pa.int64()),
        ("end", pa.int64()),
        ("score", pa.float64()),
    ]
)
_FINDINGS_SCHEMA = "pii_spans array<struct<kind:string,start:bigint,end:bigint,score:double>>, masked_text string"
_CONTEXT_WORD_PATTERN = regex.compile(r"\p{L}+")
_NON_DIGIT_PATTERN = regex.compile(r"[^0-9]+")


def passes_luhn(digits: str) -> bool:
    """Return whether the digits pass the Luhn checksum used for payment card numbers."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def passes_mod_97(account: str) -> bool:
    """Return whether an IBAN has valid mod-97 check digits."""
    compact = account.replace(" ", "")
    return (
        int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97 == 1
    )


def _has_valid_digit_count(fewest: int, most: int, found: str) -> bool:
    return fewest <= len(_NON_DIGIT_PATTERN.sub("", found)) <= most


def _is_card_number(fewest: int, most: int, found: str) -> bool:
    return _has_valid_digit_count(fewest, most, found) and passes_luhn(
        _NON_DIGIT_PATTERN.sub("", found)
    )


def _is_ipv4(found: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in found.split(".")]
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_ipv6(found: str) -> bool:
    try:
        return not ipaddress.IPv6Address(found).is_reserved
    except ipaddress.AddressValueError:
        return False


def _is_social_security_number(found: str) -> bool:
    area, group, serial = map(int, found.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def _looks_random(found: str) -> bool:
    return len(set(found)) >= 10 and 0 < len(_NON_DIGIT_PATTERN.sub("", found)) < len(
        found
    )


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one type of PII.

    `pattern` finds leftmost non-overlapping candidates, and those that fail `confirm` are dropped. The rest
    get a base `score`, which is raised by nearby `context` words and lowered by nearby NON_PII_CONTEXT_WORDS.
    `hint` is a simple prefilter regex that matches within every candidate; texts without it are skipped.
    """

    kind: str
    pattern: str
    hint: str
    score: float
    context: str
    confirm: Callable[[str], bool] = bool

    def spans(self, text: str) -> Iterator[tuple[str, int, int, float]]:
        """Yield the validated spans in the text with their scores, from left to right."""
        for match in regex.finditer(self.pattern, text):
            if self.confirm(match[0]):
                start, end = match.span()
                context_text = f"{text[max(0, start - CONTEXT_CHARACTERS) : start]} {text[end : end + CONTEXT_CHARACTERS]}"
                nearby_words = set(_CONTEXT_WORD_PATTERN.findall(context_text.lower()))
                context_sign = nearby_words.isdisjoint(
                    NON_PII_CONTEXT_WORDS
                ) - nearby_words.isdisjoint(self.context.split())
                yield self.kind, start, end, round(
                    min(1.0, max(0.0, self.score + CONTEXT_WEIGHT * context_sign)), 6
                )


_DIGIT_GROUPS_PATTERN = r"[0-9](?:[ -]?[0-9])++"
_CARD_WORDS = "card credit debit visa mastercard amex karte carte tarjeta"
_PHONE_WORDS = "phone tel telephone mobile call fax telefon téléphone teléfono"
_NETWORK_WORDS = "ip address host client login server"

# The first five recognizers score high enough to meet the default threshold in any context. (*SKIP) and the
# lookbehinds prevent a failed match from being retried at every character of a long run.
RECOGNIZERS = (
    Recognizer(
        "email",
        r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
        "@",
        0.9,
        "mail email contact",
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        r"[0-9]\.[0-9]",
        0.85,
        _NETWORK_WORDS,
        _is_ipv4,
    ),
    Recognizer(
        "card",
        _DIGIT_GROUPS_PATTERN,
        r"([0-9][ -]?){16}",
        0.9,
        _CARD_WORDS,
        partial(_is_card_number, 16, 19),
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        r"\+[0-9]",
        0.85,
        _PHONE_WORDS,
        partial(_has_valid_digit_count, 8, 15),
    ),
    Recognizer(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z]?[0-9][A-Z0-9]{0,2})?)\b",
        r"[A-Z]{2}[0-9]{2}",
        0.9,
        "iban account bank konto compte cuenta",
        passes_mod_97,
    ),
    Recognizer(
        "ipv6",
        r"(?<![\w:])[0-9A-Fa-f]{4}(?::[0-9A-Fa-f]{0,4}){2,7}(?![\w:])",
        r"[0-9A-Fa-f]{4}:",
        0.6,
        _NETWORK_WORDS,
        _is_ipv6,
    ),
    Recognizer(
        "short_card",
        _DIGIT_GROUPS_PATTERN,
        r"([0-9][ -]?){13}",
        0.3,
        _CARD_WORDS,
        partial(_is_card_number, 13, 15),
    ),
    Recognizer(
        "local_phone",
        r"(?<![\w+.-])(?<![0-9] )(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![\w-])",
        r"[0-9]{3}[ .-][0-9]{4}",
        0.3,
        _PHONE_WORDS,
    ),
    Recognizer(
        "ssn",
        r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        r"-[0-9]{2}-",
        0.3,
        "ssn social security taxpayer",
        _is_social_security_number,
    ),
    Recognizer(
        "secret",
        r"(?<![A-Za-z0-9_-])[A-Za-z0-9_-]{20,}+",
        r"[0-9][A-Za-z_-]|[A-Za-z_-][0-9]",
        0.3,
        "token key secret password apikey bearer credential credentials",
        _looks_random,
    ),
)


def _mask_spans(text: str, spans: list[tuple]) -> str:
    """Replace each span with a tag for its kind. Overlapping spans are merged and use the first span's tag."""
    parts, cursor = [], 0
    for kind, start, end, _ in sorted(spans, key=lambda span: (span[1], -span[2])):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def _detect_pii_batch(
    recognizers: Sequence[Recognizer], min_score: float, texts: pa.Array
) -> pa.StructArray:
    hint_pattern = "|".join(f"(?:{recognizer.hint})" for recognizer in recognizers)
    has_hint = pc.match_substring_regex(texts, hint_pattern).fill_null(False)
    row_indices = pc.indices_nonzero(has_hint).to_pylist()
    candidates = texts.filter(has_hint)
    decoded = candidates.to_pylist()
    spans: list[list[tuple]] = [[] for _ in range(len(texts))]
    for recognizer in recognizers:
        for idx in np.flatnonzero(
            pc.match_substring_regex(candidates, recognizer.hint)
        ):
            spans[row_indices[idx]] += [
                span for span in recognizer.spans(decoded[idx]) if span[-1] >= min_score
            ]
    masked = pa.array(
        [
            _mask_spans(text, spans[row_idx])
            for row_idx, text in zip(row_indices, decoded)
        ],
        texts.type,
    )
    return to_struct_array(
        pii_spans=pa.array(spans, pa.list_(_SPAN_TYPE)),
        masked_text=pc.replace_with_mask(texts, has_hint, masked),
    )


def detect_pii(
    docs: DataFrame,
    min_score: float = 0.5,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
) -> DataFrame:
    """Annotate each document with the PII detected in its full text. No shuffle is required.

    `pii_spans` lists (kind, start, end, score) for spans scoring at least `min_score`, ordered by
    recognizer and then by start. Positions are zero-based code point offsets, end exclusive, and spans of
    different kinds may overlap. `masked_text` replaces each span with a tag such as [EMAIL].

    Both columns overwrite existing ones of the same name. Null or empty text has no spans and is unchanged,
    duplicate rows get identical results, and empty input produces empty output.
    """
    pii_udf = make_text_udf(
        docs.sparkSession,
        partial(_detect_pii_batch, tuple(recognizers), min_score),
        _FINDINGS_SCHEMA,
    )
    return with_struct_fields(docs, pii_udf(sanitize_utf8()))
