"""Rule-based PII span detection, plus candidate generation and feature extraction for the PII model."""

from __future__ import annotations

import bisect
import itertools
import re
from typing import NamedTuple


class Span(NamedTuple):
    """A half-open range ``[start, end)`` of code point offsets."""

    kind: str
    start: int
    end: int


def passes_luhn(digits: str) -> bool:
    digit_sums = (
        sum(divmod(int(digit) << (position % 2), 10))
        for position, digit in enumerate(reversed(digits))
    )
    return sum(digit_sums) % 10 == 0


def iban_checksum(account: str) -> int:
    """Return the ISO 7064 mod-97 checksum, which is 1 for a valid IBAN."""
    return (
        int(
            "".join(str(int(character, 36)) for character in account[4:] + account[:4])
            or 0
        )
        % 97
    )


def _extract_digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


_EMAIL_LOCAL_PART_CHARS = (
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
)
_EMAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)++")

# Maps each kind to a pattern and a validator for its matches.
_NUMERIC_RULES = {
    "ip": (
        re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
        lambda value: all(
            int(octet.lstrip("0")[:4] or 0) <= 255 for octet in value.split(".")
        ),
    ),
    "card": (
        re.compile(r"[0-9](?:[ -]?[0-9])++"),
        lambda value: 13 <= len(_extract_digits(value)) <= 19
        and passes_luhn(_extract_digits(value)),
    ),
    "phone": (
        re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        lambda value: 9 <= len(_extract_digits(value)) <= 15,
    ),
}
RULE_BASED_KINDS = ("email", *_NUMERIC_RULES)

_AT = r"(?: ?[\[({]at[\])}] ?| at | @ )"
_DOT = r"(?: ?[\[({]dot[\])}] ?| dot |\.)"

# Month name prefixes in English, German, French and Spanish.
_MONTH = r"(?:jan|ene|f[eé][bv]|m[aä]r|a[pvb]r|ma[iy]|ju[inl]|aug|ago|ao[uû]|sep|o[ck]t|nov|d[eéi][cz])[a-zû]{0,7}+\.?"
_DAY = r"\d{1,2}(?:st|nd|rd|th|er|\.)?"
_KEY_PART = r"[\w+/-]++={0,2}"
_TWO_LONG_PARTS = r"[\w+/.-]*?[\w-]{12}={0,2}\.(?:[\w+/-]{1,11}+\.)?[\w-]{12}"
_KEY_LINE = r"[a-z0-9+/]{40,}+"
_LAST_KEY_LINE = r"(?-i:(?![A-Z]?[a-z]++(?![\w+/=])))(?:[a-z0-9+/=]{4})++(?!\w)"
_GAP = r"(?:\s|\\n)*+"
_LINE_BREAK = r"(?:\r?\n[ \t]*+|\\n)"

# Multi-part secrets: a PEM block with optional headers and footer, multi-line base64, or a dot-separated token with two
# long segments (such as a JWT). Individual parts are never candidates, so these are redacted in full or not at all.
_COMPOUND_SECRET = re.compile(
    rf"-----BEGIN [a-z0-9 ]++-----(?:{_GAP}(?:[a-z-]++: [^\n\\]*+|[a-z0-9+/=]{{16,}}+))++"
    rf"(?:(?:{_GAP}[a-z0-9+/=]++){{0,2}}{_GAP}-----END [a-z0-9 ]++-----|{_LINE_BREAK}{_LAST_KEY_LINE})?"
    rf"|(?<![\w+/]){_KEY_LINE}(?:{_LINE_BREAK}{_KEY_LINE})++(?:{_LINE_BREAK}{_LAST_KEY_LINE})?=*+"
    rf"|(?<![\w+/.-])(?={_TWO_LONG_PARTS}){_KEY_PART}(?:\.{_KEY_PART})++",
    re.ASCII | re.IGNORECASE,
)

# Patterns are deliberately permissive and run independently. Capture group 1 is the span. Addresses and secrets extend
# to the end of their token, which each pattern scans only once; all other quantifiers are bounded.
_CANDIDATE_PATTERNS = [
    (kind, re.compile(pattern, re.ASCII | re.IGNORECASE))
    for kind, pattern in (
        (
            "spelled_email",
            rf"(?<![\w.+-])[.+-]*+([\w.+-]++{_AT}[\w-]++(?:{_DOT}[a-z][\w-]++)++)",
        ),
        ("phone_number", r"(?<![\w+])(\(?\d{2,5}(?:\)?[ ./-]?\d{2,8}){1,4})\b"),
        (
            "phone_number",
            r"(?<![\w+])((?:\+\d{1,3}[ .-]?)?\(?\d{2,3}\)?[ .-]?\d{3,4}[ .-]\d{4})\b",
        ),
        (
            "card_number",
            r"\b(?=(\d{13,19}|\d{4}(?:(?: \d{4}){3}|(?:-\d{4}){3}|[ -]\d{6}[ -]\d{5}))\b)",
        ),
        ("national_id", r"\b(\d{3}[ -]?\d{2}[ -]?\d{4}|[a-z]{0,2}\d{6,11}[a-z]?)\b"),
        (
            "bank_account",
            r"\b([a-z]{2}\d{2}(?-i:(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?))\b",
        ),
        ("birth_date", r"\b(\d{1,4}[./-]\d{1,2}[./-]\d{2,4})\b"),
        (
            "birth_date",
            rf"\b((?:{_DAY} (?:of |de )?{_MONTH}|{_MONTH} {_DAY}),? (?:de )?\d{{4}})\b",
        ),
        (
            "device_address",
            r"(?<![\w:])([0-9a-f]{1,4}(?:(?:::?|-)[0-9a-f]{1,4}){2,7})\b",
        ),
        ("secret", r"""[=:] ?["']?([^\s"']{5,}[^\s"'.,;])"""),
        (
            "secret",
            r"""\b(?:password|passphrase|secret|token|key) (?:is|was) ["']?([^\s"']{5,}[^\s"'.,;])""",
        ),
        # A key-value pair inside a URL, connection string or similar, which the assignment pattern only matches whole.
        ("secret", r"""[?&;,|][\w.-]++[=:] ?["']?([^\s"'?&;,|]{5,}[^\s"'?&;,|.])"""),
        (
            "secret",
            r"(?<![\w+/-])(?=[a-z_+/-]*+\d|[a-z]{32}|(?-i:A[A-Z]{19}\b))([\w+/-]{16,}+={0,2})",
        ),
    )
]
LEARNED_KINDS = tuple(dict.fromkeys(kind for kind, _ in _CANDIDATE_PATTERNS))

# Every kind of PII contains or follows one of these markers. Checking them first lets most texts skip all the patterns.
PREFILTER_PATTERN = r"[0-9@=:\[({]|(?i: dot |pass(?:word|phrase) )|-----BEGIN|eyJ|AIza|Bearer|A[A-Z]{19}|(?:-[A-Fa-f]{2}){5}"

_PASSWORD_WORDS = "password|passphrase|passwd|pwd|passwort|contraseña"
# Context keywords that indicate the kind of the following value: one pattern per learned kind, plus one for non-PII.
_CONTEXT_CUE_PATTERNS = [
    re.compile(rf"(?<![a-z])(?:{keywords})(?![a-z])")
    for keywords in (
        "e-?mail|mail|write|contact|reach|correo|courriel",
        "phone|tel|call|mobile|cell|fax|telefon|teléfono|téléphone",
        "card|visa|mastercard|amex|karte|tarjeta|carte",
        "ssn|security|passport|taxpayer|insurance|licen[cs]e|dni|ausweis",
        "iban|account|transfer|bank|konto|cuenta|compte",
        "born|birth|birthday|dob|geboren|nacido|née?",
        "mac|ipv6|address|device|client",
        f"{_PASSWORD_WORDS}|secret|token|key|apikey|bearer|auth",
        "order|invoice|isbn|sku|part|version|build|commit|sha1?|md5|checksum|ticket|total|pages|published|updated",
    )
]
_CUE_WINDOW_CHARS = 40
# API key and token prefixes used by well-known services.
KEY_PREFIXES = ("AKIA", "ASIA", "AIza", "eyJ", "ghp_", "sk-", "sk_live_", "xoxb-")


def find_rule_based_spans(text: str) -> list[Span]:
    """Return the leftmost non-overlapping matches for each rule-based kind, excluding those that fail validation."""
    spans, scan_start = [], 0
    # Anchor on the @ to keep the search linear on long runs of letters.
    for domain in _EMAIL_DOMAIN.finditer(text):
        start = scan_start + len(
            text[scan_start : domain.start()].rstrip(_EMAIL_LOCAL_PART_CHARS)
        )
        scan_start = domain.start()
        if start < domain.start():
            spans.append(Span("email", start, domain.end()))
            scan_start = domain.end()
    for kind, (pattern, is_valid) in _NUMERIC_RULES.items():
        spans += [
            Span(kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        ]
    return spans


def find_candidate_spans(text: str) -> list[Span]:
    candidates = (
        Span(kind, *match.span(1))
        for kind, pattern in _CANDIDATE_PATTERNS
        for match in pattern.finditer(text)
    )
    compound_secrets = [
        Span("secret", *match.span()) for match in _COMPOUND_SECRET.finditer(text)
    ]
    return (
        exclude_contained_spans(list(dict.fromkeys(candidates)), compound_secrets)
        + compound_secrets
    )


def exclude_contained_spans(candidates: list[Span], spans: list[Span]) -> list[Span]:
    """Return the candidates that are not fully contained in any of ``spans``."""
    spans = sorted(spans, key=lambda span: span.start)
    starts = [span.start for span in spans]
    max_ends = [0, *itertools.accumulate((span.end for span in spans), max)]
    return [
        span
        for span in candidates
        if span.end > max_ends[bisect.bisect(starts, span.start)]
    ]


def span_features(text: str, span: Span) -> list[float]:
    """Build a span's feature vector: one-hot kind, value format, adjacent characters and distances to context cues."""
    value = text[span.start : span.end]
    before = text[max(span.start - _CUE_WINDOW_CHARS, 0) : span.start].lower()
    after = text[span.end : span.end + 2]
    groups = re.findall("[A-Za-z0-9]+", value) or [""]
    alphanumeric = "".join(groups)
    digits = _extract_digits(value)
    cue_ends = (
        max((match.end() for match in cue.finditer(before)), default=-_CUE_WINDOW_CHARS)
        for cue in _CONTEXT_CUE_PATTERNS
    )
    cue_distances = [min(len(before) - end, _CUE_WINDOW_CHARS) for end in cue_ends]
    same_kind_distance = cue_distances.pop(LEARNED_KINDS.index(span.kind))
    return [
        *(span.kind == kind for kind in LEARNED_KINDS),
        len(value),
        len(digits),
        len(digits) / len(value),
        sum(map(str.isupper, value)) / len(value),
        sum(map(str.islower, value)) / len(value),
        len(set(value)) / len(value),
        len(re.findall("[a-z]+|[A-Z]+|[0-9]+", value)) / len(value),
        len(groups),
        len(groups[0]),
        len(groups[-1]),
        *map(value.count, " -.:/([+_\n"),
        len(re.findall("[!#$%&*]", value)),
        "PRIVATE KEY" in value,
        value.startswith("-----"),
        value.lower().count("dot"),
        value.startswith(KEY_PREFIXES),
        value.lstrip("(").startswith("0"),
        bool(re.fullmatch("[0-9A-Fa-f]+", alphanumeric)),
        13 <= len(digits) <= 19 and passes_luhn(digits),
        15 <= len(alphanumeric) <= 34 and iban_checksum(alphanumeric) == 1,
        bool(re.search(r"""[=:] ?["']?$""", before)),
        bool(re.search(rf"""(?:{_PASSWORD_WORDS})["']? ?[=:] ?["']?$""", before)),
        before.endswith(("'", '"')),
        bool(re.search(r"\d[./:-]?$", before) or re.match(r"[./:-]?\d", after)),
        bool(re.search(r"\d\)? $", before) or re.match(r" \d", after)),
        same_kind_distance,
        min(cue_distances),
    ]
