"""Rule-based PII detection and candidate identifier extraction for a single text.

Offsets are in code points, and end offsets are exclusive.
"""

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple


class Span(NamedTuple):
    """A character range in a text. ``kind`` is ``None`` for a candidate identifier that no rule matched."""

    start: int
    end: int
    kind: str | None


class _Rule(NamedTuple):
    """A rule that accepts leftmost ``pattern`` matches passing ``is_valid``. ``hint`` is a lossless prefilter."""

    kind: str
    hint: re.Pattern
    pattern: re.Pattern
    is_valid: Callable[[str], bool]


def _extract_digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _is_valid_ipv4(text: str) -> bool:
    return all(
        len(digits := octet.lstrip("0")) <= 3 and int(digits or 0) <= 255
        for octet in text.split(".")
    )


def _is_valid_card_number(text: str) -> bool:
    """Return whether the text has 14 to 19 digits and passes the Luhn check."""
    digits = _extract_digits(text)
    terms = (
        sum(divmod(int(digit) * (1 + position % 2), 10))
        for position, digit in enumerate(reversed(digits))
    )
    return 14 <= len(digits) <= 19 and sum(terms) % 10 == 0


# Group 1 captures the match. If it fails, it also fails at every later position in the same run of characters, so a
# second alternative consumes that run; otherwise a long run would take quadratic time.
_RULES = (
    _Rule(
        "email",
        re.compile("@"),
        re.compile(
            r"([A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)|[A-Za-z0-9._%+-]+"
        ),
        bool,
    ),
    _Rule(
        "ip",
        re.compile(r"\.[0-9]++\."),
        re.compile(r"([0-9]++(?:\.[0-9]++){3})|[0-9]+"),
        _is_valid_ipv4,
    ),
    _Rule(
        "card",
        re.compile("[0-9]"),
        re.compile(r"([0-9](?:[ -]?[0-9])+)"),
        _is_valid_card_number,
    ),
    _Rule(
        "phone",
        re.compile(r"\+[0-9]"),
        re.compile(r"(\+[0-9][ ().0-9-]+[0-9])"),
        lambda text: 10 <= len(_extract_digits(text)) <= 15,
    ),
)
RULE_KINDS = tuple(rule.kind for rule in _RULES)

# Prefilter: every rule match and candidate identifier contains at least one of these characters.
IDENTIFIER_HINT_PATTERN = "[0-9@_]"

_MIN_IDENTIFIER_LENGTH = 6
_TOKEN_PATTERN = re.compile(
    rf"(?<![\w@.+/-])(?=[\w@.+/-]*?{IDENTIFIER_HINT_PATTERN})[\w@.+/-]+"
)
# Excludes quantities, year ranges, dates, version numbers, and IP- or card-like tokens that failed rule validation.
_NON_IDENTIFIER_PATTERN = re.compile(
    r"[+-]?[0-9]{1,5}(?:\.[0-9]+)?-?[^\W0-9_]*|[12][0-9]{3}[/-][0-9]{2,4}|[0-9]{4}([./-])[0-9]{1,2}\1[0-9]{1,2}"
    r"|[0-9]{1,2}([./-])[0-9]{1,2}\2[0-9]{2,4}|[vV+-]?[0-9]+(?:\.[0-9]+)+|[0-9](?:-?[0-9]){13,18}"
)

_CONTEXT_CHARACTERS = 64
_CONTEXT_WORD_PATTERN = re.compile(r"\w+|[:=#]")


def find_rule_spans(text: str) -> list[Span]:
    """Return all rule matches, sorted by start and then by ``RULE_KINDS`` order. Different kinds may overlap."""
    spans = [
        Span(*match.span(), rule.kind)
        for rule in _RULES
        if rule.hint.search(text)
        for match in rule.pattern.finditer(text)
        if match.lastindex and rule.is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span.start)


def find_candidate_identifiers(text: str, known_spans: list[Span]) -> Iterator[Span]:
    """Yield tokens outside ``known_spans`` that have at least six characters and contain a digit, ``@`` or ``_``."""
    known_mask = bytearray(len(text))
    for span in known_spans:
        known_mask[span.start : span.end] = b"\1" * (span.end - span.start)
    for match in _TOKEN_PATTERN.finditer(text):
        token = match[0].rstrip(".+/-")
        start = match.start()
        end = match.start() + len(token)
        if (
            len(token) >= _MIN_IDENTIFIER_LENGTH
            and not any(known_mask[start:end])
            and not _NON_IDENTIFIER_PATTERN.fullmatch(token)
        ):
            yield Span(start, end, None)


def extract_context_patterns(text: str, span: Span) -> list[str]:
    """Return the context patterns for a span, with ``_`` as its placeholder: one or two words before, one on each side,
    and two after. Words are lowercased, digit runs become 0, and ``^`` and ``$`` pad missing context words.
    """
    before = _tokenize_context(
        text[max(span.start - _CONTEXT_CHARACTERS, 0) : span.start]
    )
    after = _tokenize_context(text[span.end : span.end + _CONTEXT_CHARACTERS])
    far_left, left = ["^", "^", *before][-2:]
    right, far_right = [*after, "$", "$"][:2]
    patterns = [f"{left} _", f"{far_left} {left} _"] if before else []
    if before or after:
        patterns.append(f"{left} _ {right}")
    return [*patterns, f"_ {right} {far_right}"] if after else patterns


def _tokenize_context(context: str) -> list[str]:
    return _CONTEXT_WORD_PATTERN.findall(re.sub("[0-9]+", "0", context.lower()))
