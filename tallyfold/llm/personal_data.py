"""Detect personal data (PII) by anchor expansion.

A single Aho-Corasick pass finds the anchors: at-signs, plus signs, digits, URL schemes and keywords
that indicate an identifier or a street. Parsers run only at those anchors, expanding left and right
to find the boundaries and validating the match by length, range or checksum.
"""

import ipaddress
import re
import string
from collections import defaultdict
from collections.abc import Callable, Collection
from functools import partial
from typing import NamedTuple

import ahocorasick
from pyspark.sql import DataFrame

from tallyfold.llm.spans import Span, redact_spans, scan_spans

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (
    *BASE_KINDS,
    *("masked_email", "ipv6", "dialled", "url_user", "address"),
    *("iban", "ssn", "passport", "account"),
)

_LOCAL_PART_CHARACTERS = frozenset(string.ascii_letters + string.digits + "._%+-")
_DOMAIN_PATTERN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_MASKED_DOMAIN_PATTERN = re.compile(
    r" ?[A-Za-z0-9-]++(?:(?:\.| ?[\[(](?i:dot)[\])] ?)[A-Za-z0-9-]++)++"
)
_HOUSE_AND_STREET_PATTERN = (
    r"[0-9]{1,5}[A-Z]?(?: (?:[A-Z][\w'.-]*|[0-9]+[a-z]{2})){1,4}"
)
_MAX_STREET_NAME_LENGTH = 80
_UNIT_AND_CITY_PATTERN = (
    r"\b(?:\.?,? (?:Apt|Suite|Unit)\.? #?\w+)?"
    r"(?:\.?,(?: [A-Z][a-z]+){1,3}, [A-Z]{2} [0-9]{5}(?:-[0-9]{4})?\b)?"
)
_STREET_TYPES = (
    "Street St Avenue Ave Road Rd Lane Boulevard Blvd Drive Court Place Way".split()
)
# The street type precedes the name in French and Spanish, and is a suffix in German.
_FRENCH_STREET_TYPES = "rue avenue boulevard chemin impasse allée quai".split()
_SPANISH_STREET_TYPES = "Calle Avenida Paseo Plaza Camino".split()
_GERMAN_STREET_TYPES = "straße strasse str. weg gasse allee platz".split()
_CAPITALISED_WORD_PATTERN = r"[A-ZÀ-Þ][\w'’-]++"
_ROMANCE_NAME_PATTERN = rf"(?: (?:(?:de|du|des|del|la|las|los) ){{0,2}}(?:[dl]['’])?{_CAPITALISED_WORD_PATTERN}){{1,4}}"
_POSTCODE_AND_CITY_PATTERN = rf"(?:,? [0-9]{{4,5}} {_CAPITALISED_WORD_PATTERN})?"
_NUMBER_AND_CITY_PATTERN = rf" [0-9]{{1,3}}[a-z]?\b{_POSTCODE_AND_CITY_PATTERN}"
_IPV6_PATTERN = re.compile(
    r"(?<!\w)(?:[0-9a-f]{1,4}|:)(?:::?[0-9a-f]{1,4})++(?:::)?(?!\w)", re.IGNORECASE
)
_IBAN_PATTERN = re.compile(
    r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![0-9A-Za-z])"
)
# IBAN length by country. IBANs from these countries are detected even without a keyword.
_IBAN_LENGTHS = {
    **{
        "AT": 20,
        "BE": 16,
        "CH": 21,
        "CZ": 24,
        "DE": 22,
        "DK": 18,
        "ES": 24,
        "FI": 18,
        "FR": 27,
    },
    **{
        "GB": 22,
        "IE": 22,
        "IT": 27,
        "LU": 20,
        "NL": 18,
        "NO": 15,
        "PL": 28,
        "PT": 25,
        "SE": 24,
    },
}
# Text allowed between a keyword and its number, as in "account no.: 123".
_KEYWORD_SEPARATOR_PATTERN = r"(?i: number| no\.?| nr\.?)?(?i: is)?[ :#=]{0,4}"


class ParseResult(NamedTuple):
    """The range a parser consumed around an anchor. It is not rescanned, even if invalid."""

    start: int
    end: int
    valid: bool = True


# Takes the text, the anchor's start and end offsets, and the leftmost offset it may scan.
Parser = Callable[[str, int, int, int], ParseResult | None]


class DetectionRule(NamedTuple):
    """A rule for one format of a ``kind`` of data: its anchors and the parser they trigger."""

    kind: str
    anchors: Collection[str]
    parse: Parser


def scan_personal_data(docs: DataFrame) -> DataFrame:
    """Add ``personal_data`` (the spans detected in the full ``text``) and ``redacted_text``.

    Spans are ordered by ``KINDS``, then by start, and spans of the same kind never overlap. Rows
    are scanned without a shuffle, and duplicate rows and rows with a null id are preserved. Null
    and empty texts have no spans. Existing columns with either output name are overwritten.
    """
    scan = partial(find_personal_data, anchors=build_anchor_automaton())
    scanned_df = docs.withColumn("personal_data", scan_spans("text", scan))
    return scanned_df.withColumn("redacted_text", redact_spans("text", "personal_data"))


def find_personal_data(text: str, anchors: ahocorasick.Automaton) -> list[Span]:
    """Return the personal data spans in ``text``, in time linear in its length."""
    spans = []
    cursor_by_kind = dict.fromkeys(KINDS, 0)
    for last_index, (length, rule_indices) in anchors.iter(text):
        start = last_index + 1 - length
        for rule_index in rule_indices:
            kind, _, parse = _RULES[rule_index]
            floor = cursor_by_kind[kind]
            if start >= floor and (result := parse(text, start, last_index + 1, floor)):
                cursor_by_kind[kind] = result.end
                if result.valid:
                    spans.append(Span(kind, result.start, result.end))
    return sorted(spans, key=lambda span: (KINDS.index(span.kind), span.start))


def build_anchor_automaton() -> ahocorasick.Automaton:
    """Build an automaton mapping each anchor to its length and the indices of its rules."""
    rules_by_anchor = defaultdict(list)
    for rule_index, rule in enumerate(_RULES):
        for anchor in rule.anchors:
            rules_by_anchor[anchor].append(rule_index)
    automaton = ahocorasick.Automaton()
    for anchor, rule_indices in rules_by_anchor.items():
        automaton.add_word(anchor, (len(anchor), tuple(rule_indices)))
    automaton.make_automaton()
    return automaton


def _case_variants(*keywords: str) -> set[str]:
    return {
        variant
        for keyword in keywords
        for variant in (keyword, keyword.upper(), keyword.title(), keyword.capitalize())
    }


def _parse_email(
    text: str, start: int, end: int, floor: int, domain=_DOMAIN_PATTERN
) -> ParseResult | None:
    left = start
    while left > floor and text[left - 1] in _LOCAL_PART_CHARACTERS:
        left -= 1
    match = domain.match(text, end) if left < start else None
    return match and ParseResult(left, match.end())


def _parse_masked_email(
    text: str, start: int, end: int, floor: int
) -> ParseResult | None:
    return _parse_email(
        text,
        start - text.endswith(" ", floor, start),
        end,
        floor,
        _MASKED_DOMAIN_PATTERN,
    )


def _parse_ipv6(text: str, start: int, end: int, floor: int) -> ParseResult | None:
    left = start
    while left > max(floor, start - 4) and text[left - 1] in string.hexdigits:
        left -= 1
    match = _IPV6_PATTERN.match(text, left)
    return match and ParseResult(*match.span(), _is_ipv6(match[0]))


def _make_iban_parser(gap: str | None = None) -> Parser:
    """Create a parser for IBANs that start at the anchor, or follow it after a ``gap``."""
    gap_pattern = gap and re.compile(gap)

    def parse(text: str, start: int, end: int, floor: int) -> ParseResult | None:
        value_start = gap_pattern.match(text, end).end() if gap_pattern else start
        match = (
            None
            if text[start - 1 : start].isalnum()
            else _IBAN_PATTERN.match(text, value_start)
        )
        value = match and match[0]
        # Trailing uppercase words such as "BIC" match as extra groups, so trim until valid.
        while value and not _is_iban(value):
            value = value.rpartition(" ")[0]
        return ParseResult(value_start, value_start + len(value)) if value else None

    return parse


def _make_address_parser(prefix_regex: str, suffix_regex: str) -> Parser:
    """Create an address parser from regexes for the text before and after the street type."""
    prefix_pattern = re.compile(rf"(?<!\w)(?:{prefix_regex})\Z")
    suffix_pattern = re.compile(suffix_regex)

    def parse(text: str, start: int, end: int, floor: int) -> ParseResult | None:
        suffix_match = suffix_pattern.match(text, end)
        prefix_match = suffix_match and prefix_pattern.search(
            text, max(floor, start - _MAX_STREET_NAME_LENGTH), start
        )
        return prefix_match and ParseResult(prefix_match.start(), suffix_match.end())

    return parse


def _make_anchored_parser(value_regex: str, is_valid: Callable[[str], bool]) -> Parser:
    """Create a parser for values that start at the anchor."""
    pattern = re.compile(value_regex)

    def parse(text: str, start: int, end: int, floor: int) -> ParseResult | None:
        match = pattern.match(text, start)
        return match and ParseResult(*match.span(), is_valid(match[0]))

    return parse


def _make_keyword_parser(
    value_regex: str,
    is_valid: Callable[[str], bool] = bool,
    gap: str = _KEYWORD_SEPARATOR_PATTERN,
) -> Parser:
    """Create a parser for values after the anchor, which must not be a suffix of a longer word."""
    pattern = re.compile(rf"{gap}({value_regex})(?![0-9A-Za-z])")

    def parse(text: str, start: int, end: int, floor: int) -> ParseResult | None:
        inside_word = start > 0 and text[start - 1 : start + 1].isalpha()
        match = None if inside_word else pattern.match(text, end)
        return match and ParseResult(*match.span(1), is_valid(match[1]))

    return parse


def _extract_digits(value: str) -> list[int]:
    return [int(char) for char in value if char in string.digits]


def _is_ip(value: str) -> bool:
    octets = [octet.lstrip("0").zfill(3) for octet in value.split(".")]
    return len(octets) == 4 and all(
        len(octet) == 3 and octet <= "255" for octet in octets
    )


def _is_ipv6(value: str) -> bool:
    """Check for a valid IPv6 address with at least three groups and a decimal digit.

    Shorter addresses do not identify a personal device and resemble scope or slice syntax in code.
    """
    try:
        ipaddress.IPv6Address(value)
    except ValueError:
        return False
    return len(value.replace(":", " ").split()) >= 3 and bool(_extract_digits(value))


def _is_card(value: str) -> bool:
    digits = _extract_digits(value)
    luhn_sum = sum(digits[::-2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
    )
    return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone(value: str) -> bool:
    return 8 <= len(_extract_digits(value)) <= 15


def _is_iban(value: str) -> bool:
    compact = value.replace(" ", "")
    number = int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4]))
    expected_length = _IBAN_LENGTHS.get(compact[:2], len(compact))
    return 15 <= len(compact) == expected_length <= 34 and number % 97 == 1


_RULES = (
    DetectionRule("email", ["@"], _parse_email),
    # A run of digits that does not start an IP address is skipped in full.
    DetectionRule(
        "ip",
        string.digits,
        _make_anchored_parser(r"[0-9]++(?:(?:\.[0-9]++){3})?", _is_ip),
    ),
    DetectionRule(
        "card", string.digits, _make_anchored_parser(r"[0-9](?:[ -]?[0-9])++", _is_card)
    ),
    DetectionRule(
        "phone", ["+"], _make_anchored_parser(r"\+[0-9][ ().0-9-]+[0-9]", _is_phone)
    ),
    DetectionRule("masked_email", _case_variants("[at]", "(at)"), _parse_masked_email),
    DetectionRule("ipv6", [f":{char}" for char in string.hexdigits + ":"], _parse_ipv6),
    DetectionRule(
        "dialled",
        _case_variants("tel:", "tel.", "phone", "telephone", "mobile", "fax")
        | _case_variants("telefon", "téléphone", "teléfono"),
        _make_keyword_parser(r"\(?[0-9][ ().0-9-]{5,20}[0-9]", _is_phone),
    ),
    DetectionRule(
        "url_user",
        ["://"],
        _make_keyword_parser(r"[^\s/@?#]++(?=@[A-Za-z0-9\[])", gap=""),
    ),
    DetectionRule(
        "address",
        [f" {street_type}" for street_type in _STREET_TYPES],
        _make_address_parser(_HOUSE_AND_STREET_PATTERN, _UNIT_AND_CITY_PATTERN),
    ),
    DetectionRule(
        "address",
        [f" {street_type}" for street_type in _case_variants(*_FRENCH_STREET_TYPES)],
        _make_address_parser(
            "[0-9]{1,4}(?: bis| ter)?,?",
            _ROMANCE_NAME_PATTERN + _POSTCODE_AND_CITY_PATTERN,
        ),
    ),
    DetectionRule(
        "address",
        _SPANISH_STREET_TYPES,
        _make_address_parser(
            "", f"{_ROMANCE_NAME_PATTERN},?{_NUMBER_AND_CITY_PATTERN}"
        ),
    ),
    DetectionRule(
        "address",
        _case_variants(*_GERMAN_STREET_TYPES),
        _make_address_parser(
            f"(?!Der ){_CAPITALISED_WORD_PATTERN}(?:(?<=er) )?",
            _NUMBER_AND_CITY_PATTERN,
        ),
    ),
    DetectionRule(
        "address",
        ["PO Box", "P.O. Box", "Postfach"],
        _make_keyword_parser("[0-9]{1,6}"),
    ),
    DetectionRule(
        "iban", _case_variants("iban"), _make_iban_parser(_KEYWORD_SEPARATOR_PATTERN)
    ),
    DetectionRule(
        "iban",
        [code + digit for code in _IBAN_LENGTHS for digit in string.digits],
        _make_iban_parser(),
    ),
    DetectionRule(
        "ssn",
        _case_variants("ssn", "social security"),
        _make_keyword_parser(
            r"(?!000|666|9)[0-9]{3}[ -]?(?!00)[0-9]{2}[ -]?(?!0000)[0-9]{4}"
        ),
    ),
    DetectionRule(
        "passport",
        _case_variants("passport", "passeport", "pasaporte", "reisepass"),
        _make_keyword_parser(
            "[A-Z0-9]{8,9}", lambda value: len(_extract_digits(value)) >= 4
        ),
    ),
    DetectionRule(
        "account",
        _case_variants("account", "acct", "acct.", "routing"),
        _make_keyword_parser(r"[0-9](?:[ -]?[0-9]){7,16}"),
    ),
)
