"""Detect secrets in documents: known formats and hard-to-guess credential values.

Fixed patterns match formats that are always reported. Looser context patterns match any value in
a credential position, and its guess cost then distinguishes real credentials from placeholders.
"""

import re
from collections.abc import Iterator, Sequence
from functools import partial

from pyspark.sql import DataFrame

from tallyfold.llm.guess_cost import COMMON_WORDS, GuessModel
from tallyfold.llm.spans import Span, redact_spans, scan_spans

# Formats reported regardless of guess cost, as kind -> (pattern, minimum value length).
_SECRET_PATTERNS = {
    "assign": (
        re.compile(
            r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?"""
            r"(?P<value>[A-Za-z0-9+/_.=-]+)",
            re.IGNORECASE | re.ASCII,
        ),
        8,
    ),
    "access": (re.compile(r"(?P<value>AKIA[A-Z0-9]+)"), 16),
    "hex": (re.compile(r"(?P<value>[0-9a-f]{32,})"), 32),
}
BASE_KINDS = tuple(_SECRET_PATTERNS)
KINDS = (*BASE_KINDS, "credential", "weak_credential")

_SECRET_NAME_PATTERN = r"(?:pass(?:word|wd|phrase|code)?|pwd|secret|token|(?:api|access|secret|private)[_-]?key)"
# "Password" and "is" in German, French and Spanish.
_PASSWORD_TRANSLATIONS = {
    "passwort": "ist",
    "kennwort": "ist",
    "mot de passe": "est",
    "contraseña": "es",
}
_QUOTED_PATTERN = r"""(?:"([^"\s]+)"|'([^'\s]+)')"""
_UNQUOTED_PATTERN = r"""[^\s"'`,;&]*[^\s"'`,;&.)]"""
# Only ``bare`` values, which are not delimited from the surrounding text, may be prose or code.
_VALUE_PATTERN = rf"(?:{_QUOTED_PATTERN}|(?P<bare>{_UNQUOTED_PATTERN}))"
# Credential contexts, matched against lowercased text. The matching group captures the value.
_CONTEXT_PATTERNS = tuple(
    map(
        re.compile,
        (
            rf"""{_SECRET_NAME_PATTERN}(?:["']?[ \t]*+(?:=>|:=|[:=])[ \t]*+| (?:is|was):? ){_VALUE_PATTERN}""",
            rf"--{_SECRET_NAME_PATTERN} {_VALUE_PATTERN}",
            r"authorization: *(?:bearer|basic) +([a-z0-9+/_.=~-]+)",
            r"://[^\s/:@]*+:([^\s/@]++)@",
            rf"[?&](?:[a-z]{{1,20}}[_-]?)?{_SECRET_NAME_PATTERN}=({_UNQUOTED_PATTERN})",
            rf"<(?:[a-z]{{1,20}}[:_-]?)?{_SECRET_NAME_PATTERN}>([^\s<]++)</",
            rf"\.set_?{_SECRET_NAME_PATTERN}\({_QUOTED_PATTERN}",
            rf"identified by {_QUOTED_PATTERN}",
            rf"with password {_QUOTED_PATTERN}",
            rf"""curl (?:\S++ ){{0,8}}(?:-u|--user) ["']?[^\s:]++:(?:{_QUOTED_PATTERN}|({_UNQUOTED_PATTERN}))""",
            *(
                rf"{name}(?: ?[:=] *+| {verb}:? ){_VALUE_PATTERN}"
                for name, verb in _PASSWORD_TRANSLATIONS.items()
            ),
        ),
    )
)
# Variables and template fields, which are treated as placeholders in every context.
_PLACEHOLDER_PATTERN = re.compile(
    r"\$\{.*\}|\$\(.*\)|\$[A-Z_]+|\{\{.*\}\}|<%.*%>|\{%.*%\}|[<{%]+[A-Za-z_.-]*[0-9]{0,2}[>}%]+"
)
# Prose, templates and code that refer to a credential without containing one.
_NON_SECRET_PATTERN = re.compile(
    r"(?:[A-Z]?[^\W\d_A-Z]{1,15}|[A-Z]{1,15})[!?:]*|\$[{(].*|\$[A-Z_]+|[<{%].*[>}%]"
    r"|[a-z_.]+[(\[].*"
)


def scan_secrets(
    docs: DataFrame,
    min_cost: float = 4.0,
    strong_cost: float = 10.0,
    words: Sequence[str] = COMMON_WORDS,
) -> DataFrame:
    """Add ``secrets`` (the spans detected in the full ``text``) and ``redacted_text``.

    Spans are ordered by start, then by ``KINDS``; their ``score`` is the value's guess cost. Rows
    are scanned without a shuffle, and duplicate rows and rows with a null id are preserved. Null
    and empty texts have no spans. Existing columns with either output name are overwritten.

    Args:
        min_cost: Values in a credential context that take fewer than ``10**min_cost`` guesses are
            treated as placeholders, such as ``changeme`` or ``xxxxxxxx``.
        strong_cost: Minimum cost for a ``credential``; lower costs yield a ``weak_credential``.
        words: The attacker's dictionary, most likely words first.
    """
    scan = partial(find_secrets, model=GuessModel(words), costs=(min_cost, strong_cost))
    scanned_df = docs.withColumn("secrets", scan_spans("text", scan))
    return scanned_df.withColumn("redacted_text", redact_spans("text", "secrets"))


def find_secrets(
    text: str, model: GuessModel, costs: tuple[float, float]
) -> list[Span]:
    """Return the secret spans in ``text``. See ``scan_secrets`` for details."""
    min_cost, strong_cost = costs
    spans = [
        Span(kind, *match.span(), model.cost(match["value"]))
        for kind, (pattern, min_length) in _SECRET_PATTERNS.items()
        for match in pattern.finditer(text)
        if len(match["value"]) >= min_length
    ]
    for start, end in set(_find_context_values(text)):
        if (cost := model.cost(text[start:end])) >= min_cost:
            kind = "credential" if cost >= strong_cost else "weak_credential"
            spans.append(Span(kind, start, end, cost))
    return sorted(
        spans, key=lambda span: (span.start, KINDS.index(span.kind), span.end)
    )


def _find_context_values(text: str) -> Iterator[tuple[int, int]]:
    # The dotted capital I is the only letter that grows when lowercased, which would shift offsets.
    lowered = text.replace("İ", "i").lower()
    for pattern in _CONTEXT_PATTERNS:
        for match in pattern.finditer(lowered):
            start, end = match.span(match.lastindex)
            exclusion_pattern = (
                _NON_SECRET_PATTERN
                if match.lastgroup == "bare"
                else _PLACEHOLDER_PATTERN
            )
            if not exclusion_pattern.fullmatch(text, start, end):
                yield start, end
