"""Estimate password strength as the minimum number of guesses a pattern-aware attacker needs.

A value is segmented into words, dates, repeats, keyboard walks and brute-force spans. Costs are
log10 guess counts, so they are additive and the minimum-cost segmentation is a shortest path. Based
on Wheeler, "Low-budget password strength estimation" (2016).
"""

import re
import string
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from itertools import chain
from math import log10
from typing import NamedTuple

# Common words in passwords and placeholders, most likely first.
COMMON_WORDS = """
    password your my the here example test secret key token api pass admin changeme change me
    default null none true false todo dummy sample placeholder redacted hidden required optional
    string value user name root login welcome letmein master hello love iloveyou access guest demo
    new old foo bar dragon monkey shadow sunshine princess football baseball soccer hockey
    superman batman starwars trustno freedom whatever computer internet server database system
    summer winter spring autumn january february march april may june july august september
    october november december monday friday sunday michael jennifer jordan thomas robert daniel
    jessica charlie andrew hunter ranger tiger horse correct battery staple orange purple silver
    golden black green blue red apple cheese coffee cookie flower money angel happy lucky magic
""".split()

# US keyboard rows as (unshifted keys, shifted keys, horizontal offset in key widths).
_KEYBOARD_ROWS = (
    ("`1234567890-=", "~!@#$%^&*()_+", 0.0),
    ("qwertyuiop[]\\", "QWERTYUIOP{}|", 1.5),
    ("asdfghjkl;'", 'ASDFGHJKL:"', 1.75),
    ("zxcvbnm,./", "ZXCVBNM<>?", 2.25),
)
_KEY_POSITIONS = {
    key: (row, indent + column)
    for row, (*layers, indent) in enumerate(_KEYBOARD_ROWS)
    for layer in layers
    for column, key in enumerate(layer)
}

# Normalize case and leetspeak substitutions. "1" can mean "i" or "l", so all three map to "i".
_LEET_TRANSLATION = str.maketrans(
    string.ascii_uppercase + "4@31!0$57lL", string.ascii_lowercase + "aaeiiosstii"
)
_CHARACTER_CLASSES = (
    string.digits,
    string.ascii_lowercase,
    string.ascii_uppercase,
    " _-.",
)
_N_OTHER_SYMBOLS = 33

_DAY = "(?:0?[1-9]|[12][0-9]|3[01])"
_MONTH = "(?:0?[1-9]|1[0-2])"
_YEAR = "(?:19|20)?[0-9]{2}"
_DATE_PATTERN = re.compile(
    rf"{_YEAR}([-/._]?){_MONTH}\1{_DAY}|{_DAY}([-/._]?){_MONTH}\2{_YEAR}"
    rf"|{_MONTH}([-/._]?){_DAY}\3{_YEAR}"
)
_FULL_YEAR_PATTERN = re.compile("(?:19|20)[0-9]{2}")
_N_LIKELY_YEARS = 100
_REPEAT_PATTERN = re.compile(r"(.{1,32}?)\1++", re.DOTALL)

# Per-segment penalty for guessing which pattern comes next.
_SEGMENT_COST = log10(2)

# Real passwords fit in one chunk, and costs above the cap are not worth distinguishing. Both limits
# keep large blobs cheap to score.
_CHUNK_LENGTH = 256
MAX_COST = 300.0


class Segment(NamedTuple):
    """A span ``[start, end)`` that matches one pattern and takes ``10**cost`` guesses."""

    pattern: str
    start: int
    end: int
    cost: float


class GuessModel:
    """Guess-count estimator for an attacker who tries the dictionary ``words`` in order."""

    def __init__(self, words: Sequence[str] = COMMON_WORDS):
        self._words: dict[str, tuple[int, str]] = {}
        for rank, word in enumerate(words, start=2):
            self._words.setdefault(
                word.translate(_LEET_TRANSLATION), (rank, word.lower())
            )
        self._beginnings = {
            word[:n] for word in self._words for n in range(1, len(word) + 1)
        }

    def cost(self, value: str) -> float:
        """Return the log10 guess count for ``value``, clamped to ``[0, MAX_COST]``.

        Long values are scored in chunks, and identical chunks count as a repeat.
        """
        offsets = range(0, len(value), _CHUNK_LENGTH)
        total = -_SEGMENT_COST
        for chunk, count in Counter(
            value[i : i + _CHUNK_LENGTH] for i in offsets
        ).items():
            segments = self.segments(chunk)
            total += sum(segment.cost + _SEGMENT_COST for segment in segments) + log10(
                count
            )
            if total >= MAX_COST:
                return MAX_COST
        return max(total, 0.0)

    def segments(self, value: str) -> list[Segment]:
        """Return the minimum-cost segmentation of ``value``, in time linear in its length."""
        matches_by_end = defaultdict(list)
        for match in self.matches(value):
            matches_by_end[match.end].append(match)

        min_costs, backpointers = [0.0], [None]
        # At each position, extend the current brute-force span or start a new one if cheaper.
        brute_force = Segment("brute_force", 0, 0, 0.0)
        for end, char in enumerate(value, start=1):
            if min_costs[end - 1] < min_costs[brute_force.start] + brute_force.cost:
                brute_force = Segment("brute_force", end - 1, end - 1, 0.0)
            brute_force = brute_force._replace(
                end=end, cost=brute_force.cost + character_cost(char)
            )
            best = min(
                [brute_force, *matches_by_end[end]],
                key=lambda s: min_costs[s.start] + s.cost,
            )
            min_costs.append(min_costs[best.start] + best.cost + _SEGMENT_COST)
            backpointers.append(best)

        path, end = [], len(value)
        while end:
            path.append(backpointers[end])
            end = backpointers[end].start
        return path[::-1]

    def matches(self, value: str) -> Iterator[Segment]:
        """Return all word, date, repeat and sequence matches in ``value``."""
        return chain(
            self._word_matches(value),
            _find_date_segments(value),
            self._repeats(value),
            _find_sequence_segments(value),
        )

    def _word_matches(self, value: str) -> Iterator[Segment]:
        normalized = value.translate(_LEET_TRANSLATION)
        for start in range(len(value)):
            end = start + 1
            while end <= len(value) and normalized[start:end] in self._beginnings:
                if entry := self._words.get(normalized[start:end]):
                    rank, word = entry
                    cost = log10(rank) + _variation_cost(value[start:end], word)
                    yield Segment("word", start, end, cost)
                end += 1

    def _repeats(self, value: str) -> Iterator[Segment]:
        for match in _REPEAT_PATTERN.finditer(value):
            n_repeats = len(match[0]) // len(match[1])
            yield Segment(
                "repeat", *match.span(), self.cost(match[1]) + log10(n_repeats)
            )


def character_cost(char: str) -> float:
    """Return the cost of brute-forcing ``char``: log10 of the size of its character class."""
    return log10(
        next(
            (len(charset) for charset in _CHARACTER_CLASSES if char in charset),
            _N_OTHER_SYMBOLS,
        )
    )


def _variation_cost(variant: str, word: str) -> float:
    """Return the extra cost of the leetspeak and capitalization in a ``variant`` of ``word``.

    Each substitution or uppercase letter doubles the guess count, except that all caps or a single
    leading capital doubles it only once.
    """
    n_substitutions = sum(a != b for a, b in zip(variant.lower(), word))
    n_uppercase = sum(map(str.isupper, variant))
    if variant.isupper() or variant[1:].islower():
        n_uppercase = min(n_uppercase, 1)
    return (n_substitutions + n_uppercase) * log10(2)


def _find_date_segments(value: str) -> Iterator[Segment]:
    for start, char in enumerate(value):
        if char not in string.digits:
            continue
        if _FULL_YEAR_PATTERN.match(value, start):
            yield Segment("date", start, start + 4, log10(_N_LIKELY_YEARS))
        for end in range(start + 6, min(start + 10, len(value)) + 1):
            if _DATE_PATTERN.fullmatch(value, start, end):
                separator_choices = 1 if value[start:end].isdigit() else 4
                yield Segment(
                    "date", start, end, log10(365 * _N_LIKELY_YEARS * separator_choices)
                )


def _find_sequence_segments(value: str) -> Iterator[Segment]:
    """Yield keyboard walks and alphanumeric sequences. Each change of direction adds cost."""
    pairs = list(zip(value, value[1:]))
    for step_fn, n_directions in ((_keyboard_step, 6), (_alphabet_step, 2)):
        steps = [step_fn(*pair) for pair in pairs]
        start = turns = 0
        for index, step in enumerate(steps):
            if step is None:
                start, turns = index + 1, 0
                continue
            turns += index == start or step != steps[index - 1]
            if index > start:
                cost = character_cost(value[start]) + log10(index + 2 - start)
                yield Segment(
                    "walk", start, index + 2, cost + turns * log10(n_directions)
                )


def _keyboard_step(first: str, second: str) -> tuple[int, bool] | None:
    if first not in _KEY_POSITIONS or second not in _KEY_POSITIONS:
        return None
    dy, dx = (b - a for a, b in zip(_KEY_POSITIONS[first], _KEY_POSITIONS[second]))
    return (dy, dx > 0) if (dy or dx) and max(abs(dy), abs(dx)) <= 1 else None


def _alphabet_step(first: str, second: str) -> int | None:
    step = ord(second) - ord(first)
    return step if abs(step) == 1 and (first + second).isalnum() else None
