"""Tests for secret and PII scanning. All credentials, names and numbers are synthetic."""

import random
import re
from math import isclose, log10

import pytest

from tallyfold.llm.guess_cost import MAX_COST, GuessModel, character_cost
from tallyfold.llm.personal_data import (
    BASE_KINDS,
    build_anchor_automaton,
    find_personal_data,
    scan_personal_data,
)
from tallyfold.llm.secret_scan import find_secrets, scan_secrets
from tests.llm.support import collect_sorted_by_id, documents


def is_luhn_valid(digits: str) -> bool:
    doubled = "".join(
        str(int(digit) * (1 + i % 2)) for i, digit in enumerate(digits[::-1])
    )
    return sum(map(int, doubled)) % 10 == 0


REFERENCE_RULES = {
    "email": (
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        lambda value, digits: True,
    ),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value, digits: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value, digits: 16 <= len(digits) <= 19 and is_luhn_valid(digits),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda value, digits: 8 <= len(digits) <= 15),
}


def plain_personal_data(text: str) -> list[tuple[str, int, int]]:
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]


def test_anchor_expansion_matches_full_text_regex_search():
    rng = random.Random(0)
    anchors = build_anchor_automaton()
    seen_kinds = set()
    fragments = [
        *"@@..+- (é😀a0149",
        "255.",
        "256",
        "1.",
        "0001.",
        "x.org",
        "4111 1111 1111 1111",
    ]
    for _ in range(8000):
        text = "".join(rng.choices(fragments, k=rng.randrange(40)))
        actual = [
            span[:3]
            for span in find_personal_data(text, anchors)
            if span.kind in BASE_KINDS
        ]
        assert actual == plain_personal_data(text), text
        seen_kinds.update(kind for kind, _, _ in actual)
    assert seen_kinds == set(BASE_KINDS)


@pytest.mark.parametrize(
    ("text", "kind", "value"),
    [
        (
            "ask j.doe [at] example [dot] org.",
            "masked_email",
            "j.doe [at] example [dot] org",
        ),
        ("Phone: (555) 010-4477.", "dialled", "(555) 010-4477"),
        ("ftp://jo:pw@host/x", "url_user", "jo:pw"),
        ("at 12 Old Mill Road, Apt 4 since", "address", "12 Old Mill Road, Apt 4"),
        ("IBAN: DE89 3704 0044 0532 0130 00 ok", "iban", "DE89 3704 0044 0532 0130 00"),
        ("IBAN BE68 5390 0754 7034 BIC ABCD", "iban", "BE68 5390 0754 7034"),
        ("pay DE89370400440532013000 now", "iban", "DE89370400440532013000"),
        (
            "iban GR16 0110 1250 0000 0001 2300 695",
            "iban",
            "GR16 0110 1250 0000 0001 2300 695",
        ),
        ("from 2001:db8::8a2e:370:7334.", "ipv6", "2001:db8::8a2e:370:7334"),
        ("host:2001:DB8:0:0:0:0:2:1: down", "ipv6", "2001:DB8:0:0:0:0:2:1"),
        (
            "in der Lindenstraße 12a, 10115 Berlin",
            "address",
            "Lindenstraße 12a, 10115 Berlin",
        ),
        ("an der Kieler Straße 3 in", "address", "Kieler Straße 3"),
        (
            "au 12, rue de l'Église, 75002 Paris",
            "address",
            "12, rue de l'Église, 75002 Paris",
        ),
        ("en Calle de la Luna, 5 hoy", "address", "Calle de la Luna, 5"),
        ("P.O. Box 417.", "address", "417"),
        ("Passport no. C01X00T47", "passport", "C01X00T47"),
        (
            "at 12:30:45, std::add, a[1::2], 00:1a:2b:3c:4d:5e, XDE89370400440532013000",
            None,
            None,
        ),
        (
            "auf Platz 3, weg 4, we rue It, passport REQUIRED, DE89 3704 0044 0532",
            None,
            None,
        ),
        ("SSN 123-45-6789", "ssn", "123-45-6789"),
        ("account no. 0012-345678,", "account", "0012-345678"),
        ("IBAN DE88 3704 0044 0532 0130 00, SSN 000-45-6789", None, None),
        (
            "my account is old, saxophone 12345678, 3 Big Streets, http://x.org/a@b",
            None,
            None,
        ),
    ],
)
def test_context_cues_detect_only_valid_pii(text, kind, value):
    actual = [
        (s.kind, text[s.start : s.end])
        for s in find_personal_data(text, build_anchor_automaton())
    ]
    assert actual == ([(kind, value)] if kind else [])


@pytest.mark.parametrize(
    ("value", "patterns"),
    [
        ("P@ssw0rd1987", ["word", "date"]),
        ("asdfghjk!", ["walk", "brute_force"]),
        ("xK9xK9xK9dragon", ["repeat", "word"]),
        ("q7#Vm24.12.1999", ["brute_force", "date"]),
        ("", []),
    ],
)
def test_guess_model_segments_values_by_pattern(value, patterns):
    assert [segment.pattern for segment in GuessModel().segments(value)] == patterns


@pytest.mark.parametrize(
    "piece", ["1:", "::", "DE89 ", "Aweg ", "Calle A", "1 rue ", "<a", "curl "]
)
def test_anchor_only_text_produces_no_spans(piece):
    text = piece * 20_000 + "z"
    spans = find_personal_data(text, build_anchor_automaton()) + find_secrets(
        text, GuessModel(), (4, 10)
    )
    assert spans == []


@pytest.mark.parametrize(
    "context",
    [
        "pg://app:{}@db",
        "https://host/login?user=a&pwd={}&next=1",
        "IDENTIFIED BY '{}'",
        'pwd = "{}"',
        "<password>{}</password>",
        "curl -u 'bob:{}' host",
    ],
)
def test_delimited_values_are_classified_by_guess_cost(context):
    def detect_secrets(value: str) -> list[str]:
        text = context.format(value)
        return [
            text[span.start : span.end]
            for span in find_secrets(text, GuessModel(), (4, 10))
        ]

    # Synthetic test credentials.
    for value in ("qhzvkxwpmdrt", "XKQZVBNMRTWP", "k(9Xz!2LqT7#", "{9Xz!2LqT7#}"):
        assert detect_secrets(value) == [value]
    for placeholder in ("changeme", "xxxxxxxx", "${DB_PWD}", "{{db.pwd}}", "%DB_PWD%"):
        assert detect_secrets(placeholder) == []


def test_guess_model_scores_very_long_values():
    random_hex = random.Random(0).randbytes(2_000_000).hex()
    assert (
        GuessModel().cost("0" * 4_000_000)
        < 10
        < GuessModel().cost(random_hex)
        == MAX_COST
    )


def test_segmentation_minimizes_guess_cost():
    rng, model = random.Random(0), GuessModel()

    def find_min_cost(value: str, start: int, matches: list) -> float:
        candidates = [
            (match.end, match.cost) for match in matches if match.start == start
        ]
        for end in range(start + 1, len(value) + 1):
            candidates.append((end, sum(map(character_cost, value[start:end]))))
        total_costs = (
            cost + log10(2) + find_min_cost(value, end, matches)
            for end, cost in candidates
        )
        return min(total_costs, default=-log10(2))

    for _ in range(100):
        value = "".join(
            rng.choices(["My", "key", "1999", "qwe", "aa", "#", "7", "Z"], k=5)
        )[:10]
        assert isclose(
            model.cost(value), find_min_cost(value, 0, list(model.matches(value)))
        ), value


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ('😀 API_KEY": "changeme"', [("assign", 'API_KEY": "changeme')]),
        ("token=short AKIA123 " + "a" * 31, []),
        (
            "AKIAEXAMPLE12345 x" + "0f" * 16,
            [("access", "AKIAEXAMPLE12345"), ("hex", "0f" * 16)],
        ),
        ("İ db_pwd => 'v9#Lq!2zT&x'", [("credential", "v9#Lq!2zT&x")]),
        ("my password is Summer2019!", [("weak_credential", "Summer2019!")]),
        ("pg://app:k3Jx9vQ2mZ@db", [("credential", "k3Jx9vQ2mZ")]),
        ("<dbPassword>v9#Lq!2zTx</dbPassword>", [("credential", "v9#Lq!2zTx")]),
        ("curl -s -u 'bob:v9#Lq!2zTx' host", [("credential", "v9#Lq!2zTx")]),
        (
            "CREATE USER a IDENTIFIED BY 'Summer2019!'",
            [("weak_credential", "Summer2019!")],
        ),
        ('user.setPassword("v9#Lq!2zTx")', [("credential", "v9#Lq!2zTx")]),
        ("Le mot de passe est v9#Lq!2zTx.", [("credential", "v9#Lq!2zTx")]),
        (
            "Das Passwort ist falsch. <token>${KEY}</token> a.setToken(t2) run -u 1000:73914",
            [],
        ),
        (
            "the password is incorrect. pwd=${DB_PWD} pwd: xxxxxxxx pwd = os.getenv(name)",
            [],
        ),
    ],
)
def test_detects_secrets_by_pattern_and_guess_cost(text, expected):
    spans = find_secrets(text, GuessModel(), (4.0, 10.0))
    assert [(span.kind, text[span.start : span.end]) for span in spans] == expected


@pytest.mark.parametrize(
    ("scan", "finding", "mark"),
    [
        (scan_secrets, "token=Zx81kQp0w", "<ASSIGN>"),
        (scan_personal_data, "jo@example.org", "<EMAIL>"),
    ],
)
def test_scans_and_redacts_every_row_without_truncation(spark, scan, finding, mark):
    long_text = "é" + "z" * 1_000_000
    texts = [
        *enumerate([None, "", f"{long_text} {finding} !", finding]),
        (3, finding),
        (None, "x"),
    ]
    rows = collect_sorted_by_id(
        scan(documents(spark, texts).withColumnRenamed("kept", "redacted_text"))
    )
    assert [row["redacted_text"] for row in rows] == [
        None,
        "",
        f"{long_text} {mark} !",
        mark,
        mark,
        "x",
    ]
    assert rows[0]["spans"] == "extra"
    assert collect_sorted_by_id(scan(documents(spark, []))) == []
