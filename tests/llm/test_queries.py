"""Test query digests of the sample documents against SQL and pure-Python references."""

import hashlib
import re
import zlib
from itertools import accumulate

import numpy as np
import pytest

from tallyfold.llm import queries
from tallyfold.llm.corpus import SCHEMAS, read_corpus
from tallyfold.sql_specs import build_sql_spec
from tests.llm.support import collect_sorted_by_id
from tests.llm.test_scanners import plain_personal_data
from tests.llm.test_tokens import reference_token_ids
from tests.support.comparison import assert_same_rows, run_duckdb_query

# Secret type -> (regex, capture group to check, minimum length of that group).
SECRET_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 16),
    "hex": ("[0-9a-f]+", 0, 32),
}


def plain_secrets(text: str) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in SECRET_RULES.items()
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture
def texts(spark, given_tables) -> list[str]:
    return [
        row["text"] or ""
        for row in collect_sorted_by_id(read_corpus(spark, given_tables, "documents"))
    ]


@pytest.mark.parametrize(
    "query", [queries.benchmark_contamination, queries.shingle_similarity_groups]
)
def test_query_matches_sql_spec(spark, given_tables, query):
    expected = run_duckdb_query(given_tables, build_sql_spec(query.__name__), SCHEMAS)
    assert_same_rows(
        query(spark, given_tables).select(*expected.column_names).toArrow(), expected
    )


@pytest.mark.parametrize(
    ("query", "plain_scan"),
    [
        (queries.secret_findings, plain_secrets),
        (queries.personal_data_findings, plain_personal_data),
    ],
)
def test_fixed_pattern_counts_and_digests_match_reference_scanner(
    spark, given_tables, texts, query, plain_scan
):
    for row, spans in zip(
        collect_sorted_by_id(query(spark, given_tables)),
        map(plain_scan, texts),
        strict=True,
    ):
        expected_spans = [f"{kind}:{start}:{end}" for kind, start, end in spans]
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        )
        assert set(expected_spans) <= set(row["spans"].split(",")) and bool(
            expected_spans
        ) == bool(row["spans"])
        counts = {name[2:]: n for name, n in row.items() if name.startswith("n_")}
        assert counts == {
            kind: sum(span[0] == kind for span in spans) for kind in counts
        }


def test_stored_token_ids_match_reference_tokenizer(spark, given_tables, texts):
    encoded = [np.array([*ids, 1], "<u4") for ids in reference_token_ids(texts)]
    offsets = accumulate(map(len, encoded), initial=0)
    rows = collect_sorted_by_id(queries.token_store_round_trip(spark, given_tables))
    assert [(row["start"], row["n_tokens"], row["ids_crc32"]) for row in rows] == [
        (offset, len(ids), zlib.crc32(ids)) for offset, ids in zip(offsets, encoded)
    ]
