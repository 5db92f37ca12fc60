"""Reference implementations of the jobs in plain DuckDB SQL.

The statements are in the ``sql`` directories next to the jobs, one file per job or shared view.
They favour clear correctness over performance, share no logic with the jobs, and provide the
expected results for tests. A file can select from another by name.
"""

import re
from functools import cache
from pathlib import Path

# Macros that statements can apply to a column or a non-nested function call.
_SQL_MACROS = {
    "valid_date": r"""(CASE WHEN regexp_full_match($0, '(?s) *\d{4}(-\d\d?(-\d\d?([ T].*)?)?)? *')
        THEN try(make_date(
            nullif(regexp_extract_all($0, '\d+')[1]::INT, 0),
            coalesce(regexp_extract_all($0, '\d+')[2]::INT, 1),
            coalesce(regexp_extract_all($0, '\d+')[3]::INT, 1))) END)""",
    "valid_amount": r"""(CASE WHEN regexp_full_match($0, ' *[+-]?(\d+\.?\d*|\.\d+) *')
        THEN try_cast(trim($0) AS DECIMAL(18,2)) END)""",
    "fiscal_year_of": "(year($0) + (month($0) >= 11)::INT)::INT",
    "month_of": "strftime($0, '%Y-%m')",
    "utc_day": "timezone('UTC', $0)::DATE",
    "total": "coalesce(sum($0), 0)::DECIMAL(28,2)",
    "is_filled": """coalesce(($0)::VARCHAR NOT IN ('null', '""', '0', 'false', '[]', '{}'),
        false)""",
    "json_text": "(CASE WHEN json_type($0) = 'VARCHAR' THEN ($0) ->> '$' END)",
}
_MACRO_CALL_PATTERN = re.compile(
    rf"\b({'|'.join(_SQL_MACROS)})\(((?:[^()]|\([^()]*\))*)\)"
)
_TABLE_REF_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


def list_spec_names() -> list[str]:
    """Return the sorted names of the jobs and shared views that have a SQL spec."""
    return sorted(_load_statements())


def build_sql_spec(name: str) -> str:
    """Build a job's query with its dependencies as CTEs. Input tables must exist as named views."""
    views: dict[str, str] = {}

    def resolve_view(view: str) -> None:
        for dependency in _TABLE_REF_PATTERN.findall(_load_statements()[view]):
            if dependency in _load_statements() and dependency not in views:
                resolve_view(dependency)
        views[view] = _MACRO_CALL_PATTERN.sub(_expand_macro, _load_statements()[view])

    resolve_view(name)
    ctes = ",\n".join(
        f"{view} AS MATERIALIZED (\n{sql})" for view, sql in views.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _expand_macro(call: re.Match) -> str:
    return _SQL_MACROS[call[1]].replace(
        "$0", _MACRO_CALL_PATTERN.sub(_expand_macro, call[2])
    )


@cache
def _load_statements() -> dict[str, str]:
    files = Path(__file__).parent.glob("**/sql/*.sql")
    return {file.stem: file.read_text(encoding="utf-8") for file in files}
