"""Tests for extraction against a fake API. All responses and credentials are synthetic."""

import json
import re
import sys
from dataclasses import dataclass
from datetime import date
from io import BytesIO
from pathlib import Path
from unittest.mock import Mock
from urllib.error import HTTPError
from urllib.parse import unquote_plus
from urllib.request import Request

import pytest
from pyspark import cloudpickle

from tallyfold.config import DEFAULTS
from tallyfold.errors import ConfigError
from tallyfold.operators.extraction_modes import build_extraction_plans
from tallyfold.plans.ingestion.extraction import (
    api_bronze_extraction,
    resolve_entity_configs,
)
from tallyfold.sources.bronze import read_pages, read_snapshots
from tallyfold.sources.service import ApiResponse, ApiClient, send_over_http
from tests.support.tables import (
    make_attempt,
    company,
    member,
    collect_sorted_rows,
    make_sales_report,
)

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SETTINGS = DEFAULTS.override(
    fact_entities={},
    dimension_entities=[],
    report_datasets=["pl"],
    extraction={
        "Bill": {
            "mode": "transaction_date_window",
            "date_field": "TxnDate",
            "page_size": 2,
        },
        "Vendor": {"mode": "full_snapshot", "page_size": 2},
    },
)
REPORT = make_sales_report(("2020-01-15", "1"))


@dataclass(frozen=True)
class FakeApi:
    """Serve three records per entity. The "flaky" realm is rate limited after the first page."""

    def __call__(self, request: Request) -> ApiResponse:
        if request.data:
            token = {"access_token": "new", "refresh_token": "next", "expires_in": 3600}
            is_valid = request.data.endswith(b"refresh_token=first")
            return (
                ApiResponse(200, json.dumps(token).encode())
                if is_valid
                else ApiResponse(400, b"{}")
            )
        url = unquote_plus(request.full_url)
        if request.get_header("Authorization") != "Bearer new":
            return ApiResponse(401, b"")
        if url.endswith("/reports/pl?start_date=2020-01-01&end_date=2020-03-31"):
            return ApiResponse(200, REPORT.encode())
        entity, position = re.search(
            r"FROM (\w+).* STARTPOSITION (\d+) MAXRESULTS 2", url
        ).groups()
        if "/flaky/" in url and position != "1":
            return ApiResponse(429, b"slow down")
        records = [{"Id": str(n), "Name": f"Object {n}"} for n in (1, 2, 3)][
            int(position) - 1 :
        ][:2]
        return ApiResponse(
            200, json.dumps({"QueryResponse": {entity: records}}).encode()
        )


@pytest.fixture
def service(tmp_path) -> ApiClient:
    secrets = {
        "workspaces/CA": {"client_id": "made-up", "client_secret": "made-up"},
        "tokens/AA": {
            "realm_id": "steady",
            "access_token": "old",
            "refresh_token": "first",
        },
        "tokens/BB": {
            "realm_id": "flaky",
            "access_token": "old",
            "refresh_token": "first",
        },
        "tokens/CC": {
            "realm_id": "locked",
            "access_token": "old",
            "refresh_token": "void",
        },
    }
    for name, content in secrets.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / f"{name}.json").write_text(json.dumps(content))
    url = "https://books.invalid"
    return ApiClient(url, url, str(tmp_path), backoff_seconds=0, transport=FakeApi())


def test_pending_slices_are_extracted_to_bronze_and_logged(
    spark, make_tables, service, out_dir
):
    data_dir = make_tables(
        companies=[company(code) for code in ("AA", "BB", "CC", "DD", "EE")],
        contract_members=[
            member("workspace", "CA", code) for code in ("AA", "BB", "CC", "DD")
        ],
        load_log=[make_attempt(1, "success", 0, slice_start=date(2020, 1, 1))],
    )

    def run_extraction():
        date_range = date(2020, 1, 1), date(2020, 2, 10)
        return api_bronze_extraction(
            spark, data_dir, service, *date_range, out_dir, SETTINGS
        )

    first_run_df = run_extraction()
    assert collect_sorted_rows(
        first_run_df.filter("n_requests > 0"),
        "company",
        "dataset",
        "error",
        "row_count",
    ) == [
        ("AA", "Bill", None, 3),
        ("AA", "Vendor", None, 3),
        ("AA", "pl", None, None),
        ("BB", "Bill", "rate limited", 2),
        ("BB", "Bill", "rate limited", 2),
        ("BB", "Vendor", "rate limited", 2),
        ("BB", "pl", None, None),
    ]
    assert dict(
        collect_sorted_rows(first_run_df.filter("n_requests = 0"), "company", "error")
    ) == {
        "CC": "token refused",
        "DD": "no credentials",
        "EE": "not in exactly one workspace",
    }
    token = json.loads(Path(service.secrets_dir, "tokens/AA.json").read_text())
    assert token["refresh_token"] == "next"
    report_path = Path(
        out_dir, "bronze/reports/pl/company=AA/year=2020/month=01/raw.json"
    )
    assert report_path.read_text() == REPORT
    assert (
        read_pages(spark, f"{out_dir}/bronze/pages").filter("company = 'AA'").count()
        == 2
    )
    snapshots_df = read_snapshots(spark, f"{out_dir}/bronze/snapshots")
    assert collect_sorted_rows(snapshots_df, "company", "name") == [
        ("AA", f"Object {n}") for n in (1, 2, 3)
    ]

    assert collect_sorted_rows(run_extraction()) == collect_sorted_rows(
        first_run_df.filter("status = 'failure'")
    )


@pytest.mark.parametrize(
    ("statuses", "final"),
    [([429, None, 503, 200], 200), ([401, 200], 401), ([500] * 4 + [200], 500)],
)
def test_retries_only_transient_errors_up_to_retry_limit(statuses, final):
    responses = (ApiResponse(status, b"") for status in statuses)
    client = ApiClient(
        "", "", "", backoff_seconds=0, transport=lambda _: next(responses)
    )
    assert client.ask(Request("https://books.invalid")).status == final


@pytest.mark.parametrize(
    "rule",
    [
        {},
        {"mode": "sometimes"},
        {"mode": "updated_since_window"},
        {"mode": "full_snapshot", "page_size": 0},
    ],
)
def test_rejects_invalid_extraction_rule(rule):
    with pytest.raises(ConfigError, match="Bill"):
        build_extraction_plans({"Bill": rule})


@pytest.mark.parametrize(
    ("failure", "answer"),
    [
        (
            HTTPError("", 429, "", None, BytesIO(b"slow down")),
            ApiResponse(429, b"slow down"),
        ),
        (TimeoutError(), ApiResponse(None, None)),
    ],
)
def test_http_errors_are_converted_to_api_responses(monkeypatch, failure, answer):
    monkeypatch.setattr("tallyfold.sources.service.urlopen", Mock(side_effect=failure))
    assert send_over_http(Request("https://books.invalid")) == answer


def test_entity_configs_cover_all_required_entities():
    entity_configs = resolve_entity_configs(DEFAULTS)
    assert entity_configs.keys() == {
        *DEFAULTS.fact_entities,
        *DEFAULTS.dimension_entities,
        "Payment",
    }
    assert entity_configs["Bill"] == DEFAULTS.extraction["Bill"]
