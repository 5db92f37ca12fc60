"""Fetch data from the accounting service's HTTP API in parallel Spark tasks.

Secrets are stored in an access-controlled directory that tasks read directly, so they never
appear in a DataFrame, a shuffle or a log:

- ``workspaces/<workspace>.json`` has ``client_id`` and ``client_secret``;
- ``tokens/<company>.json`` has ``realm_id``, ``access_token``, ``refresh_token``, ``expires_at``.
"""

import base64
import json
import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from http import HTTPStatus
from http.client import HTTPException
from itertools import count
from typing import Any, NamedTuple
from urllib.error import HTTPError
from urllib.parse import urlencode
from urllib.request import Request, urlopen

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyfold.errors import ConfigError
from tallyfold.functions.paths import folder_name
from tallyfold.sources.files import SharedFolder, repartition_work_items
from tallyfold.storage import qualify_path
from tallyfold.workspace import materialize

_REQUESTS_PER_TASK = 200
_TIMEOUT_SECONDS = 120

# Refresh tokens that expire within this margin, which must cover one full extraction.
_TOKEN_MARGIN_SECONDS = 45 * 60

_RESPONSE_SCHEMA = "page_no int, started_at timestamp, fetched_at timestamp, http_status int, payload binary"

_Record = dict[str, Any]


class ApiResponse(NamedTuple):
    """HTTP status and body. Both are None if no response was received."""

    status: int | None
    body: bytes | None


def send_over_http(request: Request) -> ApiResponse:
    """Send one request, returning HTTP and network errors as responses instead of raising."""
    try:
        with urlopen(request, timeout=_TIMEOUT_SECONDS) as response:
            return ApiResponse(response.status, response.read())
    except HTTPError as error:
        return ApiResponse(error.code, error.read())
    except (OSError, HTTPException):
        return ApiResponse(None, None)


@dataclass(frozen=True)
class ApiClient:
    """API client configured with endpoints, a secrets directory and a retry policy."""

    api_url: str
    token_url: str
    secrets_dir: str
    max_attempts: int = 4
    backoff_seconds: float = 2.0
    transport: Callable[[Request], ApiResponse] = send_over_http

    def ask(self, request: Request) -> ApiResponse:
        """Send a request, retrying transient failures with exponential backoff."""
        for attempt in count(1):
            response = self.transport(request)
            status = response.status or HTTPStatus.SERVICE_UNAVAILABLE
            is_retryable = status == HTTPStatus.TOO_MANY_REQUESTS or status >= 500
            if not is_retryable or attempt >= self.max_attempts:
                return response
            time.sleep(self.backoff_seconds * 2 ** (attempt - 1))


def refresh_tokens(companies_df: DataFrame, client: ApiClient) -> DataFrame:
    """Eagerly refresh the token for each ``company`` and ``workspace`` row.

    Adds an ``error`` column, which is null on success. A refresh invalidates the old token, so
    each new token is persisted immediately, and a retried task skips tokens that are still fresh.
    """
    spark = companies_df.sparkSession
    if spark.conf.get("spark.speculation", "false").lower() == "true":
        raise ConfigError(
            "turn spark.speculation off: two tasks must not renew one token"
        )
    secrets_uri = qualify_path(spark, client.secrets_dir)

    def refresh_company_token(row: _Record) -> Iterator[_Record]:
        yield {
            "error": _renew_token(
                client, SharedFolder(secrets_uri), row["_client"], row["_token"]
            )
        }

    credentials_path = _secret_file_path("workspaces", "workspace")
    token_path = _secret_file_path("tokens", "company")
    with_paths_df = companies_df.withColumns(
        {"_client": credentials_path, "_token": token_path}
    )
    return _flat_map_and_materialize(
        with_paths_df, refresh_company_token, "error string"
    ).drop("_client", "_token")


def fetch_responses(tasks_df: DataFrame, client: ApiClient) -> DataFrame:
    """Eagerly run the fetch tasks and return one row per response, including failures.

    Each task has a ``company`` and a ``resource``. If it also has a ``query``, its ``dataset`` is
    paginated by ``page_size`` until a page is partial or fails. Tasks never modify tokens.
    """
    secrets_uri = qualify_path(tasks_df.sparkSession, client.secrets_dir)

    def run_task(task: _Record) -> Iterator[_Record]:
        return _iter_responses(
            client, json.loads(SharedFolder(secrets_uri).read(task["_token"])), task
        )

    with_paths_df = tasks_df.withColumn(
        "_token", _secret_file_path("tokens", "company")
    )
    responses_df = _flat_map_and_materialize(with_paths_df, run_task, _RESPONSE_SCHEMA)
    return responses_df.withColumn("payload", F.col("payload").cast("string")).drop(
        "_token"
    )


def _secret_file_path(folder: str, owner_column: str) -> Column:
    return F.format_string(f"{folder}/%s.json", folder_name(owner_column))


def _flat_map_and_materialize(
    df: DataFrame, row_fn: Callable[[_Record], Iterator[_Record]], result_ddl: str
) -> DataFrame:
    """Extend each row with each result of ``row_fn``, materializing to avoid repeat requests."""
    schema = StructType([*df.schema, *StructType.fromDDL(result_ddl)])
    arrow_schema = to_arrow_schema(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                for result in row_fn(row):
                    yield pa.RecordBatch.from_pylist([row | result], arrow_schema)

    return materialize(
        repartition_work_items(df, _REQUESTS_PER_TASK).mapInArrow(
            process_batches, schema
        )
    )


def _renew_token(
    client: ApiClient, secrets: SharedFolder, credentials_path: str, token_path: str
) -> str | None:
    raw_secrets = [secrets.read(credentials_path), secrets.read(token_path)]
    if None in raw_secrets:
        return "no credentials"
    credentials, token = map(json.loads, raw_secrets)
    if token.get("expires_at", 0) > time.time() + _TOKEN_MARGIN_SECONDS:
        return None
    basic_auth = base64.b64encode(
        f"{credentials['client_id']}:{credentials['client_secret']}".encode()
    ).decode()
    form = urlencode(
        {"grant_type": "refresh_token", "refresh_token": token["refresh_token"]}
    )
    response = client.ask(
        _build_request(client.token_url, f"Basic {basic_auth}", form.encode())
    )
    new_token = _parse_json_object(response)
    if "access_token" not in new_token:
        return "token refused"
    token["access_token"] = new_token["access_token"]
    token["refresh_token"] = new_token.get("refresh_token", token["refresh_token"])
    token["expires_at"] = time.time() + new_token.get("expires_in", 0)
    secrets.write(token_path, json.dumps(token).encode())
    return None


def _iter_responses(
    client: ApiClient, token: _Record, task: _Record
) -> Iterator[_Record]:
    url = f"{client.api_url}/company/{token['realm_id']}/{task['resource']}"
    page_size = task["page_size"]
    for page_no in count(1):
        query_string = ""
        if task["query"]:
            paginated_query = f"{task['query']} STARTPOSITION {(page_no - 1) * page_size + 1} MAXRESULTS {page_size}"
            query_string = "?" + urlencode({"query": paginated_query})
        started_at = datetime.now(UTC)
        response = client.ask(
            _build_request(url + query_string, f"Bearer {token['access_token']}")
        )
        yield {
            "page_no": page_no,
            "started_at": started_at,
            "fetched_at": datetime.now(UTC),
            "http_status": response.status,
            "payload": response.body,
        }
        if (
            not task["query"]
            or _count_response_entities(response, task["dataset"]) < page_size
        ):
            return


def _build_request(url: str, authorization: str, body: bytes | None = None) -> Request:
    request = Request(url, body, {"Accept": "application/json"})
    request.add_unredirected_header("Authorization", authorization)
    return request


def _parse_json_object(response: ApiResponse) -> _Record:
    try:
        value = json.loads(response.body) if response.status == HTTPStatus.OK else None
    except (TypeError, ValueError):
        return {}
    return value if isinstance(value, dict) else {}


def _count_response_entities(response: ApiResponse, entity: str) -> int:
    query_response = _parse_json_object(response).get("QueryResponse")
    entities = query_response.get(entity) if isinstance(query_response, dict) else None
    return len(entities) if isinstance(entities, list) else 0
