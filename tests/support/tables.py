"""Build input rows and write them as Parquet tables. All values are synthetic."""

import hashlib
import json
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyfold.sources.catalog import SCHEMAS, get_input_path

Q4 = date(2024, 10, 1)
Q1 = date(2025, 1, 1)
Q2 = date(2025, 4, 1)


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Append a Parquet file to each given table and create any other missing tables as empty."""
    for name, ddl in SCHEMAS.items():
        path = Path(get_input_path(str(data_dir), name))
        if name in tables or not path.exists():
            path.mkdir(parents=True, exist_ok=True)
            table = pa.Table.from_pylist(
                tables.get(name, []), to_arrow_schema(StructType.fromDDL(ddl))
            )
            pq.write_table(table, path / f"part-{len(list(path.iterdir()))}.parquet")
    return str(data_dir)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, nulls first."""
    table = (df.select(*columns) if columns else df).toArrow()
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def fingerprint_files(directory: str) -> dict[str, tuple[int, str]]:
    """Return the modification time and SHA-256 digest of each data file under ``directory``."""
    return {
        str(path): (
            path.stat().st_mtime_ns,
            hashlib.sha256(path.read_bytes()).hexdigest(),
        )
        for path in Path(directory).rglob("[!._]*")
        if path.is_file()
    }


def at(day: float) -> datetime:
    """Return the UTC timestamp ``day`` days after the start of 2026."""
    return datetime(2026, 1, 1, tzinfo=UTC) + timedelta(days=day)


def company(
    code: str, currency: str | None = "CAD", connected: bool | None = True
) -> dict:
    return {"company": code, "currency": currency, "connected": connected}


def make_posting(*cells: str | dict) -> dict:
    return {
        "type": "Data",
        "ColData": [c if isinstance(c, dict) else {"value": c} for c in cells],
    }


def section(
    title: str | None, *children, account_id: str | None = None, totals=("Total",)
) -> dict:
    node = {
        "type": "Section",
        "Summary": {"ColData": [{"value": text} for text in totals]},
    }
    if title is not None:
        node["Header"] = {
            "ColData": [{"value": title} | ({"id": account_id} if account_id else {})]
        }
    return node | {"Rows": {"Row": list(children)}}


def account(account_id: str, *children) -> dict:
    return section(f"{account_id}000 Sales", *children, account_id=account_id)


def report(titles: list[str], *nodes) -> str:
    columns = {"Column": [{"ColTitle": title} for title in titles]}
    return json.dumps(
        {"Columns": columns, "Rows": {"Row": list(nodes)}}, ensure_ascii=False
    )


def make_sales_report(*dated_amounts: tuple[str, str]) -> str:
    """Build a single-account report with one posting per (date, amount) pair."""
    postings = [make_posting(*cells) for cells in dated_amounts]
    return report(["Date", "Amount"], *([account("4", *postings)] if postings else []))


def make_nested_report(depth: int) -> str:
    """Build a report with a single posting of amount 1, nested ``depth`` accounts deep."""
    prefix, suffix = json.dumps(account("3", "CHILD")).split('"CHILD"')
    innermost = json.dumps(account("4", make_posting("2025-01-15", "1")))
    tree = prefix * (depth - 1) + innermost + suffix * (depth - 1)
    return report(["Date", "Amount"], "TREE").replace('"TREE"', tree)


def make_report_file(
    file_id: int, code: str, start_date: date, payload: str | None, **overrides
) -> dict:
    row = {
        "file_id": file_id,
        "company": code,
        "dataset": "pl",
        "period_start": start_date,
    }
    return row | {"fetched_at": at(0), "payload": payload} | overrides


def make_report_pull(
    pull_id: int, code: str, start_date: date, payload: str | None, **overrides
) -> dict:
    response_fields = {"pull_id": pull_id, "http_status": 200, "fetched_at": at(1)}
    return make_report_file(0, code, start_date, payload) | response_fields | overrides


def make_delivery(
    delivery_id: int, document_id: str, updated_day: float | None, **overrides
) -> dict:
    return {
        "delivery_id": delivery_id,
        "company": "AA",
        "entity": "Bill",
        "id": document_id,
        "extracted_at": at(0),
        "txn_date": "2026-01-15",
        "total_amt": Decimal("10.00"),
        "meta_data": {
            "last_updated_time": None if updated_day is None else at(updated_day)
        },
    } | overrides


def make_document_line(amount: str | None, **refs: str) -> dict:
    detail = {f"{name}_ref": {"value": value} for name, value in refs.items()}
    return {"id": "1", "amount": amount and Decimal(amount), "detail": detail}


def make_page_document(
    document_id: str | None, updated_day: float, **overrides
) -> dict:
    metadata = {
        "CreateTime": at(0).isoformat(),
        "LastUpdatedTime": at(updated_day).isoformat(),
    }
    return {
        "Id": document_id,
        "TxnDate": "2026-01-15",
        "MetaData": metadata,
        "Line": [],
    } | overrides


def page(page_id: int, *documents, **overrides) -> dict:
    return {
        "page_id": page_id,
        "company": "AA",
        "entity": "Bill",
        "window_start": date(2026, 11, 1),
        "page_no": 1,
        "max_results": 100,
        "fetched_at": at(400),
        "http_status": 200,
        "payload": json.dumps(
            {"QueryResponse": {overrides.get("entity", "Bill"): documents}}
        ),
    } | overrides


def make_window_page(page_id: int, pulled_day: float, *documents, **overrides) -> dict:
    window = {"window_start": date(2026, 1, 1), "window_end": date(2026, 4, 1)}
    return page(
        page_id, *documents, **window | {"pulled_at": at(pulled_day)} | overrides
    )


def make_snapshot_object(
    entity: str, object_id: str, day: float = 0, **overrides
) -> dict:
    return {
        "company": "AA",
        "entity": entity,
        "extracted_at": at(day),
        "id": object_id,
    } | overrides


def make_ledger_line(
    line_id: int, day: str | None, amount: str | None, **overrides
) -> dict:
    row = {"line_id": line_id, "corp": "AA", "acc_id": "4", "acc_full": "410000 Wheat"}
    return row | {"date": day, "amount": amount, "location": "North"} | overrides


def make_herd_count(
    count_id: int, month: int, mode: str | None, head_count: str, **overrides
) -> dict:
    row = {
        "count_id": count_id,
        "master_location": "North",
        "counted_on": date(2025, month, 9),
    }
    return row | {"operation_mode": mode, "inventory": Decimal(head_count)} | overrides


def member(kind: str, group_name: str, value: str | None) -> dict:
    return {"kind": kind, "group_name": group_name, "member": value}


def make_attempt(attempt_id: int, status: str, day: float, **overrides) -> dict:
    return {
        "attempt_id": attempt_id,
        "company": "AA",
        "source": "books",
        "dataset": "Bill",
        "slice_start": date(2026, 1, 1),
        "started_at": at(day),
        "loaded_at": at(day + 0.01),
        "status": status,
    } | overrides
