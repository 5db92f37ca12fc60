"""Generate small input tables of edge-case values for fuzz testing.

All data is synthetic, and the payloads are intentionally corrupted.
"""

import json
import random
from datetime import date, timedelta
from decimal import Decimal
from itertools import count, product

from tallyfold.config import DEFAULTS
from tests.support import tables as build

COMPANY_CODES = ["0042", "B R+K", "é/..", "_a=b:%41", ""]
IDS = ["1", "2", "10", "1-2", "", "é"]
TEXTS = [
    None,
    "",
    " pad ",
    'say "hi", twice',
    "a\r\nb\n",
    "\\N",
    "null",
    "#x",
    "x\\",
    '""',
    "🐄|=",
]
GOOD_DATES = [
    "2024-10-31",
    "2024-11-01",
    " 2025-1-5 ",
    "2025-01-20",
    "2025-11-01T08:30",
    "2026",
]
DATES = GOOD_DATES * 3 + [
    None,
    "",
    "2025-02-30",
    "20250105",
    "2025-01 x",
    "\t2025",
    "2026-11-2",
]
AMOUNTS = [
    None,
    "",
    "0",
    "0.01",
    "-.50",
    " 700 ",
    "10.005",
    "-10.005",
    "1,234",
    "1e3",
    "33.33",
]
LOCATIONS = [None, "", "North", "North", "North ", "north", "Süd"]
CLASSES = [None] * 6 + ["", "FEEDLOT", "éfeedlot", "feedlot_2", "cow/calf to Feedlot"]
ACCOUNTS = [
    "410000 Wheat",
    "499999 (x)",
    "500000 ÉTÉ",
    "410000",
    "1" * 19 + " Long",
    " 1 a",
]
TITLES = [
    *(
        "Name",
        "Name ID",
        "Class",
        "Division",
        "Farm",
        "Location",
        "#",
        "No.",
        "Transaction Type",
    ),
    *(
        "Memo/Description",
        "Memo Description",
        "AMOUNT",
        "Corp",
        "Acc",
        "Fiscal Year",
        "É `x`",
        "",
    ),
]
MALFORMED_VALUES = [None, "", "x", 0, [], {}, [1], [{}], {"x": 1}, "[]", "Data"]
ENTITIES = [*DEFAULTS.fact_entities, *["Payment", "Bill", "Invoice"] * 3, "Estimate"]
QUARTERS = [date(2024, 10, 1), date(2025, 1, 1), date(2025, 10, 1), date(2027, 1, 1)]


class FuzzTableGenerator:
    """Generate all input tables deterministically from a single seed."""

    def __init__(self, seed: int):
        self._random = random.Random(seed)
        self._pick = self._random.choice
        self._ids = count(1)

    def all_tables(self) -> dict[str, list[dict]]:
        currencies = ["USD", "CAD", "USD", None, "USD"]
        slices = list(product([*COMPANY_CODES, "OFF"], ["pl", "gl"], QUARTERS))
        return {
            "companies": [
                *map(build.company, COMPANY_CODES, currencies),
                build.company("OFF", "EUR", None),
            ],
            "report_files": [
                self._file(*slice_key) for slice_key in self._random.sample(slices, 40)
            ],
            "report_pulls": [self._file(*self._pick(slices)) for _ in range(70)],
            "txn_documents": [self._delivery() for _ in range(400)],
            "entity_pages": [self._page() for _ in range(80)],
            "dimension_snapshots": self._with_copies(self._snapshots()),
            "ledger_lines": self._with_copies(
                [self._ledger_line() for _ in range(700)]
            ),
            "herd_inventory": [self._herd_count() for _ in range(70)],
            "contract_members": self._with_copies(self._members()),
            "load_log": self._with_copies([self._attempt() for _ in range(90)]),
            "account_rules": [self._rule() for _ in range(6)],
            "fx_rates": [
                self._quote(day) for day in (-426.01, -426, -425.5, -361.2, -300, -60.9)
            ],
            "window_pages": [self._window_page() for _ in range(160)],
            "column_synonyms": [self._synonym() for _ in range(50)],
        }

    def report_payload(self) -> str | None:
        titles = [
            "Date",
            "Amount",
            "Balance",
            *self._random.sample(TITLES, self._pick([0, 0, 6])),
        ]
        nodes = [
            self._section(len(titles), 0, False)
            for _ in range(self._pick([0, 1, 2, 3]))
        ]
        document = json.loads(build.report(titles, *nodes))
        for _ in range(self._pick([0, 0, 1, 3])):
            self._corrupt(document)
        return self._as_text(document)

    def _as_text(self, document: dict) -> str | None:
        text = json.dumps(document, ensure_ascii=self._pick([True, False]))
        return self._pick(
            [text] * 30 + [f" {text}\n", None, "", text[:-1], text + "] x", "[]", "7"]
        )

    def _corrupt(self, node: dict | list) -> None:
        """Delete a random nested value or replace it with a malformed one, in place."""
        key = self._pick(list(node) if isinstance(node, dict) else range(len(node)))
        if isinstance(node, dict) and self._random.random() < 0.6:
            key = next(
                (field for field in ("Rows", "QueryResponse") if field in node), key
            )
        if (
            node[key]
            and isinstance(node[key], dict | list)
            and self._random.random() < 0.88
        ):
            self._corrupt(node[key])
        elif len(node) > 1 and self._random.random() < 0.3:
            del node[key]
        else:
            node[key] = json.loads(json.dumps(self._pick(MALFORMED_VALUES)))

    def _section(self, n_columns: int, depth: int, in_account: bool) -> dict:
        totals = self._random.choices(AMOUNTS, k=self._pick([1, n_columns]))
        account_id = self._pick([None, None, "1", "2", "0"])
        title = self._pick(
            [*ACCOUNTS[:3], "Not Specified", *([] if account_id else [None, "Income"])]
        )
        allows_postings = in_account or bool(account_id) or title == "Not Specified"
        children = [
            self._posting(n_columns)
            for _ in range(self._pick([1, 2, 12]) * allows_postings)
        ]
        children += children[:1] * self._pick([0, 1])
        for _ in range(self._pick([0, 1, 2]) if depth < 3 else 0):
            child = self._section(n_columns, depth + 1, allows_postings)
            children.insert(self._random.randint(0, len(children)), child)
        if title and not children:
            children = [
                {"type": "Section", "Summary": "net"} | self._pick([{}, {"Rows": {}}])
            ]
        return build.section(title, *children, account_id=account_id, totals=totals)

    def _posting(self, n_columns: int) -> dict:
        pools = [DATES + ["Beginning Balance"] * 3, AMOUNTS, AMOUNTS] + [
            TEXTS + LOCATIONS
        ] * n_columns
        cells = [
            self._pick([{}] + [{"value": self._pick(pool)}] * 12)
            | self._pick([{}, {"id": self._pick([*IDS, None, "0", "[]", [], {}])}])
            for pool in pools[: self._pick([n_columns, n_columns, n_columns - 1, 1])]
        ]
        return build.make_posting(*cells)

    def _file(self, code: str, dataset: str, start_date: date) -> dict:
        record_id = next(self._ids)
        return build.make_report_pull(
            record_id,
            code,
            start_date,
            self.report_payload(),
            file_id=record_id,
            dataset=dataset,
            fetched_at=build.at(self._pick([0, 1, 2, 2.000001])),
            http_status=self._pick([200] * 6 + [None, 500]),
        )

    def _money(self) -> Decimal | None:
        return self._pick(
            [None, *map(Decimal, ["0", "0.01", "10", "10", "-3.33", "100.01"])]
        )

    def _ref(self) -> dict | None:
        return self._pick([None, {"value": None}, *({"value": value} for value in IDS)])

    def _some(self, factory) -> list | None:
        return self._pick(
            [None, [], [None, factory()], *[[factory() for _ in range(3)]] * 4]
        )

    def _line(self) -> dict:
        party = {"type": self._pick(["Vendor", "Customer", "Employee", "vendor", None])}
        detail = {
            name: self._ref()
            for name in ("account_ref", "item_ref", "class_ref", "txn_ref")
        }
        detail["posting_type"] = self._pick(["Debit", "Credit", None])
        detail["entity"] = self._pick(
            [None, party | {"value": self._pick([*IDS, None])}]
        )
        return {
            "id": self._pick([*IDS, None]),
            "detail_type": self._pick(
                [None, "Item", "Item", "DescriptionOnly", "descriptiononly"]
            ),
            "amount": self._money(),
            "description": self._pick(TEXTS),
            "detail": self._pick([None] + [detail] * 6),
        }

    def _link(self) -> dict:
        return {
            "txn_id": self._pick([*IDS, None]),
            "txn_type": self._pick([*ENTITIES, *[None] * 12]),
        }

    def _delivery(self) -> dict:
        return build.make_delivery(
            next(self._ids),
            self._pick(IDS),
            self._pick([None, -365.001, 0, 1, 1, 89.99]),
            company=self._pick([*COMPANY_CODES[:3], "", "OFF"]),
            entity=self._pick(ENTITIES),
            extracted_at=build.at(self._pick([-319.001, -319, -16.1, 50])),
            doc_number=self._pick([" a1", "A1 ", "É", "é", None, " "]),
            txn_date=self._pick(DATES),
            due_date=self._pick(
                [None, "x", "2026-10-31", "2026-10-01", "2026-09-30", "2026-08-02"]
            ),
            total_amt=self._money(),
            private_note=self._pick(TEXTS),
            line=self._some(self._line),
            linked_txn=self._some(self._link),
            **{
                name: self._ref() for name in ("vendor_ref", "customer_ref", "farm_ref")
            },
        )

    def _page_document(self) -> dict:
        timestamps = [
            "2026-01-02T00:00:00Z",
            "2026-01-01T18:00:00-06:00",
            "2026-04-05T02:30:00.5+13:00",
        ]
        return build.make_page_document(
            self._pick([*IDS, None, 7]),
            0,
            MetaData={
                "LastUpdatedTime": self._pick(
                    [*timestamps, "2026-02-30T00:00:00Z", "2026", None]
                )
            },
            TxnDate=self._pick(DATES),
            TotalAmt=self._pick([1, 2.345, -2.345, "3", True, None, 1e30]),
            VendorRef=self._pick([{"value": "1"}, {"value": 1}, "1"]),
            Line=self._pick([None, {}, [{"Id": "1", "Tags": [[{"a": None}], 2]}, 5]]),
        )

    def _page(self) -> dict:
        entity = self._pick(["Bill", "Invoice"])
        documents = [
            self._pick([self._page_document()] * 6 + [3])
            for _ in range(self._pick([0, 2, 3]))
        ]
        response = {"QueryResponse": {entity: documents}, "time": "now"}
        for _ in range(self._pick([0, 0, 1])):
            self._corrupt(response)
        return build.page(
            next(self._ids),
            company=self._pick(COMPANY_CODES),
            entity=entity,
            window_start=date(2026, self._pick([10, 11, 11]), 1),
            page_no=self._pick([0, 1, 1, 1, 2, 3]),
            max_results=self._pick([2, 3]),
            fetched_at=build.at(self._pick([400, 401])),
            http_status=self._pick([200] * 9 + [None, 429]),
            payload=self._as_text(response),
        )

    def _window_page(self) -> dict:
        end_dates = [date(2024, 11, 1), date(2025, 1, 20), date(2026, 1, 2)]
        return self._page() | {
            "window_start": self._pick(QUARTERS[:2]),
            "window_end": self._pick(end_dates),
            "pulled_at": build.at(self._pick([0, 500])),
        }

    def _synonym(self) -> dict:
        names = [
            "class",
            "division",
            "farm",
            "Farm",
            "#",
            "no.",
            "name",
            "corp",
            "date",
            "",
            None,
        ]
        return {
            "synonym_id": next(self._ids),
            "company": self._pick([*COMPANY_CODES[:3], "GONE", None, None]),
            "concept": self._pick(["doc_number", "location", "class", "other"]),
            "column_name": self._pick(names),
            "priority": self._pick([None, 1, 1, 2]),
        }

    def _snapshots(self) -> list[dict]:
        keys = product(
            COMPANY_CODES,
            ["Account", "Item", "Vendor"],
            [-361.5, -60.000001, 44.99, 45],
            IDS,
        )
        return [
            {
                "company": code,
                "entity": entity,
                "extracted_at": build.at(day),
                "id": object_id,
                "name": self._pick(TEXTS + ["same"] * 12),
                "active": self._pick([True] * 9 + [False, None]),
                "parent_ref": (
                    self._ref() if entity == "Account" else self._pick([None, {}])
                ),
                "income_account_ref": self._ref() if entity == "Item" else None,
                "expense_account_ref": self._ref() if entity == "Item" else None,
            }
            for code, entity, day, object_id in keys
            if self._random.random() < (0.1 if code == "B R+K" else 0.8)
        ]

    def _ledger_line(self) -> dict:
        return build.make_ledger_line(
            next(self._ids),
            self._pick([*DATES, "2023-01-05", "2021-12-31"]),
            self._pick([*AMOUNTS, "9999999999999999.99", "10000000000000000"]),
            corp=self._pick([*COMPANY_CODES, "OFF", "unknown"]),
            acc_id=self._pick(IDS),
            acc_full=self._pick(ACCOUNTS),
            transaction_type_id=self._pick(
                [None, "", "007", "1 ", "-1", "9" * 18, "9" * 19]
            ),
            name=self._pick([*TEXTS, "PAD"]),
            location=self._pick(LOCATIONS),
            product_service=self._pick(TEXTS[:4]),
            memo_description=self._pick(TEXTS),
            **{"class": self._pick(CLASSES)},
        )

    def _herd_count(self) -> dict:
        return build.make_herd_count(
            next(self._ids),
            self._pick([1, 1, 11, 12]),
            self._pick(["Feedlot", "Cow/Calf", "", "Élevage", None]),
            self._pick(["0", "0", "1", "1", "2.5", "-1", "99999999999999.9999"]),
            master_location=self._pick(LOCATIONS),
        )

    def _members(self) -> list[dict]:
        pools = {
            "workspace": COMPANY_CODES,
            "location": LOCATIONS,
            "commodity": TEXTS[:4],
        }
        sampled = [
            build.member(kind, self._pick(["CA", "Grain"]), self._pick(pool))
            for kind, pool in pools.items()
            for _ in range(5)
        ]
        return sampled + [
            build.member("ranch", "split", name) for name in ("North", "Süd", "", None)
        ]

    def _attempt(self) -> dict:
        day = self._pick([0, 0.999, 1, 2])
        duration = self._pick(
            [None, *(timedelta(seconds=s) for s in (0, 0, -0.5, 1.9, 100))]
        )
        return build.make_attempt(
            next(self._ids),
            self._pick(["success", "failure", "started", "Success"]),
            day,
            company=self._pick(COMPANY_CODES[:4]),
            source=self._pick(["books", "books", "sandbox"]),
            dataset=self._pick(["Bill", "Invoice"]),
            loaded_at=None if duration is None else build.at(day) + duration,
            row_count=self._pick([None, 5]),
            error=self._pick([None, "rate limited", "Rate limited"]),
        )

    def _rule(self) -> dict:
        return {
            "rule_id": next(self._ids),
            "priority": self._pick([1, 2]),
            "number_from": self._pick([None, 410000, 499999]),
            "number_to": self._pick([None, 410000, 500000]),
            "name_contains": self._pick([None, "(X", "été", "%", "LONG"]),
            "category": self._pick(["Crops", "Other", ""]),
        }

    def _quote(self, day: float) -> dict:
        rate = self._pick([None, *map(Decimal, ["1.3333", "1.5", "0.0001", "1.25"])])
        return {"quoted_at": build.at(day), "fx": rate}

    def _with_copies(self, rows: list[dict]) -> list[dict]:
        return rows + self._random.choices(rows, k=len(rows) // 5)
