"""Schemas and readers for the input tables.

A data folder holds one Parquet file or folder per table, named ``<table>.parquet``.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyfold.storage import size_in_bytes

# Below this many compressed bytes per core, a table has too few row groups to use every core.
_SMALL_TABLE_BYTES_PER_CORE = 32 << 20

_REF_SCHEMA = "struct<value: string>"
_LINE_DETAIL_SCHEMA = f"""struct<
    account_ref: {_REF_SCHEMA}, item_ref: {_REF_SCHEMA}, class_ref: {_REF_SCHEMA}, txn_ref: {_REF_SCHEMA},
    posting_type: string, entity: struct<type: string, value: string>>"""

SCHEMAS = {
    "companies": "company string, legal_name string, currency string, connected boolean",
    "report_files": """
        file_id bigint, company string, dataset string, period_start date, fetched_at timestamp,
        payload string""",
    "report_pulls": """
        pull_id bigint, company string, dataset string, period_start date, fetched_at timestamp,
        http_status int, payload string""",
    "txn_documents": f"""
        delivery_id bigint, company string, entity string, extracted_at timestamp, id string,
        doc_number string, txn_date string, due_date string, total_amt decimal(18,2),
        private_note string, meta_data struct<create_time: timestamp, last_updated_time: timestamp>,
        vendor_ref {_REF_SCHEMA}, customer_ref {_REF_SCHEMA}, farm_ref {_REF_SCHEMA},
        line array<struct<id: string, detail_type: string, amount: decimal(18,2),
                          description: string, detail: {_LINE_DETAIL_SCHEMA}>>,
        linked_txn array<struct<txn_id: string, txn_type: string>>""",
    "entity_pages": """
        page_id bigint, company string, entity string, window_start date, page_no int,
        max_results int, fetched_at timestamp, http_status int, payload string""",
    "window_pages": """
        page_id bigint, company string, entity string, window_start date, window_end date,
        pulled_at timestamp, page_no int, max_results int, fetched_at timestamp, http_status int,
        payload string""",
    "dimension_snapshots": f"""
        company string, entity string, extracted_at timestamp, id string, name string,
        active boolean, acct_num string, account_type string, parent_ref {_REF_SCHEMA},
        income_account_ref {_REF_SCHEMA}, expense_account_ref {_REF_SCHEMA}, due_days int""",
    "ledger_lines": """
        line_id bigint, corp string, acc_id string, acc_full string, date string,
        transaction_type string, transaction_type_id string, num string, name string,
        name_id string, location string, class string, product_service string,
        memo_description string, amount string""",
    "herd_inventory": """
        count_id bigint, master_location string, pen string, counted_on date,
        operation_mode string, inventory decimal(18,4)""",
    "contract_members": "kind string, group_name string, member string",
    "column_synonyms": """
        synonym_id bigint, company string, concept string, column_name string, priority int""",
    "load_log": """
        attempt_id bigint, company string, source string, dataset string, slice_start date,
        started_at timestamp, loaded_at timestamp, status string, row_count bigint, error string""",
    "account_rules": """
        rule_id bigint, priority int, number_from bigint, number_to bigint, name_contains string,
        category string""",
    "fx_rates": "quoted_at timestamp, fx decimal(10,4), source string",
}


def get_input_path(data_dir: str, table: str) -> str:
    """Return the path of an input table."""
    return f"{data_dir}/{table}.parquet"


def read_input(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[table]).parquet(get_input_path(data_dir, table))


def read_payloads(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table of raw JSON payloads for parsing.

    Payloads compress well, so even a small table can be expensive to parse. Small tables are
    repartitioned across all cores; larger ones already have enough parallelism and skip the shuffle.
    """
    df = read_input(spark, data_dir, table)
    n_cores = spark.sparkContext.defaultParallelism
    if (
        size_in_bytes(spark, get_input_path(data_dir, table))
        > n_cores * _SMALL_TABLE_BYTES_PER_CORE
    ):
        return df
    return df.repartition(n_cores, df.columns[0])
