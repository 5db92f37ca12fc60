"""Build current, point-in-time and historical dimension tables from full snapshots."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfold.config import DEFAULTS, Settings
from tallyfold.functions.dates import utc_day
from tallyfold.operators.entities import flatten_structs, prefix_ids, select_renamed
from tallyfold.operators.hierarchy import STATUS_OK, resolve_ancestry, collapse_cycles
from tallyfold.operators.snapshots import (
    OBJECT_KEYS,
    get_latest_snapshots,
    filter_to_latest_snapshots,
    build_state_history,
)
from tallyfold.plans.books import InputTables
from tallyfold.registry import job
from tallyfold.sources.bronze import (
    read_snapshots,
    list_snapshot_files,
    write_snapshots,
)
from tallyfold.sources.csv_tables import publish_csv, write_csv
from tallyfold.sources.tables import publish_table
from tallyfold.workspace import (
    materialize,
    create_scratch_folder,
    resolve_output_folder,
)

# Maps each dimension table column to its flattened source field.
_DIMENSION_COLUMNS = {
    "entity": "entity",
    "corp": "company",
    "object_id": "id",
    "extracted_at": "extracted_at",
    "name": "name",
    "active": "active",
    "acct_num": "acct_num",
    "account_type": "account_type",
    "parent_id": "parent_ref_value",
    "income_account_id": "income_account_ref_value",
    "expense_account_id": "expense_account_ref_value",
    "due_days": "due_days",
}


@job
def dimension_tables_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write one CSV table per dimension from the latest snapshots, and return the rows read back.

    Writes to ``dimensions``, with an identical copy in ``dimensions_export`` for external consumers.
    """
    output_root = resolve_output_folder(spark, out_dir)
    objects = flatten_structs(
        InputTables(spark, data_dir).current_objects(*settings.dimension_entities)
    )
    id_fields = [
        field for name, field in _DIMENSION_COLUMNS.items() if name.endswith("_id")
    ]
    dimensions = select_renamed(prefix_ids(objects, id_fields), _DIMENSION_COLUMNS)
    published = publish_csv(dimensions, f"{output_root}/dimensions", ["entity"])
    write_csv(published, f"{output_root}/dimensions_export", ["entity"])
    return published


@job
def snapshot_as_of(
    spark: SparkSession,
    data_dir: str,
    as_of: date = date(2026, 2, 14),
    bronze_dir: str | None = None,
) -> DataFrame:
    """Read every dimension's state at the end of ``as_of`` from a bronze snapshot store.

    The effective snapshots are identified by directory name, and only their files are read.
    Without ``bronze_dir``, snapshots up to that date are first staged in a scratch directory.
    """
    if bronze_dir is None:
        bronze_dir = f"{create_scratch_folder(spark, 'bronze')}/snapshots"
        snapshots = InputTables(spark, data_dir).table("dimension_snapshots")
        write_snapshots(snapshots.filter(utc_day("extracted_at") <= as_of), bronze_dir)
    files = materialize(
        filter_to_latest_snapshots(list_snapshot_files(spark, bronze_dir), as_of)
    )
    return get_latest_snapshots(
        materialize(read_snapshots(spark, bronze_dir, files)), as_of
    ).select(
        *OBJECT_KEYS,
        "extracted_at",
        "name",
        "active",
        F.col("parent_ref.value").alias("parent_id"),
    )


@job
def dimension_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build each object's SCD Type 2 history from snapshots, including deletions and reappearances.

    Writes ``dimension_history``, which includes all tracked columns.
    """
    snapshots = flatten_structs(
        InputTables(spark, data_dir).table("dimension_snapshots")
    )
    history = build_state_history(
        snapshots, snapshots.drop(*OBJECT_KEYS, "extracted_at").columns
    )
    return publish_table(
        history, f"{resolve_output_folder(spark, out_dir)}/dimension_history"
    ).select(
        *OBJECT_KEYS,
        "valid_from",
        "valid_to",
        "ended_by",
        "name",
        "active",
        "n_snapshots",
    )


def get_account_parents(inputs: InputTables, *extra_columns: str) -> DataFrame:
    """Return each company's current chart of accounts with :func:`collapse_cycles` applied."""
    parent_id = F.col("parent_ref.value").alias("parent_id")
    accounts = inputs.current_objects("Account").select(
        "company", "id", parent_id, *extra_columns
    )
    return collapse_cycles(accounts, ["company"])


@job
def account_hierarchy_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each account's root, depth and full name, or flag a cycle or missing parent."""
    path_columns = {
        "root_id": F.element_at("chain", -1),
        "depth": F.size("chain") - 1,
        "full_name": F.array_join(F.reverse("name"), ":", null_replacement=""),
    }
    accounts = get_account_parents(InputTables(spark, data_dir), "name").drop("loop_id")
    return resolve_ancestry(accounts, ["company"]).select(
        "company",
        F.col("id").alias("acc_id"),
        "status",
        *(
            F.when(F.col("status") == STATUS_OK, value).alias(name)
            for name, value in path_columns.items()
        ),
    )
