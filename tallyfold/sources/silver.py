"""Silver tables: report postings by fiscal year, and current transaction documents."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyfold.config import DEFAULTS, Settings
from tallyfold.errors import ConfigError
from tallyfold.functions.dates import fiscal_year, parse_date
from tallyfold.operators.joins import skew_safe_join
from tallyfold.operators.versions import DOCUMENT_KEYS, LAST_UPDATED_COLUMN
from tallyfold.session import pack_small_files
from tallyfold.sources.catalog import SCHEMAS
from tallyfold.sources.keyed_table import KeyedTable
from tallyfold.sources.partition_files import replace_many_partitions
from tallyfold.sources.tables import (
    rebalance_for_write,
    truncate_partitions,
    collect_partitions,
    read_table_with_merged_schema,
    read_table,
    overwrite_partitions,
    union_by_name,
)
from tallyfold.storage import glob_exists

# Only self-describing formats support schema evolution between loads.
_FILE_FORMATS = ("parquet", "orc")
_SAVE_MODES = ("overwrite", "append", "ignore", "errorifexists")

_YEAR = ["fiscal_year"]
_COMPANY_YEAR = ["corp", "fiscal_year"]
_POSTING_SCHEMA = (
    "corp string, acc_id string, acc_full string, amount string, fiscal_year int"
)

_DOCUMENT_SCHEMA = f"""{SCHEMAS["txn_documents"]},
    page_id bigint, position int, fiscal_year int"""


@dataclass(frozen=True)
class PostingTable:
    """String-typed postings, partitioned by fiscal year and optionally by company.

    Attributes:
        by_company: Also partition a new table by company, so tenants can be reloaded
            independently. An existing table keeps its partitioning.
    """

    path: str
    by_company: bool = False
    file_format: str = "parquet"
    mode: str = "overwrite"

    def __post_init__(self) -> None:
        for value, choices in (
            (self.file_format, _FILE_FORMATS),
            (self.mode, _SAVE_MODES),
        ):
            if value not in choices:
                raise ConfigError(
                    f"cannot write silver with {value!r}; use {', '.join(choices)}"
                )

    def partition_by(self, spark: SparkSession) -> list[str]:
        """Return the partition columns, which determine the granularity of an overwrite."""
        for partition_cols in (_YEAR, _COMPANY_YEAR):
            if glob_exists(spark, f"{self.path}/{partition_cols[0]}=*"):
                return partition_cols
        return _COMPANY_YEAR if self.by_company else _YEAR

    def read(self, spark: SparkSession, *extra_ddl: str) -> DataFrame:
        """Read all loads with a merged schema, always including the columns in ``extra_ddl``."""
        required_ddl = ", ".join([_POSTING_SCHEMA, *extra_ddl])
        # Empty partition values are read as null. Company codes are never null, so restore "".
        return read_table_with_merged_schema(
            spark, self.path, required_ddl, self.file_format
        ).fillna({"corp": ""})

    def read_known(self, spark: SparkSession, *extra_ddl: str) -> DataFrame:
        """Read only the declared columns. Unlike :meth:`read`, skip merging every file's schema."""
        required_ddl = ", ".join([_POSTING_SCHEMA, *extra_ddl])
        return read_table(spark, self.path, required_ddl, self.file_format).fillna(
            {"corp": ""}
        )

    def write(self, rows: DataFrame) -> None:
        """Write ``rows``. In overwrite mode, replace only the partitions that receive rows."""
        partition_cols = self.partition_by(rows.sparkSession)
        rows = (
            rows
            if partition_cols == _YEAR
            else rebalance_for_write(rows, partition_cols)
        )
        if (partition_cols, self.file_format, self.mode) == (
            _COMPANY_YEAR,
            "parquet",
            "overwrite",
        ):
            replace_many_partitions(rows, self.path, partition_cols)
        else:
            overwrite_partitions(
                rows, self.path, partition_cols, self.file_format, self.mode
            )

    def reload(self, rows: DataFrame, fiscal_years: Sequence[int]) -> None:
        """Overwrite the partitions in ``fiscal_years`` that receive rows.

        Quarterly files span the fiscal year end, so ``rows`` also has partial data for adjacent
        years. It is filtered out to avoid overwriting a full year with one or two months.
        """
        self.write(rows.filter(F.col("fiscal_year").isin(*fiscal_years)))

    def reload_companies(
        self,
        rows: DataFrame,
        fiscal_years: Sequence[int],
        clear: DataFrame | None = None,
    ) -> None:
        """Like :meth:`reload`, but overwrite only the company-years that receive rows.

        If the table is partitioned by year only, other companies' rows are rewritten unchanged.

        Args:
            clear: Keys (``corp``, or ``corp`` and ``fiscal_year``) whose existing rows in the
                given years are deleted even if there are no incoming rows to replace them.
        """
        spark = rows.sparkSession
        year_filter = F.col("fiscal_year").isin(*fiscal_years)
        rows = rows.filter(year_filter)
        partition_cols = self.partition_by(spark)
        if self.mode != "overwrite" or (
            partition_cols == _COMPANY_YEAR and clear is None
        ):
            self.write(rows)
            return

        existing_df = (self.read if partition_cols == _YEAR else self.read_known)(
            spark
        ).filter(year_filter)
        reload_keys_df = rows.select(*_COMPANY_YEAR).distinct()
        if clear is not None:
            existing_keys_df = existing_df.select(*_COMPANY_YEAR).distinct()
            reload_keys_df = reload_keys_df.unionByName(
                existing_keys_df.join(clear, clear.columns, "semi")
            )
        if partition_cols == _YEAR:
            affected_years_df = skew_safe_join(
                existing_df, reload_keys_df.select(*_YEAR).distinct(), _YEAR, "semi"
            )
            rows = union_by_name(
                [
                    rows,
                    skew_safe_join(
                        affected_years_df, reload_keys_df, _COMPANY_YEAR, "anti"
                    ),
                ]
            )
        unmatched_keys_df = reload_keys_df.join(
            rows.select(*partition_cols).distinct(), partition_cols, "anti"
        )
        with pack_small_files(spark):
            stale_partitions = collect_partitions(unmatched_keys_df, partition_cols)
        self.write(rows)
        truncate_partitions(
            rows, self.path, partition_cols, stale_partitions, self.file_format
        )


def get_document_table(
    spark: SparkSession, path: str, settings: Settings = DEFAULTS
) -> KeyedTable:
    """Return the table of full current documents, partitioned by fiscal year and company bucket.

    Ties on update time prefer a page version over a delivery, and then the later version.
    """
    return KeyedTable(
        spark,
        path,
        StructType.fromDDL(_DOCUMENT_SCHEMA),
        keys=DOCUMENT_KEYS,
        version=[LAST_UPDATED_COLUMN, "page_id", "position", "delivery_id"],
        partition_by=["fiscal_year"],
        min_buckets=settings.merge_buckets,
    )


def to_document_rows(documents_df: DataFrame, settings: Settings) -> DataFrame:
    """Conform deliveries or typed page documents to the schema of :func:`get_document_table`."""
    year = fiscal_year(parse_date("txn_date"), settings.fiscal_start_month)
    return documents_df.withColumn("fiscal_year", year).to(
        StructType.fromDDL(_DOCUMENT_SCHEMA)
    )
