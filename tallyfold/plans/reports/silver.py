"""Load nested quarterly reports into validated, deduplicated silver tables."""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfold.config import DEFAULTS, Settings, require_config_keys
from tallyfold.errors import DataError
from tallyfold.functions.columns import alias_columns, first_match, named
from tallyfold.functions.money import parse_amount, total
from tallyfold.functions.paths import quarter_file
from tallyfold.operators.joins import skew_safe_join
from tallyfold.operators.periods import FISCAL_COLUMNS, with_fiscal_year
from tallyfold.operators.report_faults import diagnose, raise_on_violations
from tallyfold.operators.report_leaves import explode_report_postings
from tallyfold.operators.report_pulls import get_latest_files
from tallyfold.operators.report_schema import STRUCTURAL_COLUMNS
from tallyfold.operators.report_silver import (
    FlatReports,
    flatten_reports,
    source_name,
    build_dedup_key,
)
from tallyfold.operators.report_tree import SLICE_KEYS, parse_reports
from tallyfold.plans.books import InputTables
from tallyfold.registry import job
from tallyfold.sources.bronze import ReportStore
from tallyfold.sources.silver import PostingTable
from tallyfold.sources.tables import publish_table, union_by_name
from tallyfold.workspace import (
    materialize,
    create_scratch_folder,
    resolve_output_folder,
    temporary_folder,
)

_COMMON_COLUMNS = (
    *STRUCTURAL_COLUMNS,
    "date",
    "transaction_type",
    "transaction_type_id",
    "name",
    "name_id",
    "memo_description",
    "amount",
)

_FULL_HISTORY_YEARS = range(2018, 2027)


@dataclass(frozen=True)
class Refresh:
    """A parsed refresh configuration: the scope of the refresh and its storage locations.

    Attributes:
        books: The input tables, scoped to the configured fiscal years.
        companies: The companies to refresh, or None for all connected companies.
        store: The bronze store to read reports from.
        tables: The silver table for each dataset.
    """

    books: InputTables
    companies: DataFrame | None
    store: ReportStore
    tables: Mapping[str, PostingTable]

    @classmethod
    def configured(cls, books: InputTables, config: Mapping[str, Any]) -> "Refresh":
        """Validate and parse a configuration without reading any data.

        Args:
            config: Requires ``companies`` (codes, or null for all connected companies),
                ``fiscal_years``, ``folders`` (``root``, plus relative ``bronze`` and ``silver``
                paths for each dataset) and ``write`` (``format``, ``mode``).
                ``folders.partitioned`` selects the bronze layout. ``write.by_company`` also
                partitions a new table by company, and defaults to true if ``companies`` is set.
        """
        spark = books.spark
        datasets = books.settings.report_datasets
        dataset_keys = dict.fromkeys(datasets, True)
        required_keys = {
            "companies": True,
            "fiscal_years": True,
            "folders": {"root": True, "bronze": dataset_keys, "silver": dataset_keys},
            "write": {"format": True, "mode": True},
        }
        require_config_keys(config, required_keys, "the refresh configuration")
        folders = config["folders"]
        write_config = config["write"]
        company_codes = config["companies"]
        companies_df = None
        if company_codes is not None:
            companies_df = spark.createDataFrame(
                [(code,) for code in set(company_codes)], "company string"
            )
        table_options = (
            write_config.get("by_company", company_codes is not None),
            write_config["format"],
            write_config["mode"],
        )
        settings = books.settings.override(fiscal_years=config["fiscal_years"])
        silver_paths = {
            dataset: f"{folders['root']}/{folders['silver'][dataset]}"
            for dataset in datasets
        }
        return cls(
            InputTables(spark, books.data_dir, settings),
            companies_df,
            ReportStore(
                folders["root"], folders["bronze"], folders.get("partitioned", False)
            ),
            {
                dataset: PostingTable(path, *table_options)
                for dataset, path in silver_paths.items()
            },
        )

    def slices(self) -> DataFrame:
        """Return every report slice that the refresh reads."""
        return self.books.planned_slices(companies=self.companies)


@contextmanager
def open_store(
    books: InputTables, slices: DataFrame, store: ReportStore | None
) -> Iterator[ReportStore]:
    """Yield ``store`` if given, or a temporary store of the ``report_files`` rows for ``slices``."""
    if store:
        yield store
        return
    with temporary_folder(books.spark, "bronze") as root:
        yield _export_reports(books, slices, root)


def materialize_flat_reports(
    reports: DataFrame, settings: Settings, *partition_by: str
) -> FlatReports:
    """Flatten reports into an intermediate table with both validation results and postings."""
    flat_df = flatten_reports(
        reports, settings.no_id_columns, settings.keep_unspecified_accounts
    )
    return FlatReports(materialize(flat_df, *partition_by), settings.no_id_columns)


def check_reports(
    store: ReportStore,
    slices: DataFrame,
    settings: Settings = DEFAULTS,
    strict: bool = False,
    require_all: bool = False,
) -> FlatReports:
    """Parse and validate the files for all ``slices``, so that a load can fail before writing.

    Args:
        strict: Raise if any file is invalid.
        require_all: Raise if any slice has no file.
    """
    flat_reports = materialize_flat_reports(
        store.read(slices).dropna(subset="payload"), settings
    )
    if strict:
        raise_on_violations(diagnose(flat_reports.files(), *SLICE_KEYS, "path"))
    if require_all:
        missing = (
            slices.join(flat_reports.files(), SLICE_KEYS, "anti")
            .select(store.path())
            .take(10)
        )
        if missing:
            raise DataError(
                f"report files are missing: {', '.join(row[0] for row in missing)}"
            )
    return flat_reports


def write_silver(
    flat_reports: FlatReports,
    table: PostingTable,
    settings: Settings,
    all_companies: bool = True,
) -> DataFrame:
    """Reload the fiscal years in scope from one dataset's validated reports.

    Invalid files add no rows and are reported in ``<table>.violations``. Returns all silver rows,
    including those not written because their fiscal year is null or out of scope.

    Args:
        all_companies: If false, the reports cover a subset of companies, and the rows of all other
            companies are preserved.
    """
    silver_df = flat_reports.silver(
        settings.fiscal_start_month, settings.keep_twin_postings
    )
    publish_table(
        diagnose(flat_reports.files(), *SLICE_KEYS, "path"), f"{table.path}.violations"
    )
    reload = table.reload if all_companies else table.reload_companies
    reload(silver_df, settings.fiscal_years)
    return silver_df


def load_silver(
    books: InputTables,
    dataset: str,
    store: ReportStore | None,
    table: PostingTable,
    strict: bool = False,
    require_all: bool = False,
    companies: DataFrame | None = None,
) -> DataFrame:
    """Run :func:`check_reports`, then :func:`write_silver`, for some or all connected companies."""
    slices = books.planned_slices(dataset, companies=companies)
    with open_store(books, slices, store) as bronze_store:
        flat_reports = check_reports(
            bronze_store, slices, books.settings, strict, require_all
        )
    return write_silver(flat_reports, table, books.settings, companies is None)


def get_silver_postings(books: InputTables, *columns: str) -> DataFrame:
    """Return the profit-and-loss rows a load would write, with only the columns for aggregation.

    The result has ``corp``, ``acc_id``, ``fiscal_year``, a parsed ``amount`` and the given source
    columns.
    """
    settings = books.settings
    files = books.reports_in_scope("report_files", "pl")
    parsed_reports = parse_reports(files, settings.keep_unspecified_accounts)
    raw_postings = explode_report_postings(
        parsed_reports, "company", no_id_columns=settings.no_id_columns
    )
    cell_columns = {
        name: F.col("record")[name] for name in ("date", "amount", *columns)
    }
    postings = raw_postings.select(
        *alias_columns(corp=F.col("company"), twin=build_dedup_key(), **cell_columns),
        "acc_id",
    )
    postings = postings if settings.keep_twin_postings else postings.distinct()
    return (
        with_fiscal_year(postings, settings.fiscal_start_month)
        .filter(F.col("fiscal_year").isin(*settings.fiscal_years))
        .select(
            "corp",
            "acc_id",
            "fiscal_year",
            parse_amount("amount").alias("amount"),
            *columns,
        )
    )


@job
def pl_silver_load(
    spark: SparkSession,
    data_dir: str,
    store: ReportStore | None = None,
    out_dir: str | None = None,
    strict: bool = False,
    require_all: bool = False,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Load all connected companies' profit-and-loss reports into ``silver/pl``, by fiscal year.

    The table stores every discovered column. The returned DataFrame keeps the common columns and
    serializes the rest as ``name=value`` pairs in ``other_cells``. See :func:`load_silver`.
    """
    table = PostingTable(f"{resolve_output_folder(spark, out_dir)}/silver/pl")
    silver_df = load_silver(
        InputTables(spark, data_dir, settings), "pl", store, table, strict, require_all
    )
    return _project_to_fixed_schema(silver_df, _COMMON_COLUMNS)


@job
def gl_silver_load(
    spark: SparkSession,
    data_dir: str,
    store: ReportStore | None = None,
    out_dir: str | None = None,
    strict: bool = False,
    require_all: bool = False,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Load all connected companies' general ledgers into ``silver/gl``, by fiscal year.

    Works like :func:`pl_silver_load`. Opening balances have no date, so they are returned but not
    written.
    """
    table = PostingTable(f"{resolve_output_folder(spark, out_dir)}/silver/gl")
    silver_df = load_silver(
        InputTables(spark, data_dir, settings), "gl", store, table, strict, require_all
    )
    return _project_to_fixed_schema(silver_df, (*_COMMON_COLUMNS, "balance"))


@job
def silver_refresh_run(
    spark: SparkSession,
    data_dir: str,
    config: Mapping[str, Any] | None = None,
    settings: Settings = DEFAULTS,
    strict: bool = False,
    require_all: bool = False,
) -> DataFrame:
    """Refresh every report dataset from one configuration, then summarize the stored silver rows.

    All datasets are validated before any is written; see :func:`check_reports`. Rows of unlisted
    companies are preserved. See :meth:`Refresh.configured` for the format of ``config``. If it is
    omitted, nine fiscal years of ``report_files`` are loaded into a scratch folder.
    """
    if config is None:
        full_history_settings = settings.override(fiscal_years=_FULL_HISTORY_YEARS)
        config = _build_sample_config(
            InputTables(spark, data_dir, full_history_settings)
        )
    refresh = Refresh.configured(InputTables(spark, data_dir, settings), config)
    settings = refresh.books.settings
    flat_reports = check_reports(
        refresh.store, refresh.slices(), settings, strict, require_all
    )
    silver_dfs = []
    for dataset, table in refresh.tables.items():
        write_silver(
            flat_reports.of_dataset(dataset), table, settings, refresh.companies is None
        )
        silver_df = table.read(spark).select("corp", "fiscal_year", "acc_id", "amount")
        silver_dfs.append(silver_df.withColumn("dataset", F.lit(dataset)))
    aggregations = alias_columns(
        n_rows=F.count("*"),
        n_accounts=F.count_distinct("acc_id"),
        amount=total(parse_amount("amount")),
    )
    return (
        union_by_name(silver_dfs)
        .groupBy("dataset", "corp", "fiscal_year")
        .agg(*aggregations)
    )


@job
def report_load_manifest(
    spark: SparkSession,
    data_dir: str,
    store: ReportStore | None = None,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Record each planned slice's path, load status and row count, to help detect partial loads.

    Writes ``report_manifest``.
    """
    books = InputTables(spark, data_dir, settings)
    slices = books.planned_slices()
    status = first_match(
        [
            (F.isnull("payload"), "missing"),
            (F.col("file_error") == "json", "invalid_json"),
            (F.col("file_error") == "header", "no_header"),
            (~F.col("sound"), "bad_structure"),
            (F.col("n_leaves") == 0, "empty"),
        ]
    ).otherwise("loaded")
    manifest_columns = alias_columns(
        path=quarter_file("company", "period_start"),
        status=status,
        success=F.col("sound"),
        n_rows=F.col("n_leaves"),
    )
    path = f"{resolve_output_folder(spark, out_dir)}/report_manifest"
    with open_store(books, slices, store) as bronze_store:
        reports = parse_reports(
            bronze_store.read(slices), settings.keep_unspecified_accounts
        )
        return publish_table(reports.select(*SLICE_KEYS, *manifest_columns), path)


@job
def account_year_totals(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Sum amounts by company, fiscal year and account, directly from the nested reports."""
    return (
        get_silver_postings(InputTables(spark, data_dir, settings))
        .groupBy("corp", "fiscal_year", "acc_id")
        .agg(
            *alias_columns(
                n_rows=F.count("*"),
                n_bad_amounts=F.count_if(F.isnull("amount")),
                net_amount=total("amount"),
            )
        )
    )


def _export_reports(books: InputTables, slices: DataFrame, root: str) -> ReportStore:
    store = ReportStore(root)
    store.write(
        skew_safe_join(
            get_latest_files(books.table("report_files")), slices, SLICE_KEYS, "semi"
        )
    )
    return store


def _project_to_fixed_schema(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Project silver rows to a schema that does not depend on the discovered columns."""
    extra_columns = sorted(
        set(df.columns) - {*columns, *FISCAL_COLUMNS}, key=source_name
    )
    pairs = (
        F.concat(F.lit(f"{source_name(name)}="), named(name)) for name in extra_columns
    )
    null_string = F.lit(None).cast("string")
    return df.select(
        *(
            named(name) if name in df.columns else null_string.alias(name)
            for name in columns
        ),
        F.concat_ws("|", *pairs).alias("other_cells"),
        *FISCAL_COLUMNS,
    )


def _build_sample_config(books: InputTables) -> dict[str, Any]:
    datasets = books.settings.report_datasets
    return {
        "companies": None,
        "fiscal_years": books.settings.fiscal_years,
        "folders": {
            "root": _export_reports(
                books,
                books.planned_slices(),
                create_scratch_folder(books.spark, "lake"),
            ).root,
            "bronze": {dataset: dataset for dataset in datasets},
            "silver": {dataset: f"silver/{dataset}" for dataset in datasets},
        },
        "write": {"format": "parquet", "mode": "overwrite"},
    }
