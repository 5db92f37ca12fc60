"""Views over the input tables in a data directory, shared across jobs."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfold.config import DEFAULTS, Settings
from tallyfold.functions.columns import evaluate_once
from tallyfold.operators import entities, ledger, snapshots, versions
from tallyfold.operators.currency import to_home_currency
from tallyfold.operators.herd import add_operation_labels
from tallyfold.operators.joins import skew_safe_join
from tallyfold.operators.mappings import resolve_member_groups
from tallyfold.operators.periods import get_quarters_in_scope, explode_quarters
from tallyfold.operators.report_tree import parse_reports
from tallyfold.sources.catalog import read_input, read_payloads


@dataclass(frozen=True)
class InputTables:
    """Reads the input tables in ``data_dir`` using the given settings."""

    spark: SparkSession
    data_dir: str
    settings: Settings = DEFAULTS

    def table(self, name: str) -> DataFrame:
        """Read an input table as stored."""
        return read_input(self.spark, self.data_dir, name)

    def payloads(self, name: str) -> DataFrame:
        """Read an input table of raw JSON, partitioned for parallel parsing."""
        return read_payloads(self.spark, self.data_dir, name)

    def connected_companies(self) -> DataFrame:
        """Return the companies whose accounting data is ingested."""
        return self.table("companies").filter("connected")

    def quarters(self, as_of: date | None = None) -> list[date]:
        """Return the quarters that cover the configured fiscal years."""
        settings = self.settings
        return get_quarters_in_scope(
            settings.fiscal_years, settings.fiscal_start_month, as_of
        )

    def planned_slices(
        self, *datasets: str, companies: DataFrame | None = None
    ) -> DataFrame:
        """Return every report slice in scope, by default for all datasets and connected companies."""
        selected_companies = (
            self.connected_companies() if companies is None else companies
        )
        dataset_names = F.lit(list(datasets or self.settings.report_datasets))
        company_datasets = selected_companies.select(
            "company", F.explode(dataset_names).alias("dataset")
        )
        return explode_quarters(company_datasets, self.quarters())

    def reports_in_scope(self, table: str, dataset: str) -> DataFrame:
        """Return the rows of ``report_files`` or ``report_pulls`` that belong to a planned slice."""
        in_scope = (F.col("dataset") == dataset) & F.col("period_start").isin(
            self.quarters()
        )
        companies = self.connected_companies().select("company")
        return skew_safe_join(
            self.payloads(table).filter(in_scope), companies, ["company"], "semi"
        )

    def parsed_reports(self, *datasets: str, list_postings: bool = False) -> DataFrame:
        """Parse and validate the report files, optionally filtered by dataset."""
        files = self.payloads("report_files")
        if datasets:
            files = files.filter(F.col("dataset").isin(*datasets))
        return parse_reports(
            files, self.settings.keep_unspecified_accounts, list_postings
        )

    def current_documents(self, *entity_names: str) -> DataFrame:
        """Return the latest version of each transaction, optionally filtered by entity."""
        return versions.current_documents(
            _filter_by_entities(self.table("txn_documents"), entity_names)
        )

    def current_objects(self, *entity_names: str) -> DataFrame:
        """Return the objects in each company's latest snapshots, optionally filtered by entity."""
        dimension_snapshots = _filter_by_entities(
            self.table("dimension_snapshots"), entity_names
        )
        return snapshots.get_latest_snapshots(dimension_snapshots)

    def fact_lines(self) -> DataFrame:
        """Return the posting lines of current fact documents, with accounts and prefixed ids."""
        return entities.fact_lines(
            self.current_documents(),
            self.current_objects("Item"),
            self.settings.fact_entities,
        )

    def typed_lines(self) -> DataFrame:
        """Return deduplicated ledger lines, with dates and amounts parsed where valid."""
        return ledger.typed_lines(
            self.table("ledger_lines"), self.settings.fiscal_start_month
        )

    def posted_lines(self, condition: Column | bool = True) -> DataFrame:
        """Return ledger lines with a valid date and amount, applying ``condition`` before parsing."""
        raw_lines = self.table("ledger_lines").filter(F.lit(condition))
        return ledger.posted_lines(raw_lines, self.settings.fiscal_start_month)

    def ranch_lines(self) -> DataFrame:
        """Return labelled posted lines for ranch locations, which are split by operation."""
        ranches = self._ranches().select(F.col("member").alias("location"))
        raw_lines = skew_safe_join(
            self.table("ledger_lines"), ranches, ["location"], "semi"
        )
        return self.labelled(
            ledger.posted_lines(raw_lines, self.settings.fiscal_start_month)
        )

    def labelled(self, lines: DataFrame) -> DataFrame:
        """Add the operation label, month and ranch flag to typed lines."""
        return add_operation_labels(
            lines, self._ranches(), self.settings.operation_labels
        )

    def in_home_currency(self, lines: DataFrame) -> DataFrame:
        """Add the company's ``currency`` to typed lines and convert them at the stored FX rates."""
        currencies = self.table("companies").select(
            F.col("company").alias("corp"), "currency"
        )
        # A plain literal would be constant-folded, removing the currency from the join keys.
        quoted_currency = evaluate_once(F.lit(self.settings.quoted_currency))
        fx_rates = self.table("fx_rates").withColumn("currency", quoted_currency)
        lines_with_currency = skew_safe_join(lines, currencies, ["corp"])
        return to_home_currency(
            lines_with_currency, fx_rates, self.settings.home_currency
        )

    def _ranches(self) -> DataFrame:
        return resolve_member_groups(self.table("contract_members"), "ranch")


def _filter_by_entities(df: DataFrame, entity_names: tuple[str, ...]) -> DataFrame:
    return df.filter(F.col("entity").isin(*entity_names)) if entity_names else df
