"""From raw reports to the rows of a silver table."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tallyfold.functions.columns import fingerprint, build_struct
from tallyfold.operators.periods import FISCAL_COLUMNS, with_fiscal_year
from tallyfold.operators.report_faults import suspects
from tallyfold.operators.report_leaves import postings
from tallyfold.operators.report_schema import STRUCTURAL_COLUMNS, discover_columns
from tallyfold.operators.report_tree import parse_reports

# Names that silver tables use for themselves, and the one name that no table can have.
_GENERATED_COLUMNS = (
    *FISCAL_COLUMNS,
    "dataset",
    "line_id",
    "load_year",
    "batch_id",
    "posting_key",
)
_RESERVED_COLUMNS = (*_GENERATED_COLUMNS, "")

# A digest does not compress, so every byte of it is shuffled. With 128 bits, the chance that any
# two of a trillion different postings share one is below 1 in 10^14.
_DEDUP_KEY_BYTES = 16


def flatten_reports(
    reports: DataFrame, no_id_columns: Sequence[str], keep_unspecified: bool = False
) -> DataFrame:
    """One row per report, with its ``verdict``, and one per posting, with its ``leaf``.

    Stored, this lets a job check all files before it uses any posting while parsing each only
    once. :class:`FlatReports` reads it.
    """
    verdict = build_struct(
        names=F.col("names"),
        sound=F.col("sound"),
        n_leaves=F.col("n_leaves"),
        suspects=suspects(),
    )
    leaves = F.coalesce(postings(no_id_columns=no_id_columns), F.array())
    rows = F.arrays_zip(
        F.array(verdict).alias("verdict"),
        F.concat(F.array(F.lit(None)), leaves).alias("leaf"),
    )
    kept = reports.drop("payload").columns
    return parse_reports(reports, keep_unspecified).select(*kept, F.inline(rows))


@dataclass(frozen=True)
class FlatReports:
    """The stored result of :func:`flatten_reports`."""

    rows: DataFrame
    no_id_columns: Sequence[str]

    def of_dataset(self, dataset: str) -> "FlatReports":
        """The reports of one dataset."""
        return FlatReports(
            self.rows.filter(F.col("dataset") == dataset), self.no_id_columns
        )

    def files(self) -> DataFrame:
        """One row per report: ``names``, ``sound``, ``n_leaves`` and ``suspects``."""
        checked = self.rows.filter(F.isnotnull("verdict.sound"))
        return checked.select("*", "verdict.*").drop("verdict", "leaf")

    def leaves(self) -> DataFrame:
        """One row per posting of the sound reports, repeats included."""
        posted = self.rows.filter(F.isnotnull("leaf.node_path"))
        return posted.select("*", "leaf.*").drop("verdict", "leaf")

    def wide(self) -> DataFrame:
        """The postings in all sound files' columns, null where a file lacks one. Runs a job."""
        return self._widened(
            discover_columns(self.files().filter("sound"), self.no_id_columns)
        )

    def silver(
        self, start_month: int, keep_twins: bool = False, keep: Sequence[str] = ()
    ) -> DataFrame:
        """The postings in the columns of all readable headers, and fiscal ones. Runs a job.

        Args:
            keep_twins: Otherwise equal postings collapse.
            keep: Columns of the reports to carry along.
        """
        names = sorted({"date", *discover_columns(self.files(), self.no_id_columns)})
        return with_fiscal_year(self._widened(names, keep_twins, keep), start_month)

    def _widened(
        self, names: Sequence[str], keep_twins: bool = True, keep: Sequence[str] = ()
    ) -> DataFrame:
        # As JSON, a record is compared in one step and read once, however many columns there are.
        lead = [*keep, "company", "acc_id", "acc_full"]
        rows = self.leaves().select(*lead, F.to_json("record").alias("record"))
        schema = StructType([StructField(name, StringType()) for name in names])
        cells = F.inline(
            F.array(F.from_json("record", schema, {"maxStringLen": str(2**31 - 1)}))
        )
        rows = (rows if keep_twins else rows.distinct()).select(*lead, cells)
        return rows.toDF(*keep, *STRUCTURAL_COLUMNS, *map(stored_name, names))


def stored_name(name: str) -> str:
    """A source column's name in a silver table. No source name has a space, so none can clash."""
    return f"source {name}" if name in _RESERVED_COLUMNS else name


def source_name(stored: str) -> str:
    """The reverse of :func:`stored_name`."""
    return stored.removeprefix("source ")


def build_dedup_key() -> Column:
    """A short value that postings of one company and account id share exactly if they are equal.

    Jobs that only count and sum can so collapse twins without shuffling or discovering columns.
    """
    return F.substring(fingerprint("acc_full", "record"), 1, _DEDUP_KEY_BYTES)
