"""Bronze layer storage for raw reports, raw transaction pages and dimension snapshots."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfold.functions.columns import alias_columns, map_values
from tallyfold.functions.paths import (
    folder_name,
    decode_partition_value,
    month_file,
    month_partition_path,
    quarter_file,
)
from tallyfold.session import limit_listing_parallelism
from tallyfold.sources.catalog import SCHEMAS
from tallyfold.sources.files import list_files, read_files, write_files
from tallyfold.sources.partition_files import (
    read_partition_files,
    replace_many_partitions,
)
from tallyfold.workspace import materialize

_SNAPSHOT_PARTITION_COLUMNS = ["entity", "company", "extracted_at"]
_STORED_PAGE_SCHEMA = (
    "page_id bigint, company string, entity string, window_start date, payload string"
)


@dataclass(frozen=True)
class ReportStore:
    """A store of raw reports, with one JSON file per company, dataset and quarter.

    Attributes:
        root: The parent folder of the dataset folders.
        folders: Each dataset's folder, relative to the root. Defaults to the dataset name.
        partitioned: Use the layout ``company=<c>/year=<yyyy>/month=<MM>/raw.json`` instead of
            ``<company>/<year>_<month>.json``.
    """

    root: str
    folders: Mapping[str, str] = field(default_factory=dict)
    partitioned: bool = False

    def path(self) -> Column:
        """Build the path of a slice's file, relative to the root."""
        build_file_path = month_file if self.partitioned else quarter_file
        dataset_folder = F.coalesce(
            map_values("dataset", self.folders), folder_name("dataset")
        )
        return F.concat_ws(
            "/", dataset_folder, build_file_path(folder_name("company"), "period_start")
        )

    def write(self, reports: DataFrame) -> DataFrame:
        """Write each ``payload`` to its slice's file and return the rows with ``path`` instead."""
        return write_files(reports.withColumn("path", self.path()), self.root)

    def read(self, slices: DataFrame) -> DataFrame:
        """Read only the files for ``slices``. ``payload`` is null if missing, ``''`` if empty."""
        files = read_files(slices.withColumn("path", self.path()), self.root)
        return files.withColumn("payload", F.col("content").cast("string")).drop(
            "content"
        )

    def stream(self, spark: SparkSession, files_per_batch: int) -> DataFrame:
        """Stream each new file once, as ``dataset``, ``company``, ``path`` and ``payload``."""
        files = spark.readStream.option("maxFilesPerTrigger", files_per_batch).text(
            self.root, wholetext=True, recursiveFileLookup=True, pathGlobFilter="*.json"
        )
        path_parts = F.split("_metadata.file_path", "/")
        company_index = -4 if self.partitioned else -2
        dataset_folder = decode_partition_value(
            F.element_at(path_parts, company_index - 1)
        )
        dataset_by_folder = {
            path.rpartition("/")[2]: dataset for dataset, path in self.folders.items()
        }
        return files.select(
            *alias_columns(
                dataset=F.coalesce(
                    map_values(dataset_folder, dataset_by_folder), dataset_folder
                ),
                company=_parse_partition_value(F.element_at(path_parts, company_index)),
                path=F.col("_metadata.file_path"),
                payload=F.col("value"),
            )
        )


def build_page_path() -> Column:
    """Build a page's path: ``entity=<e>/company=<c>/year=<yyyy>/month=<MM>/<page_id>.json``."""
    month_path = month_partition_path(folder_name("company"), "window_start")
    return F.format_string(
        "entity=%s/%s/%d.json", folder_name("entity"), month_path, "page_id"
    )


def read_pages(
    spark: SparkSession, root: str, months: Sequence[date] = ()
) -> DataFrame:
    """Read the stored pages for ``months`` (all by default) without listing other partitions."""
    month_patterns = ",".join(
        f"year={month.year:04}/month={month.month:02}" for month in months
    )
    location = f"{root}/entity=*/company=*/{{{month_patterns}}}" if months else root
    try:
        with limit_listing_parallelism(spark):
            files = spark.read.text(location, wholetext=True, recursiveFileLookup=True)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], _STORED_PAGE_SCHEMA)
    path_parts = F.split("_metadata.file_path", "/")
    entity, company, year, month = (
        _parse_partition_value(F.element_at(path_parts, i)) for i in range(-5, -1)
    )
    return files.select(
        *alias_columns(
            page_id=F.substring_index("_metadata.file_name", ".", 1).cast("bigint"),
            company=company,
            entity=entity,
            window_start=F.make_date(year, month, F.lit(1)),
            payload=F.col("value"),
        )
    )


def write_snapshots(snapshots: DataFrame, root: str) -> None:
    """Write snapshots by entity, company and extraction time, overwriting matching partitions.

    Range partitioning keeps a small snapshot in one file and splits a large one across tasks.
    """
    spark = snapshots.sparkSession
    n_tasks = max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    utc_time = F.timestamp_add("MICROSECOND", F.unix_micros("extracted_at"), epoch)
    repartitioned_df = snapshots.repartitionByRange(
        n_tasks, *_SNAPSHOT_PARTITION_COLUMNS, "id"
    )
    replace_many_partitions(
        repartitioned_df.withColumn("extracted_at", utc_time),
        root,
        _SNAPSHOT_PARTITION_COLUMNS,
    )


def list_snapshot_files(spark: SparkSession, root: str) -> DataFrame:
    """List the ``path`` of every snapshot file with its entity, company and extraction time."""
    path_parts = F.split("path", "/")
    entity, company, timestamp_str = (
        _parse_partition_value(F.get(path_parts, i), in_uri=False) for i in range(3)
    )
    extracted_at = F.try_to_timestamp(F.concat(timestamp_str, F.lit("Z")))
    partition_pattern = "".join(
        f"{name}=[^/]*/" for name in _SNAPSHOT_PARTITION_COLUMNS
    )
    return materialize(
        list_files(spark, root)
        .filter(
            F.col("path").rlike(f"^{partition_pattern}[^._][^/]*$")
            & (F.col("size") > 0)
        )
        .select(
            "path",
            *alias_columns(entity=entity, company=company, extracted_at=extracted_at),
        )
    )


def read_snapshots(
    spark: SparkSession, root: str, files: DataFrame | None = None
) -> DataFrame:
    """Read only the given ``files`` from :func:`list_snapshot_files`, or all files by default."""
    files = list_snapshot_files(spark, root) if files is None else files
    return read_partition_files(files, root, SCHEMAS["dimension_snapshots"])


def _parse_partition_value(folder: Column, in_uri: bool = True) -> Column:
    return decode_partition_value(F.substring_index(folder, "=", -1), in_uri)
