"""Schema discovery, provenance and synonym mapping for report columns."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyfold.config import DEFAULTS, Settings
from tallyfold.functions.columns import alias_columns
from tallyfold.operators.report_leaves import (
    report_cell_lists,
    explode_report_cells,
    explode_report_postings,
)
from tallyfold.operators.report_schema import STRUCTURAL_COLUMNS, classify_columns
from tallyfold.operators.report_tree import SLICE_KEYS, parse_reports, parse_headers
from tallyfold.operators.synonyms import (
    first_filled_cell,
    harmonize,
    narrow_to_header,
    suggest_synonyms,
    synonym_columns,
    with_synonym_lists,
)
from tallyfold.plans.books import InputTables
from tallyfold.registry import job
from tallyfold.sources.tables import publish_table
from tallyfold.workspace import materialize, resolve_output_folder


@job
def report_schema_discovery(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Derive each dataset's ordered silver schema from the headers of all its files.

    Files whose headers cannot be parsed are skipped and listed in ``unreadable_headers``.
    """
    headers = materialize(_load_report_headers(spark, data_dir))
    unreadable = headers.filter(F.isnull("names")).select("file_id", *SLICE_KEYS)
    publish_table(
        unreadable, f"{resolve_output_folder(spark, out_dir)}/unreadable_headers"
    )

    structural_position = F.array_position(
        F.lit(list(STRUCTURAL_COLUMNS)), F.col("column_name")
    )
    window = Window.partitionBy("dataset").orderBy(
        structural_position == 0, structural_position, "column_name"
    )
    roles = classify_columns(
        headers.filter(F.isnotnull("names")), settings.no_id_columns, "dataset"
    )
    position = F.row_number().over(window) - 1
    return roles.select("dataset", "column_name", position.alias("position"), "role")


@job
def column_provenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show which file introduced each report column, and how widely the column is used."""
    occurrences = _load_report_headers(spark, data_dir).select(
        "*", F.posexplode("names").alias("position", "column_name")
    )
    is_first_in_file = (
        F.array_position("names", F.col("column_name")) == F.col("position") + 1
    )
    first_file = F.min(F.struct("period_start", "company", "file_id"))
    return occurrences.groupBy("dataset", "column_name").agg(
        *alias_columns(
            n_files=F.count_if(is_first_in_file),
            n_companies=F.count_distinct("company"),
            n_titles=F.count_distinct(F.get("titles", "position")),
            first_period=first_file["period_start"],
            last_period=F.max("period_start"),
            first_company=first_file["company"],
            first_file_id=first_file["file_id"],
        )
    )


@job
def report_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how each report's columns differ from those of the company's previous report."""
    window = Window.partitionBy("company", "dataset").orderBy("period_start", "file_id")

    def format_difference(left: str, right: str) -> Column:
        return F.array_join(F.sort_array(F.array_except(left, right)), "|")

    def has_moved(name: Column) -> Column:
        return F.array_position("names", name) != F.array_position("before", name)

    return (
        _load_report_headers(spark, data_dir)
        .filter(F.isnotnull("names"))
        .withColumn("before", F.lag("names").over(window))
        .select(
            "file_id",
            "names",
            *alias_columns(
                previous_file_id=F.lag("file_id").over(window),
                added=format_difference("names", "before"),
                removed=format_difference("before", "names"),
                moved=F.exists(F.array_intersect("names", "before"), has_moved),
            ),
        )
        .withColumn("names", F.array_join("names", "|"))
    )


@job
def harmonize_columns(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Map the company-specific columns of profit-and-loss postings to the canonical gold columns.

    Silver keeps the source columns separate. The synonyms come from the settings.
    """
    source_columns = synonym_columns(settings.column_synonyms)
    parsed = InputTables(spark, data_dir, settings).parsed_reports("pl")
    postings = explode_report_postings(
        parsed,
        "file_id",
        "company",
        only=source_columns,
        no_id_columns=settings.no_id_columns,
    )
    silver = postings.withColumns(
        {name: F.col("record")[name] for name in source_columns}
    )
    return harmonize(silver, settings.column_synonyms).select(
        "file_id",
        "node_path",
        F.col("company").alias("corp"),
        F.col("common.doc_number.value").alias("doc_number"),
        F.col("common.location.value").alias("location"),
        F.col("common.location.id").alias("location_id"),
        F.col("common.class.value").alias("class"),
        F.col("common.class.id").alias("class_id"),
        F.col("common.class.column").alias("class_column"),
    )


@job
def company_column_synonyms(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Map each posting to the canonical gold columns using its company's synonyms.

    Synonyms come from the ``column_synonyms`` table, so Division can be a location for one company
    and a class for another. They are joined per report to avoid a much larger posting-level join.
    """
    inputs = InputTables(spark, data_dir)
    target_columns = ["doc_number", "location", "class"]
    synonyms = inputs.table("column_synonyms")
    files = with_synonym_lists(
        inputs.payloads("report_files"), synonyms, target_columns
    )
    parsed = narrow_to_header(
        parse_reports(files, settings.keep_unspecified_accounts), target_columns
    )
    cells = report_cell_lists(
        parsed, "file_id", "company", "synonyms", names="listed_names"
    )
    postings = cells.withColumns(
        {name: first_filled_cell(F.col("synonyms")[name]) for name in target_columns}
    )
    fields_by_suffix = {"": "cell_value", "_id": "cell_id", "_column": "column_name"}
    return postings.select(
        *("file_id", "node_path", F.col("company").alias("corp")),
        *(
            F.col(name)[field].alias(name + suffix)
            for name in target_columns
            for suffix, field in fields_by_suffix.items()
        ),
    ).drop("doc_number_id")


@job
def column_synonym_suggestion(
    spark: SparkSession,
    data_dir: str,
    min_score: float = 0.45,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Suggest equivalent report columns across companies as candidates for the synonym setting.

    ``is_configured`` flags the pairs that are already synonyms in the settings.
    """
    cells = explode_report_cells(
        InputTables(spark, data_dir, settings).parsed_reports(), "company", "names"
    )
    pairs = suggest_synonyms(cells).filter(F.col("score") >= min_score)
    is_configured = F.exists(
        F.lit([list(names) for names in settings.column_synonyms.values()] or [[""]]),
        lambda names: F.array_contains(names, F.col("column_name"))
        & F.array_contains(names, F.col("synonym")),
    )
    return pairs.withColumn("is_configured", is_configured)


def _load_report_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    files = InputTables(spark, data_dir).payloads("report_files")
    return parse_headers(files).select("file_id", *SLICE_KEYS, "titles", "names")
