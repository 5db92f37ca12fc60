"""Suggest operations, accounts and vendor identities for a bookkeeper to review.

The classifiers are trained on earlier fiscal years and evaluated on later ones, whose labels are
held out.
"""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfold.config import DEFAULTS, Settings
from tallyfold.errors import ConfigError
from tallyfold.functions.columns import alias_columns
from tallyfold.functions.money import coalesce_zero, total
from tallyfold.functions.text import non_empty, words
from tallyfold.operators.joins import skew_safe_join
from tallyfold.operators.naive_bayes import predict_labels
from tallyfold.operators.name_matching import correct_typos, name_key
from tallyfold.plans.books import InputTables
from tallyfold.registry import job
from tallyfold.sources.tables import publish_table
from tallyfold.workspace import materialize, resolve_output_folder

_log = logging.getLogger(__name__)


@job
def operation_mode_classifier(
    spark: SparkSession,
    data_dir: str,
    last_training_year: int = 2023,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Classify each ranch line into one of two operations, training on the sparse class labels.

    This is a line-level alternative to allocating by herd share. Writes ``operation_accuracy``.
    """
    if len(settings.operation_labels) != 2:
        raise ConfigError("the operation classifier needs exactly two operation_labels")
    first_label, second_label = settings.operation_labels
    lines = InputTables(spark, data_dir, settings).ranch_lines()
    tokens = _build_feature_tokens("acc_full", "location")
    predictions = _predict_later_years(lines, tokens, last_training_year, balanced=True)

    confidence = F.coalesce("confidence", F.lit(0.5))
    p_first = F.when(F.col("prediction") == first_label, confidence).otherwise(
        1 - confidence
    )
    result = predictions.select(
        "line_id",
        "label",
        p_first.alias(f"p_{first_label.lower()}"),
        F.when(p_first >= 0.5, first_label).otherwise(second_label).alias("predicted"),
    )
    _report_accuracy(
        result,
        "predicted",
        f"{resolve_output_folder(spark, out_dir)}/operation_accuracy",
    )
    return result


@job
def account_suggestion(
    spark: SparkSession,
    data_dir: str,
    last_training_year: int = 2023,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Suggest each posting's account from its type, counterparty, memo and amount.

    A high-confidence suggestion that differs from the booked account indicates likely miscoding.
    Writes ``account_accuracy``.
    """
    lines = (
        InputTables(spark, data_dir, settings)
        .posted_lines()
        .withColumn("label", F.col("acc_full"))
    )
    predictions = _predict_later_years(
        lines, _build_feature_tokens("transaction_type", "name"), last_training_year
    )
    _report_accuracy(
        predictions,
        "prediction",
        f"{resolve_output_folder(spark, out_dir)}/account_accuracy",
    )
    return predictions.select(
        "line_id",
        *alias_columns(acc_full=F.col("label"), suggested=F.col("prediction")),
        "confidence",
    )


@job
def vendor_identity_resolution(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Match vendors recorded under different ids and spellings across companies.

    Returns one row per current vendor. Vendors sharing an ``identity`` are treated as one business.
    ``match`` is ``spelling`` if matching required a typo correction, ``name`` if it did not, and
    ``single`` for an unmatched vendor. ``spend`` is in the company's own currency.
    """
    inputs = InputTables(spark, data_dir, settings)
    key_columns = alias_columns(vendor_id=F.col("id"), name_key=name_key("name"))
    entities = materialize(
        inputs.current_objects().select("company", "entity", "name", *key_columns)
    )
    vendors = entities.filter("entity = 'Vendor'")
    corrections = correct_typos(vendors, entities.filter("entity != 'Vendor'"))
    fallback_identity = F.to_json(F.array("company", "vendor_id"))
    resolved = materialize(
        skew_safe_join(vendors, corrections, ["name_key"]).withColumn(
            "identity", F.coalesce("intended_key", fallback_identity)
        )
    )
    was_corrected = F.col("name_key") != F.col("intended_key")
    is_uppercase = F.col("name") == F.upper("name")
    canonical = F.min(F.struct(was_corrected, F.length("name"), is_uppercase, "name"))
    identities = resolved.groupBy("identity").agg(
        *alias_columns(
            common_name=canonical["name"],
            n_vendors=F.count("*"),
            n_companies=F.count_distinct("company"),
        )
    )
    vendor_spend = (
        inputs.posted_lines(F.col("transaction_type").isin(*settings.purchase_types))
        .groupBy(*alias_columns(company=F.col("corp"), vendor_id=F.col("name_id")))
        .agg(total(-F.col("amount")).alias("spend"))
    )
    is_unmatched = F.col("n_vendors") == 1
    match_type = (
        F.when(is_unmatched, "single").when(was_corrected, "spelling").otherwise("name")
    )
    return (
        skew_safe_join(resolved, identities, ["identity"])
        .join(vendor_spend, ["company", "vendor_id"], "left")
        .select(
            "company",
            "vendor_id",
            "name",
            *identities.columns,
            *alias_columns(match=match_type, spend=coalesce_zero("spend")),
        )
    )


def _build_feature_tokens(*categorical_columns: str) -> Column:
    """Build tokens from memo words, a signed log-scale amount bucket and categorical columns."""
    amount_bucket = F.signum("amount") * F.ceil(F.log2(F.abs("amount") + 2))
    features = {
        "amount": amount_bucket.cast("string"),
        **{name: non_empty(name) for name in categorical_columns},
    }
    tokens = F.array(
        *(F.concat(F.lit(f"{name}="), value) for name, value in features.items())
    )
    return F.array_union(
        F.array_compact(tokens), words(F.coalesce("memo_description", F.lit("")))
    )


def _predict_later_years(
    lines: DataFrame, tokens: Column, last_training_year: int, balanced: bool = False
) -> DataFrame:
    examples = materialize(
        lines.select("line_id", "label", "fiscal_year", tokens.alias("tokens"))
    )
    is_training_year = F.col("fiscal_year") <= last_training_year
    training = examples.filter(is_training_year & F.isnotnull("label"))
    return predict_labels(training, examples.filter(~is_training_year), balanced)


def _report_accuracy(predictions: DataFrame, prediction_column: str, path: str) -> None:
    is_correct = F.col("label") == F.col(prediction_column)
    metrics = alias_columns(
        n_lines=F.count("*"),
        n_right=F.count_if(is_correct),
        accuracy=F.avg(is_correct.cast("int")),
    )
    per_label = publish_table(
        predictions.dropna(subset="label").groupBy("label").agg(*metrics), path
    )
    n_correct, n_lines = per_label.agg(F.sum("n_right"), F.sum("n_lines")).first()
    _log.info(
        "%s of %s later lines predicted rightly; see %s",
        n_correct or 0,
        n_lines or 0,
        path,
    )
