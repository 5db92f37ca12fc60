"""Queries that run each corpus operator on its full input table with production parameters."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfold.functions.columns import alias_columns
from tallyfold.llm import personal_data, secret_scan
from tallyfold.llm.corpus import read_corpus
from tallyfold.llm.decontamination import find_contamination
from tallyfold.llm.embedding_dedup import cluster_embeddings
from tallyfold.llm.html_extraction import extract_main_text
from tallyfold.llm.jaccard_join import cluster_by_jaccard
from tallyfold.llm.line_dedup import dedup_lines
from tallyfold.llm.packing import pack_documents
from tallyfold.llm.quality import QualityModel, fit_quality_model, score_quality
from tallyfold.llm.spans import listed, filter_spans_by_kind
from tallyfold.llm.token_store import TokenStore, write_token_store
from tallyfold.workspace import resolve_output_folder

MIN_QUALITY = 0.3
LINE_EDIT_PERCENT = 5
END_OF_DOCUMENT = 1


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove exact and near duplicates of earlier lines from every document."""
    deduped_df = dedup_lines(
        read_corpus(spark, data_dir, "documents"), edit_percent=LINE_EDIT_PERCENT
    )
    return deduped_df.select("doc_id", "text", "n_lines", "n_lines_removed")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document overlap benchmark passages, and which items match."""
    docs, items = (
        read_corpus(spark, data_dir, table) for table in ("documents", "benchmark")
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return find_contamination(docs, items, window_words=10).select(
        *("doc_id", "n_words", "n_hit"),
        *alias_columns(
            n_items=F.size("item_ids").cast("bigint"),
            items_sha256=F.sha2(item_ids_csv, 256),
            contaminated=F.col("n_hit") > 0,
            n_near_items=F.size("near_item_ids").cast("bigint"),
        ),
    )


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings at a cosine similarity of 0.95 and keep the first of each cluster."""
    return cluster_embeddings(
        read_corpus(spark, data_dir, "embeddings"), threshold=0.95
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    extracted_df = extract_main_text(read_corpus(spark, data_dir, "pages"))
    n_chars = F.length("text").cast("bigint").alias("n_chars")
    return extracted_df.select("page_id", "url", "text", n_chars)


def shingle_similarity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents at a Jaccard similarity of 0.85 over four-word shingles."""
    docs = read_corpus(spark, data_dir, "documents")
    return cluster_by_jaccard(docs, shingle_words=4, threshold=0.85)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document and flag the 20% held out from training."""
    docs = read_corpus(spark, data_dir, "documents")
    scored_df = score_quality(
        docs, fit_production_quality_model(docs, data_dir), MIN_QUALITY
    )
    return scored_df.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        *("score", "predicted", "n_passages", "top_passage", "top_attention"),
    )


def fit_production_quality_model(docs: DataFrame, data_dir: str) -> QualityModel:
    """Fit a model on ``docs`` with the labels in ``data_dir``, excluding the evaluation holdout."""
    labels = read_corpus(docs.sparkSession, data_dir, "labels")
    return fit_quality_model(docs, labels.filter(~_is_held_out()))


def length_bucket_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all document tokens into training batches that need little padding."""
    return pack_documents(read_corpus(spark, data_dir, "documents"))


def token_store_round_trip(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each document's token ids to ``tokens``, read them back by key and checksum them."""
    docs = read_corpus(spark, data_dir, "documents")
    store = write_token_store(
        docs, f"{resolve_output_folder(spark, out_dir)}/tokens", END_OF_DOCUMENT
    )
    digest_cols = alias_columns(
        n_tokens=(F.octet_length("ids") / 4).cast("bigint"), ids_crc32=F.crc32("ids")
    )
    return TokenStore.open(store.uri).read(docs).select("doc_id", "start", *digest_cols)


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report counts and locations of secrets per document, without exposing the values."""
    scanned_df = secret_scan.scan_secrets(read_corpus(spark, data_dir, "documents"))
    return _build_span_report(scanned_df, "secrets", secret_scan.BASE_KINDS)


def personal_data_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report counts and locations of personal data per document, without exposing the values."""
    scanned_df = personal_data.scan_personal_data(
        read_corpus(spark, data_dir, "documents")
    )
    return _build_span_report(scanned_df, "personal_data", personal_data.BASE_KINDS)


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def _build_span_report(
    scanned_df: DataFrame, spans_col: str, base_kinds: tuple[str, ...]
) -> DataFrame:
    return scanned_df.select(
        "doc_id",
        *(
            F.size(filter_spans_by_kind(spans_col, kind))
            .cast("bigint")
            .alias(f"n_{kind}")
            for kind in base_kinds
        ),
        *alias_columns(
            base_sha256=F.sha2(
                listed(filter_spans_by_kind(spans_col, *base_kinds)), 256
            ),
            spans=listed(spans_col),
        ),
    )
