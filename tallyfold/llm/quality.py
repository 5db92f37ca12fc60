"""Score document quality with attention-based multiple-instance learning.

Each document is a bag of passages. Labels exist only at the document level, so the model learns
which passages determine the score; one low-quality passage can outweigh many good ones.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfold.llm.attention import AttentionModel, fit_attention
from tallyfold.llm.corpus import split_batches, sizes_to_offsets
from tallyfold.llm.passages import N_FEATURES, Bags, build_passage_bags
from tallyfold.workspace import materialize, scratch_scope

_BATCH_BYTES = 1 << 19
_PREDICTION_SCHEMA = "struct<score: double, n_passages: bigint, top_passage: bigint, top_attention: double>"


@dataclass(frozen=True)
class QualityModel:
    """A fitted attention network and the passage length it was trained with."""

    network: AttentionModel
    passage_words: int


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    passage_words: int = 64,
    max_documents: int = 8_000,
    sample_passages: int = 192_000,
) -> QualityModel:
    """Fit a model that predicts ``labels.quality`` (0 or 1, by ``doc_id``) from ``text`` alone.

    Other label values and labels for unknown documents are ignored. Multiple labels for a document
    are averaged, and rows with duplicate ids use the lexicographically greatest text. With no
    labels, the model scores every text 0.5.

    Args:
        max_documents: Maximum number of labelled documents to train on, sampled by a hash of
            their id.
        sample_passages: Whole documents are sampled in hash order until they total this many
            passages. With the default, the sample is at most 76 MB plus one document.
    """
    targets = (
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("target"))
        .join(docs.select("doc_id").distinct(), "doc_id", "semi")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_documents)
    )

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text", _BATCH_BYTES):
            bags = build_passage_bags(batch["text"], passage_words)
            serialized_bags = [
                passages.astype(np.float16).tobytes()
                for passages in np.split(
                    bags.features, sizes_to_offsets(bags.sizes)[1:-1]
                )
            ]
            yield batch.drop_columns("text").append_column(
                "bag", pa.array(serialized_bags, pa.binary())
            )

    features_df = (
        docs.select(F.col("doc_id").cast("bigint"), "text")
        .join(F.broadcast(targets), "doc_id")
        .groupBy("doc_id", "target")
        .agg(F.max("text").alias("text"))
        .mapInArrow(extract_features, "doc_id bigint, target double, bag binary")
    )
    with scratch_scope():
        sample = sorted(
            _sample_bags(materialize(features_df), sample_passages).collect()
        )
    features = np.frombuffer(b"".join(row.bag for row in sample), np.float16)
    sizes = np.array(
        [len(row.bag) // (features.itemsize * N_FEATURES) for row in sample], np.int64
    )
    bags = Bags(features.reshape(-1, N_FEATURES), sizes)
    network = fit_attention(bags, np.array([row.target for row in sample]))
    return QualityModel(network, passage_words)


def predict_quality(text: str, model: QualityModel) -> Column:
    """Return a struct with the full text's quality ``score`` (0 to 1) and attention details.

    The other fields are ``n_passages``, ``top_passage`` (zero-based; the first on ties) and its
    weight ``top_attention``. Null, empty and blank texts are treated as one empty passage.
    """

    @F.arrow_udf(_PREDICTION_SCHEMA)
    def predict_texts(texts: pa.Array) -> pa.Array:
        batches = split_batches(
            [pa.record_batch({"text": texts})], "text", _BATCH_BYTES
        )
        return pa.concat_arrays(
            [_predict_batch(batch["text"], model) for batch in batches]
        )

    return predict_texts(text)


def score_quality(
    docs: DataFrame, model: QualityModel, min_score: float = 0.3
) -> DataFrame:
    """Return each row's ``doc_id``, the ``predict_quality`` fields and ``predicted`` (0 or 1).

    Rows are scored without a shuffle, and duplicate rows and rows with a null id are preserved.
    A score of exactly ``min_score`` predicts 1. Other input columns are ignored.
    """
    scored_df = docs.select("doc_id", predict_quality("text", model).alias("verdict"))
    predicted = (F.col("verdict.score") >= min_score).cast("int")
    return scored_df.select("doc_id", "verdict.*", predicted.alias("predicted"))


def _predict_batch(texts: pa.Array, model: QualityModel) -> pa.StructArray:
    bags = build_passage_bags(texts, model.passage_words)
    # Use float64: in single precision, scores would vary slightly with batch composition.
    bags = bags._replace(features=bags.features.astype(np.float64))
    output = model.network.apply(bags)
    offsets = sizes_to_offsets(bags.sizes)[:-1]
    text_indices = np.repeat(np.arange(len(texts)), bags.sizes)
    top_indices = np.lexsort((-output.attention, text_indices))[offsets]
    fields = {
        "score": output.scores.astype(np.float64),
        "n_passages": bags.sizes,
        "top_passage": top_indices - offsets,
        "top_attention": output.attention[top_indices].astype(np.float64),
    }
    return pa.record_batch(fields).to_struct_array()


def _sample_bags(features_df: DataFrame, n_passages: int) -> DataFrame:
    """Take rows in ``doc_id`` hash order until their bags total at least ``n_passages``."""
    bag_size_col = F.octet_length("bag") / (np.dtype(np.float16).itemsize * N_FEATURES)
    for id_hash, bag_size in sorted(
        features_df.select(F.xxhash64("doc_id"), bag_size_col).collect()
    ):
        n_passages -= bag_size
        if n_passages <= 0:
            return features_df.filter(F.xxhash64("doc_id") <= id_hash)
    return features_df
