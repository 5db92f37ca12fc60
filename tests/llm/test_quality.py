"""Test the quality classifier's gradients, attention and held-out accuracy."""

import random

import numpy as np

from tallyfold.llm.attention import AttentionModel, fit_attention
from tallyfold.llm.corpus import read_corpus
from tallyfold.llm.passages import Bags
from tallyfold.llm.quality import fit_quality_model, score_quality
from tallyfold.llm.queries import quality_scores
from tests.llm.support import collect_sorted_by_id, documents, prose

# Synthetic low-quality text: 64 words, exactly one passage.
SPAM_TEXT = "BUY!!! $$$ " * 32


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    bags = Bags(rng.normal(size=(9, 5)), np.array([1, 3, 5]))
    labels = np.array([1.0, 0.0, 1.0])
    initial_weights = fit_attention(bags, labels, steps=0).weights
    weights = {
        name: rng.normal(size=value.shape) / 3
        for name, value in initial_weights.items()
    }
    model = AttentionModel(np.zeros(5), weights)

    def compute_loss(name: str, step: np.ndarray) -> float:
        perturbed_model = AttentionModel(
            model.centre, weights | {name: weights[name] + step}
        )
        scores = perturbed_model.apply(bags).scores
        return -np.log(np.where(labels, scores, 1 - scores)).mean()

    for name, gradient in model.gradients(bags, labels).items():
        step = 1e-6 * rng.normal(size=gradient.shape)
        central_difference = (compute_loss(name, step) - compute_loss(name, -step)) / 2
        assert np.isclose(
            central_difference, (gradient * step).sum(), rtol=1e-4, atol=0
        ), name


def test_attention_locates_spam_passage_using_only_document_labels(spark):
    rng, texts = random.Random(0), []
    for n in range(240):
        passages = [prose(rng, 64) for _ in range(8)]
        if n % 2:
            passages[n // 2 % 8] = SPAM_TEXT
        texts.append(" ".join(passages))
    texts.append(f"{prose(rng, 64 * 15)} {SPAM_TEXT}")
    label_rows = [(n, 1 - n % 2) for n in range(200)] + [
        (0, 1),
        (201, None),
        (202, 7),
        (999, 0),
    ]
    labels = spark.createDataFrame(label_rows, "doc_id long, quality int")
    docs = documents(spark, enumerate(texts))
    rows = collect_sorted_by_id(score_quality(docs, fit_quality_model(docs, labels)))[
        200:
    ]

    assert [row["predicted"] for row in rows] == [1, 0] * 20 + [0]
    assert [row["top_passage"] for row in rows[1::2]] == [
        n % 8 for n in range(100, 120)
    ]
    assert (rows[-1]["n_passages"], rows[-1]["top_passage"]) == (16, 15)


def test_training_uses_all_passages_of_sampled_documents(spark, monkeypatch):
    bag_sizes = []
    monkeypatch.setattr(
        "tallyfold.llm.quality.fit_attention",
        lambda bags, _: bag_sizes.append(bags.sizes.tolist()),
    )
    docs = documents(spark, [(n, prose(random.Random(n), 64 * 100)) for n in range(4)])
    labels = spark.createDataFrame(
        [(n, n % 2) for n in range(4)], "doc_id long, quality int"
    )
    fit_quality_model(docs, labels)
    assert bag_sizes.pop() == [100] * 4
    fit_quality_model(docs, labels, sample_passages=150)
    assert bag_sizes.pop() == [100] * 2


def test_per_class_recall_on_held_out_sample_documents(spark, given_tables):
    scored_df = quality_scores(spark, given_tables).filter("held_out")
    rows = scored_df.join(
        read_corpus(spark, given_tables, "labels"), "doc_id"
    ).collect()
    for label in (0, 1):
        assert (
            np.mean([row.predicted == label for row in rows if row.quality == label])
            >= 0.9
        )


def test_model_without_labels_scores_edge_case_rows_one_half(spark):
    docs = documents(
        spark, [*enumerate([None, "", " \n", "é " * 640_000, "a"]), (4, "a")]
    )
    model = fit_quality_model(
        docs, spark.createDataFrame([], "doc_id long, quality int")
    )
    rows = collect_sorted_by_id(score_quality(docs, model, min_score=0.5))
    assert {(row["score"], row["predicted"]) for row in rows} == {(0.5, 1)}
    assert [row["n_passages"] for row in rows] == [1, 1, 1, 10_000, 1, 1]
    assert collect_sorted_by_id(score_quality(documents(spark, []), model)) == []
