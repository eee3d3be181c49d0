"""The rude words here are made up for the test."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest

from reviewloom.llm.corpus import read_corpus
from reviewloom.llm.logistic import SparseMatrix, fit_logistic, sigmoid
from reviewloom.llm.toxicity import (
    TrainingConfig,
    is_flagged,
    score_documents,
    train_chain,
)
from reviewloom.llm.toxicity_kinds import SEED_LEXICON
from tests.builders import collect_dicts, values
from tests.llm.samples import (
    document,
    make_documents_df,
    make_documents,
    edge_case_documents,
    random_text,
)

CATEGORIES = ("noise", "insult", "toxic")


@pytest.fixture(scope="module")
def chain(spark):
    rng, texts, labels = random.Random(4), [], []
    for n in range(600):
        word = rng.choice(["snorf", "糊涂虫", "grakk", *[""] * 5])
        texts.append(f"{random_text(n, 20)} 你是{word}吧 {random_text(-n, 9)}")
        insult = None if n % 9 == 0 else word in ("snorf", "糊涂虫")
        noise = rng.random() < 0.5
        labels.append(
            {"doc_id": n, "noise": noise, "insult": insult, "toxic": bool(word)}
        )
    labels += [
        *labels[:50],
        {"toxic": True},
        {"doc_id": 777, "toxic": True},
        {"doc_id": 1},
    ]
    documents = make_documents_df(
        spark, make_documents(texts) + edge_case_documents(), clashing=True
    )
    return train_chain(
        documents, spark.createDataFrame(pa.Table.from_pylist(labels)), CATEGORIES
    )


def test_chain_weights_earlier_models_by_held_out_accuracy(chain):
    noise, insult, toxic = chain.held_out_accuracy
    assert noise < 0.6 and insult == toxic == 1
    assert chain.link_weights[1, 2] > abs(chain.link_weights[0, 2])
    assert not np.tril(chain.link_weights).any()


def test_scoring_handles_edge_case_rows_and_uses_full_text(spark, chain):
    toxic_docs = [
        document(1, random_text(1, 100) + " SNORF!"),
        document(2, "真是糊涂虫"),
        document(3, "grakk"),
    ]
    scored_df = score_documents(
        make_documents_df(spark, edge_case_documents() + toxic_docs, clashing=True),
        chain,
    )
    assert values(scored_df.filter(is_flagged(["toxic"])), "doc_id") == [1, 2, 3]
    assert values(scored_df.filter(is_flagged(["insult"])), "doc_id") == [1, 2]
    rows = collect_dicts(scored_df)
    assert len(rows) == len(edge_case_documents()) + 3 and {
        row["scores"] for row in rows
    } == {"mine"}


def test_categories_are_learned_from_seed_terms_without_flagging_benign_matches(spark):
    seed_terms = {
        "insult": ["snorf", "blib"],
        "threat": ["grakk"],
        "harmless": ["wump"],
        "absent": [],
    }
    words = ["snorf", "grakk", "zeb", "wump", "", ""] * 50
    texts = [f"{random_text(n, 20)} {word}" for n, word in enumerate(words)]
    labels = pa.table(
        {"doc_id": range(300), "toxic": [word not in ("wump", "") for word in words]}
    )
    documents = make_documents_df(
        spark, make_documents(texts) + edge_case_documents(), clashing=True
    )
    config = TrainingConfig(folds=2)
    model = train_chain(
        documents, spark.createDataFrame(labels), ["toxic"], config, seed_terms
    )
    assert (
        model.categories == (*seed_terms, "toxic")
        and (model.link_weights[:2, -1] > 0).all()
    )

    def predict_labels(word: str) -> list[str]:
        scores = model.predict([f"{random_text(999, 20)} {word}"])[0]
        return [name for name, score in zip(model.categories, scores) if score > 0.5]

    assert predict_labels("snorf") == predict_labels("blib " * 9) == ["insult", "toxic"]
    assert predict_labels("grakk") == ["threat", "toxic"] and predict_labels("zeb") == [
        "toxic"
    ]
    assert predict_labels("wump") == predict_labels("") == []


def test_category_does_not_learn_stopwords_of_seed_term_language(spark):
    suffixes = ["the snorf", "the", *["der grakk", "der"] * 4] * 16
    documents = make_documents_df(
        spark,
        make_documents(
            f"{random_text(n, 5)} {suffix}" for n, suffix in enumerate(suffixes)
        ),
    )
    labels = spark.range(len(suffixes)).selectExpr(
        "id AS doc_id", "id % 2 = 0 AS toxic"
    )
    model = train_chain(
        documents, labels, ["toxic"], TrainingConfig(folds=2), {"insult": ["snorf"]}
    )
    assert "snorf" in model.vocabulary and "the" not in model.vocabulary


@pytest.mark.parametrize("cues", [None, SEED_LEXICON], ids=["alone", "after_kinds"])
def test_held_out_accuracy_on_sample_corpus(spark, cues):
    corpus_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    documents, labels = (
        read_corpus(spark, corpus_dir, name) for name in ("documents", "labels")
    )
    train_labels = labels.filter("doc_id % 4 > 0")
    model = train_chain(
        documents, train_labels, ["toxic"], TrainingConfig(folds=2), cues
    )
    holdout_df = score_documents(
        documents.join(labels.filter("doc_id % 4 = 0"), "doc_id"), model
    )
    predictions_df = holdout_df.withColumn("said", is_flagged(["toxic"]))
    y_true, y_pred = np.array(values(predictions_df, "toxic", "said")).T
    assert y_pred[y_true == 1].mean() > 0.88 and y_pred[y_true == 0].mean() < 0.01


def test_fit_logistic_converges_to_minimum():
    rng = np.random.default_rng(0)
    dense = rng.random((300, 20)) * (rng.random((300, 20)) < 0.3) * 8
    labels = rng.random(300) < sigmoid(dense[:, 0] - dense[:, 1])
    train_mask = np.arange(300) < 250
    empty = SparseMatrix(np.zeros(0, int), np.zeros(0, int), np.zeros(0), (300, 0))
    weights = fit_logistic(empty.beside(dense), labels, train_mask, penalty=2)
    gradient = (
        dense[train_mask].T @ (sigmoid(dense @ weights) - labels)[train_mask]
        + 2 * weights
    )
    assert np.abs(gradient).max() < 0.2 and weights[0] > 0.5 > -0.5 > weights[1]
