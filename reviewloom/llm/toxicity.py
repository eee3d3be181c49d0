"""Score toxicity with a chain of linear classifiers (Read et al., 2011).

Each category is a link in the chain: a logistic regression on the text's terms and the preceding
categories' probabilities. Terms are scaled by their log-count ratio (Wang and Manning, 2012).
"""

import math
import re
from collections import Counter
from collections.abc import Collection, Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_max,
    arrays_zip,
    arrow_udf,
    broadcast,
    col,
    count_if,
    desc,
    expr,
    greatest,
    inline,
    lit,
    log,
    pmod,
    xxhash64,
)

from reviewloom.llm.corpus import wrap_rows, readable, unwrap_rows, uniform
from reviewloom.llm.logistic import SparseMatrix, fit_logistic, sigmoid
from reviewloom.operators.ranking import top_k
from reviewloom.session import materialize, scratch_table

_HAN_RANGE = r"\u3400-\u9fff"
_TOKEN_PATTERN = re.compile(rf"[^\W{_HAN_RANGE}]+|[^\w\s]+|[{_HAN_RANGE}]")
_HAN_RUN_PATTERN = re.compile(f"[{_HAN_RANGE}]{{2,}}")
_STEM_CHARS = 5
_SHORT_TEXT_TOKENS = 100
_MIN_EVIDENCE = 10.83  # G-test critical value at p = 0.001
_MIN_POSITIVE_TEXTS = (
    3  # in a rare category, fewer texts could pass the G-test by chance
)
_MIN_RATIO = (
    3  # in a large sample, even common words with a tiny effect size pass the G-test
)
_BIAS_INPUT = 10.0  # intercept scaling: large, so that the bias is barely regularized
_BATCH_SIZE = 256

SeedLexicon = Mapping[str, Collection[str]]


class TrainingConfig(NamedTuple):
    """Training hyperparameters.

    `max_rows` caps the sampled labelled documents and `max_terms` the terms per model. Together
    they bound the data collected to the driver. Term counting and selection run in Spark.
    """

    max_rows: int = 20_000
    max_terms: int = 4_096
    folds: int = 5
    penalty: float = 1.0
    seed: int = 0


@dataclass(frozen=True)
class ClassifierChain:
    """A fitted classifier chain. Each array has one column per category, in chain order.

    `link_weights[i, j]` is the weight of category `i`'s probability in category `j`'s model.
    `held_out_accuracy` is the out-of-fold accuracy, or NaN if there are no labelled rows.
    """

    categories: tuple[str, ...]
    cues: SeedLexicon
    vocabulary: dict[str, int]
    term_weights: np.ndarray
    link_weights: np.ndarray
    biases: np.ndarray
    held_out_accuracy: np.ndarray

    def predict(self, texts: Sequence[str]) -> np.ndarray:
        """Return one row of category probabilities per text."""
        logits = np.tile(self.biases, (len(texts), 1))
        for row, text in enumerate(texts):
            counts, num_tokens = _count_terms(text, self.cues)
            known_terms = sorted(filter(self.vocabulary.__contains__, counts))
            values = _compute_term_weights(
                [counts[term] for term in known_terms], num_tokens
            )
            logits[row] += (
                values
                @ self.term_weights[[self.vocabulary[term] for term in known_terms]]
            )
        scores = np.zeros_like(logits)
        for link in range(len(self.categories)):
            scores[:, link] = sigmoid(
                logits[:, link] + scores @ self.link_weights[:, link]
            )
        return scores


def train_chain(
    documents: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    config: TrainingConfig = TrainingConfig(),
    cues: SeedLexicon | None = None,
) -> ClassifierChain:
    """Fit a classifier chain to `labels`, which has `doc_id` and one 0/1 column per category.

    To avoid target leakage, each model is trained on the preceding models' out-of-fold
    probabilities. Feature selection also runs separately for each fold.

    `cues` maps unlabelled subcategories of the last category to lowercase seed words. These
    subcategories come first in the chain. A positive example belongs to each subcategory whose seed
    words it contains, and its subcategories are unknown if it contains none. A negative example is
    negative for all of them. Each subcategory's seed words are also pooled into one feature, so
    few examples are needed. That feature's weight is learned from the labels alone.

    A null label excludes the row from that category only. Identical texts are deduplicated into one
    example, which is positive if any of its labels is. Labels with no matching document are
    ignored. If there are no examples, every probability is 0.5.
    """
    cues = dict(cues or {})
    examples = _build_training_examples(documents, labels, categories, cues, config)
    categories = (*cues, *categories)
    with scratch_table(examples) as examples:
        rows = examples.drop("terms", "values").toArrow().sort_by("example")
        targets = np.array(rows["labels"].to_pylist(), float).reshape(
            -1, len(categories)
        )
        folds = rows["fold"].to_numpy()
        exploded_terms = inline(arrays_zip("terms", "values")).alias("term", "value")
        example_terms = examples.select("example", "fold", "labels", exploded_terms)
        selected_terms = materialize(
            _select_terms(example_terms, targets, folds, len(cues), config)
        )
        entries = example_terms.join(broadcast(selected_terms), "term", "left_semi")
        entries = entries.select(
            "example", xxhash64("term").alias("code"), "value"
        ).toArrow()
    term_scales = (
        selected_terms.withColumn("code", xxhash64("term")).toArrow().to_pandas()
    )
    term_hashes, term_scales["column"] = np.unique(
        term_scales["code"], return_inverse=True
    )
    entries = entries.sort_by([("example", "ascending"), ("code", "ascending")])
    features = SparseMatrix(
        np.searchsorted(rows["example"], entries["example"]),
        np.searchsorted(term_hashes, entries["code"]),
        entries["value"].to_numpy(),
        (len(rows), len(term_hashes)),
    )
    return _fit_chain(categories, cues, features, term_scales, targets, folds, config)


def score_documents(documents: DataFrame, chain: ClassifierChain) -> DataFrame:
    """Add a `<category>_score` probability per category, using the full text and no shuffle.

    Null or empty text is scored like text with no in-vocabulary terms.
    """
    broadcast_chain = documents.sparkSession.sparkContext.broadcast(chain)

    @arrow_udf("array<double>")
    def predict_udf(texts: pa.Array) -> pa.Array:
        starts = range(0, len(texts), _BATCH_SIZE)
        batches = (
            broadcast_chain.value.predict(texts.slice(start, _BATCH_SIZE).to_pylist())
            for start in starts
        )
        return pa.array(
            [row for batch in batches for row in batch], pa.list_(pa.float64())
        )

    # Mark the UDF nondeterministic so the optimizer does not duplicate it in filters on its result.
    scored = wrap_rows(
        documents, scores=predict_udf.asNondeterministic()(readable("text"))
    )
    score_columns = {
        f"{name}_score": col("scores")[link]
        for link, name in enumerate(chain.categories)
    }
    return unwrap_rows(scored, **score_columns)


def is_flagged(categories: Sequence[str], threshold: float = 0.5) -> Column:
    """Return whether a document's score exceeds `threshold` in any of the categories."""
    return array_max(array(*(f"{name}_score" for name in categories))) > threshold


def _count_terms(text: str, cues: SeedLexicon) -> tuple[Counter, int]:
    """Return the term counts and the total number of tokens.

    Terms are words, punctuation runs, stems, Han bigrams and pooled seed words.
    """
    tokens = _TOKEN_PATTERN.findall(text.lower())
    counts = Counter(tokens)
    counts.update(
        [token[:_STEM_CHARS] + " " for token in tokens if len(token) > _STEM_CHARS]
    )
    if not text.isascii():
        counts.update(
            a + b
            for run in _HAN_RUN_PATTERN.findall(text)
            for a, b in zip(run, run[1:])
        )
    for subcategory, seed_words in cues.items():
        if seed_count := sum(counts[word] for word in counts.keys() & seed_words):
            counts[_seed_feature_name(subcategory)] = seed_count
    return counts, len(tokens)


def _seed_feature_name(subcategory: str) -> str:
    """Return the pooled seed-word feature name. The leading space avoids collisions with terms."""
    return f" {subcategory}"


def _with_subcategory_labels(
    labels: list[int | None], counts: Counter, cues: SeedLexicon
) -> list[int | None]:
    """Prepend a weak label for each subcategory of the last category to an example's labels."""
    seed_matches = [
        int(_seed_feature_name(subcategory) in counts) for subcategory in cues
    ]
    if labels[-1] == 1 and any(seed_matches):
        return seed_matches + labels
    return [0 if labels[-1] == 0 else None] * len(cues) + labels


def _compute_term_weights(counts: list[int], num_tokens: int) -> np.ndarray:
    """Return the square root of each length-normalized term frequency.

    This down-weights an isolated word in a long text without making it negligible.
    """
    return np.sqrt(np.array(counts, float) / (1 + num_tokens / _SHORT_TEXT_TOKENS))


def _build_training_examples(
    documents: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    cues: SeedLexicon,
    config: TrainingConfig,
) -> DataFrame:
    """Return `(example, fold, labels, terms, values)` for each distinct sampled text."""

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _BATCH_SIZE):
                chunk = batch.slice(start, _BATCH_SIZE)
                term_stats = [
                    _count_terms(text, cues) for text in chunk["text"].to_pylist()
                ]
                terms = [list(counts) for counts, _ in term_stats]
                values = [
                    _compute_term_weights(list(counts.values()), num_tokens)
                    for counts, num_tokens in term_stats
                ]
                labelled_stats = zip(chunk["labels"].to_pylist(), term_stats)
                targets = [
                    _with_subcategory_labels(row_labels, counts, cues)
                    for row_labels, (counts, _) in labelled_stats
                ]
                yield (
                    chunk.select(["example", "fold"])
                    .append_column("labels", pa.array(targets, pa.list_(pa.int32())))
                    .append_column("terms", pa.array(terms, pa.list_(pa.string())))
                    .append_column("values", pa.array(values, pa.list_(pa.float64())))
                )

    label_names = [f"label_{link}" for link in range(len(categories))]
    binary_labels = [
        (col(category).cast("int") > 0).cast("int") for category in categories
    ]
    labelled = (
        labels.select("doc_id", *binary_labels)
        .toDF("doc_id", *label_names)
        .dropna("all", subset=label_names)
    )
    sample_key = uniform(config.seed, "doc_id")
    candidates = labelled.where(sample_key * labelled.count() < 2 * config.max_rows)
    sample = candidates.orderBy(sample_key, *label_names).limit(config.max_rows)
    texts = (
        documents.select("doc_id", "text")
        .join(broadcast(sample), "doc_id")
        .groupBy(readable("text").alias("text"))
        .agg(array(*map(F.max, label_names)).alias("labels"))
    )
    example_id = xxhash64(lit(config.seed), "text")
    examples = texts.select(
        example_id.alias("example"), pmod(example_id, config.folds).alias("fold"), "*"
    )
    return examples.mapInArrow(
        featurize,
        "example long, fold long, labels array<int>, terms array<string>, values array<double>",
    )


def _select_terms(
    example_terms: DataFrame,
    targets: np.ndarray,
    folds: np.ndarray,
    num_subcategories: int,
    config: TrainingConfig,
) -> DataFrame:
    """Select each model's top positively associated terms by G statistic.

    Returns `(link, held_out, term, scale)`. There is one model per chain link and `held_out` fold.
    The final model has `held_out = config.folds`, which excludes no fold.

    The first `num_subcategories` links only get terms that also qualify for the last link.
    Otherwise they would learn to detect the language of their seed words from its common words.
    """
    links = range(targets.shape[1])
    count_exprs = []
    model_exprs = []
    for link in links:
        for label in (0, 1):
            count_exprs += [
                f"count_if(labels[{link}] = {label} AND fold = {fold}) AS n_{link}_{label}_{fold}"
                for fold in range(config.folds)
            ]
        for held_out in range(config.folds + 1):
            train_folds = [fold for fold in range(config.folds) if fold != held_out]
            neg_count, pos_count = (
                " + ".join(f"n_{link}_{y}_{fold}" for fold in train_folds)
                for y in (0, 1)
            )
            neg_total, pos_total = (
                (targets[folds != held_out, link] == y).sum() for y in (0, 1)
            )
            model_exprs.append(
                f"struct({link} AS link, {held_out} AS held_out, {pos_count} AS marked, "
                f"{neg_count} AS clean, {pos_total}D AS all_marked, {neg_total}D AS all_clean)"
            )
    positive_text_count = count_if(array_contains("labels", 1)).alias("marked_texts")
    counts = example_terms.groupBy("term").agg(
        positive_text_count, *map(expr, count_exprs)
    )
    counts = counts.where(col("marked_texts") >= _MIN_POSITIVE_TEXTS)
    contingency_tables = counts.selectExpr(
        "term", f"inline(array({', '.join(model_exprs)}))"
    )

    pos_count = col("marked")
    neg_count = col("clean")
    pos_total = col("all_marked")
    neg_total = col("all_clean")
    g_statistic = 2 * (
        _weighted_entropy(pos_total, neg_total)
        - _weighted_entropy(pos_count, neg_count)
        - _weighted_entropy(pos_total - pos_count, neg_total - neg_count)
    )
    candidates = contingency_tables.where(
        pos_count * neg_total > _MIN_RATIO * neg_count * pos_total
    )
    candidates = candidates.withColumn("evidence", g_statistic)
    candidates = candidates.where(
        (pos_count >= _MIN_POSITIVE_TEXTS) & (col("evidence") > _MIN_EVIDENCE)
    )
    predicts_last_link = (
        F.max("link").over(Window.partitionBy("term", "held_out")) == links[-1]
    )
    candidates = candidates.withColumn(
        "fits", predicts_last_link | (col("link") >= num_subcategories)
    ).where("fits")
    top_terms = top_k(
        candidates, [desc("evidence"), "term"], config.max_terms, ["link", "held_out"]
    )
    smoothing = 1 / (pos_total + neg_total)
    log_count_ratio = log(
        (pos_count / pos_total + smoothing) / (neg_count / neg_total + smoothing)
    )
    return top_terms.select("link", "held_out", "term", log_count_ratio.alias("scale"))


def _weighted_entropy(count_a: Column, count_b: Column) -> Column:
    """Return the entropy of two class counts, multiplied by their sum."""
    total_term, *class_terms = (
        n * log(greatest(n, lit(1))) for n in (count_a + count_b, count_a, count_b)
    )
    return total_term - class_terms[0] - class_terms[1]


def _fit_chain(
    categories: tuple[str, ...],
    cues: SeedLexicon,
    features: SparseMatrix,
    term_scales: pd.DataFrame,
    targets: np.ndarray,
    folds: np.ndarray,
    config: TrainingConfig,
) -> ClassifierChain:
    (num_examples, num_terms), num_links = features.shape, len(categories)
    out_of_fold = np.zeros((num_examples, num_links))
    accuracy = np.full(num_links, math.nan)
    weights = np.zeros((num_terms + num_links + 1, num_links))
    for link in range(num_links):
        is_labelled = ~np.isnan(targets[:, link])
        is_positive = targets[:, link] == 1
        # The out-of-fold columns for this and later links are still zero, so they get no weight.
        inputs = features.beside(np.column_stack([out_of_fold, np.ones(num_examples)]))
        for held_out in range(config.folds + 1):
            model_scales = term_scales[
                (term_scales["link"] == link) & (term_scales["held_out"] == held_out)
            ]
            scale = np.concatenate(
                [np.zeros(num_terms), np.ones(num_links), [_BIAS_INPUT]]
            )
            scale[model_scales["column"]] = model_scales["scale"]
            is_held_out = folds == held_out
            is_train = is_labelled & ~is_held_out
            coefficients = fit_logistic(
                inputs.scaled(scale), is_positive, is_train, config.penalty
            )
            weights[:, link] = coefficients * scale
            out_of_fold[is_held_out, link] = sigmoid(inputs.times(weights[:, link]))[
                is_held_out
            ]
        if is_labelled.any():
            accuracy[link] = np.mean(
                ((out_of_fold[:, link] > 0.5) == is_positive)[is_labelled]
            )
    vocabulary = dict(zip(term_scales["term"], term_scales["column"].tolist()))
    return ClassifierChain(
        categories,
        cues,
        vocabulary,
        weights[:num_terms],
        weights[num_terms:-1],
        weights[-1],
        accuracy,
    )
