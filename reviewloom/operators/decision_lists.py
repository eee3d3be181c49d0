"""Decision list classifiers (Yarowsky, 1994), trained with aggregations and applied with joins.

Each example has several `features`. Every feature yields a rule that predicts its most frequent
label, and an example gets the label of its highest-confidence rule. Rules are stored in a
DataFrame, so neither the examples nor the model need to fit on one machine.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    count_if,
    explode,
    greatest,
    length,
    lit,
    pmod,
    posexplode,
    shiftleft,
    struct,
    xxhash64,
)

from reviewloom.operators.joins import choose_join_hint
from reviewloom.session import materialize

NUM_FOLDS = 5
NO_FOLD = -1
SMOOTHING = 0.1

_TEMPLATE_BITS = 4  # number of low bits in a feature that store its template index


def assign_fold(text: Column | str) -> Column:
    """Assign a text to a cross-validation fold. Duplicates share a fold to prevent data leakage."""
    return length(text) % NUM_FOLDS


def features(*templates: Sequence[Column | str]) -> Column:
    """Build a struct with one hashed feature per template (a combination of columns)."""
    hashes = (shiftleft(xxhash64(*columns), _TEMPLATE_BITS) for columns in templates)
    return struct(
        *((hashed + i).alias(f"f{i}") for i, hashed in enumerate(hashes))
    ).alias("features")


def fit(examples: DataFrame) -> DataFrame:
    """Learn `(feature, label, confidence)` rules from examples with `features` and a `label`."""
    return _select_best_rules(
        _explode_features(examples).groupBy("feature", "label").count(), ["feature"]
    )


def fit_rules_by_fold(examples: DataFrame) -> DataFrame:
    """Learn rules for each `fold` from the other folds, and for `NO_FOLD` from all examples.

    The examples are aggregated once. A fold's training counts are the totals minus its own counts.
    """
    fold_counts = [count_if(col("fold") == fold) for fold in range(NUM_FOLDS)]
    counts = (
        _explode_features(examples)
        .groupBy("feature", "label")
        .agg(count("*").alias("total"), array(lit(0), *fold_counts).alias("own"))
        .select("feature", "label", "total", posexplode("own"))
        .withColumns({"fold": col("pos") + NO_FOLD, "count": col("total") - col("col")})
    )
    return _select_best_rules(counts.filter(col("count") > 0), ["fold", "feature"])


def predict(examples: DataFrame, rules: DataFrame) -> DataFrame:
    """Replace `features` with the `predicted` label, which is null if no rule matches.

    Rules with a `fold` apply to that fold only. Each template uses a separate join, so the examples
    are never exploded or aggregated, and are not shuffled if the rules can be broadcast. Otherwise
    each template's rules are sized separately, so a low-cardinality template with hot keys is still
    broadcast.
    """

    def join_key(feature: Column) -> Column:
        return xxhash64(feature, "fold") if "fold" in rules.columns else feature

    keyed_rules = materialize(rules.withColumn("key", join_key(col("feature"))))
    can_broadcast_all = choose_join_hint(keyed_rules) is broadcast
    joined = examples
    templates = examples.schema["features"].dataType.names
    for i, template in enumerate(templates):
        template_rules = keyed_rules.filter(pmod("feature", 1 << _TEMPLATE_BITS) == i)
        hinted_rules = (
            broadcast(keyed_rules)
            if can_broadcast_all
            else choose_join_hint(template_rules)(template_rules)
        )
        candidates = hinted_rules.select("key", struct("confidence", "label"))
        keyed_examples = joined.withColumn("key", join_key(col("features")[template]))
        joined = keyed_examples.join(candidates.toDF("key", template), "key", "left")
    predicted = greatest(*templates)["label"].alias("predicted")
    return joined.select(*examples.drop("features").columns, predicted)


def _explode_features(examples: DataFrame) -> DataFrame:
    return examples.withColumn("feature", explode(array("features.*")))


def _select_best_rules(counts: DataFrame, group_cols: list[str]) -> DataFrame:
    best = F.max(struct("count", "label"))
    confidence = best["count"] / (F.sum("count") + SMOOTHING)
    return counts.groupBy(*group_cols).agg(
        best["label"].alias("label"), confidence.alias("confidence")
    )
