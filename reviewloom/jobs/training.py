"""Train text models on stored data and persist them as tables in the store."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, exists

from reviewloom.operators import decision_lists, parsing, sentiment_model
from reviewloom.operators.dictionary import Dictionary
from reviewloom.operators.labelling import relabel
from reviewloom.operators.parsing import Parser
from reviewloom.session import materialize, run_concurrently, repartition_if_needed
from reviewloom.sources.store import Store


def train_sentiment(store: Store, dictionary: Dictionary) -> DataFrame:
    """Fit and save word weights and the class bias. Later enrichment in this store uses them."""
    weights = sentiment_model.fit_weights(
        repartition_if_needed(store.read("book_comments")), dictionary
    )
    return store.replace("sentiment_weights", weights)


def predict_sentiment(
    store: Store, texts: DataFrame, key: str, dictionary: Dictionary
) -> DataFrame:
    """Classify texts with the store's saved sentiment model."""
    if not store.has("sentiment_weights"):
        raise LookupError("The store has no sentiment model; train one first")
    return sentiment_model.classify(
        texts, key, store.read("sentiment_weights"), dictionary
    )


def cross_validate_sentiment(store: Store, dictionary: Dictionary) -> DataFrame:
    """Return out-of-fold predictions for classified comments; save metrics to `sentiment_accuracy`."""
    comments = repartition_if_needed(store.read("book_comments"))
    predictions = materialize(sentiment_model.cross_validate(comments, dictionary))
    store.replace("sentiment_accuracy", sentiment_model.accuracy(predictions))
    return predictions


def train_segmenter(store: Store, parses: DataFrame) -> DataFrame:
    """Train and save a segmenter on all parses; return each text's out-of-fold segmentation."""
    valid_parses = parsing.filter_complete_words(repartition_if_needed(parses))
    rules = _train_fold_rules(
        store, "segmenter_rules", parsing.build_segmenter_examples(valid_parses)
    )
    return parsing.segment(
        valid_parses.select("row_id", "fold", "text"), rules, keep_spaces=True
    )


def train_tagger(store: Store, parses: DataFrame) -> DataFrame:
    """Train and save a POS tagger on all parses; return each word's out-of-fold tag."""
    valid_parses = parsing.filter_complete_pos_tags(repartition_if_needed(parses))
    return parsing.tag(
        valid_parses,
        _train_fold_rules(
            store, "tagger_rules", parsing.build_tagger_examples(valid_parses)
        ),
    )


def train_arc_rules(store: Store, parses: DataFrame) -> DataFrame:
    """Train and save dependency arc rules on all parses; return out-of-fold scores per relation."""
    valid_parses = parsing.filter_complete_pos_tags(
        repartition_if_needed(parses)
    ).filter(exists("arcs", parsing.is_sound))
    rules = _train_fold_rules(
        store, "arc_rules", parsing.build_arc_examples(valid_parses)
    )
    return parsing.evaluate_arcs(
        valid_parses, parsing.link(valid_parses.drop("arcs"), rules)
    )


def train_parser(store: Store, parses: DataFrame) -> Parser:
    """Train and save all three stages of the parser. Later enrichment in this store uses it."""
    parses = repartition_if_needed(parses)
    tagged_parses = parsing.filter_complete_pos_tags(parses)
    examples = Parser(
        parsing.build_segmenter_examples(parsing.filter_complete_words(parses)),
        parsing.build_tagger_examples(tagged_parses),
        parsing.build_arc_examples(tagged_parses),
    )
    rules = Parser(*map(decision_lists.fit, examples))
    run_concurrently(store.spark, store.replace, rules._asdict())
    return load_parser(store)


def load_parser(store: Store) -> Parser | None:
    """Return the store's parser, or None if any of its stages has not been trained."""
    if not all(map(store.has, Parser._fields)):
        return None
    return Parser(*map(store.read, Parser._fields))


def apply_models(
    store: Store, comments: DataFrame, dictionary: Dictionary
) -> DataFrame:
    """Apply any trained models in the store to newly enriched comments.

    The parser adds labels from the summary's dependency arcs, and the sentiment model overrides
    the lexicon-based sentiment.
    """
    parser = load_parser(store)
    has_weights = store.has("sentiment_weights")
    if parser is None and not has_weights:
        return comments
    result = comments = materialize(comments)
    if parser is not None:
        result = relabel(
            comments, parser.parse(comments.withColumn("text", col("summary")))
        )
    if has_weights:
        predictions = predict_sentiment(store, comments, "row_id", dictionary)
        result = result.drop("sentiment").join(predictions, "row_id")
    return result


def _train_fold_rules(store: Store, table: str, examples: DataFrame) -> DataFrame:
    rules = materialize(decision_lists.fit_rules_by_fold(examples))
    store.replace(table, rules.filter(col("fold") == decision_lists.NO_FOLD))
    return rules.filter(col("fold") != decision_lists.NO_FOLD)
