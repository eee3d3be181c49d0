"""A Chinese parser trained on parsed comments: segmentation, POS tagging and semantic arcs.

All three stages are sequence labelling tasks, each using a decision list over context features.
A character is labelled by whether it starts a word, and a word by its POS tag. Arcs are encoded
as relative labels such as "Exp of the next verb" (Strzyz, Vilares and Gómez-Rodríguez, 2019).

Texts are keyed by `row_id`. An optional `fold` column is passed through for cross-validation.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_prepend,
    array_repeat,
    arrays_zip,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count_if,
    flatten,
    forall,
    from_json,
    get,
    inline,
    isnotnull,
    least,
    left,
    length,
    lit,
    lower,
    md5,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    struct,
    substring,
    to_json,
    transform,
    unhex,
    when,
    zip_with,
)

from reviewloom.functions.arrays import (
    element_at_or_null,
    bind_once,
    collect_in_order,
    or_empty,
    shift_array,
)
from reviewloom.functions.segmentation import PUNCTUATION_POS, UNKNOWN_POS
from reviewloom.functions.text import is_filled, ngrams
from reviewloom.operators.decision_lists import features, assign_fold, predict
from reviewloom.operators.joins import skew_join
from reviewloom.operators.ranking import first_per_key
from reviewloom.session import materialize, get_parallelism

_STARTS, _CONTINUES = "B", "I"
_RELATIVE_ARCS_SCHEMA = "array<struct<rel:string, family:string, steps:int>>"


class Parser(NamedTuple):
    """Decision list rules for segmentation, POS tagging and arc prediction."""

    segmenter_rules: DataFrame
    tagger_rules: DataFrame
    arc_rules: DataFrame

    def parse(self, texts: DataFrame) -> DataFrame:
        """Parse `(row_id, text)` into `(row_id, words, pos, arcs)`, dropping blank texts.

        Duplicate texts are parsed only once.
        """
        keyed = texts.select("row_id", lower("text").alias("text"))
        keyed = keyed.withColumn("digest", unhex(md5("text")))
        distinct = materialize(first_per_key(keyed, ["digest"], ["row_id"]))
        parses = self._parse_distinct(distinct.drop("digest")).join(
            distinct.drop("text"), "row_id"
        )
        return skew_join(keyed.drop("text"), parses.drop("row_id"), "digest").drop(
            "digest"
        )

    def _parse_distinct(self, lowercase_texts: DataFrame) -> DataFrame:
        tagged = materialize(
            tag(segment(lowercase_texts, self.segmenter_rules), self.tagger_rules)
            .groupBy("row_id")
            .agg(collect_in_order(struct("word", "predicted"), "idx").alias("items"))
            .select("row_id", "items.word", "items.predicted")
            .toDF("row_id", "words", "pos")
        )
        linked = tagged.join(
            link(tagged, self.arc_rules).hint("merge"), "row_id", "left"
        )
        return linked.withColumn("arcs", or_empty("arcs"))


def filter_complete_words(parses: DataFrame) -> DataFrame:
    """Keep parses with at least one word and no missing words, adding `text` and `fold`."""
    complete = parses.filter((size("words") > 0) & forall("words", is_filled))
    return complete.withColumn("text", array_join("words", "")).withColumn(
        "fold", assign_fold("text")
    )


def filter_complete_pos_tags(parses: DataFrame) -> DataFrame:
    """Apply `filter_complete_words` to the parses that have a POS tag for every word."""
    is_fully_tagged = (size("pos") == size("words")) & forall("pos", isnotnull)
    return filter_complete_words(parses.filter(is_fully_tagged))


def build_segmenter_examples(parses: DataFrame) -> DataFrame:
    """Build one example per character in `words`, labelled by whether it starts a word."""

    def build_char_labels(word: Column) -> Column:
        return array_prepend(array_repeat(lit(_CONTINUES), length(word) - 1), _STARTS)

    # Each context window covers the previous two characters, the current one and the next one.
    text = array_join("words", "")
    padding = lit(" ")
    chars = _explode_aligned_arrays(
        parses,
        label=flatten(transform("words", build_char_labels)),
        window=ngrams(concat(padding, padding, text, padding), 4),
        scripts=ngrams(_encode_char_types(concat(padding, text)), 2),
    )
    spans = [(2, 1), (3, 1), (1, 2), (2, 2), (3, 2)]
    feature_col = features(
        ["scripts"], *([substring("window", *span)] for span in spans)
    )
    return chars.select(*_get_key_columns(parses), "idx", "label", feature_col)


def segment(texts: DataFrame, rules: DataFrame, keep_spaces: bool = False) -> DataFrame:
    """Segment each `text` into `words`. Whitespace is a delimiter unless `keep_spaces` is set."""
    non_space_chunks = regexp_extract_all("text", lit(r"\P{IsWhite_Space}+"), 0)
    chunked = _repartition_by_text(texts).withColumn(
        "words", array("text") if keep_spaces else non_space_chunks
    )
    word_starts = (
        predict(build_segmenter_examples(chunked), rules)
        .filter((col("label") == _STARTS) | ~col("predicted").eqNullSafe(_CONTINUES))
        .groupBy("row_id")
        .agg(sort_array(collect_list("idx")).alias("starts"))
    )

    def split_into_words(chars: Column) -> Column:
        def extract_word(start: Column, index: Column) -> Column:
            end = coalesce(get("starts", index + 1), size(chars) + 1)
            return array_join(F.slice(chars, start, end - start), "")

        return transform("starts", extract_word)

    words = bind_once(ngrams(array_join("words", ""), 1), split_into_words)
    return chunked.join(word_starts.hint("merge"), "row_id").select(
        *_get_key_columns(texts), words.alias("words")
    )


def build_tagger_examples(parses: DataFrame) -> DataFrame:
    """Build one example per `word`, labelled with its POS tag if the input has a `pos` column."""
    words = col("words")
    context_arrays = {
        "last": shift_array(words, -1),
        "word": words,
        "following": shift_array(words, 1),
    }
    label_arrays = {"label": col("pos")} if "pos" in parses.columns else {}
    tokens = _explode_aligned_arrays(parses, **context_arrays, **label_arrays)
    shape = _encode_char_types(left("word", lit(4)))
    feature_col = features(
        [lower("word")], [shape], ["last", shape], [shape, "following"]
    )
    return tokens.select(
        *_get_key_columns(parses), "idx", "word", *label_arrays, feature_col
    )


def tag(parses: DataFrame, rules: DataFrame) -> DataFrame:
    """Return one row per `word` with its `predicted` POS tag, using only the words as input."""
    return predict(build_tagger_examples(parses), rules).fillna(
        {"predicted": UNKNOWN_POS}
    )


def is_sound(arc: Column) -> Column:
    """Check that an arc has a relation and links a word to a word or to the root."""
    word_count = size("words")
    return (
        arc["rel"].isNotNull()
        & arc["idx"].between(1, word_count)
        & arc["head"].between(0, word_count)
    )


def build_arc_examples(parses: DataFrame) -> DataFrame:
    """Build one example per word that has arcs, labelled with their relative encoding.

    A head is encoded as its coarse POS tag and a signed offset, counted in words with that tag.
    """
    parses = _repartition_by_text(parses)
    coarse_tags = col("families")

    def encode_relative_arc(arc: Column) -> Column:
        idx = arc["idx"]
        head = arc["head"]
        head_tag = element_at_or_null(coarse_tags, arc["head"])
        span_tags = F.slice(coarse_tags, least(idx, head) + 1, F.abs(head - idx))
        distance = size(F.filter(span_tags, lambda coarse_tag: coarse_tag == head_tag))
        offset = when(head > idx, distance).when(head > 0, -distance)
        target = struct(
            arc["rel"].alias("rel"), head_tag.alias("family"), offset.alias("steps")
        )
        return struct(idx.alias("idx"), target.alias("target"))

    labels = (
        parses.withColumn("families", transform("pos", _coarse_pos_tag))
        .select(
            "row_id", inline(transform(F.filter("arcs", is_sound), encode_relative_arc))
        )
        .groupBy("row_id", "idx")
        .agg(to_json(sort_array(collect_set("target"))).alias("label"))
    )
    return _extract_arc_features(parses).join(labels.hint("merge"), ["row_id", "idx"])


def link(parses: DataFrame, rules: DataFrame) -> DataFrame:
    """Predict `(row_id, arcs)` from `words` and `pos`, omitting texts with no predicted arcs."""
    # Emit one row per word (with a null relation) and one per arc. Numbering the words within each
    # coarse POS tag gives an arc and its head the same ordinal.
    word_entry = array(struct(lit(None), _coarse_pos_tag(col("pos")), lit(0))).cast(
        _RELATIVE_ARCS_SCHEMA
    )
    entries = inline(
        concat(word_entry, or_empty(from_json("predicted", _RELATIVE_ARCS_SCHEMA)))
    )
    is_word = col("rel").isNull()
    running_word_count = count_if(is_word).over(
        Window.partitionBy("row_id", "family").orderBy("idx")
    )
    target_window = Window.partitionBy("row_id", "family", "ordinal")
    head = F.max(when(is_word, col("idx"))).over(target_window)
    return (
        predict(_extract_arc_features(_repartition_by_text(parses)), rules)
        .select("row_id", "idx", entries)
        .withColumn("ordinal", running_word_count + col("steps"))
        .withColumn("head", when(col("family").isNull(), 0).otherwise(head))
        .filter(~is_word & (col("head") != col("idx")))
        .groupBy("row_id")
        .agg(sort_array(collect_list(struct("idx", "head", "rel"))).alias("arcs"))
    )


def evaluate_arcs(parses: DataFrame, predictions: DataFrame) -> DataFrame:
    """Count the reference, predicted and correct arcs per relation, and compute the F1 score."""
    reference_arcs = parses.select(
        "row_id", inline(F.filter("arcs", is_sound)), lit(True).alias("real")
    )
    predicted_arcs = predictions.select(
        "row_id", inline("arcs"), lit(False).alias("real")
    )
    return (
        reference_arcs.union(predicted_arcs)
        .groupBy("row_id", "idx", "head", "rel")
        .agg(bool_or("real").alias("parsed"), bool_or(~col("real")).alias("predicted"))
        .withColumn("correct", col("parsed") & col("predicted"))
        .groupBy("rel")
        .agg(
            *(count_if(flag).alias(flag) for flag in ("parsed", "predicted", "correct"))
        )
        .withColumn("f1", 2 * col("correct") / (col("parsed") + col("predicted")))
    )


def _extract_arc_features(parses: DataFrame) -> DataFrame:
    def to_context_tag(word: Column, pos: Column) -> Column:
        return (
            when(pos == PUNCTUATION_POS, word)
            .when(pos.startswith("N"), "N")
            .otherwise(pos)
        )

    words = col("words")
    context_tags = col("marks")
    offsets = {
        "left2": -2,
        "left1": -1,
        "own": 0,
        "right1": 1,
        "right2": 2,
        "right3": 3,
    }
    tokens = _explode_aligned_arrays(
        parses.withColumn("marks", zip_with("words", "pos", to_context_tag)),
        word=words,
        pos=col("pos"),
        last=shift_array(words, -1),
        following=shift_array(words, 1),
        **{name: shift_array(context_tags, offset) for name, offset in offsets.items()},
    )
    feature_col = features(
        ["own"],
        ["left1", "own", "right1"],
        ["left2", "left1", "own", "right1", "right2"],
        ["own", "right1", "right2", "right3"],
        ["word", "right1"],
        ["own", "following"],
        ["last", "own", "right1"],
    )
    return tokens.select(*_get_key_columns(parses), "idx", "pos", feature_col)


def _repartition_by_text(rows: DataFrame) -> DataFrame:
    """Repartition by `row_id` so that regrouping characters or words needs no further shuffle."""
    return rows.repartition(get_parallelism(rows.sparkSession), "row_id")


def _get_key_columns(rows: DataFrame) -> list[str]:
    return [column for column in ("row_id", "fold") if column in rows.columns]


def _explode_aligned_arrays(rows: DataFrame, **arrays: Column) -> DataFrame:
    """Explode equal-length arrays into one row per position, with a 1-based `idx`."""
    zipped = posexplode(arrays_zip(*arrays)).alias("index", "item")
    exploded = rows.withColumns(arrays).select(*_get_key_columns(rows), zipped)
    return exploded.select(
        *_get_key_columns(rows), (col("index") + 1).alias("idx"), "item.*"
    )


def _encode_char_types(text: Column) -> Column:
    """Replace each character with a code for its type: non-Han letter, Han, number or other."""
    type_codes = {
        r"[\p{L}&&\P{IsHan}]": "a",
        r"\p{IsHan}": "H",
        r"\p{N}": "0",
        "[^aH0]": ".",
    }
    for pattern, code in type_codes.items():
        text = regexp_replace(text, pattern, code)
    return text


def _coarse_pos_tag(pos: Column) -> Column:
    """Collapse noun tags to `N` and verb tags to `V`, leaving other POS tags unchanged."""
    return when(pos.startswith("N"), "N").when(pos.startswith("V"), "V").otherwise(pos)
