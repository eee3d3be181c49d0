"""Mix sources to target weights by Pareto order sampling (Rosén, 1997), in pure Spark SQL."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    concat,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    regexp_count,
    try_divide,
    when,
)

from reviewloom.llm.corpus import wrap_rows, unwrap_rows, uniform
from reviewloom.llm.running import bucket_count, with_exclusive_prefix_sum
from reviewloom.operators.joins import broadcast_if_small, skew_join
from reviewloom.operators.ranking import with_row_number
from reviewloom.session import materialize, scratch_table, repartition_if_needed

MAX_COPIES = 3

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_TYPICAL_WORD_COUNT = 500
_EPSILON = 1e-9


def assign_round_robin_weights(
    documents: DataFrame, weights: Sequence[float]
) -> DataFrame:
    """Return `(source, weight)`, assigning weights round-robin to sorted sources, nulls last."""
    sources = materialize(documents.select("source").distinct())
    numbered = with_row_number(sources, [asc_nulls_last("source")])
    weight_index = ((col("position") - 1) % len(weights)).cast("int")
    return numbered.select(
        "source", lit([*map(float, weights)])[weight_index].alias("weight")
    )


def mix_sources(
    documents: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_copies: int = MAX_COPIES,
    preference: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Add `size` (in words), `source_size`, the source's `target` and the `copies` to sample.

    The word budget, `share` of all words, is split across sources by `weights`, a table of
    `(source, weight)`. Each target is capped at `max_copies` times the size of its source, and the
    excess is redistributed to the other sources.

    Each document is guaranteed as many copies as its source fits whole into the target. The rest
    is a fixed-size sample: documents are ranked by random odds divided by inclusion odds, and the
    first-ranked get one extra copy, which puts each source within half a document of its target.
    A document's inclusion probability increases with its `preference`, a score from 0 to 1 (null
    is 0) that by default increases with document length.

    A null source is treated like any other, and null text has zero words. A source with no words or
    no positive weight gets no copies. Rows with the same id and text are sampled together.
    The result is deterministic for a given `seed`, regardless of partitioning.
    """
    size = coalesce(regexp_count("text", lit(_WORD_PATTERN)), lit(0)).cast("long")
    helper_cols = {
        "key": _source_key(),
        "size": size,
        "draw": uniform(seed, "doc_id", "text"),
    }
    if preference is None:
        rows = wrap_rows(repartition_if_needed(documents), **helper_cols)
        rows = rows.withColumn(
            "liking", col("size") / (col("size") + _TYPICAL_WORD_COUNT)
        )
    else:
        clamped_preference = least(greatest(preference, lit(0.0)), lit(1.0))
        rows = wrap_rows(
            repartition_if_needed(documents), **helper_cols, liking=clamped_preference
        )
    with scratch_table(rows.drop("row")) as candidates:
        quotas = broadcast_if_small(
            _compute_quotas(candidates, weights, share, max_copies)
        )
        cutoffs = _compute_rank_cutoffs(skew_join(candidates, quotas, "key"))
        sampling_plan = broadcast_if_small(cutoffs.join(quotas, "key"))
    is_sampled = coalesce(_pareto_rank() <= col("cutoff"), lit(False))
    return unwrap_rows(
        skew_join(rows, sampling_plan, "key"),
        size=col("size"),
        source_size=col("source_size"),
        target=col("target"),
        copies=col("certain") + is_sampled.cast("int"),
    )


def explode_copies(mixed: DataFrame) -> DataFrame:
    """Repeat each row `copies` times."""
    rows = wrap_rows(mixed, turns=array_repeat(lit(True), "copies"))
    return unwrap_rows(rows.select("row", explode("turns")))


def _source_key() -> Column:
    """Encode `source` as a non-null join key."""
    return coalesce(concat(lit("="), col("source").cast("string")), lit(""))


def _compute_quotas(
    candidates: DataFrame, weights: DataFrame, share: float, max_copies: int
) -> DataFrame:
    """Compute each source's `target`, guaranteed copies (`certain`) and sampling `fraction`."""
    # Decimal sums don't depend on row order, which keeps the sample deterministic.
    weighted_words = (col("size") * col("liking")).cast("decimal(18, 4)")
    totals = candidates.groupBy("key").agg(
        count("*").alias("documents"),
        F.sum("size").alias("source_size"),
        try_divide(F.sum(weighted_words).cast("double"), F.sum("size")).alias(
            "mean_liking"
        ),
    )
    source_weights = weights.groupBy(_source_key().alias("key")).agg(
        F.sum("weight").alias("weight")
    )
    sources = materialize(
        totals.join(source_weights, "key", "left").withColumns(
            {
                "weight": greatest("weight", lit(0.0)),
                "cap": col("source_size") * max_copies,
            }
        )
    )
    target = least(col("weight") * _solve_words_per_weight(sources, share), "cap")
    sampling_rate = coalesce(try_divide(target, "source_size"), lit(0.0))
    whole_copies = floor(sampling_rate + _EPSILON).cast("int")
    fraction = greatest(sampling_rate - whole_copies, lit(0.0))
    return sources.withColumns(
        {"target": target, "certain": whole_copies, "fraction": fraction}
    )


def _solve_words_per_weight(sources: DataFrame, share: float) -> float:
    """Find the words per unit weight by water-filling, until no more sources reach their cap."""
    weight = col("weight")
    cap = col("cap")
    level = 0.0
    while True:
        is_capped = (weight > 0) & (cap <= weight * level)
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, cap)),
            F.sum(when(~is_capped, weight)),
        ).first()
        next_level = (
            (total_words * share - (capped_words or 0)) / uncapped_weight
            if uncapped_weight
            else level
        )
        if next_level <= level * (1 + _EPSILON):
            return level
        level = next_level


def _odds(probability: Column) -> Column:
    return probability / (1 - probability)


def _pareto_rank() -> Column:
    """Return the random odds divided by the inclusion odds, or null if there is nothing to sample.

    Inclusion probabilities lie strictly between 0 and 1, and their word-weighted mean is
    `fraction`.
    """
    fraction = col("fraction")
    centered_preference = col("liking") - col("mean_liking")
    inclusion_prob = fraction + fraction * (1 - fraction) * centered_preference
    return try_divide(_odds(col("draw")), _odds(inclusion_prob))


def _compute_rank_cutoffs(candidates: DataFrame) -> DataFrame:
    """Find each source's rank cutoff that brings the sampled word count closest to its quota."""
    ranked = candidates.withColumn("rank", _pareto_rank())
    approx_quantile = 1 - 1 / (1 + col("rank") * _odds(col("fraction")))
    bucket = coalesce(floor(approx_quantile * bucket_count("documents")), lit(0))
    quota = col("fraction") * col("source_size")
    rank_sizes = ranked.groupBy(
        "key", bucket.alias("cell"), "rank", quota.alias("quota")
    ).agg(F.sum("size").alias("size"))
    cumulative = with_exclusive_prefix_sum(
        rank_sizes, "key", "cell", ["rank"], col("size"), "ahead"
    )
    is_sampled = col("ahead") + col("size") / 2 <= col("quota")
    return cumulative.groupBy("key").agg(
        F.max(when(is_sampled, col("rank"))).alias("cutoff")
    )
