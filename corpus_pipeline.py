"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the directory of corpus tables.
All stages but the last return the `documents` schema and ignore extra columns. Empty input
produces empty output.

Usage: `spark-submit corpus_pipeline.py TABLES OUTPUT [--stages FOLDER]`.
"""

import argparse
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, size, when

from reviewloom.llm import mixing, packing, queries, toxicity
from reviewloom.llm.corpus import TABLE_COLUMNS, read_corpus
from reviewloom.llm.line_dedup import remove_repeated_lines
from reviewloom.llm.simhash import drop_near_duplicates
from reviewloom.session import (
    build_session,
    materialize_as_parquet,
    repartition_if_needed,
)
from reviewloom.sources import folders

_COLUMNS = TABLE_COLUMNS["documents"]


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a classifier chain trained on the corpus labels.

    Null text is scored as an empty string.
    """
    chain = queries.train_toxicity_chain(spark, sf_dir)
    scored_df = toxicity.score_documents(
        repartition_if_needed(docs.select(*_COLUMNS)), chain
    )
    return scored_df.filter(~toxicity.is_flagged(queries.REJECTED_CATEGORIES)).select(
        *_COLUMNS
    )


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate runs of lines and drop documents left with only whitespace.

    Documents with no removed lines pass through unchanged, including null and empty ones.
    """
    deduped_df = remove_repeated_lines(docs.select(*_COLUMNS))
    is_unchanged = size("removed_lines") == 0
    n_chars = when(is_unchanged, col("n_chars")).otherwise(length("text"))
    filtered_df = deduped_df.filter(is_unchanged | col("text").rlike(r"\S"))
    return filtered_df.withColumn("n_chars", n_chars).select(*_COLUMNS)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first row of each near-duplicate cluster. Texts with no words form one cluster."""
    return drop_near_duplicates(docs.select(*_COLUMNS))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the target source weights, emitting each row up to three times with its ID."""
    docs = docs.select(*_COLUMNS)
    mixed_df = mixing.mix_sources(
        docs, mixing.assign_round_robin_weights(docs, queries.SOURCE_WEIGHTS)
    )
    return mixing.explode_copies(mixed_df).select(*_COLUMNS)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Chunk every row, including duplicates, and return token IDs and sequence positions."""
    chunks_df = packing.tokenize_and_chunk(docs)
    return packing.pack_chunks(chunks_df.withColumn("ids_crc32", crc32("token_ids")))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", cut_repeated_lines),
    ("simhash_near_dedup", keep_one_of_each),
    ("source_mixing", mix),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each output to shared storage."""
    docs = read_corpus(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize_as_parquet(stage(spark, docs, sf_dir))
    return docs


def resume(spark: SparkSession, sf_dir: str, stages_folder: str) -> DataFrame:
    """Like `run`, but checkpoint each stage to shared storage and resume from the last checkpoint.

    Each output is committed by a rename once complete, so a run can be interrupted at any point.
    Checkpoints are never deleted, though only the latest is needed. Use one directory per corpus.
    """
    stage_paths = [
        f"{stages_folder}/{n}-{name}" for n, (name, _) in enumerate(STAGES, 1)
    ]
    last_completed = max(
        (n for n, path in enumerate(stage_paths, 1) if folders.exists(spark, path)),
        default=0,
    )
    docs = (
        spark.read.parquet(stage_paths[last_completed - 1])
        if last_completed
        else read_corpus(spark, sf_dir)
    )
    for (_, stage), stage_path in zip(
        STAGES[last_completed:], stage_paths[last_completed:]
    ):
        temp_path = f"{stages_folder}/pending-{uuid.uuid4().hex}"
        stage(spark, docs, sf_dir).write.parquet(temp_path)
        folders.rename(spark, temp_path, stage_path)
        docs = spark.read.parquet(stage_path)
    return docs


def main() -> None:
    """Run the pipeline and write one row per training sequence."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "tables", help="a folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the sequences, as Parquet")
    parser.add_argument(
        "--stages", help="a folder that keeps finished stages for a restart"
    )
    arguments = parser.parse_args()
    spark, sf_dir = build_session(), arguments.tables
    packed_df = (
        resume(spark, sf_dir, arguments.stages)
        if arguments.stages
        else run(spark, sf_dir)
    )
    packing.assemble_sequences(packed_df).write.parquet(arguments.output)


if __name__ == "__main__":
    main()
