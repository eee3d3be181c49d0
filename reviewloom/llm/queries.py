"""Named queries, `query(spark, data_dir)`, that each run one operator on a full corpus table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, crc32, lit, lower, lpad, size

from reviewloom.llm import licences, mixing, packing, sharding, toxicity
from reviewloom.llm.corpus import read_corpus
from reviewloom.llm.embedding_dedup import group_similar_embeddings
from reviewloom.llm.line_dedup import remove_repeated_lines
from reviewloom.llm.simhash import group_by_simhash
from reviewloom.llm.toxicity_kinds import SEED_LEXICON
from reviewloom.session import new_temp_path, repartition_if_needed

SOURCE_WEIGHTS = (1, 2, 3)
NUM_SHARDS = 8

# Labelled categories that reject a document. They follow the `SEED_LEXICON` subcategories in the
# classifier chain.
REJECTED_CATEGORIES = ("toxic",)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the runs of lines that occur earlier in the corpus."""
    deduplicated = remove_repeated_lines(
        read_corpus(spark, data_dir).select("doc_id", "text")
    )
    return deduplicated.withColumn(
        "n_removed_lines", size("removed_lines").cast("long")
    )


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and near-duplicate group."""
    groups = group_by_simhash(read_corpus(spark, data_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's checksum and position in the packed training sequences."""
    chunks = packing.tokenize_and_chunk(read_corpus(spark, data_dir))
    checksummed = chunks.withColumn("ids_crc32", crc32("token_ids"))
    return packing.pack_chunks(checksummed.drop("token_ids"))


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate count and group within its label."""
    return group_similar_embeddings(read_corpus(spark, data_dir, "embeddings"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words taken from each document when mixing by `SOURCE_WEIGHTS`."""
    documents = read_corpus(spark, data_dir)
    mixed = mixing.mix_sources(
        documents, mixing.assign_round_robin_weights(documents, SOURCE_WEIGHTS)
    )
    sampled_words = (col("size") * col("copies")).alias("taken")
    return mixed.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies", "source"
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as size-balanced shards and return a manifest of the written rows."""
    sharded = sharding.shard_documents(read_corpus(spark, data_dir), NUM_SHARDS)
    return sharding.write_shards(sharded, new_temp_path(spark, "shards")).select(
        "doc_id",
        sharding.record_size().alias("size"),
        crc32(coalesce("text", lit("")).cast("binary")).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's per-category probabilities and whether it is rejected as toxic."""
    documents = repartition_if_needed(
        read_corpus(spark, data_dir).select("doc_id", "text")
    )
    chain = train_toxicity_chain(spark, data_dir)
    score_columns = [f"{category}_score" for category in reversed(chain.categories)]
    is_toxic = toxicity.is_flagged(REJECTED_CATEGORIES).alias("is_toxic")
    return toxicity.score_documents(documents, chain).select(
        "doc_id", is_toxic, *score_columns
    )


def licence_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the known licences declared in each document, with their terms."""
    return licences.scan_licences(read_corpus(spark, data_dir))


def train_toxicity_chain(
    spark: SparkSession, data_dir: str
) -> toxicity.ClassifierChain:
    """Train the classifier chain (subcategories, then `toxic`) on the labelled documents."""
    documents, labels = (
        read_corpus(spark, data_dir, table) for table in ("documents", "labels")
    )
    return toxicity.train_chain(
        documents, labels, REJECTED_CATEGORIES, cues=SEED_LEXICON
    )
