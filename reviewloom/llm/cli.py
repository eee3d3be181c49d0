"""Apply one corpus operator to a Parquet table, and write its result to a new folder."""

import argparse
from argparse import Namespace as Arguments
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from reviewloom.llm import (
    licences,
    mixing,
    packing,
    secret_scan,
    sharding,
    simhash,
    toxicity,
)
from reviewloom.llm.embedding_dedup import (
    SIMILARITY_THRESHOLD,
    group_similar_embeddings,
)
from reviewloom.llm.embedding_recall import MAX_PROBES, measure_recall
from reviewloom.llm.line_dedup import RunLength, remove_repeated_lines
from reviewloom.llm.order_minhash import OrderMinHash
from reviewloom.llm.toxicity_kinds import SEED_LEXICON
from reviewloom.session import (
    build_session,
    materialize_as_parquet,
    repartition_if_needed,
)


def _cut_lines(documents: DataFrame, arguments: Arguments) -> None:
    """Write the documents without the runs of lines that occur earlier in the corpus."""
    least = RunLength(arguments.lines, arguments.chars)
    remove_repeated_lines(documents, least).write.parquet(arguments.output)


def _drop_copies(documents: DataFrame, arguments: Arguments) -> None:
    """Write one document of each group of near duplicates."""
    kept = simhash.drop_near_duplicates(documents, max_distance=arguments.max_distance)
    kept.write.parquet(arguments.output)


def _group_vectors(embeddings: DataFrame, arguments: Arguments) -> None:
    """Write each vector's group of near duplicates, and print the recall on a sample."""
    groups = materialize_as_parquet(
        group_similar_embeddings(embeddings, arguments.threshold), arguments.output
    )
    recall = measure_recall(embeddings, groups, arguments.threshold, arguments.probes)
    print(
        f"Recall {recall.share:.3f} on the {recall.true_links} links of {recall.probes} vectors"
    )


def _scan_secrets(documents: DataFrame, arguments: Arguments) -> None:
    """Write the places of each document's secrets, and whether they look live."""
    holders = col(arguments.repository), col(arguments.owner)
    secret_scan.scan_secrets(documents, *holders).write.parquet(arguments.output)


def _scan_licences(documents: DataFrame, arguments: Arguments) -> None:
    """Write the known licences that each document states."""
    licences.scan_licences(documents).write.parquet(arguments.output)


def _fingerprint(documents: DataFrame, arguments: Arguments) -> None:
    """Write each document's fingerprint, or the likeness of the given pairs of documents."""
    sketch = OrderMinHash()
    result = sketch.fingerprints(documents)
    if arguments.pairs:
        result = sketch.compare(
            documents.sparkSession.read.parquet(arguments.pairs), result
        )
    result.write.parquet(arguments.output)


def _score_toxicity(documents: DataFrame, arguments: Arguments) -> None:
    """Write the documents with their probabilities of being toxic, and of each kind of it."""
    labels = documents.sparkSession.read.parquet(arguments.labels)
    chain = toxicity.train_chain(documents, labels, ["toxic"], cues=SEED_LEXICON)
    toxicity.score_documents(repartition_if_needed(documents), chain).write.parquet(
        arguments.output
    )


def _mix(documents: DataFrame, arguments: Arguments) -> None:
    """Write each document as many times as brings the sources to their weights."""
    weights = documents.sparkSession.read.parquet(arguments.weights)
    mixed = mixing.mix_sources(
        documents, weights, arguments.share, arguments.max_copies
    )
    mixing.explode_copies(mixed).write.parquet(arguments.output)


def _pack(documents: DataFrame, arguments: Arguments) -> None:
    """Write the documents' token ids, packed into training sequences."""
    pieces = packing.tokenize_and_chunk(
        documents, arguments.tokenizer, arguments.capacity
    )
    packed = packing.pack_chunks(pieces, arguments.capacity)
    packing.assemble_sequences(packed).write.parquet(arguments.output)


def _shard(documents: DataFrame, arguments: Arguments) -> None:
    """Write the documents in random order, as shards of nearly equal bytes."""
    sharding.write_shards(
        sharding.shard_documents(documents, arguments.shards), arguments.output
    )


def _build_arg_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="python -m reviewloom.llm", description=__doc__
    )
    jobs = parser.add_subparsers(required=True, metavar="JOB")

    def job(run: Callable, **defaults) -> argparse.ArgumentParser:
        name = run.__name__.strip("_").replace("_", "-")
        own = jobs.add_parser(name, help=run.__doc__, description=run.__doc__)
        own.add_argument("input", help="a Parquet table")
        own.add_argument("output", help="a new folder")
        for option, default in defaults.items():
            flag = f"--{option.replace('_', '-')}"
            own.add_argument(
                flag, type=type(default), default=default, help="default: %(default)s"
            )
        own.set_defaults(run=run)
        return own

    job(_cut_lines, **RunLength()._asdict())
    job(_drop_copies, max_distance=simhash.MAX_HAMMING_DISTANCE)
    job(_group_vectors, threshold=SIMILARITY_THRESHOLD, probes=MAX_PROBES)
    job(_scan_secrets, repository="doc_id", owner="source")
    job(_scan_licences)
    job(_fingerprint).add_argument(
        "--pairs", help="a Parquet table of doc_id and other_id"
    )
    job(_score_toxicity).add_argument(
        "labels", help="a Parquet table of doc_id and toxic"
    )
    mix = job(_mix, share=1.0, max_copies=mixing.MAX_COPIES)
    mix.add_argument("weights", help="a Parquet table of source and weight")
    job(_pack, capacity=packing.MAX_SEQUENCE_LENGTH).add_argument(
        "--tokenizer", help="a tokenizer file"
    )
    job(_shard).add_argument("shards", type=int)
    return parser


def main(command_line: Sequence[str] | None = None) -> None:
    """Run the job that the command line names."""
    arguments = _build_arg_parser().parse_args(command_line)
    arguments.run(build_session().read.parquet(arguments.input), arguments)
