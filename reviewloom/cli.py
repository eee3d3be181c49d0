"""The command line: run a job on a store, or a named query on a folder of tables.

A command that fails ends with a non-zero status, so a scheduler can tell and run it again.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame

from reviewloom.jobs import (
    cloud_cache,
    ingest,
    maintenance,
    pages,
    training,
    upload_queue,
    writing,
)
from reviewloom.operators import tasks
from reviewloom.operators.dictionary import Dictionary
from reviewloom.operators.reviews import from_review_rows
from reviewloom.operators.tasks import ClientFactory
from reviewloom.plans.registry import QUERY_MODULES, collect_queries
from reviewloom.session import build_session
from reviewloom.sources.documents import read_lines
from reviewloom.sources.model_clients import ChatClient
from reviewloom.sources.store import Store
from reviewloom.sources.templates import default_templates
from reviewloom.sources.uploaded_files import list_files
from reviewloom.streaming import clouds, reviews, runner
from reviewloom.streaming.tasks import admission_job, task_states_job

Arguments = argparse.Namespace

# What `follow` can keep current: the table that each job reads, and the job.
STREAM_JOBS = {
    "enrichment": ("review_rows", reviews.enrichment_job),
    "catalogue": ("review_rows", reviews.catalogue_job),
    "global-cloud": ("book_comments", clouds.global_cloud_job),
    "book-clouds": ("book_comments", clouds.book_clouds_job),
    "daily-clouds": ("book_comments", clouds.daily_clouds_job),
    "book-sentiment": ("book_comments", clouds.book_sentiment_job),
    "admission": ("site_requests", admission_job),
    "task-states": ("generation_log", task_states_job),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command, then show the start of its result or write all of it to `--output`."""
    arguments = _build_arg_parser().parse_args(argv)
    logging.basicConfig()
    logging.getLogger("reviewloom").setLevel(logging.INFO)
    result = arguments.run(arguments)
    if result is not None and arguments.output:
        result.write.parquet(arguments.output)
    elif result is not None:
        result.show(truncate=40)


def _list(arguments: Arguments) -> None:
    """List the named queries."""
    for name, query in collect_queries(*QUERY_MODULES).items():
        print(f"{name:26}{inspect.getdoc(query).splitlines()[0]}")


def _query(arguments: Arguments) -> DataFrame:
    """Run a named query on a folder of tables, which is left unchanged."""
    query = collect_queries(*QUERY_MODULES)[arguments.name]
    timed = arguments.now and "now" in inspect.signature(query).parameters
    return query(
        build_session(), arguments.tables, **({"now": arguments.now} if timed else {})
    )


def _ingest(arguments: Arguments) -> DataFrame:
    """Load a review CSV file, or a folder of them, into the store."""
    store = _build_store(arguments)
    return ingest.ingest_files(
        store, arguments.path, _load_dictionary(arguments), _now(arguments)
    )


def _watch(arguments: Arguments) -> None:
    """Load review CSV files as they arrive in a folder."""
    inputs = arguments.path, _load_dictionary(arguments), partial(_now, arguments)
    job = reviews.build_inbox_job(
        _build_store(arguments), *inputs, archive=arguments.archive
    )
    if arguments.every:
        job.start(processingTime=arguments.every).awaitTermination()
    else:
        job.drain()


def _follow(arguments: Arguments) -> None:
    """Keep a result current from the rows that arrive in one of the tables."""
    store, (table, make_job) = _build_store(arguments), STREAM_JOBS[arguments.job]
    needs = inspect.signature(make_job).parameters
    extras = {"clock": partial(_now, arguments)} if "clock" in needs else {}
    if "dictionary" in needs:
        extras["dictionary"] = _load_dictionary(arguments)
    runner.follow(store, table, partial(make_job, store, **extras), arguments.every)


def _register(arguments: Arguments) -> DataFrame:
    """Check review CSV files and put them in the upload queue."""
    store = _build_store(arguments)
    listing = list_files(store.spark, arguments.path)
    return upload_queue.register_uploads(store, listing, _now(arguments))


def _load_queue(arguments: Arguments) -> DataFrame:
    """Load the uploads that wait in the queue."""
    store = _build_store(arguments)
    dictionary = _load_dictionary(arguments)
    return upload_queue.process_upload_queue(
        store, dictionary, _now(arguments), arguments.max_faults
    )


def _resume_uploads(arguments: Arguments) -> DataFrame:
    """Finish every upload that a stop left open; those without input fail."""
    store = _build_store(arguments)
    dictionary = _load_dictionary(arguments)
    inputs = from_review_rows(store.read("review_rows"))
    now = _now(arguments)
    return upload_queue.resume_pending_uploads(
        store, inputs, dictionary, now, arguments.max_faults
    )


def _book(arguments: Arguments) -> DataFrame:
    """Show the pages of books."""
    return pages.get_book_pages(_build_store(arguments), arguments.ids, _now(arguments))


def _upload(arguments: Arguments) -> DataFrame:
    """Show the pages of uploads."""
    return pages.get_upload_pages(
        _build_store(arguments), arguments.ids, _now(arguments)
    )


def _superseded(arguments: Arguments) -> None:
    """List the store's files that no table uses any more, for a retention policy to clear."""
    for file in maintenance.purge_obsolete_files(_build_store(arguments)):
        print(file)


def _global_cloud(arguments: Arguments) -> DataFrame:
    """Cache a new corpus-wide tag cloud; meant to be run daily."""
    if arguments.by_sentiment:
        return cloud_cache.cache_sentiment_cloud(
            _build_store(arguments), _now(arguments)
        )
    return cloud_cache.cache_global_cloud(_build_store(arguments), _now(arguments))


def _refresh_clouds(arguments: Arguments) -> DataFrame:
    """Recompute the cached clouds that are missing or expired."""
    return cloud_cache.refresh_cloud_cache(_build_store(arguments), _now(arguments))


def _compact(arguments: Arguments) -> None:
    """Drop repeated catalogue rows, and cached clouds that can no longer be served."""
    maintenance.compact_catalogue(_build_store(arguments))
    cloud_cache.compact_cloud_cache(_build_store(arguments), _now(arguments))


def _repair(arguments: Arguments) -> DataFrame:
    """Enrich the stored comments whose enrichment failed."""
    comments = maintenance.repair_failed_comments(
        _build_store(arguments), _load_dictionary(arguments)
    )
    return comments.filter("repaired")


def _train(arguments: Arguments) -> None:
    """Learn the sentiment model from the stored comments, and the parser from their parses."""
    store = _build_store(arguments)
    training.train_sentiment(store, _load_dictionary(arguments))
    training.train_parser(store, _read_input_table(store, "comment_parses"))


def _delete_uploads(arguments: Arguments) -> DataFrame:
    """Delete uploads, the books they list and all comments on those books."""
    return maintenance.delete_uploads(
        _build_store(arguments), _build_ids_df(arguments, "upload_id")
    )


def _delete_tasks(arguments: Arguments) -> DataFrame:
    """Delete writing tasks."""
    return writing.delete_tasks(
        _build_store(arguments), _build_ids_df(arguments, "task_id")
    )


def _write_guides(arguments: Arguments) -> DataFrame:
    """Open tasks for new tag selections, and have a model answer all that are unfinished."""
    store = _build_store(arguments)
    own = store.has("prompt_templates")
    templates = (
        store.read("prompt_templates") if own else default_templates(store.spark)
    )
    writing.submit_selections(store, tasks.selections(store.read("site_requests")))
    inputs = store, templates, _build_client_factory(arguments), _now(arguments)
    return writing.resume_pending_tasks(*inputs, calls_each=arguments.calls).filter(
        "resumed"
    )


def _build_store(arguments: Arguments) -> Store:
    return Store(build_session(), arguments.store, arguments.tables)


def _read_input_table(store: Store, table: str) -> DataFrame:
    if not store.has(table):
        raise SystemExit(
            f"This command needs {table}.parquet in the folder named by --tables"
        )
    return store.read(table)


def _load_dictionary(arguments: Arguments) -> Dictionary:
    store = _build_store(arguments)
    path = arguments.stop_list
    stop_lines = read_lines(store.spark, path) if path else store.read("stop_lines")
    return Dictionary(_read_input_table(store, "lexicon"), stop_lines)


def _build_client_factory(arguments: Arguments) -> ClientFactory:
    return partial(
        ChatClient, arguments.model_url, arguments.model, arguments.key_variable
    )


def _build_ids_df(arguments: Arguments, column: str) -> DataFrame:
    rows = [(value,) for value in set(arguments.ids)]
    return build_session().createDataFrame(rows, f"{column} string")


def _now(arguments: Arguments) -> datetime:
    return arguments.now or datetime.now(UTC)


def _build_arg_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="reviewloom", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(run: Callable) -> argparse.ArgumentParser:
        name = run.__name__.strip("_").replace("_", "-")
        added = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        added.set_defaults(run=run)
        added.add_argument(
            "--now", type=datetime.fromisoformat, help="the time to act at, in UTC"
        )
        added.add_argument("--output", help="a new folder for the result, as Parquet")
        return added

    def job(run: Callable, reads_text: bool = False) -> argparse.ArgumentParser:
        added = command(run)
        added.add_argument("--store", required=True, help="the store's folder")
        added.add_argument(
            "--tables", help="a folder of input tables and of starting rows"
        )
        if reads_text:
            added.add_argument(
                "--stop-list", help="a text file with one stop word per line"
            )
        return added

    command(_list)
    query = command(_query)
    query.add_argument("name", choices=collect_queries(*QUERY_MODULES), metavar="name")
    query.add_argument(
        "--tables", required=True, help="a folder of <table>.parquet tables"
    )

    job(_ingest, reads_text=True).add_argument("path")
    watch = job(_watch, reads_text=True)
    watch.add_argument("path")
    watch.add_argument("--archive", help="a folder to move handled files to")
    follow = job(_follow, reads_text=True)
    follow.add_argument("job", choices=STREAM_JOBS)
    for stream in (watch, follow):
        stream.add_argument(
            "--every", help="keep going at this interval, such as '1 minute'"
        )
    job(_register).add_argument("path")
    for loader in (_load_queue, _resume_uploads):
        job(loader, reads_text=True).add_argument(
            "--max-faults",
            type=int,
            default=upload_queue.MAX_FAILED_ATTEMPTS,
            help="stop if more uploads than this raise an error, and leave them open",
        )
    job(_book).add_argument("ids", nargs="+")
    job(_upload).add_argument("ids", nargs="+")
    job(_superseded)
    job(_global_cloud).add_argument("--by-sentiment", action="store_true")
    job(_refresh_clouds)
    job(_compact)
    job(_repair, reads_text=True)
    job(_train, reads_text=True)
    job(_delete_uploads).add_argument("ids", nargs="+")
    job(_delete_tasks).add_argument("ids", nargs="+")
    guides = job(_write_guides)
    guides.add_argument(
        "--model-url", required=True, help="a chat-completions endpoint"
    )
    guides.add_argument("--model", required=True)
    guides.add_argument(
        "--calls", type=int, default=4, help="calls at once from each Spark task"
    )
    guides.add_argument(
        "--key-variable", help="the executors' environment variable with the key"
    )
    return parser
