"""Queries that generate writing guides from selected tags and report on generation tasks."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size, when

from reviewloom.functions.formatting import format_utc_timestamp
from reviewloom.jobs import writing
from reviewloom.operators import tasks
from reviewloom.operators.requests import filter_by_route, get_target_ids
from reviewloom.operators.tasks import ClientFactory
from reviewloom.plans.settings import AS_OF
from reviewloom.sources.model_clients import FaultInjectionClient, EchoClient
from reviewloom.sources.store import Store
from reviewloom.sources.tables import read_table, read_tables


def build_writing_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per selected tag, classified as a plain tag or a tag with a note."""
    selections = filter_by_route(
        read_table(spark, data_dir, "site_requests"), "generate", "entries"
    )
    selected_tags = tasks.explode_selected_tags(tasks.with_tag_lists(selections))
    return selected_tags.select("request_id", "tag", "list_name", "position", "info")


def generate_writing_guides(
    spark: SparkSession,
    data_dir: str,
    make_client: ClientFactory = EchoClient,
    now: datetime = AS_OF,
) -> DataFrame:
    """Process all writing guide requests. The default client returns the prompt as the guide."""
    store = Store.scratch(spark, data_dir)
    selections = tasks.selections(store.read("site_requests"))
    templates = store.read("prompt_templates")
    results = writing.generate_guides(store, selections, templates, make_client, now)
    return results.withColumn("tag_count", tasks.tag_count()).select(
        "request_id", "user_id", "status", "tag_count", "task_id", "content"
    )


def resume_open_tasks(
    spark: SparkSession,
    data_dir: str,
    make_client: ClientFactory = FaultInjectionClient,
    now: datetime = AS_OF,
) -> DataFrame:
    """Resubmit pending tasks and return all task states. The default client injects faults."""
    store = Store.scratch(spark, data_dir)
    states = writing.resume_pending_tasks(
        store, store.read("prompt_templates"), make_client, now
    )
    return states.select("task_id", "resumed", "status", "content", "error")


def regenerate_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a new task for each request to regenerate an existing task."""
    store = Store.scratch(spark, data_dir)
    fields = ("requested_at", "user_id", "target")
    requests = filter_by_route(store.read("site_requests"), "regenerate", *fields)
    return writing.regenerate(store, requests).select(
        "request_id",
        col("target").alias("source_task_id"),
        "task_id",
        "user_id",
        "writing_type",
        "tags",
        size("tag_infos").alias("note_count"),
        "status",
        "created_at",
    )


def delete_generations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete the requested tasks and report whether each task ID was found."""
    store = Store.scratch(spark, data_dir)
    task_ids = get_target_ids(
        store.read("site_requests"), "delete_generation", "task_id"
    )
    return writing.delete_tasks(store, task_ids)


def render_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render the prompt for each logged task. The prompt is null if no template matches."""
    log, templates = read_tables(spark, data_dir, "generation_log", "prompt_templates")
    is_supported = col("prompt").isNotNull()
    return tasks.render_prompts(tasks.get_initial_task_records(log), templates).select(
        "task_id",
        is_supported.alias("supported"),
        when(is_supported, col("variant")).alias("variant"),
        when(is_supported, col("subject")).alias("subject"),
        "prompt",
    )


def book_tag_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a commentary prompt for each book from its most frequent review tags."""
    tables = read_tables(spark, data_dir, "books", "book_comments", "prompt_templates")
    return tasks.build_book_prompts(*tables).select(
        "book_id", "subject", "tag_list", "prompt"
    )


def generation_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each task's current status, with its generated guide or error message."""
    current_tasks = tasks.current_tasks(read_table(spark, data_dir, "generation_log"))
    return tasks.mask_outcome_by_status(current_tasks).select(
        "task_id",
        "status",
        format_utc_timestamp("updated_at").alias("updated_at"),
        "content",
        "error",
    )


def recent_generations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most recent tasks for each user."""
    return tasks.get_recent_tasks(read_table(spark, data_dir, "generation_log")).select(
        "task_id",
        "user_id",
        "position",
        "writing_type",
        "status",
        "tag_count",
        format_utc_timestamp("created_at").alias("created_at"),
        format_utc_timestamp("updated_at").alias("updated_at"),
    )
