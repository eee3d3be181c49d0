"""Create text generation tasks, run them through a model and maintain the generation log."""

import logging
import math
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, pmod, xxhash64

from reviewloom.functions.formatting import timestamp_literal
from reviewloom.operators import tasks
from reviewloom.operators.joins import (
    broadcast_if_small,
    filter_by_ids,
    with_exists_flag,
)
from reviewloom.operators.tasks import ClientFactory
from reviewloom.schemas import PROCESSING
from reviewloom.session import materialize, new_temp_path
from reviewloom.sources.folders import list_child_names
from reviewloom.sources.store import Store

LOG_TABLE = "generation_log"
DECISIONS_TABLE = "request_decisions"
TASKS_PER_WRITE = 5_000

logger = logging.getLogger(__name__)


def create_tasks(store: Store, decisions: DataFrame) -> None:
    """Log accepted requests as `processing` tasks, skipping tasks already in the log."""
    accepted = decisions.filter(col("status") == PROCESSING)
    _append_to_log(
        store, store.not_stored(LOG_TABLE, accepted, ["created_at", "task_id"])
    )


def submit_selections(store: Store, selections: DataFrame) -> DataFrame:
    """Parse and validate tag selections, create their tasks and record each decision and reason.

    Returns the requests with their decisions. A request that already has a recorded decision is
    not reprocessed, even if its task has since been deleted.
    """
    decisions = materialize(tasks.admit_requests(tasks.with_tag_lists(selections)))
    new_decisions = store.not_stored(DECISIONS_TABLE, decisions, ["request_id"])
    create_tasks(store, new_decisions)
    store.append(DECISIONS_TABLE, new_decisions)
    return decisions


def process_pending_tasks(
    store: Store,
    templates: DataFrame,
    client_factory: ClientFactory,
    now: datetime,
    only: DataFrame | None = None,
    tasks_per_write: int = TASKS_PER_WRITE,
    clients: int | None = None,
    calls_each: int = 1,
) -> DataFrame:
    """Send pending tasks, optionally restricted to `only`, to a model and log the results.

    Results are written in batches of about `tasks_per_write`, so an interruption loses at most one
    batch of model calls. The log is read once, and each batch reads only its own partition of the
    prompts. Returns the ids of the tasks that were pending.
    """
    log = (
        store.read(LOG_TABLE)
        if only is None
        else filter_by_ids(store.read(LOG_TABLE), "task_id", only)
    )
    pending_tasks = tasks.current_tasks(log.drop("content")).filter(
        col("status") == PROCESSING
    )
    # A result must not have an earlier timestamp than the log row it supersedes.
    updated_at = greatest("updated_at", timestamp_literal(now))
    log_columns = {
        "log_id": store.new_id(LOG_TABLE, "log_id"),
        "updated_at": updated_at,
    }
    prompts = materialize(
        tasks.render_prompts(pending_tasks, templates).withColumns(log_columns)
    )
    num_batches = max(math.ceil(prompts.count() / tasks_per_write), 1)
    temp_dir = new_temp_path(store.spark, "prompts")
    batched_prompts = prompts.withColumn(
        "wave", pmod(xxhash64("task_id"), num_batches)
    ).repartition("wave")
    batched_prompts.write.partitionBy("wave").parquet(temp_dir)
    for name in list_child_names(store.spark, temp_dir):
        if name.startswith("wave="):
            batch = store.spark.read.schema(prompts.schema).parquet(
                f"{temp_dir}/{name}"
            )
            store.append(
                LOG_TABLE,
                tasks.complete_prompts(batch, client_factory, clients, calls_each),
            )
            logger.info("Logged the outcomes of %s, one of %d", name, num_batches)
    return prompts.select("task_id")


def resume_pending_tasks(
    store: Store,
    templates: DataFrame,
    client_factory: ClientFactory,
    now: datetime,
    **limits: int,
) -> DataFrame:
    """Finish interrupted tasks; return every task's current state with a `resumed` flag.

    `limits` are forwarded to `process_pending_tasks`.
    """
    resumed_ids = process_pending_tasks(store, templates, client_factory, now, **limits)
    return with_exists_flag(
        tasks.current_tasks(store.read(LOG_TABLE)), resumed_ids, "resumed"
    )


def generate_guides(
    store: Store,
    selections: DataFrame,
    templates: DataFrame,
    client_factory: ClientFactory,
    now: datetime,
) -> DataFrame:
    """Generate and store guides from tag selections; return each request's final state."""
    decisions = submit_selections(store, selections)
    accepted = decisions.filter(col("status") == PROCESSING)
    process_pending_tasks(store, templates, client_factory, now, only=accepted)
    task_results = tasks.mask_outcome_by_status(
        tasks.current_tasks(store.read(LOG_TABLE))
    )
    processed = accepted.drop("status").join(
        task_results.select("task_id", "status", "content", "error"), "task_id", "left"
    )
    rejected = decisions.filter(col("status") != PROCESSING)
    return processed.unionByName(rejected, allowMissingColumns=True)


def regenerate(store: Store, requests: DataFrame) -> DataFrame:
    """Create a new task for each request to rerun an earlier task; return the new tasks."""
    resubmitted = materialize(tasks.resubmit_tasks(requests, store.read(LOG_TABLE)))
    create_tasks(store, resubmitted)
    return resubmitted


def delete_tasks(store: Store, task_ids: DataFrame) -> DataFrame:
    """Delete tasks from the log; return a deletion report for each distinct id."""
    log = store.read(LOG_TABLE)
    ids_to_delete = broadcast_if_small(task_ids)
    store.delete(LOG_TABLE, ids_to_delete)
    return tasks.build_deletion_report(
        filter_by_ids(log, "task_id", ids_to_delete), task_ids
    )


def _append_to_log(store: Store, entries: DataFrame) -> None:
    store.append(
        LOG_TABLE, entries.withColumn("log_id", store.new_id(LOG_TABLE, "log_id"))
    )
