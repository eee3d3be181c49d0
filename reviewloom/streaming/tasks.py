"""Streaming jobs for writing requests and task status updates."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from reviewloom.jobs import writing
from reviewloom.operators import tasks
from reviewloom.sources.store import Store
from reviewloom.streaming.runner import MicroBatch, LiveTable, StreamJob

TASK_STATES = LiveTable("task_states", tasks.current_tasks)


def admission_job(store: Store, requests: DataFrame) -> StreamJob:
    """Build a job that creates one task per accepted writing request and stores every decision.

    The stored decisions are used to deduplicate redelivered requests, however late they arrive.
    """

    def submit_batch(batch: MicroBatch) -> None:
        writing.submit_selections(store, tasks.selections(batch.rows))

    return StreamJob(
        store, "admission", requests.filter(col("route") == "generate"), submit_batch
    )


def task_states_job(store: Store, log: DataFrame) -> StreamJob:
    """Build a job that tracks each task's current state in `TASK_STATES`.

    Out-of-order updates never overwrite newer ones. The current state is resolved from the stored
    rows on read, so the stream is stateless.
    """

    def merge_batch(batch: MicroBatch) -> None:
        TASK_STATES.merge(
            store, tasks.mask_outcome_by_status(tasks.current_tasks(batch.rows)), batch
        )

    return StreamJob(store, "task_states", log, merge_batch)
