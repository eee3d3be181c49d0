"""Writing tasks: build prompts from users' tag selections, call the model and query the task log."""

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat,
    count_distinct,
    create_map,
    desc,
    explode,
    lit,
    map_from_entries,
    md5,
    posexplode,
    regexp_replace,
    sort_array,
    struct,
    transform,
    when,
)

from reviewloom.functions import prompts
from reviewloom.functions.arrays import size_or_zero, or_empty
from reviewloom.functions.prompts import PLAIN
from reviewloom.functions.text import is_filled
from reviewloom.operators.catalogue import book_ids
from reviewloom.operators.clouds import TOP_TAGS_STYLE
from reviewloom.operators.comments import top_tags
from reviewloom.operators.joins import filter_by_ids, skew_join
from reviewloom.operators.ranking import first_per_key, top_k
from reviewloom.operators.requests import filter_by_route
from reviewloom.schemas import (
    COMPLETED,
    FAILED,
    TERMINAL_STATUSES,
    PROCESSING,
    REJECTED,
)
from reviewloom.session import get_parallelism
from reviewloom.sources.model_clients import is_systemic_error

# A client takes a task id, the system message and a prompt, and returns the model's text.
Client = Callable[[str, str, str], str]
ClientFactory = Callable[[], Client]

ANONYMOUS_USER = "anonymous"
UNKNOWN_ERROR = "未知错误"
UNSUPPORTED_TYPE = "unsupported_type"
SYSTEM_MESSAGE = "你是一位写作教练，请给出具体可行的写作指导。"
RECENT_TASKS_LIMIT = 20


def log_sort_key() -> Column:
    """Return the log sort key: `updated_at`, then terminal statuses last, then `log_id`."""
    return struct(
        "updated_at", col("status").isin(*TERMINAL_STATUSES).alias("finished"), "log_id"
    )


def current_tasks(log: DataFrame) -> DataFrame:
    """Return the latest log record for each task, which holds its current state."""
    return first_per_key(log, ["task_id"], [log_sort_key().desc()])


def get_initial_task_records(log: DataFrame) -> DataFrame:
    """Return the first log record for each task."""
    return first_per_key(log, ["task_id"], ["log_id"])


def mask_outcome_by_status(tasks: DataFrame) -> DataFrame:
    """Keep `content` only for completed tasks, and set `error` if and only if a task failed."""
    status = col("status")
    return tasks.withColumns(
        {
            "content": when(status == COMPLETED, col("content")),
            "error": when(status == FAILED, coalesce("error", lit(UNKNOWN_ERROR))),
        }
    )


def tag_count() -> Column:
    """Count a task's plain and annotated tags."""
    return size_or_zero("tags") + size_or_zero("tag_infos")


def get_recent_tasks(log: DataFrame, k: int = RECENT_TASKS_LIMIT) -> DataFrame:
    """Return each user's `k` newest tasks, with `position` and `tag_count` but no `content`."""
    tasks = current_tasks(log.drop("content").withColumn("tag_count", tag_count()))
    return top_k(tasks, [desc("created_at"), "task_id"], k, ["user_id"], "position")


def build_deletion_report(log: DataFrame, task_ids: DataFrame) -> DataFrame:
    """Report whether each task is in the log and how many distinct entries deleting it removes."""
    entry_counts = log.groupBy("task_id").agg(count_distinct("log_id").alias("entries"))
    return task_ids.join(entry_counts, "task_id", "left").select(
        "task_id",
        col("entries").isNotNull().alias("found"),
        coalesce("entries", lit(0)).alias("deleted_entries"),
    )


def selections(requests: DataFrame) -> DataFrame:
    """Return the deduplicated tag selections from requests to the `generate` route."""
    return filter_by_route(
        requests, "generate", "requested_at", "user_id", "writing_type", "entries"
    )


def with_tag_lists(tag_selections: DataFrame) -> DataFrame:
    """Split each selection's `entries` into `tags` and `tag_infos`, preserving their order."""
    entries = col("entries")
    parsed = tag_selections.withColumn("entries", prompts.parse_tag_entries(entries))
    tag_lists = {
        "tags": prompts.get_plain_tags(entries),
        "tag_infos": prompts.get_annotated_tags(entries),
    }
    return parsed.withColumns(tag_lists).drop("entries")


def explode_selected_tags(requests: DataFrame) -> DataFrame:
    """Return one row per requested `tag`, with its `list_name`, list `position` and `info`."""
    plain_tags = transform(
        "tags",
        lambda tag: struct(tag.alias("tag"), lit(None).cast("string").alias("info")),
    )
    tag_lists = create_map(lit("tags"), plain_tags, lit("tag_infos"), col("tag_infos"))
    return (
        requests.select("request_id", explode(tag_lists).alias("list_name", "entries"))
        .select(
            "request_id", "list_name", posexplode("entries").alias("index", "entry")
        )
        .select(
            "request_id", "list_name", (col("index") + 1).alias("position"), "entry.*"
        )
    )


def admit_requests(requests: DataFrame) -> DataFrame:
    """Validate writing requests: create a task for each valid one, or set its `reject_reason`.

    The `task_id` is derived from the `request_id`, so a redelivered request maps to the same task.
    """
    reason = when(~is_filled("writing_type"), "no_writing_type").when(
        tag_count() == 0, "no_tags"
    )
    digest = md5(
        concat(lit("writing task for request "), col("request_id").cast("string"))
    )
    task_id = regexp_replace(
        digest, "(.{8})(.{4})(.{4})(.{4})(.{12})", "$1-$2-$3-$4-$5"
    )
    is_accepted = col("reject_reason").isNull()
    return requests.withColumn("reject_reason", reason).withColumns(
        {
            "user_id": coalesce("user_id", lit(ANONYMOUS_USER)),
            "status": when(is_accepted, PROCESSING).otherwise(REJECTED),
            "task_id": when(is_accepted, task_id),
            "created_at": col("requested_at"),
            "updated_at": col("requested_at"),
        }
    )


def resubmit_tasks(requests: DataFrame, log: DataFrame) -> DataFrame:
    """Create new tasks that reuse the inputs of the task identified by each request's `target`."""
    original_tasks = get_initial_task_records(log).select(
        col("task_id").alias("target"),
        "writing_type",
        or_empty("tags").alias("tags"),
        or_empty("tag_infos").alias("tag_infos"),
    )
    resubmissions = requests.select("request_id", "requested_at", "user_id", "target")
    return admit_requests(skew_join(resubmissions, original_tasks, "target")).filter(
        col("reject_reason").isNull()
    )


def render_prompts(tasks: DataFrame, templates: DataFrame) -> DataFrame:
    """Add each task's `variant`, `subject` and `prompt`; the prompt is null without a template."""
    writing_type, tags, tag_infos = map(col, ("writing_type", "tags", "tag_infos"))
    templates_by_variant = map_from_entries(
        sort_array(collect_set(struct("variant", "template")))
    )
    template_lookup = templates.groupBy("writing_type").agg(
        templates_by_variant.alias("templates")
    )
    template = col("templates")[col("variant")]
    return (
        skew_join(tasks, template_lookup, "writing_type", "left")
        .withColumns(
            {
                "variant": prompts.variant(writing_type, tag_infos),
                "subject": prompts.subject(writing_type, tags, tag_infos),
            }
        )
        .withColumn(
            "prompt",
            prompts.render_template(template, col("subject"), prompts.tag_list(tags)),
        )
        .drop("templates")
    )


def build_book_prompts(
    books: DataFrame,
    comments: DataFrame,
    templates: DataFrame,
    writing_type: str = "commentary",
) -> DataFrame:
    """Build a `prompt` for each catalogued book with labels, using its ten most frequent ones."""
    matching_templates = templates.filter(
        (col("writing_type") == writing_type) & (col("variant") == PLAIN)
    )
    template = matching_templates.agg(F.max("template")).scalar()
    tags = col("top_tags")
    prompt_inputs = filter_by_ids(
        top_tags(comments, TOP_TAGS_STYLE), "book_id", book_ids(books)
    ).select(
        "book_id",
        prompts.build_subject(lit(writing_type), tags).alias("subject"),
        prompts.tag_list(tags).alias("tag_list"),
        template.alias("template"),
    )
    prompt = prompts.render_template(col("template"), col("subject"), col("tag_list"))
    return prompt_inputs.withColumn("prompt", prompt).drop("template")


def complete_prompts(
    tasks: DataFrame,
    client_factory: ClientFactory,
    num_clients: int | None = None,
    threads_per_client: int = 1,
) -> DataFrame:
    """Send each task's `prompt` to a model and set `status`, `content` and `error` from the result.

    Each of `num_clients` partitions creates one client and calls it from `threads_per_client`
    threads, which bounds the load on the model. An error fails only its own writing task, unless
    it is systemic (the model is unreachable or unusable), which fails the job. Write the result
    only once, because every action calls the model again. Spark task retries also repeat calls;
    these duplicates can be detected by `task_id`.
    """
    pending = tasks.drop("status", "content", "error")
    null_string = lit(None).cast("string")
    output_template = pending.withColumns(
        {"content": null_string, "error": null_string}
    )

    def complete_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        client = None
        for batch in filter(len, batches):
            client = client or client_factory()
            call_args = batch["task_id"].to_pylist(), batch["prompt"].to_pylist()
            with ThreadPoolExecutor(threads_per_client) as pool:
                contents, errors = zip(
                    *pool.map(partial(_request_completion, client), *call_args)
                )
            batch = batch.append_column("content", pa.array(contents, pa.string()))
            yield batch.append_column("error", pa.array(errors, pa.string()))

    repartitioned = pending.repartition(
        num_clients or get_parallelism(tasks.sparkSession), "task_id"
    )
    status = when(col("error").isNull(), COMPLETED).otherwise(FAILED)
    return repartitioned.mapInArrow(
        complete_batches, output_template.schema
    ).withColumn("status", status)


def _request_completion(
    client: Client, task_id: str, prompt: str | None
) -> tuple[bytes | None, bytes | None]:
    """Return `(content, error)`, encoded here so a malformed response fails only its own task."""
    if prompt is None:
        return None, UNSUPPORTED_TYPE.encode()
    try:
        return client(task_id, SYSTEM_MESSAGE, prompt).encode(), None
    except Exception as error:
        if is_systemic_error(error):
            raise
        return None, (str(error) or type(error).__name__).encode(errors="replace")
