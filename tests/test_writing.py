"""Tests for the guide generation pipeline, from tag selections to stored guides."""

import io
import json
from functools import partial
from urllib.error import HTTPError

import pytest
from pyspark.errors import PythonException

from reviewloom.jobs import writing
from reviewloom.operators import tasks
from reviewloom.sources import model_clients
from reviewloom.sources.model_clients import ChatClient
from reviewloom.sources.tables import read_tables
from reviewloom.sources.templates import default_templates
from tests.builders import (
    NOW,
    Stopped,
    hours_from_now,
    make_log_entry,
    make_request,
    values,
)


@pytest.fixture(scope="module")
def templates(table):
    template_keys = [
        ("narrative", "plain"),
        ("descriptive", "plain"),
        ("argumentative", "plain"),
    ]
    template = "{subject}|{tags}|{subject}"
    rows = [
        {"writing_type": writing_type, "variant": variant, "template": template}
        for writing_type, variant in template_keys
    ]
    return table("prompt_templates", *rows)


@pytest.fixture
def model(spark):
    """Return a fake model client factory and an accumulator that counts client calls.

    The client times out on one sentinel tag and returns None for another.
    """
    call_count = spark.sparkContext.accumulator(0)

    def fake_client(task_id, system_message, prompt):
        call_count.add(1)
        if "坏" in prompt:
            raise TimeoutError()
        return None if "空" in prompt else f"{system_message}>{prompt}"

    return lambda: fake_client, call_count


def test_entries_are_parsed_into_tags_and_notes_keeping_first_per_tag(table):
    entries = [
        " 雨 ",
        "地点（ 码头 ）",
        "雨（夜里）",
        "灯（）",
        None,
        "\t",
        "a(b)",
        "（甲（乙））",
        "开（口",
    ]
    parsed_df = tasks.with_tag_lists(
        table("site_requests", make_request(1, "generate", entries=entries))
    )
    assert values(
        tasks.explode_selected_tags(parsed_df), "list_name", "position", "tag", "info"
    ) == [
        ("tag_infos", 1, "地点", "码头"),
        ("tag_infos", 2, "", "甲（乙）"),
        ("tags", 1, "雨", None),
        ("tags", 2, "灯", None),
        ("tags", 3, "a(b)", None),
        ("tags", 4, "开（口", None),
    ]


def test_render_prompts_does_not_expand_placeholders_in_substituted_values(
    table, templates
):
    tag_infos = [None, {"tag": "{tags}", "info": None}, {"tag": None, "info": "$1"}]
    log_df = table(
        "generation_log",
        make_log_entry(1, "a", "processing", tags=[None, "%s", "{subject}"]),
        make_log_entry(2, "b", "processing", tags=None, tag_infos=tag_infos),
        make_log_entry(3, "c", "processing", tags=[], writing_type="descriptive"),
        make_log_entry(
            4, "d", "processing", tag_infos=tag_infos, writing_type="argumentative"
        ),
    )
    assert values(tasks.render_prompts(log_df, templates), "task_id", "prompt") == [
        ("a", "关于%s的故事|`%s`, `{subject}`|关于%s的故事"),
        ("b", "{tags}：、：$1||{tags}：、：$1"),
        ("c", "||"),
        ("d", None),
    ]


def test_default_templates_cover_same_tasks_as_site_templates(spark, data_dir):
    log_df, site_templates_df = read_tables(
        spark, data_dir, "generation_log", "prompt_templates"
    )
    default_prompts_df, expected_df = (
        tasks.render_prompts(log_df, t)
        for t in (default_templates(spark), site_templates_df)
    )
    assert values(
        default_prompts_df.filter("contains(prompt, subject)"), "log_id"
    ) == values(expected_df.filter("prompt IS NOT NULL"), "log_id")


def test_current_tasks_keeps_latest_row_and_prefers_terminal_status_on_tie(table):
    log_df = table(
        "generation_log",
        make_log_entry(1, "tied", "failed", content="left over"),
        make_log_entry(2, "tied", "processing"),
        make_log_entry(
            3, "retried", "processing", hours_from_now(1), error="left over"
        ),
        make_log_entry(4, "retried", "completed"),
    )
    states_df = tasks.mask_outcome_by_status(tasks.current_tasks(log_df))
    assert values(states_df, "task_id", "status", "content", "error") == [
        ("retried", "processing", None, None),
        ("tied", "failed", None, "未知错误"),
    ]


def test_generate_guides_logs_tasks_before_calling_model_and_is_idempotent(
    store, table, templates, model, stop_before
):
    make_client, call_count = model
    request_params = [
        ("narrative", "雨"),
        ("narrative", "坏"),
        ("haiku", "雨"),
        ("", " "),
        ("narrative", " "),
    ]
    rows = [
        make_request(n, "generate", writing_type=writing_type, entries=[tag])
        for n, (writing_type, tag) in enumerate(request_params)
    ]
    selections_df = tasks.selections(table("site_requests", *rows, rows[0]))

    stop_before(writing.DECISIONS_TABLE)
    with pytest.raises(Stopped):
        writing.generate_guides(store, selections_df, templates, make_client, NOW)
    assert (values(store.read(writing.LOG_TABLE), "status"), call_count.value) == (
        ["processing"] * 3,
        0,
    )

    expected_guide = f"{tasks.SYSTEM_MESSAGE}>关于雨的故事|`雨`|关于雨的故事"
    for _ in range(2):
        outcomes_df = writing.generate_guides(
            store, selections_df, templates, make_client, hours_from_now(-5)
        )
        assert values(
            outcomes_df, "request_id", "status", "content", "error", "reject_reason"
        ) == [
            (0, "completed", expected_guide, None, None),
            (1, "failed", None, "TimeoutError", None),
            (2, "failed", None, "unsupported_type", None),
            (3, "rejected", None, None, "no_writing_type"),
            (4, "rejected", None, None, "no_tags"),
        ]
        assert (store.read(writing.LOG_TABLE).count(), call_count.value) == (6, 2)


def test_tasks_are_processed_in_batches_and_invalid_response_fails_only_its_task(
    store, table, templates, model
):
    make_client, call_count = model
    rows = [
        make_log_entry(n, f"t{n}", "processing", tags=["雨" if n else "空"])
        for n in range(7)
    ]
    store.append(
        writing.LOG_TABLE,
        table(
            writing.LOG_TABLE, *rows, rows[1], make_log_entry(9, "done", "completed")
        ),
    )
    writing.process_pending_tasks(store, templates, make_client, NOW, tasks_per_write=3)
    assert len(store.live_paths(writing.LOG_TABLE)) == 1 + 3

    states_df = writing.resume_pending_tasks(store, templates, make_client, NOW)
    assert values(states_df, "status", "resumed") == [("completed", False)] * 7 + [
        ("failed", False)
    ]
    assert call_count.value == 7


def test_misconfigured_client_fails_job_and_leaves_tasks_pending(
    store, table, templates
):
    store.append(
        writing.LOG_TABLE,
        table(writing.LOG_TABLE, make_log_entry(1, "t", "processing")),
    )
    with pytest.raises(PythonException, match="Not an HTTP address"):
        writing.resume_pending_tasks(
            store, templates, partial(ChatClient, "mistyped", "some-model"), NOW
        )
    assert values(store.read(writing.LOG_TABLE), "status") == ["processing"]


def test_auth_error_fails_job_and_tasks_complete_on_resume(store, table, templates):
    def unauthorized_client(task_id, system_message, prompt):
        raise HTTPError("https://model.example", 401, "made up for the test", {}, None)

    rows = [make_log_entry(n, f"t{n}", "processing") for n in range(9)]
    store.append(writing.LOG_TABLE, table(writing.LOG_TABLE, *rows))
    with pytest.raises(PythonException, match="401"):
        writing.resume_pending_tasks(store, templates, lambda: unauthorized_client, NOW)
    states_df = writing.resume_pending_tasks(
        store, templates, model_clients.EchoClient, NOW, calls_each=3
    )
    assert values(states_df, "status", "resumed") == [("completed", True)] * 9


def test_regenerate_and_delete_tasks_are_idempotent(store, table):
    source_entry = make_log_entry(1, "t", "completed")
    untagged_entry = make_log_entry(2, "bare", "failed", tags=None)
    store.append(
        writing.LOG_TABLE,
        table(writing.LOG_TABLE, source_entry, source_entry, untagged_entry),
    )
    rows = [
        make_request(n, "regenerate", target=task_id)
        for n, task_id in enumerate(["t", "t", "bare", "x"])
    ]
    for _ in range(2):
        new_tasks_df = writing.regenerate(store, table("site_requests", *rows))
        assert values(new_tasks_df, "request_id") == [0, 1]
        assert store.read(writing.LOG_TABLE).count() == 5

    ids_to_delete_df = table(writing.LOG_TABLE, source_entry).select("task_id")
    for expected_report in [(True, 1), (False, 0)]:
        assert values(
            writing.delete_tasks(store, ids_to_delete_df), "found", "deleted_entries"
        ) == [expected_report]
        assert values(store.read(writing.LOG_TABLE), "status") == [
            "failed",
            "processing",
            "processing",
        ]


def test_chat_client_retries_transient_errors_but_not_auth_errors(monkeypatch):
    # The URL, API key and response are fake; urlopen is patched, so no request is sent.
    sent_requests = []
    status_codes = [429, 503, 200, 401]

    def fake_urlopen(request, timeout):
        sent_requests.append(request)
        if (status := status_codes.pop(0)) != 200:
            raise HTTPError(request.full_url, status, "made up", {}, None)
        return io.BytesIO(
            json.dumps({"choices": [{"message": {"content": "指导"}}]}).encode()
        )

    monkeypatch.setattr(model_clients, "urlopen", fake_urlopen)
    monkeypatch.setattr(model_clients.time, "sleep", lambda seconds: None)
    monkeypatch.setenv("MODEL_KEY", "not-a-real-key")
    client = ChatClient(
        "https://model.example/chat/completions", "some-model", "MODEL_KEY"
    )

    assert client("task", "system", "prompt") == "指导"
    assert [m["content"] for m in json.loads(sent_requests[-1].data)["messages"]] == [
        "system",
        "prompt",
    ]
    assert sent_requests[-1].get_header("Authorization") == "Bearer not-a-real-key"
    with pytest.raises(HTTPError):
        client("task", "system", "prompt")
    assert len(sent_requests) == 4
