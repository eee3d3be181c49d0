"""Language model clients. A client is any callable taking (task_id, system_message, prompt)."""

import json
import os
import time
from dataclasses import dataclass
from http import HTTPStatus
from urllib.error import HTTPError, URLError
from urllib.request import Request, urlopen

# HTTP statuses that indicate a credential, endpoint or service problem rather than a bad prompt.
_OUTAGES = (401, 402, 403, 404, 407, 429, 502, 503, 504)


def is_systemic_error(error: Exception) -> bool:
    """Return whether a client error would affect all tasks, not just the current one."""
    if isinstance(error, HTTPError):
        return error.code in _OUTAGES
    status = getattr(error, "status_code", None)
    return isinstance(error, URLError | ConnectionError) or status in _OUTAGES


class EchoClient:
    """Dry-run client that returns the prompt unchanged, showing what would be sent to a model."""

    def __call__(self, task_id: str, system_message: str, prompt: str) -> str:
        return prompt


class FaultInjectionClient:
    """Stub client for testing recovery. Returns a placeholder, or raises for IDs ending in 0."""

    def __call__(self, task_id: str, system_message: str, prompt: str) -> str:
        if task_id.endswith("0"):
            raise RuntimeError("client_error")
        return f"guide:{task_id}"


@dataclass(frozen=True)
class ChatClient:
    """Client for HTTP endpoints that implement the common chat completions JSON API.

    The API key is read on the executor from the environment variable named by `key_variable`, so
    it never appears in a query plan or log. Rate limit, server and network errors are retried
    with exponential backoff.
    """

    url: str
    model: str
    key_variable: str | None = None
    timeout_seconds: float = 300
    retries: int = 3

    def __post_init__(self) -> None:
        # Raising here aborts the job and leaves tasks pending; raising in a call would fail them.
        if not self.url.startswith(("http://", "https://")):
            raise ValueError(f"Not an HTTP address: {self.url}")
        if self.key_variable and self.key_variable not in os.environ:
            raise ValueError(f"{self.key_variable} is not set on the executor")

    def __call__(self, task_id: str, system_message: str, prompt: str) -> str:
        messages = [
            {"role": "system", "content": system_message},
            {"role": "user", "content": prompt},
        ]
        body = json.dumps({"model": self.model, "messages": messages, "stream": False})
        headers = {"Content-Type": "application/json", "Idempotency-Key": task_id}
        if self.key_variable:
            headers["Authorization"] = f"Bearer {os.environ[self.key_variable]}"
        request = Request(self.url, body.encode(), headers)
        for attempt in range(self.retries):
            try:
                return self._send(request)
            except OSError as error:
                if not _is_retryable(error):
                    raise
                time.sleep(2**attempt)
        return self._send(request)

    def _send(self, request: Request) -> str:
        with urlopen(request, timeout=self.timeout_seconds) as response:
            return json.load(response)["choices"][0]["message"]["content"]


def _is_retryable(error: OSError) -> bool:
    if not isinstance(error, HTTPError):
        return True
    return error.code == HTTPStatus.TOO_MANY_REQUESTS or error.code >= 500
