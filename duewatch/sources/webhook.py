"""Send messages to the email webhook from Spark tasks.

This module's Python code runs on executors. It is pickled by value and imports
nothing else from the package, so the package need not be installed on executors.
"""

from __future__ import annotations

import json
import os
import sys
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from datetime import datetime, timezone
from urllib.parse import urlsplit

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])

URL_ENV_VAR = "WEBHOOK_URL"

# Takes the URL, body, headers and timeout in seconds; returns the HTTP status code.
Transport = Callable[[str, bytes, Mapping[str, str], float], int]

_RESPONSE_COLUMNS = {
    "responded_at": "timestamp",
    "http_status": "int",
    "error_text": "string",
    "elapsed_ms": "int",
}


class _NoRedirects(urllib.request.HTTPRedirectHandler):
    """Disable redirects, which would turn the POST into a GET and drop the message."""

    def redirect_request(self, *args: object) -> None:
        return None


def http_post(url: str, body: bytes, headers: Mapping[str, str], timeout: float) -> int:
    """POST the body and return the response status code."""
    request = urllib.request.Request(
        url, data=body, headers=dict(headers), method="POST"
    )
    try:
        with urllib.request.build_opener(_NoRedirects).open(
            request, timeout=timeout
        ) as response:
            return response.status
    except urllib.error.HTTPError as exc:
        return exc.code


@dataclass(frozen=True)
class Endpoint:
    """The email webhook and its timeout, concurrency and rate limit settings.

    Attributes:
        url: webhook URL. It often contains a secret, so it is redacted from logs and error messages.
        timeout_seconds: connection and read timeout.
        senders: minimum number of Spark tasks to distribute the messages across.
        calls_per_sender: maximum concurrent requests per running task.
        messages_per_second: rate limit across all tasks.
        transport: function that sends a single request.
    """

    url: str = field(repr=False)
    timeout_seconds: float = 30.0
    senders: int = 8
    calls_per_sender: int = 4
    messages_per_second: float = 100.0
    transport: Transport = http_post

    def __post_init__(self) -> None:
        parts = urlsplit(self.url)
        if (
            parts.scheme not in ("http", "https")
            or not parts.hostname
            or len(self.url.split()) != 1
        ):
            raise ValueError(
                "the endpoint must be an http or https address without white space"
            )
        if not self.messages_per_second > 0:
            raise ValueError("messages_per_second must be positive")

    @classmethod
    def from_environment(cls) -> Endpoint | None:
        """Create an endpoint from `WEBHOOK_URL`, or return None if it is not set."""
        url = os.environ.get(URL_ENV_VAR)
        return cls(url) if url else None

    def post(
        self, message: str, idempotency_key: str
    ) -> tuple[datetime, int | None, str | None, int]:
        """Post one message and return (timestamp, status, error text, elapsed ms). Failed requests never raise."""
        headers = {
            "Content-Type": "application/json; charset=utf-8",
            "Idempotency-Key": idempotency_key,
        }
        start_time = time.monotonic()
        status = None
        error = None
        try:
            status = self.transport(
                self.url, message.encode(), headers, self.timeout_seconds
            )
            if 300 <= status < 400:
                error = f"HTTP {status}: the endpoint has moved"
        except Exception as exc:
            error = f"{type(exc).__name__}: {exc}".replace(self.url, "<endpoint>")
        return (
            datetime.now(timezone.utc),
            status,
            error,
            int((time.monotonic() - start_time) * 1000),
        )


def resolve_endpoint(endpoint: Endpoint | None, work_dir: str | None) -> Endpoint:
    """Return the endpoint for a real send, falling back to the one configured in the environment."""
    endpoint = endpoint or Endpoint.from_environment()
    if endpoint is None:
        raise ValueError(f"real sending needs an endpoint: set {URL_ENV_VAR}")
    if not work_dir:
        raise ValueError(
            "real sending needs a work_dir, or a retry would send everything again"
        )
    return endpoint


def _stub_transport(
    url: str, body: bytes, headers: Mapping[str, str], timeout: float
) -> int:
    return 400 if json.loads(body).get("body") is None else 202


# Makes no network calls. Rejects messages without a body and accepts all others.
STUB_ENDPOINT = Endpoint(
    "https://stand-in.invalid/",
    messages_per_second=float("inf"),
    transport=_stub_transport,
)


def _rate_limit(messages: Iterable[str], delay_seconds: float) -> Iterator[str]:
    for message in messages:
        time.sleep(delay_seconds)
        yield message


def post_messages(
    messages_df: DataFrame, endpoint: Endpoint, num_partitions: int
) -> DataFrame:
    """Post each (`notice_id`, `message`) row and return its response in the `dispatch_responses` schema.

    Every action on the result resends the messages, so write it once and read it back. Spark task
    retries also resend; the Idempotency-Key header lets the endpoint deduplicate those requests.
    """
    concurrent_tasks = min(
        num_partitions, messages_df.sparkSession.sparkContext.defaultParallelism
    )
    delay_seconds = concurrent_tasks / endpoint.messages_per_second

    def post_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        with ThreadPoolExecutor(endpoint.calls_per_sender) as pool:
            for batch in batches:
                responses = pool.map(
                    endpoint.post,
                    _rate_limit(batch["message"], delay_seconds),
                    batch["idempotency_key"],
                )
                yield pd.DataFrame(responses, columns=list(_RESPONSE_COLUMNS)).assign(
                    notice_id=batch["notice_id"].to_numpy()
                )

    idempotency_key = F.sha2(F.concat_ws("/", "run_id", "notice_id"), 256).alias(
        "idempotency_key"
    )
    columns = {
        "notice_id": messages_df.schema["notice_id"].dataType.simpleString(),
        **_RESPONSE_COLUMNS,
    }
    responses_df = (
        messages_df.select("notice_id", "message", idempotency_key)
        .repartition(num_partitions, "notice_id")
        .mapInPandas(
            post_partition,
            ", ".join(f"{name} {dtype}" for name, dtype in columns.items()),
        )
        .withColumn("responded_at", F.col("responded_at").cast("timestamp_ntz"))
    )
    return responses_df.select(
        F.xxhash64("notice_id", "responded_at").alias("response_id"), *columns
    )
