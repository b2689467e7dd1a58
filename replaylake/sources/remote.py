"""Executor-side HTTP requests: match API responses and replay downloads.

The input is repartitioned into a fixed number of tasks, which also caps the number of open connections. A
request that keeps failing produces a row with an ``error`` and never fails the job.
"""

import time
from collections.abc import Callable
from dataclasses import dataclass
from http import HTTPStatus
from http.client import HTTPException, IncompleteRead
from typing import Any, BinaryIO
from urllib.error import HTTPError
from urllib.parse import urlsplit
from urllib.request import Request, urlopen

from pyspark.sql import DataFrame

from replaylake.schemas import LONG, STRING, record
from replaylake.sources import folders
from replaylake.sources.compression import CHUNK_BYTES
from replaylake.sources.task_files import OutputFolder, map_files

ANSWER = record(id=LONG, text=STRING, error=STRING)
DOWNLOAD = record(match_id=LONG, size_bytes=LONG, error=STRING)


@dataclass(frozen=True)
class HttpClient:
    """HTTP client with retries. Replay URLs come from fetched documents, so only the listed ``schemes`` are allowed."""

    connections: int = 4
    timeout_seconds: float = 120.0
    attempts: int = 4
    backoff_seconds: float = 2.0
    schemes: tuple[str, ...] = ("http", "https")

    def get(
        self, url: str, handle_response: Callable[[BinaryIO], dict[str, Any]]
    ) -> dict[str, Any]:
        """Return the result of ``handle_response``, or an ``error`` dict. Rate limits and outages are retried."""
        last_error = None
        for attempt in range(self.attempts):
            time.sleep(self.backoff_seconds * (2**attempt - 1))
            try:
                if urlsplit(url).scheme not in self.schemes:
                    raise ValueError(f"unsupported address {url!r}")
                request = Request(url, headers={"User-Agent": "replaylake"})
                with urlopen(request, timeout=self.timeout_seconds) as response:
                    return handle_response(response)
            except (OSError, HTTPException, ValueError) as error:
                last_error = error
                if not _is_retryable(error):
                    break
        return {"error": f"{type(last_error).__name__}: {last_error}"}


def _is_retryable(error: Exception) -> bool:
    if isinstance(error, HTTPError):
        return (
            error.code == HTTPStatus.TOO_MANY_REQUESTS
            or error.code >= HTTPStatus.INTERNAL_SERVER_ERROR
        )
    return not isinstance(error, ValueError)


def fetch_responses(ids: DataFrame, url_template: str, client: HttpClient) -> DataFrame:
    """Fetch the raw response text from ``url_template`` for each id in a single-column DataFrame."""

    def fetch(asked_for: int) -> dict:
        result = client.get(
            url_template.format(asked_for),
            lambda response: {"text": response.read().decode()},
        )
        return {"id": asked_for, **result}

    return map_files(
        ids.toDF("asked_for").repartition(client.connections),
        fetch,
        ANSWER,
        rows_per_batch=16,
    )


def download_replays(
    urls_df: DataFrame, output_dir: str, client: HttpClient
) -> DataFrame:
    """Stream each ``replay_url`` to ``<output_dir>/<match_id>.dem.bz2``. Empty or partial downloads leave no file."""
    output_folder = OutputFolder(folders.qualify_path(urls_df.sparkSession, output_dir))

    def download(match_id: int, replay_url: str) -> dict:
        def save_response(response) -> dict:
            with output_folder.create(f"{match_id}.dem.bz2") as output:
                size = sum(
                    output.write(chunk)
                    for chunk in iter(lambda: response.read(CHUNK_BYTES), b"")
                )
                if size < (
                    content_length := int(response.headers.get("Content-Length", 0))
                ):
                    raise IncompleteRead(b"", content_length - size)
                if size == 0:
                    raise ValueError("the download is empty")
            return {"size_bytes": size}

        return {"match_id": match_id, **client.get(replay_url, save_response)}

    requests_df = urls_df.select("match_id", "replay_url").repartition(
        client.connections
    )
    return map_files(requests_df, download, DOWNLOAD)
