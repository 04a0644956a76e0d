"""Weather data providers backed by a live HTTP API or recorded responses.

A provider processes a DataFrame of requests with ``name``, ``requested_at`` and ``path`` columns.
"""

import time
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from datetime import datetime, timezone
from http.client import HTTPException
from typing import Protocol
from urllib.error import HTTPError
from urllib.parse import quote
from urllib.request import urlopen

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from skyledger.runtime import union_all
from skyledger.schemas import RESPONSE_SCHEMA
from skyledger.sources.tables import write_table

REQUEST_KEY = ["name", "requested_at"]
RESPONSE_COLUMNS = ("response_id", "fetched_at", "status", "body", "error")
_CALL_RESULT_SCHEMA = StructType(
    [RESPONSE_SCHEMA[name] for name in RESPONSE_COLUMNS[1:]]
)


class Provider(Protocol):
    """Interface for fetching responses for a DataFrame of requests."""

    def send(self, requests: DataFrame, attempt: int) -> DataFrame:
        """Add an ``answer`` struct of ``RESPONSE_COLUMNS``, null for requests with no response."""


def http_get(url: str, timeout: float) -> tuple[int, str]:
    """Send a GET request and return its status code and body."""
    try:
        response = urlopen(url, timeout=timeout)
    except HTTPError as error:
        response = error
    with response:
        return response.status, response.read().decode(errors="replace")


@dataclass(frozen=True)
class HttpProvider:
    """Calls the API from the executors with at most ``tasks * threads`` concurrent requests.

    The access key is added to the URL only at call time and is redacted from responses and errors.
    """

    base_url: str
    access_key: str = field(repr=False)
    tasks: int = 8
    threads: int = 4
    timeout_seconds: float = 30
    get: Callable[[str, float], tuple[int, str]] = http_get

    def __post_init__(self) -> None:
        if not self.base_url.startswith(("http://", "https://")) or not self.access_key:
            raise ValueError("a provider needs an http(s) address and an access key")

    def send(self, requests: DataFrame, attempt: int) -> DataFrame:
        """Call the API once per request; transport errors produce a response with a null status."""

        def fetch_batch(paths: pa.Array) -> pa.Array:
            with ThreadPoolExecutor(self.threads) as pool:
                results = list(pool.map(self._call, paths.to_pylist()))
            return pa.array(results, to_arrow_type(_CALL_RESULT_SCHEMA))

        result = F.arrow_udf(fetch_batch, _CALL_RESULT_SCHEMA).asNondeterministic()(
            "path"
        )
        response_id = F.xxhash64(*REQUEST_KEY, "answer.fetched_at").alias("response_id")
        return (
            requests.repartition(self.tasks, *REQUEST_KEY)
            .withColumn("answer", result)
            .withColumn("answer", F.struct(response_id, "answer.*"))
        )

    def _call(self, path: str | None) -> dict:
        result = (
            self._get(path)
            if path
            else {"error": "the location has no usable coordinates"}
        )
        return {"fetched_at": datetime.now(timezone.utc), **result}

    def _get(self, path: str) -> dict:
        url = (
            f"{self.base_url.rstrip('/')}{path}&appid={quote(self.access_key, safe='')}"
        )
        try:
            status, body = self.get(url, self.timeout_seconds)
        except (OSError, HTTPException) as error:
            return {"error": self._blank_key(f"{type(error).__name__}: {error}")}
        return {"status": status, "body": self._blank_key(body)}

    def _blank_key(self, text: str) -> str:
        return text.replace(quote(self.access_key, safe=""), "***").replace(
            self.access_key, "***"
        )


def _replay_responses(
    requests: DataFrame, responses: DataFrame, order_by: list[Column], rank: int
) -> DataFrame:
    """Join each request to its response at ``rank``. Spark drops later ones before the shuffle."""
    row_number = F.row_number().over(
        Window.partitionBy(*REQUEST_KEY).orderBy(*order_by)
    )
    selected_df = (
        responses.withColumn("turn", row_number)
        .where(F.col("turn") == rank)
        .select(*REQUEST_KEY, F.struct(*RESPONSE_COLUMNS).alias("answer"))
    )
    # Requests are exploded from a small location list, so repartition to increase parallelism.
    return requests.repartition(*REQUEST_KEY).join(selected_df, REQUEST_KEY, "left")


@dataclass(frozen=True)
class ReplayProvider:
    """Replays recorded responses in fetch order, so each retry gets the next response."""

    responses: DataFrame

    def send(self, requests: DataFrame, attempt: int) -> DataFrame:
        """Join each request to its n-th recorded response, where n is ``attempt``."""
        order_by = [F.asc("fetched_at"), F.asc("response_id")]
        return _replay_responses(requests, self.responses, order_by, attempt)

    def polls(self) -> DataFrame:
        """Return the distinct scheduled poll times in the recorded responses."""
        return self.responses.select("requested_at").distinct()


@dataclass(frozen=True)
class ArchiveProvider:
    """Serves the latest archived response for each request."""

    responses: DataFrame

    def send(self, requests: DataFrame, attempt: int) -> DataFrame:
        """Join each request to its latest response, regardless of ``attempt``."""
        order_by = [F.desc("fetched_at"), F.desc("response_id")]
        return _replay_responses(requests, self.responses, order_by, 1)


def fetch(
    requests: DataFrame,
    provider: Provider,
    output_dir: str,
    attempts: int,
    pause_seconds: float = 0,
) -> DataFrame:
    """Send every request, retry failures after a delay, and return each with its final response.

    ``answers`` counts the responses received per request. Each attempt is materialized under
    ``output_dir`` before it is used, so downstream actions never call the provider again.
    """
    run_dir = f"{output_dir}/run={uuid.uuid4().hex}"
    succeeded = F.col("response.status").eqNullSafe(200)
    pending_df = requests.withColumns({"answers": F.lit(0), "response": F.lit(None)})
    completed_dfs = []
    for attempt in range(1, attempts + 1):
        if attempt > 1 and pause_seconds and not pending_df.isEmpty():
            time.sleep(pause_seconds)
        column_updates = {
            "answers": F.col("answers") + F.col("answer").isNotNull().cast("int"),
            "response": F.coalesce("answer", "response"),
        }
        attempt_df = (
            provider.send(pending_df, attempt)
            .withColumns(column_updates)
            .drop("answer")
        )
        saved_df = write_table(attempt_df, f"{run_dir}/attempt={attempt}")
        completed_dfs.append(
            saved_df if attempt == attempts else saved_df.where(succeeded)
        )
        pending_df = saved_df.where(~succeeded)
    return union_all(completed_dfs).select(*requests.columns, "answers", "response.*")
