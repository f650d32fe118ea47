"""Bulk fetching of request tables from remote services.

Request rows become URLs (GET) or form payloads (POST) with native string functions;
the calls themselves run on executors with ``mapInPandas``, spread over a chosen
number of tasks, each call retried with bounded exponential back-off.  Each request
lands as one row of ``request_id, status, body, attempts, error``, so a later parse
reads replies exactly like the landed reply tables.

The transport is injected: any picklable callable ``(method, url, payload) ->
(status, body)``.  Endpoints and credentials are supplied by the caller, never part
of the request rows.
"""

from __future__ import annotations

import time
import urllib.request
from typing import Callable, Iterator, Optional, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Transport = Callable[[str, str, Optional[str]], tuple]

FETCH_SCHEMA = "request_id string, status int, body string, attempts int, error string"


def form_encoded(params: Sequence[tuple[str, Column]]) -> Column:
    """``name=value&...`` with URL-encoded values; null values are left out."""
    parts = [F.when(v.isNotNull(), F.concat(F.lit(f"{k}="), F.url_encode(v.cast("string")))) for k, v in params]
    return F.concat_ws("&", *parts)


def get_requests(requests: DataFrame, id_col: Column, endpoint: str,
                 params: Sequence[tuple[str, Column]]) -> DataFrame:
    """Request rows to GET calls: ``request_id, method, url, payload``."""
    return requests.select(
        id_col.cast("string").alias("request_id"), F.lit("GET").alias("method"),
        F.concat(F.lit(endpoint + "?"), form_encoded(params)).alias("url"), F.lit(None).cast("string").alias("payload"),
    )


def post_requests(requests: DataFrame, id_col: Column, endpoint: str,
                  params: Sequence[tuple[str, Column]]) -> DataFrame:
    """Request rows to form POST calls: ``request_id, method, url, payload``."""
    return requests.select(
        id_col.cast("string").alias("request_id"), F.lit("POST").alias("method"),
        F.lit(endpoint).alias("url"), form_encoded(params).alias("payload"),
    )


def http_transport(headers: Optional[dict] = None, timeout: float = 30.0) -> Transport:
    """A transport over ``urllib`` with optional headers (for example an API key header)."""
    def call(method: str, url: str, payload: Optional[str]) -> tuple:
        data = payload.encode("utf-8") if payload is not None else None
        req = urllib.request.Request(url, data=data, method=method, headers=headers or {})
        with urllib.request.urlopen(req, timeout=timeout) as resp:
            return resp.status, resp.read().decode("utf-8", errors="replace")
    return call


def _needs_retry(status: Optional[int], body: Optional[str]) -> bool:
    return status is None or status >= 500 or status == 429 or body is None or body.strip() == ""


def call_with_retries(transport: Transport, method: str, url: str, payload: Optional[str],
                      max_attempts: int = 3, backoff_s: float = 0.5,
                      sleep: Callable[[float], None] = time.sleep) -> tuple:
    """One request with bounded retries on errors, server errors and empty replies.

    Returns ``(status, body, attempts, error)``; the last reply is kept when every
    attempt needed a retry.
    """
    status = body = error = None
    attempts = 0
    for attempt in range(1, max_attempts + 1):
        attempts = attempt
        try:
            status, body = transport(method, url, payload)
            error = None
        except Exception as exc:  # the transport's failure is recorded, not raised
            status, body, error = None, None, f"{type(exc).__name__}: {exc}"
        if not _needs_retry(status, body):
            break
        if attempt < max_attempts:
            sleep(backoff_s * (2 ** (attempt - 1)))
    if error is None and _needs_retry(status, body):
        error = "no usable reply"
    return status, body, attempts, error


def fetch_all(requests: DataFrame, transport: Transport, tasks: int, max_attempts: int = 3,
              backoff_s: float = 0.5) -> DataFrame:
    """Fetch every request row; ``tasks`` bounds the number of concurrent callers.

    Requests are hash-spread over ``tasks`` partitions by id, so the load on the remote
    service is bounded by ``tasks`` concurrent calls, whatever the cluster size.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = [
                (rid, *call_with_retries(transport, m, u, p, max_attempts, backoff_s))
                for rid, m, u, p in zip(pdf["request_id"], pdf["method"], pdf["url"], pdf["payload"])
            ]
            frame = pd.DataFrame(out, columns=["request_id", "status", "body", "attempts", "error"])
            frame["status"] = frame["status"].astype("Int32")
            frame["attempts"] = frame["attempts"].astype("int32")
            yield frame

    spread = requests.select("request_id", "method", "url", "payload").repartition(tasks, "request_id")
    return spread.mapInPandas(run, FETCH_SCHEMA)
