"""Result documents and the bulk update-or-insert sink of a search index.

Each document is an ``update`` action with ``doc_as_upsert``: a missing id
is created, an existing one gets only the supplied fields.  Documents are
sent from the executors, per task, in requests of at most 200; every item
of a response is checked, failed items are retried, and a task whose items
still fail raises so that the micro-batch fails and is replayed.  Each task
reports rows attempted and acknowledged, requests and elapsed time.
"""

from __future__ import annotations

import json
import time
from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BULK_LIMIT = 200
OK_STATUSES = (200, 201)
RETRYABLE_STATUSES = (429, 503)

METRICS_SCHEMA = "partition_id int, rows long, acknowledged long, requests long, elapsed_ms long"


def result_documents(changes: DataFrame, count_field: str = "cnt", date_field: str = "updated_at",
                     key: str = "key", tick: str = "tick", value: str = "cnt") -> DataFrame:
    """``id, <count_field>, <date_field>``: one document per change; the tick stands for the write time."""
    return changes.select(F.col(key).alias("id"), F.col(value).alias(count_field), F.col(tick).alias(date_field))


def bulk_lines(docs: DataFrame, index: str, count_field: str = "cnt", date_field: str = "updated_at",
               key: str = "id", value: str = "cnt", tick: str = "tick") -> DataFrame:
    """``id, action_line, doc_line``: the two NDJSON lines of a bulk update-or-insert.

    The date is sent as epoch milliseconds; NULL fields are written as
    ``null`` rather than left out.
    """
    action = F.to_json(F.struct(F.struct(F.lit(index).alias("_index"), F.col(key).alias("_id")).alias("update")))
    doc = F.to_json(F.struct(
        F.struct(F.col(value).alias(count_field), F.unix_millis(F.col(tick)).alias(date_field)).alias("doc"),
        F.lit(True).alias("doc_as_upsert")), {"ignoreNullFields": "false"})
    return docs.select(F.col(key).alias("id"), action.alias("action_line"), doc.alias("doc_line"))


def chunk_sizes(n: int, limit: int = BULK_LIMIT) -> list[int]:
    """Request sizes for n documents: full requests of ``limit`` and one remainder."""
    return [limit] * (n // limit) + ([n % limit] if n % limit else [])


class BulkWriteError(RuntimeError):
    """Items of a bulk request were not acknowledged after the retries."""


Transport = Callable[[Sequence[tuple[str, str]]], Sequence[int]]


def send_partition(rows: Iterator[tuple[str, str]], transport: Transport, limit: int = BULK_LIMIT,
                   retries: int = 2, backoff_s: float = 0.0) -> dict:
    """Send one task's ``(action_line, doc_line)`` pairs and return its metrics.

    ``transport`` posts one request and returns an HTTP status per item.
    Items that were rejected for load (429, 503) are resent in later
    requests, up to ``retries`` times, after a growing pause.  Items still
    failing, or refused for good, raise :class:`BulkWriteError`.
    """
    start = time.monotonic()
    sent = acknowledged = requests = 0
    pending: list[tuple[str, str]] = []

    def flush(chunk: list[tuple[str, str]]) -> None:
        nonlocal acknowledged, requests
        todo, attempt = chunk, 0
        while todo:
            statuses = list(transport(todo))
            requests += 1
            if len(statuses) != len(todo):
                raise BulkWriteError(f"response has {len(statuses)} items for {len(todo)} sent")
            failed = [item for item, s in zip(todo, statuses) if s not in OK_STATUSES]
            acknowledged += len(todo) - len(failed)
            refused = sorted({s for s in statuses if s not in OK_STATUSES and s not in RETRYABLE_STATUSES})
            if refused:
                raise BulkWriteError(f"{len(failed)} items not acknowledged, with statuses {refused} that no retry mends")
            if failed and attempt >= retries:
                raise BulkWriteError(f"{len(failed)} items not acknowledged after {retries} retries")
            todo, attempt = failed, attempt + 1
            if todo and backoff_s:
                time.sleep(backoff_s * attempt)

    for row in rows:
        pending.append(row)
        sent += 1
        if len(pending) == limit:
            flush(pending)
            pending = []
    if pending:
        flush(pending)
    return {"rows": sent, "acknowledged": acknowledged, "requests": requests,
            "elapsed_ms": int((time.monotonic() - start) * 1000)}


def send_bulk(lines: DataFrame, transport_factory: Callable[[], Transport], limit: int = BULK_LIMIT,
              retries: int = 2, backoff_s: float = 1.0) -> DataFrame:
    """Send ``bulk_lines`` output from the executors; one metrics row per task.

    ``transport_factory`` runs once per task (one client per task) and must
    be picklable.  The returned DataFrame is lazy: an action on it sends.
    """
    import pandas as pd

    def per_partition(batches):
        from pyspark import TaskContext
        pid = TaskContext.get().partitionId()
        transport = transport_factory()

        def rows():
            for pdf in batches:
                yield from zip(pdf["action_line"].tolist(), pdf["doc_line"].tolist())

        m = send_partition(rows(), transport, limit, retries, backoff_s)
        yield pd.DataFrame([{"partition_id": pid, **m}])

    return lines.select("action_line", "doc_line").mapInPandas(per_partition, METRICS_SCHEMA)


def accept_all() -> Transport:
    """A transport for dry runs: every item counts as updated, and nothing leaves the task."""
    return lambda items: [200] * len(items)


class HttpBulkTransport:
    """Posts NDJSON to a search index's ``_bulk`` endpoint and returns item statuses."""

    def __init__(self, url: str, timeout_s: float = 30.0):
        self.url = url.rstrip("/") + "/_bulk"
        self.timeout_s = timeout_s

    def __call__(self, items: Sequence[tuple[str, str]]) -> list[int]:
        import urllib.error
        import urllib.request
        body = "".join(f"{a}\n{d}\n" for a, d in items).encode("utf-8")
        req = urllib.request.Request(self.url, data=body, method="POST",
                                     headers={"Content-Type": "application/x-ndjson"})
        try:
            with urllib.request.urlopen(req, timeout=self.timeout_s) as resp:
                payload = json.loads(resp.read())
        except urllib.error.HTTPError as error:
            if error.code not in RETRYABLE_STATUSES:
                raise
            return [error.code] * len(items)
        return [next(iter(item.values())).get("status", 500) for item in payload.get("items", [])]
