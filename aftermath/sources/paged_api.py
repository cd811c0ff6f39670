"""A Spark data source that scans a paged open-data API.

``spark.read.format("paged_api")`` issues ``$top``/``$skip`` page requests
and returns one row per HTTP request in the ``api_pages`` layout (run,
dataset, offset, attempt, status, arrival time, body), so the page jobs in
:mod:`aftermath.plans.ingestion` apply the end-of-scan rule and unwrap the
records exactly as they do for recorded scans.

Task ``i`` of ``n`` requests pages ``i, i + n, i + 2n, ...`` and stops after
its first page that is not a usable, non-empty record list; since the scan's
end is decided later in offset order, pages a task fetched past the true end
are ignored downstream.  Inside a task, 429 and 503 responses (and timeouts,
recorded as 503) are retried up to five attempts with waits of 2, 4, 8 and
16 seconds; other statuses end the task's scan.  Each task pauses between
requests so that ``n`` tasks together keep the configured request rate.

Options: ``url`` (endpoint), ``dataset``, ``run_id``, ``page_size`` (1000),
``tasks`` (4), ``filter`` (OData ``$filter`` text), ``orderby``,
``timeout`` seconds (120), ``requests_per_second`` (1.0), and ``transport``:
``http`` (default) or ``files:<folder>`` to replay responses stored as
``<folder>/<skip>.json`` (a missing file answers 404).
"""

from __future__ import annotations

import datetime
import json
import os
import time
import urllib.error
import urllib.parse
import urllib.request

from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from aftermath.sources.api_pages import record_list_text

SCHEMA = "run_id long, dataset string, skip long, attempt int, status int, fetched_at timestamp, body string"
RETRYABLE = (429, 503)
MAX_ATTEMPTS = 5


def http_get(url: str, timeout: float) -> tuple[int, str | None]:
    """One GET; timeouts count as 503 so the retry policy applies."""
    try:
        with urllib.request.urlopen(url, timeout=timeout) as resp:
            return resp.status, resp.read().decode("utf-8")
    except urllib.error.HTTPError as err:
        return err.code, err.read().decode("utf-8", errors="replace") if err.fp else None
    except (TimeoutError, urllib.error.URLError):
        return 503, None


def file_get(folder: str, skip: int) -> tuple[int, str | None]:
    """A stored response for the offset, or 404 when none is stored."""
    path = os.path.join(folder, f"{skip}.json")
    if not os.path.exists(path):
        return 404, None
    with open(path, encoding="utf-8") as fh:
        return 200, fh.read()


class PagedApiReader(DataSourceReader):
    def __init__(self, options: dict):
        self.options = options

    def partitions(self):
        return [InputPartition(i) for i in range(int(self.options.get("tasks", 4)))]

    def _url(self, skip: int) -> str:
        params = {"$top": self.options.get("page_size", "1000"), "$skip": str(skip)}
        if self.options.get("filter"):
            params["$filter"] = self.options["filter"]
        if self.options.get("orderby"):
            params["$orderby"] = self.options["orderby"]
        return self.options["url"] + "?" + urllib.parse.urlencode(params)

    def _fetch(self, skip: int) -> tuple[int, str | None]:
        transport = self.options.get("transport", "http")
        if transport.startswith("files:"):
            return file_get(transport[len("files:"):], skip)
        return http_get(self._url(skip), float(self.options.get("timeout", 120)))

    def read(self, partition):
        tasks = int(self.options.get("tasks", 4))
        size = int(self.options.get("page_size", 1000))
        pause = tasks / float(self.options.get("requests_per_second", 1.0))
        run_id = int(self.options.get("run_id", 0))
        dataset = self.options.get("dataset")
        page = partition.value
        while True:
            skip = page * size
            status = None
            for attempt in range(1, MAX_ATTEMPTS + 1):
                status, body = self._fetch(skip)
                yield (run_id, dataset, skip, attempt, status, datetime.datetime.now(datetime.timezone.utc), body)
                if status not in RETRYABLE:
                    break
                if attempt < MAX_ATTEMPTS:
                    time.sleep(2 ** attempt if pause > 0 else 0)
            records = json.loads(record_list_text(body) or "[]") if status == 200 else []
            if status != 200 or not records:
                return
            page += tasks
            time.sleep(pause)


class PagedApiSource(DataSource):
    """``spark.read.format("paged_api")``: one row per API request of a scan."""

    @classmethod
    def name(cls) -> str:
        return "paged_api"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return PagedApiReader(dict(self.options))


def register(spark) -> None:
    """Make ``format("paged_api")`` available in this session."""
    spark.dataSource.register(PagedApiSource)
