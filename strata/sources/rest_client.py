"""Live paged REST extraction inside Spark tasks.

``rest_fanout`` runs one parameterised endpoint for every row of a parameter
table.  A chain (one parameter) is serial by nature, so parallelism comes
from parameter rows: they are spread over partitions and each task follows
its chains with ``mapInPandas``.  The output is one row per HTTP exchange,
in the same shape as a recorded exchange table, so the chain rules, record
selection, archive and Bronze steps downstream are shared.

The transport is injected: a picklable callable ``(request) -> response``.
Retries back off exponentially on 429 and 5xx, honour ``Retry-After`` and
never retry 401, 403 or 404.

``rest_scan`` reads page-number and offset endpoints, whose pages can be
fetched independently, as a Python data source with one input partition per
range of pages.
"""

from __future__ import annotations

import base64
import json
import os
import re
import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from datetime import datetime, timedelta, timezone

import pandas as pd
from pyspark.sql import DataFrame

from strata.session import shared_root

EXCHANGE_SCHEMA = (
    "request_id string, endpoint string, paging string, param string, page_ref string, attempt bigint, "
    "status bigint, headers string, body string, fetched_at timestamp"
)
NO_RETRY = (401, 403, 404)
LINK_NEXT = re.compile(r'<([^>]*)>\s*;\s*rel="?next"?', re.IGNORECASE)


@dataclass(frozen=True)
class Request:
    endpoint: str
    param: str
    paging: str
    page_ref: str | None
    attempt: int
    headers: dict = field(default_factory=dict)
    query: dict = field(default_factory=dict)


@dataclass(frozen=True)
class Response:
    status: int
    headers: dict
    body: str | None


@dataclass(frozen=True)
class Auth:
    """``none``, ``api_key_header``, ``api_key_query``, ``bearer``, ``basic``
    or ``oauth2`` (a bearer token obtained elsewhere).  Secrets are read from
    environment variables on the executor, never shipped in the plan."""

    kind: str = "none"
    name: str = "X-API-Key"
    secret_env: str = ""
    user_env: str = ""

    def apply(self, headers: dict, query: dict) -> None:
        secret = os.environ.get(self.secret_env, "") if self.secret_env else ""
        if self.kind == "api_key_header":
            headers[self.name] = secret
        elif self.kind == "api_key_query":
            query[self.name] = secret
        elif self.kind in ("bearer", "oauth2"):
            headers["Authorization"] = f"Bearer {secret}"
        elif self.kind == "basic":
            user = os.environ.get(self.user_env, "")
            headers["Authorization"] = "Basic " + base64.b64encode(f"{user}:{secret}".encode()).decode()


@dataclass(frozen=True)
class Paging:
    """Paging style and where the records sit (a dotted path; empty for a
    top-level array)."""

    style: str
    selector: str
    page_size: int = 50
    first_page: int = 1


SELECTORS = {
    "page_number": "items",
    "offset": "data.results",
    "cursor": "results",
    "next_url": "results",
    "link_header": "",
}


def select_records(body, selector: str):
    node = body
    for part in [p for p in selector.split(".") if p]:
        node = node.get(part) if isinstance(node, dict) else None
    return node if isinstance(node, list) else None


def _header(headers: dict, name: str) -> str | None:
    for k, v in headers.items():
        if k.lower() == name.lower():
            return v
    return None


def fetch_page(
    endpoint: str,
    param: str,
    paging: Paging,
    ref: str | None,
    transport: Callable[[Request], Response | None],
    auth: Auth = Auth(),
    max_attempts: int = 4,
    base_delay: float = 1.0,
    min_interval: float = 0.0,
    sleep: Callable[[float], None] = time.sleep,
) -> list[tuple[Request, Response]]:
    """Every attempt at one page: retry 429 and 5xx with exponential back-off
    or ``Retry-After``; stop at 200, at 401/403/404, at another status, or
    when the transport has no response."""
    out: list[tuple[Request, Response]] = []
    for attempt in range(1, max_attempts + 1):
        headers, query = {}, {}
        auth.apply(headers, query)
        req = Request(endpoint, param, paging.style, ref, attempt, headers, query)
        response = transport(req)
        if min_interval:
            sleep(min_interval)
        if response is None:
            break
        out.append((req, response))
        if response.status == 200 or response.status in NO_RETRY or not (response.status == 429 or response.status >= 500):
            break
        if attempt < max_attempts:
            wait = _header(response.headers, "Retry-After")
            sleep(float(wait) if wait and wait.isdigit() else base_delay * 2 ** (attempt - 1))
    return out


def page_records(exchanges: list[tuple[Request, Response]], paging: Paging) -> tuple[object, list]:
    """Parsed body and records of a page's final exchange; no records unless
    that exchange is a 200."""
    if not exchanges or exchanges[-1][1].status != 200:
        return None, []
    response = exchanges[-1][1]
    body = json.loads(response.body) if response.body else None
    return body, select_records(body, paging.selector) or []


def follow_chain(
    endpoint: str,
    param: str,
    paging: Paging,
    transport: Callable[[Request], Response | None],
    auth: Auth = Auth(),
    max_attempts: int = 4,
    base_delay: float = 1.0,
    min_interval: float = 0.0,
    sleep: Callable[[float], None] = time.sleep,
) -> Iterator[tuple[Request, Response]]:
    """Yield every exchange of one chain, page by page.

    The chain ends at an empty page, a missing next pointer (cursor, next URL
    or Link header), or a page whose last attempt is not 200.
    """
    ref: str | None = {"page_number": str(paging.first_page), "offset": "0", "cursor": ""}.get(paging.style)
    while True:
        exchanges = fetch_page(endpoint, param, paging, ref, transport, auth, max_attempts, base_delay, min_interval, sleep)
        yield from exchanges
        body, records = page_records(exchanges, paging)
        if not records:
            return
        if paging.style == "page_number":
            ref = str(int(ref) + 1)
        elif paging.style == "offset":
            ref = str(int(ref) + paging.page_size)
        elif paging.style == "cursor":
            ref = body.get("next_cursor") if isinstance(body, dict) else None
        elif paging.style == "next_url":
            ref = body.get("next") if isinstance(body, dict) else None
        else:
            link = _header(exchanges[-1][1].headers, "Link") or ""
            found = LINK_NEXT.findall(link)
            ref = found[0] if found else None
        if ref is None:
            return


class _Clock:
    """UTC times that strictly increase, so the order of requests survives
    even when two fall in the same microsecond."""

    def __init__(self):
        self.last: datetime | None = None

    def __call__(self) -> datetime:
        now = datetime.now(timezone.utc)
        self.last = now if self.last is None or now > self.last else self.last + timedelta(microseconds=1)
        return self.last


def exchange_row(req: Request, resp: Response, fetched_at: datetime) -> tuple:
    """One HTTP exchange as a row of ``EXCHANGE_SCHEMA``."""
    headers = "\r\n".join(f"{k}: {v}" for k, v in resp.headers.items())
    rid = f"{req.endpoint}|{req.param}|{req.page_ref}|{req.attempt}"
    return (rid, req.endpoint, req.paging, req.param, req.page_ref, req.attempt, resp.status, headers, resp.body, fetched_at)


def rest_fanout(
    params: DataFrame,
    paging_by_style: dict[str, Paging] | None,
    transport: Callable[[Request], Response | None],
    auth: Auth = Auth(),
    partitions: int | None = None,
    max_attempts: int = 4,
    sleep: Callable[[float], None] = time.sleep,
) -> DataFrame:
    """Run every ``(endpoint, param, paging)`` row's chain; one output row
    per HTTP exchange.  ``partitions`` sets how many tasks call the API at
    once (divide any rate limit by it).

    The exchanges are checkpointed to the shared checkpoint folder before
    they are returned.  Every read of an unsaved result would call the API
    again and stamp new times, so readers that use it twice, as chain
    following does, would see two different extractions.  Saving it once
    also keeps it when an executor is lost."""
    styles = paging_by_style or {s: Paging(s, sel) for s, sel in SELECTORS.items()}
    n = partitions or params.sparkSession.sparkContext.defaultParallelism
    rows = params.select("endpoint", "param", "paging").repartition(n)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = [c.split()[0] for c in EXCHANGE_SCHEMA.split(", ")]
        for batch in batches:
            for endpoint, param, style in batch.itertuples(index=False):
                clock = _Clock()
                # Handed on one by one, so a worker holds the exchanges of one page.
                for req, resp in follow_chain(endpoint, param, styles[style], transport, auth, max_attempts, sleep=sleep):
                    yield pd.DataFrame([exchange_row(req, resp, clock())], columns=columns)

    shared_root(params.sparkSession)
    return rows.mapInPandas(run, EXCHANGE_SCHEMA).checkpoint(eager=True)


class HttpTransport:
    """Plain HTTP GET with ``urllib``: the parameter goes in ``param_name``,
    the page as ``page``, ``offset``/``limit`` or ``cursor``; URL-paged
    chains request the URL they were given."""

    def __init__(self, param_name: str = "q", page_size: int = 50, timeout: float = 30.0):
        self.param_name, self.page_size, self.timeout = param_name, page_size, timeout

    def url(self, req: Request) -> str:
        from urllib.parse import urlencode

        if req.paging in ("link_header", "next_url") and req.page_ref:
            base, query = req.page_ref, dict(req.query)
        else:
            base, query = req.endpoint, {self.param_name: req.param, **req.query}
            if req.paging == "page_number":
                query["page"] = req.page_ref
            elif req.paging == "offset":
                query.update(offset=req.page_ref, limit=self.page_size)
            elif req.paging == "cursor" and req.page_ref:
                query["cursor"] = req.page_ref
        if not query:
            return base
        return base + ("&" if "?" in base else "?") + urlencode(query)

    def __call__(self, req: Request) -> Response:
        import urllib.error
        import urllib.request

        r = urllib.request.Request(self.url(req), headers=req.headers)
        try:
            with urllib.request.urlopen(r, timeout=self.timeout) as resp:
                return Response(resp.status, dict(resp.headers.items()), resp.read().decode("utf-8"))
        except urllib.error.HTTPError as err:
            return Response(err.code, dict(err.headers.items()), err.read().decode("utf-8", "replace"))


# Where page-number and offset bodies state their size: a page count for
# page-number paging, a record count for offset paging.
TOTAL_FIELDS = {"page_number": "total_pages", "offset": "total"}


def page_ref(paging: Paging, index: int) -> str:
    """The page reference of the ``index``-th page (0-based)."""
    return str(paging.first_page + index) if paging.style == "page_number" else str(index * paging.page_size)


def page_count(paging: Paging, body, total_field: str | None = None) -> int | None:
    """Pages a body says the chain has, or None when it does not say."""
    field_name = total_field or TOTAL_FIELDS[paging.style]
    total = body.get(field_name) if isinstance(body, dict) else None
    if not isinstance(total, int) or isinstance(total, bool) or total < 0:
        return None
    return total if paging.style == "page_number" else -(-total // paging.page_size)


def rest_scan(
    spark,
    endpoint: str,
    params: list[str],
    paging: Paging,
    transport: Callable[[Request], Response | None],
    auth: Auth = Auth(),
    pages_per_partition: int = 8,
    total_field: str | None = None,
    max_attempts: int = 4,
    min_interval: float = 0.0,
    sleep: Callable[[float], None] = time.sleep,
) -> DataFrame:
    """Read a page-number or offset endpoint as a parallel scan over page
    ranges; one output row per HTTP exchange (``EXCHANGE_SCHEMA``).

    At planning time the first page of each parameter is fetched to learn the
    total, and the remaining pages are cut into ranges of
    ``pages_per_partition``, each read by its own task.  The last task of a
    parameter reads on past the stated total until an empty or failed page,
    so an understated total loses nothing.  Without a total, one task reads
    the parameter's pages in order.  The first page is not fetched twice: its
    exchanges travel with the first range.

    Planning fetches one page per parameter, so this suits an endpoint with a
    bounded list of parameters; ``rest_fanout`` spreads very many parameters
    over tasks instead.
    """
    from uuid import uuid4

    from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

    if paging.style not in TOTAL_FIELDS:
        raise ValueError(f"rest_scan reads page_number or offset paging, not {paging.style!r}")
    name = f"rest_pages_{uuid4().hex}"
    fetch = dict(transport=transport, auth=auth, max_attempts=max_attempts, min_interval=min_interval, sleep=sleep)

    class PageRange(InputPartition):
        def __init__(self, param: str, start: int, stop: int | None, seed: list):
            super().__init__((param, start, stop))
            self.param, self.start, self.stop, self.seed = param, start, stop, seed

    class Reader(DataSourceReader):
        def partitions(self):
            parts = []
            for param in params:
                clock = _Clock()
                first = fetch_page(endpoint, param, paging, page_ref(paging, 0), **fetch)
                seed = [exchange_row(q, r, clock()) for q, r in first]
                body, records = page_records(first, paging)
                if not records:
                    parts.append(PageRange(param, 1, 1, seed))
                    continue
                n = page_count(paging, body, total_field)
                if n is None:
                    parts.append(PageRange(param, 1, None, seed))
                    continue
                starts = list(range(1, max(n, 1), pages_per_partition))
                for i, start in enumerate(starts):
                    parts.append(PageRange(param, start, min(start + pages_per_partition, n), seed if i == 0 else []))
                # Read past the stated total until the chain really ends.
                parts.append(PageRange(param, max(n, 1), None, [] if starts else seed))
            return parts

        def read(self, part):
            yield from part.seed
            clock = _Clock()
            index = part.start
            while part.stop is None or index < part.stop:
                exchanges = fetch_page(endpoint, part.param, paging, page_ref(paging, index), **fetch)
                for q, r in exchanges:
                    yield exchange_row(q, r, clock())
                if part.stop is None and not page_records(exchanges, paging)[1]:
                    return
                index += 1

    class Pages(DataSource):
        @classmethod
        def name(cls):
            return name

        def schema(self):
            return EXCHANGE_SCHEMA

        def reader(self, schema):
            return Reader()

    spark.dataSource.register(Pages)
    return spark.read.format(name).load()
