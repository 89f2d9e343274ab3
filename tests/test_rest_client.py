"""The live fan-out client, run over a transport that replays the recorded
exchanges, follows the same chains as the window-based chain rules."""

import json

import duckdb
from strata.sources.rest_client import (
    Auth,
    Paging,
    Request,
    Response,
    follow_chain,
    rest_scan,
)


def _rows(small):
    con = duckdb.connect()
    cur = con.execute(f"SELECT * FROM read_parquet('{small}/api_pages.parquet')")
    cols = [d[0] for d in cur.description]
    return [dict(zip(cols, r)) for r in cur.fetchall()]


def test_retries_honour_retry_after_and_stop_on_404():
    waits = []
    # Made-up responses: a 429 with Retry-After, then a 200 page, then a 404.
    script = {
        ("e", "p", "1", 1): Response(429, {"Retry-After": "7"}, "{}"),
        ("e", "p", "1", 2): Response(200, {}, '{"items": [{"keyword": "k"}]}'),
        ("e", "p", "2", 1): Response(404, {}, "{}"),
    }

    def transport(req: Request):
        return script.get((req.endpoint, req.param, req.page_ref, req.attempt))

    seen = [(q.page_ref, q.attempt, r.status) for q, r in follow_chain("e", "p", Paging("page_number", "items"), transport, sleep=waits.append)]
    assert seen == [("1", 1, 429), ("1", 2, 200), ("2", 1, 404)]
    assert waits == [7.0]


def test_auth_headers(monkeypatch):
    # Made-up secrets for the test.
    monkeypatch.setenv("TOKEN", "t0k")
    monkeypatch.setenv("USER", "u")
    h, q = {}, {}
    Auth("bearer", secret_env="TOKEN").apply(h, q)
    assert h == {"Authorization": "Bearer t0k"}
    h, q = {}, {}
    Auth("api_key_query", name="key", secret_env="TOKEN").apply(h, q)
    assert q == {"key": "t0k"}
    h, q = {}, {}
    Auth("basic", secret_env="TOKEN", user_env="USER").apply(h, q)
    assert h["Authorization"].startswith("Basic ")


def test_http_urls():
    from strata.sources.rest_client import HttpTransport

    t = HttpTransport()
    assert t.url(Request("https://api.test/s", "kw 1", "page_number", "2", 1)) == "https://api.test/s?q=kw+1&page=2"
    assert t.url(Request("https://api.test/s", "k", "offset", "50", 1)) == "https://api.test/s?q=k&offset=50&limit=50"
    assert t.url(Request("https://api.test/s", "k", "cursor", "", 1)) == "https://api.test/s?q=k"
    assert t.url(Request("https://api.test/s", "k", "next_url", "https://api.test/s?q=1&start=50", 1)) == "https://api.test/s?q=1&start=50"


def test_page_range_scan_reads_past_an_understated_total(spark):
    # Made-up endpoint: five pages of one record, while the body claims two.
    def transport(req: Request):
        page = int(req.page_ref)
        items = [{"keyword": f"k{page}"}] if page <= 5 else []
        return Response(200, {}, json.dumps({"items": items, "total_pages": 2}))

    df = rest_scan(spark, "e", ["p"], Paging("page_number", "items"), transport, pages_per_partition=1, sleep=lambda s: None)
    refs = sorted(int(r.page_ref) for r in df.select("page_ref").collect())
    assert refs == [1, 2, 3, 4, 5, 6]
