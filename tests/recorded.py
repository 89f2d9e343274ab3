"""A transport that answers from recorded exchanges instead of a network."""

from __future__ import annotations

from strata.sources.rest_client import Request, Response


class RecordedTransport:
    """Replays recorded exchanges: ``(endpoint, param, page_ref, attempt)``
    to a response.  The first page of a URL-paged chain (``page_ref`` None)
    is the chain's earliest recorded page."""

    def __init__(self, exchanges: list[dict]):
        self.responses: dict[tuple, Response] = {}
        first: dict[tuple, tuple] = {}
        for e in exchanges:
            headers = dict(
                line.split(": ", 1) for line in (e["headers"] or "").split("\r\n") if ": " in line
            )
            self.responses[(e["endpoint"], e["param"], e["page_ref"], e["attempt"])] = Response(e["status"], headers, e["body"])
            key = (e["endpoint"], e["param"])
            if key not in first or e["fetched_at"] < first[key][0]:
                first[key] = (e["fetched_at"], e["page_ref"])
        self.first = {k: v[1] for k, v in first.items()}

    def __call__(self, req: Request) -> Response | None:
        ref = req.page_ref if req.page_ref is not None else self.first.get((req.endpoint, req.param))
        return self.responses.get((req.endpoint, req.param, ref, req.attempt))
