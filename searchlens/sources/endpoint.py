"""HTTP client for an LLM text-generation endpoint."""

from __future__ import annotations

import json
from collections.abc import Callable
from http import HTTPStatus
from typing import Any
from urllib.request import Request, urlopen


def make_generate_client(
    url: str,
    timeout_seconds: float = 180.0,
    keep_alive: str = "5m",
    send: Callable = urlopen,
) -> Callable[[Any], tuple[int, str]]:
    """Return a function that POSTs a request's ``model`` and ``prompt`` to ``url``, in JSON mode at temperature 0.

    The function runs on the executors, so the URL must be reachable from all of them. It is a closure that uses only
    the standard library, so executors need no extra dependencies. It returns status 200 and the generated text, and
    raises on HTTP errors and timeouts.
    """
    # Request parameters for a single deterministic, non-streaming JSON response.
    params = {
        "format": "json",
        "stream": False,
        "keep_alive": keep_alive,
        "options": {"temperature": 0},
    }

    def generate(request: Any) -> tuple[int, str]:
        body = json.dumps(
            {"model": request.model, "prompt": request.prompt, **params}
        ).encode()
        with send(
            Request(url, body, {"Content-Type": "application/json"}),
            timeout=timeout_seconds,
        ) as response:
            return HTTPStatus.OK.value, json.load(response).get("response") or ""

    return generate
