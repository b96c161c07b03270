"""A text backend for any hosted model compatible with the chat completions API."""

import json
import os
import time
from collections.abc import Callable
from urllib.error import HTTPError
from urllib.request import Request, urlopen

from pyspark.sql import SparkSession

from sendscope.operators.text_generation import TextBackend

URL_SETTING = "spark.sendscope.textModel.url"
MODEL_NAME_SETTING = "spark.sendscope.textModel.name"

# Read on the executors, so that the secret stays out of plans, task closures and event logs.
TOKEN_ENV_VAR = "SENDSCOPE_TEXT_MODEL_TOKEN"
_TRANSIENT_STATUSES = (408, 429, 500, 502, 503, 504)


def create_hosted_backend(
    url: str | None,
    model: str | None = None,
    timeout: float = 60.0,
    pauses: tuple[float, ...] = (1.0, 4.0),
    send: Callable = urlopen,
) -> TextBackend:
    """Create a backend that posts to ``url``, retrying transient errors with ``pauses`` backoff."""

    def post(body: dict) -> dict:
        request = Request(
            url, json.dumps(body).encode(), {"Content-Type": "application/json"}
        )
        if token := os.environ.get(TOKEN_ENV_VAR):
            request.add_unredirected_header("Authorization", f"Bearer {token}")
        with send(request, timeout=timeout) as response:
            return json.load(response)

    def post_with_retries(body: dict) -> dict:
        for delay in pauses:
            try:
                return post(body)
            except OSError as error:
                if (
                    isinstance(error, HTTPError)
                    and error.code not in _TRANSIENT_STATUSES
                ):
                    raise
                time.sleep(delay)
        return post(body)

    def backend(
        request_id: int, prompt: str, temperature: float, max_tokens: int
    ) -> list[str]:
        if not url:
            raise ConnectionError(f"{URL_SETTING} is not set")
        body = {
            "messages": [{"role": "user", "content": prompt}],
            "temperature": temperature,
            "max_tokens": max_tokens,
        }
        response = post_with_retries({**body, "model": model} if model else body)
        return [
            (choice.get("message") or {}).get("content")
            for choice in response["choices"]
        ]

    return backend


def create_backend_from_config(spark: SparkSession) -> TextBackend:
    """Create a hosted backend from the URL and model name in the Spark configuration."""
    return create_hosted_backend(
        spark.conf.get(URL_SETTING, None), spark.conf.get(MODEL_NAME_SETTING, None)
    )
