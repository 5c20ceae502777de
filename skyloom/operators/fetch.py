"""Executing planned fetches against a weather service.

Fetches run in Python workers through ``mapInPandas``: one call per planned
row, with the number of partitions bounding how many calls run at once.
The transport is a plain picklable object, so tests and other services can
stand in for HTTP.  The API key lives only inside the transport and is
redacted from every error text.
"""

from __future__ import annotations

import json
import urllib.error
import urllib.parse
import urllib.request

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialise

FETCH_TIMEOUT_SECONDS = 30.0
OUTCOME_DDL = ("request_id BIGINT, job_pos INT, city_pos INT, query_name STRING, city_id STRING, "
               "dt STRING, hour INT, status INT, body STRING, error STRING")


class HttpTransport:
    """GET ``url?key=...&q=...&dt=...&hour=...&aqi=...`` with a timeout and no retry.

    ``opener`` defaults to ``urllib.request.urlopen``; any callable taking
    ``(url, timeout=...)`` and returning a response works.
    """

    def __init__(self, api_key: str, opener=None):
        self.api_key = api_key
        self.opener = opener

    def secrets(self) -> list:
        return [self.api_key] if self.api_key else []

    def get(self, url: str, params: dict, timeout: float):
        query = urllib.parse.urlencode({"key": self.api_key, **params})
        opener = self.opener or urllib.request.urlopen
        try:
            with opener(f"{url}?{query}", timeout=timeout) as resp:
                return resp.status, resp.read().decode("utf-8", errors="replace")
        except urllib.error.HTTPError as exc:
            return exc.code, exc.read().decode("utf-8", errors="replace")


def redact(text: str, secrets: list) -> str:
    for secret in secrets:
        if secret:
            text = text.replace(secret, "***")
            text = text.replace(urllib.parse.quote_plus(secret), "***")
    return text


def _fetcher(transport, timeout: float, require_json: bool):
    def run(batches):
        secrets = transport.secrets() if hasattr(transport, "secrets") else []
        for pdf in batches:
            statuses, bodies, errors = [], [], []
            for row in pdf.itertuples(index=False):
                params = {"q": row.query_name, "dt": row.dt, "hour": int(row.hour), "aqi": row.aqi}
                status, body, error = None, None, None
                try:
                    status, text = transport.get(row.url, params, timeout)
                    if status != 200:
                        error = f"HTTP error {status}" + (f": {text}" if text else "")
                    else:
                        if require_json:
                            json.loads(text)
                        body = text
                except ValueError as exc:
                    error = f"invalid JSON response: {exc}"
                except Exception as exc:
                    status = None
                    error = f"{type(exc).__name__}: {exc}"
                statuses.append(status)
                bodies.append(body)
                errors.append(redact(error, secrets) if error else None)
            yield pd.DataFrame({
                "request_id": pdf["request_id"], "job_pos": pdf["job_pos"], "city_pos": pdf["city_pos"],
                "query_name": pdf["query_name"], "city_id": pdf["city_id"], "dt": pdf["dt"], "hour": pdf["hour"],
                "status": pd.array(statuses, dtype="Int32"), "body": pd.Series(bodies, dtype=object),
                "error": pd.Series(errors, dtype=object)})
    return run


def fetch_documents(plan: DataFrame, transport, concurrency: int = 8,
                    timeout: float = FETCH_TIMEOUT_SECONDS, require_json: bool = False) -> DataFrame:
    """One outcome row per planned fetch, computed exactly once.

    ``status`` is the HTTP status (null when no response), ``body`` the
    document on success, ``error`` the redacted failure.  A failure fails
    only its own row.  The result is materialised so later actions and
    retries of downstream stages never call the service again.
    """
    cols = plan.select("request_id", "job_pos", "city_pos", "query_name", "city_id", "url", "dt", "hour", "aqi")
    outcomes = cols.repartition(max(int(concurrency), 1)).mapInPandas(_fetcher(transport, timeout, require_json), OUTCOME_DDL)
    return materialise(outcomes)


def succeeded(outcomes: DataFrame):
    return (F.col("status") == 200) & F.col("error").isNull()
