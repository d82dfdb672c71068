"""Fetch quote responses for a table of requests, one response per request row.

Requests are spread over the cluster and sent from the tasks with
``mapInPandas``; each request gets its own timeout and its own error text, so a
failed request never fails the job. The transport is a function
``send(params, timeout) -> (status_code, body, error)``: ``http_transport`` talks
to a quote service, ``recorded_transport`` replays responses kept with the
requests (for reruns and tests without a network).
"""

from __future__ import annotations

import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Transport = Callable[[dict, float], tuple]

FETCH_SCHEMA = ("request_id bigint, function string, query string, status_code int, payload string, "
                "error string")
REQUEST_COLUMNS = ("request_id", "function", "from_symbol", "to_symbol", "symbol", "interval", "outputsize")


def request_params(row) -> dict:
    """Query parameters of one request: symbols for daily, symbol and interval for intraday."""
    params = {"function": row["function"]}
    if row["function"] == "TIME_SERIES_INTRADAY":
        params.update(symbol=row["symbol"], interval=row["interval"])
    else:
        params.update(from_symbol=row["from_symbol"], to_symbol=row["to_symbol"])
    params["outputsize"] = row["outputsize"]
    return {k: v for k, v in params.items() if v is not None}


def http_transport(base_url: str, api_key: str) -> Transport:
    """Send requests to a quote service; the key is added here and never stored."""
    def send(params: dict, timeout: float):
        url = f"{base_url}?{urllib.parse.urlencode({**params, 'apikey': api_key})}"
        try:
            with urllib.request.urlopen(url, timeout=timeout) as resp:
                return resp.status, resp.read().decode("utf-8", errors="replace"), None
        except urllib.error.HTTPError as exc:
            return exc.code, None, f"HTTP {exc.code}: {exc.reason}"
        except Exception as exc:
            return None, None, f"{type(exc).__name__}: {exc}"
    return send


def recorded_transport(params: dict, timeout: float):
    """Replay the response recorded with the request (columns status_code, payload, error)."""
    recorded = params.get("_recorded", {})
    return recorded.get("status_code"), recorded.get("payload"), recorded.get("error")


def fetch_quotes(requests: DataFrame, transport: Transport, timeout: float = 30.0,
                 partitions: int | None = None) -> DataFrame:
    """One response row per request: the query sent, status, body and error text.

    Requests are round-robined over ``partitions`` tasks (default: the cluster's
    parallelism) so slow responses overlap across executors.
    """
    replay = transport is recorded_transport
    cols = list(REQUEST_COLUMNS) + (["status_code", "payload", "error"] if replay else [])
    n = partitions or requests.sparkSession.sparkContext.defaultParallelism
    rows = requests.select(*cols).repartition(n)

    def run(batches):
        for pdf in batches:
            out = []
            for rec in pdf.to_dict("records"):
                params = request_params(rec)
                query = urllib.parse.urlencode(params)
                if replay:
                    params["_recorded"] = rec
                status, body, error = transport(params, timeout)
                out.append({"request_id": rec["request_id"], "function": rec["function"], "query": query,
                            "status_code": None if status is None or pd.isna(status) else int(status),
                            "payload": body, "error": error})
            yield pd.DataFrame(out, columns=["request_id", "function", "query", "status_code", "payload", "error"])

    return rows.mapInPandas(run, FETCH_SCHEMA).withColumn("status_code", F.col("status_code").cast("int"))
