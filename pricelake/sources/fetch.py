"""Calling the daily-price API from executors.

Each request row is answered by a caller-supplied ``transport`` (a function of
the request that returns the HTTP status, body and error text, or raises),
inside ``mapInPandas`` so requests run in parallel tasks, Arrow-batched. A
failure never stops the run: it becomes a row with a NULL status and the
error text. URLs, which carry the API key, are redacted before anything is
stored.

Fetching is a side effect, so the result must be written once (the
``responses`` table) before anything else reads it; otherwise every consumer
would call the API again. Speculative execution should stay off, and the
number of partitions caps the calls in flight against the source's quota. With a
ledger, an answer is kept as soon as it comes, so a task that runs again sends only
the requests that still lack one.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import os
import re
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RESPONSE_SCHEMA = ("run_id string, symbol string, function string, fetched_at timestamp, "
                   "http_status int, payload string, error string")

_URL = re.compile(r"https?://\S*")


def redact(text: str | None) -> str | None:
    """Replace URLs (which may hold the API key) by ``<url>``."""
    return None if text is None else _URL.sub("<url>", text)


@dataclass(frozen=True)
class Ledger:
    """The answers of a run, one file per request, in a shared folder that is mounted on every executor."""

    folder: str

    def _file(self, request: dict) -> str:
        return os.path.join(self.folder, hashlib.sha256(f"{request['function']} {request['symbol']}".encode()).hexdigest())

    def read(self, request: dict) -> dict | None:
        """The answer to a request, if it had one."""
        try:
            with open(self._file(request), encoding="utf-8") as file:
                return json.load(file)
        except FileNotFoundError:
            return None

    def keep(self, request: dict, answer: dict) -> None:
        """Store an answer; a reader sees all of it or nothing."""
        os.makedirs(self.folder, exist_ok=True)
        part = f"{self._file(request)}.{uuid.uuid4().hex}"
        with open(part, "w", encoding="utf-8") as file:
            json.dump(answer, file)
        os.replace(part, self._file(request))


def _answer(request: dict, transport: Callable[[dict], dict], ledger: Ledger | None) -> dict:
    """The answer from the ledger, else from the service, with the time it came."""
    if ledger and (known := ledger.read(request)):
        return known
    found = transport(request)
    answer = {**{k: found.get(k) for k in ("http_status", "payload")}, "error": redact(found.get("error")),
              "at": dt.datetime.now(dt.timezone.utc).replace(tzinfo=None).isoformat()}
    if ledger:
        ledger.keep(request, answer)
    return answer


def _caller(transport: Callable[[dict], dict], run_id: str, ledger: Ledger | None):
    def call(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            # A whole number beside missing ones comes as a float, and the missing ones as NaN: a request has None there.
            for req in pdf.astype(object).where(pdf.notna(), None).to_dict("records"):
                try:
                    answer = _answer(req, transport, ledger)
                except Exception as exc:  # a failed call is a row, not a failed job
                    answer = {"http_status": None, "payload": None, "error": redact(f"{type(exc).__name__}: {exc}"),
                              "at": dt.datetime.now(dt.timezone.utc).replace(tzinfo=None).isoformat()}
                status = answer["http_status"]
                out.append({
                    "run_id": run_id,
                    "symbol": req["symbol"],
                    "function": req["function"],
                    "fetched_at": dt.datetime.fromisoformat(answer["at"]),
                    "http_status": None if status is None else int(status),
                    "payload": answer["payload"],
                    "error": answer["error"],
                })
            frame = pd.DataFrame(out, columns=["run_id", "symbol", "function", "fetched_at",
                                               "http_status", "payload", "error"])
            frame["http_status"] = frame["http_status"].astype("Int32")
            yield frame
    return call


def fetch_responses(requests: DataFrame, transport: Callable[[dict], dict], run_id: str,
                    max_in_flight: int = 4, ledger: Ledger | None = None) -> DataFrame:
    """One response row per request row, answered by ``transport`` on executors."""
    return requests.repartition(max_in_flight).mapInPandas(_caller(transport, run_id, ledger), RESPONSE_SCHEMA)


def fetch_to_table(spark, requests: DataFrame, transport: Callable[[dict], dict], run_id: str, path: str,
                   max_in_flight: int = 4, ledger: Ledger | None = None) -> DataFrame:
    """Fetch once, append the responses to the table at ``path``, and return this run's stored rows.

    Every consumer then reads the stored responses, so the API is called once
    per request whatever happens downstream. Without a ``ledger`` (a new folder for
    each run), a task that is retried repeats its calls.
    """
    fetched = fetch_responses(requests, transport, run_id, max_in_flight, ledger)
    fetched.write.mode("append").parquet(path)
    return spark.read.parquet(path).where(F.col("run_id") == run_id)
