"""API responses, landed documents and history lines on small made-up inputs."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pricelake.operators import responses as R
from pricelake.operators.documents import flatten_daily_series
from pricelake.sources import bronze_rows, landing_inventory, parse_history_lines, partition_listing

BAR = '{"1. open": "10", "2. high": "11", "3. low": "9", "4. close": "10.5", "5. volume": "100"}'
DOC = '{"Meta Data": {}, "Time Series (Daily)": {"2024-01-04": ' + BAR + ', "2024-01-05": ' + BAR + '}}'

# (http_status, payload, expected status, expected n_days)
CASES = [
    (200, DOC, "ok", 2),
    (None, None, "transport_error", 0),
    (503, '{"Note":"x"}', "http_error", 0),
    (200, "<html>", "malformed", 0),
    (200, "[1]", "malformed", 0),
    (200, '{"Error Message":"bad"}', "api_error", 0),
    (200, '{"Note":"slow"}', "rate_limited", 0),
    (200, '{"Note":"s","Error Message":"b"}', "api_error", 0),
    (200, '{"Note":null}', "rate_limited", 0),
    (200, '{"Other":"x"}', "ok", 0),
    (200, '{"Time Series (Daily)":{}}', "ok", 0),
    (200, '{"Time Series (Daily)":null}', "malformed", 0),
    (200, '{"Meta Data":{"Note":"x"},"Time Series (Daily)":{"2024-01-05":' + BAR + '}}', "ok", 1),
    (200, DOC[:40], "malformed", 0),
]


def _responses(spark):
    rows = []
    for i, (status, payload, _, _) in enumerate(CASES):
        # A made-up transport error whose URL carries a demo key.
        err = "ReadTimeout url=https://prices.example.invalid/q?apikey=DEMO" if status is None else None
        rows.append(("run1", f"S{i:02d}", "TIME_SERIES_DAILY", dt.datetime(2024, 1, 5, 18, 0, i), status, payload, err))
    return spark.createDataFrame(
        rows, "run_id string, symbol string, function string, fetched_at timestamp, http_status int, "
              "payload string, error string")


def test_classify_every_branch(spark):
    got = {r.symbol: (r.status, r.n_days, r.message)
           for r in R.classify_responses(_responses(spark)).collect()}
    for i, (_, _, status, n_days) in enumerate(CASES):
        assert got[f"S{i:02d}"][:2] == (status, n_days), i
    assert got["S05"][2] == "bad"
    assert got["S08"][2] is None


def test_rejects_and_summary(spark):
    classified = R.classify_responses(_responses(spark))
    rejected = R.rejected_responses(classified).collect()
    assert len(rejected) == sum(1 for c in CASES if c[2] != "ok")
    assert all("apikey=" not in (r.reason or "") for r in rejected)
    s = R.ingest_summary(classified).first()
    assert (s.n_requests, s.n_saved, s.n_failed) == (14, 4, 10)
    assert len(s.saved_paths) == 4 and s.saved_paths == sorted(s.saved_paths)
    assert "S01" in s.failed_symbols and "S00" not in s.failed_symbols


def test_request_plan_normalizes_and_dedups(spark):
    wl = spark.createDataFrame(
        [(1, "a", " aaa "), (2, "a", "AAA"), (3, "b", "\tbbb.ls"), (4, "b", ""), (5, "b", None), (6, "c", "aaa")],
        "entry_id long, list_name string, symbol string")
    got = sorted(r.symbol for r in R.request_plan(wl).collect())
    assert got == ["AAA", "BBB.LS"]


def test_landing_names_and_sizes(spark):
    files = spark.createDataFrame([
        ("stocks/ingest_date=2024-01-05/BBB.LS_20240105_180000.json", dt.datetime(2024, 1, 5, 18), 256, DOC),
        ("stocks/ingest_date=2024-01-05/C_C_20240105_180001.json", dt.datetime(2024, 1, 5, 18), 768, DOC),
        ("stocks/ingest_date=2024-01-05/_committed_1", dt.datetime(2024, 1, 5, 18), 0, ""),
        ("stocks/ingest_date=2024-01-05/.x.json.tmp", dt.datetime(2024, 1, 5, 18), 10, "{"),
        ("stocks/ingest_date=2024-01-04/odd.json", dt.datetime(2024, 1, 4, 18), 1075, "{}"),
    ], "path string, modified_at timestamp, length bigint, content string")
    inv = landing_inventory(files)
    assert inv.count() == 3
    listing = {r.name: r for r in partition_listing(inv).collect()}
    assert set(listing) == {"BBB.LS_20240105_180000.json", "C_C_20240105_180001.json"}
    assert listing["C_C_20240105_180001.json"].symbol == "C_C"
    assert listing["BBB.LS_20240105_180000.json"].size_kb == 0.2
    bronze = {r.source_path: r for r in bronze_rows(files).collect()}
    assert bronze["stocks/ingest_date=2024-01-04/odd.json"].symbol is None
    assert bronze["stocks/ingest_date=2024-01-05/BBB.LS_20240105_180000.json"].ingest_ts == dt.datetime(2024, 1, 5, 18)
    flat = flatten_daily_series(bronze_rows(files))
    assert flat.count() == 4
    assert flat.where(F.col("symbol") == "BBB.LS").select("close").distinct().first()[0] == "10.5"


def test_history_line_parsing(spark):
    lines = spark.createDataFrame([
        ("f.csv", 1, "\ufeffsymbol,trade_date,open,high,low,close,volume"),
        ("f.csv", 2, "AAA,2024-01-02,9.5,11,9,10,100\r"),
        ("f.csv", 3, 'AAA,2024-01-03,x,12,10,11,"1,234"'),
        ("f.csv", 4, "AAA,2024-01-04,11.5"),
        ("f.csv", 5, "   "),
        ("f.csv", 6, ",2024-01-05,1,2,3,4,5,6"),
    ], "file_path string, line_no int, line string").withColumn("file_modified_at", F.current_timestamp())
    got = {r.line_no: r for r in parse_history_lines(lines).collect()}
    assert sorted(got) == [2, 3, 4, 6]
    assert got[2].volume == "100" and got[2].corrupt_record is None
    assert got[3].volume == "1,234" and got[3].open == "x"
    assert got[4].corrupt_record == "AAA,2024-01-04,11.5" and got[4].high is None
    assert got[6].corrupt_record is not None and got[6].symbol is None


def test_fetch_turns_failures_into_rows(spark, scratch):
    from pricelake.sources.fetch import fetch_to_table

    requests = spark.createDataFrame([(s, "TIME_SERIES_DAILY", "compact") for s in ("AAA", "BBB.LS", "C_C", "BAD")],
                                     "symbol string, function string, outputsize string")

    def transport(req):
        # A made-up service: one symbol times out with a keyed URL in its error.
        if req["symbol"] == "BAD":
            raise TimeoutError("read timed out url=https://prices.example.invalid/q?apikey=DEMO")
        return {"http_status": 200, "payload": DOC}

    got = fetch_to_table(spark, requests, transport, "run-1", f"{scratch}/responses")
    classified = {r.symbol: r for r in R.classify_responses(got).collect()}
    assert len(classified) == 4
    assert classified["BAD"].status == "transport_error" and "apikey=" not in classified["BAD"].error
    assert all(classified[s].status == "ok" and classified[s].n_days == 2 for s in ("AAA", "BBB.LS", "C_C"))


def test_a_request_has_none_where_a_value_is_missing(spark):
    from pricelake.sources.fetch import fetch_responses

    requests = spark.createDataFrame([("AAA", "daily", 200), ("BBB", "daily", None)], "symbol string, function string, recorded int")
    got = fetch_responses(requests, lambda request: {"http_status": request["recorded"]}, "run-1", max_in_flight=1)
    assert {(r.symbol, r.http_status) for r in got.collect()} == {("AAA", 200), ("BBB", None)}


def test_a_task_that_runs_again_sends_no_answered_request(tmp_path):
    import pandas as pd

    from pricelake.sources import fetch

    sent = []

    def transport(request):
        sent.append(request["symbol"])
        if sent == ["A", "B", "C"]:
            raise KeyboardInterrupt  # the task dies during its third call
        return {"http_status": 200, "payload": request["symbol"].lower(), "error": None}

    requests = pd.DataFrame({"symbol": list("ABCD"), "function": "daily"})
    call = fetch._caller(transport, "run-1", fetch.Ledger(str(tmp_path / "answers")))
    with pytest.raises(KeyboardInterrupt):
        list(call(iter([requests])))
    answers = pd.concat(call(iter([requests])))
    assert sent == ["A", "B", "C", "C", "D"] and answers.payload.tolist() == list("abcd")
