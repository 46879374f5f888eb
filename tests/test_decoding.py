"""Documents and ticks in their usual form are read faster than others, with the same rows."""

from __future__ import annotations

import json

from pricelake.functions.json import SERIES_KEY, has_quoted_series
from pricelake.operators.documents import flatten_daily_series


def test_a_quoted_series_is_told_from_others(spark):
    day = {"1. open": "1.50", "4. close": None}
    # Made up for the test; True where the days can be read in one go.
    documents = [({"Meta Data": {"2. Symbol": "A"}, SERIES_KEY: {"2024-01-02": day}}, True, ["1.50"]),
                 ({SERIES_KEY: {"2024-01-02": {"1. open": 1.5}}}, False, ["1.5"]),
                 ({SERIES_KEY: {"2024-01-02": day, "2024-01-03": "None"}}, False, ["1.50", None]),
                 ({SERIES_KEY: "none"}, False, [])]
    for document, quoted, opens in documents:
        df = spark.createDataFrame([("A", None, "p", json.dumps(document))], "symbol string, ingest_ts timestamp, source_path string, payload string")
        assert df.select(has_quoted_series("payload")).first()[0] is quoted
        assert [r.open for r in flatten_daily_series(df).orderBy("date_key").collect()] == opens
