"""Readers of real folders: the landing folder and vendor history CSV files."""

import os

from pyspark.sql import functions as F

from pricelake.functions import encode_payload, series_length
from pricelake.operators.documents import flatten_daily_series
from pricelake.sources import list_landing_folder, parse_history_lines, read_history_folder, read_landing_folder
from pricelake.sources.landing import bronze_rows

DOC = '{\n  "Meta Data": {},\n  "Time Series (Daily)": {\n    "2024-01-05": {"4. close": "10.5"}\n  }\n}'


def _local(path):
    return path.split(":", 1)[-1]


def test_landing_folder(spark, scratch):
    root = _local(f"{scratch}/landing")
    part = os.path.join(root, "stocks", "ingest_date=2024-01-05")
    os.makedirs(part)
    for name, text in [("BBB.LS_20240105_180000.json", DOC), ("C_C_20240105_180001.json", DOC),
                       ("_committed_1", ""), (".tmp.json", "{")]:
        with open(os.path.join(part, name), "w") as fh:
            fh.write(text)
    listed = {r.path: r.length for r in list_landing_folder(spark, root).collect()}
    assert listed == {"stocks/ingest_date=2024-01-05/BBB.LS_20240105_180000.json": len(DOC),
                      "stocks/ingest_date=2024-01-05/C_C_20240105_180001.json": len(DOC)}
    files = read_landing_folder(spark, root)
    bronze = bronze_rows(files)
    assert sorted(r.symbol for r in bronze.collect()) == ["BBB.LS", "C_C"]
    flat = flatten_daily_series(bronze).collect()
    assert {(r.symbol, r.date_key, r.close) for r in flat} == {("BBB.LS", "2024-01-05", "10.5"),
                                                               ("C_C", "2024-01-05", "10.5")}


def test_history_folder(spark, scratch):
    root = _local(f"{scratch}/history")
    os.makedirs(root)
    with open(os.path.join(root, "AAA_daily_20241115.csv"), "w", newline="") as fh:
        fh.write("symbol,trade_date,open,high,low,close,volume\r\nAAA,2024-01-02,9.5,11,9,10,100\r\nAAA,2024-01-03\r\n")
    lines = read_history_folder(spark, root)
    parsed = {r.line_no: r for r in parse_history_lines(lines).collect()}
    assert sorted(parsed) == [2, 3]
    assert parsed[2].volume == "100" and parsed[2].corrupt_record is None
    assert parsed[3].corrupt_record == "AAA,2024-01-03"


def test_payload_round_trip(spark):
    df = spark.createDataFrame([("2024-01-05", "10.5"), ("2024-01-04", "10")], "d string, c string")
    doc = df.agg(F.map_from_entries(F.collect_list(F.struct("d", F.create_map(F.lit("4. close"), "c"))))
                 .alias("series")).select(encode_payload(F.struct(F.col("series").alias("Time Series (Daily)")))
                                          .alias("payload"))
    back = doc.select(series_length(F.from_json("payload", "struct<`Time Series (Daily)`: map<string, string>>")
                                    .getField("Time Series (Daily)")).alias("n")).first().n
    assert back == 2
