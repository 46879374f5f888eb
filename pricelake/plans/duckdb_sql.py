"""DuckDB SQL stating what each job returns, over the raw tables registered as
views under their own names. Tests run these statements and compare them with
the Spark jobs; they are a second, independent statement of the semantics
(window functions and QUALIFY instead of aggregates, JSON functions instead
of ``from_json``), not part of any job.
"""

from __future__ import annotations


# --- scalar helpers (SQL text) ------------------------------------------------------

def _trim(x: str) -> str:
    return f"regexp_replace({x}, '^\\s+|\\s+$', '', 'g')"


def _blank_null(x: str) -> str:
    return f"nullif({_trim(x)}, '')"


def _symbol(x: str) -> str:
    return f"upper({_blank_null(x)})"


def _dec(x: str) -> str:
    t = _trim(x)
    return f"(CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+(\\.[0-9]+)?') THEN TRY_CAST({t} AS DECIMAL(18,4)) END)"


def _whole(x: str) -> str:
    t = _trim(x)
    return (f"(CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+(\\.0+)?') "
            f"THEN TRY_CAST(split_part({t}, '.', 1) AS BIGINT) END)")


def _date(x: str) -> str:
    t = _trim(x)
    return f"(CASE WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST({t} AS DATE) END)"


def _utc_date(ts: str) -> str:
    return f"CAST(({ts}) AT TIME ZONE 'UTC' AS DATE)"


def _is_object(x: str) -> str:
    return f"coalesce(try(json_type({x})) = 'OBJECT', false)"


def _file_name(p: str) -> str:
    return f"regexp_extract({p}, '([^/]*)$', 1)"


_NAME_RE = "^(.+)_([0-9]{8}_[0-9]{6})\\.json$"


def _landing_path(symbol: str, ts: str) -> str:
    local = f"(({ts}) AT TIME ZONE 'UTC')"
    return (f"('stocks/ingest_date=' || strftime({local}, '%Y-%m-%d') || '/' || {symbol} || '_' "
            f"|| strftime({local}, '%Y%m%d_%H%M%S') || '.json')")


# --- layers as CTE bodies -----------------------------------------------------------

CLASSIFIED = f"""
SELECT *,
  CASE WHEN status = 'ok' THEN coalesce(CAST(len(try(json_keys(payload, '$."Time Series (Daily)"'))) AS INTEGER), 0)
       ELSE 0 END AS n_days,
  CASE WHEN status = 'api_error' THEN try(payload ->> '$."Error Message"')
       WHEN status = 'rate_limited' THEN try(payload ->> '$.Note') END AS message
FROM (
  SELECT *,
    CASE WHEN http_status IS NULL THEN 'transport_error'
         WHEN http_status BETWEEN 400 AND 599 THEN 'http_error'
         WHEN NOT {_is_object('payload')} THEN 'malformed'
         WHEN list_contains(try(json_keys(payload)), 'Error Message') THEN 'api_error'
         WHEN list_contains(try(json_keys(payload)), 'Note') THEN 'rate_limited'
         WHEN list_contains(try(json_keys(payload)), 'Time Series (Daily)')
              AND coalesce(try(json_type(payload, '$."Time Series (Daily)"')), '') <> 'OBJECT' THEN 'malformed'
         ELSE 'ok' END AS status
  FROM api_responses)
"""

ACCEPTED = f"""
SELECT run_id, symbol, fetched_at AS ingest_ts, {_utc_date('fetched_at')} AS ingest_date,
       {_landing_path('symbol', 'fetched_at')} AS landing_path, 'api' AS source, n_days, payload
FROM classified WHERE status = 'ok'
"""

LANDED = f"""
SELECT 'api' AS source,
  CASE WHEN regexp_matches(name, '{_NAME_RE}') THEN regexp_extract(name, '{_NAME_RE}', 1) END AS symbol,
  CASE WHEN regexp_matches(name, '{_NAME_RE}')
       THEN try_strptime(regexp_extract(name, '{_NAME_RE}', 2), '%Y%m%d_%H%M%S') AT TIME ZONE 'UTC' END AS ingest_ts,
  path AS source_path, content AS payload,
  {_date("regexp_extract(path, '(^|/)ingest_date=([^/]*)/', 2)")} AS ingest_date
FROM (SELECT *, {_file_name('path')} AS name FROM landing_files)
WHERE NOT (starts_with(name, '_') OR starts_with(name, '.'))
"""

DOCUMENTS = """
SELECT symbol, ingest_ts, source_path, payload FROM landed
UNION ALL
SELECT symbol, ingest_ts, landing_path AS source_path, payload FROM accepted
"""

FLAT = f"""
SELECT symbol, date_key,
  try(json_extract_string(e, '$."1. open"')) AS open,
  try(json_extract_string(e, '$."2. high"')) AS high,
  try(json_extract_string(e, '$."3. low"')) AS low,
  try(json_extract_string(e, '$."4. close"')) AS close,
  try(json_extract_string(e, '$."5. volume"')) AS volume,
  ingest_ts, source_path
FROM (
  SELECT symbol, ingest_ts, source_path, date_key,
         json_extract(s, '$."' || date_key || '"') AS e
  FROM (
    SELECT symbol, ingest_ts, source_path, s, unnest(json_keys(s)) AS date_key
    FROM (
      SELECT symbol, ingest_ts, source_path, json_extract(payload, '$."Time Series (Daily)"') AS s
      FROM documents WHERE {_is_object('payload')})
    WHERE json_type(s) = 'OBJECT'))
"""


def _typed_bars(src: str, date_col: str, extra: str) -> str:
    return f"""
SELECT {extra}, {_blank_null('symbol')} AS symbol, {_date(date_col)} AS trade_date,
  {_dec('open')} AS open, {_dec('high')} AS high, {_dec('low')} AS low, {_dec('close')} AS close,
  {_whole('volume')} AS volume
FROM {src}
"""


_BAR_FAILS = """list_filter([
    CASE WHEN NOT coalesce(open > 0 AND high > 0 AND low > 0 AND close > 0, false) THEN 'price_positive' END,
    CASE WHEN volume IS NULL THEN 'volume_present' END,
    CASE WHEN symbol IS NULL THEN 'symbol_present' END], lambda x: x IS NOT NULL)"""

API_CHECKED = f"""
SELECT *, {_BAR_FAILS} AS failed_rules
FROM ({_typed_bars('flat', 'date_key', 'ingest_ts, source_path')})
WHERE trade_date IS NOT NULL
"""

API_PASSING = """
SELECT symbol, trade_date, open, high, low, close, volume, ingest_ts, 'api' AS source
FROM api_checked WHERE len(failed_rules) = 0
"""

_DEDUP_BARS = """QUALIFY row_number() OVER (PARTITION BY symbol, trade_date
    ORDER BY ingest_ts DESC, close DESC, volume DESC, open DESC, high DESC, low DESC) = 1"""

SILVER_API = f"SELECT * FROM api_passing {_DEDUP_BARS}"

HISTORY_PARSED = f"""
SELECT file_path, line_no,
  nullif({_trim("regexp_replace(" + _trim("f[1]") + ", '^\"(.*)\"$', '\\1')")}, '') AS symbol,
  nullif({_trim("regexp_replace(" + _trim("f[2]") + ", '^\"(.*)\"$', '\\1')")}, '') AS trade_date,
  nullif({_trim("regexp_replace(" + _trim("f[3]") + ", '^\"(.*)\"$', '\\1')")}, '') AS open,
  nullif({_trim("regexp_replace(" + _trim("f[4]") + ", '^\"(.*)\"$', '\\1')")}, '') AS high,
  nullif({_trim("regexp_replace(" + _trim("f[5]") + ", '^\"(.*)\"$', '\\1')")}, '') AS low,
  nullif({_trim("regexp_replace(" + _trim("f[6]") + ", '^\"(.*)\"$', '\\1')")}, '') AS close,
  nullif({_trim("regexp_replace(" + _trim("f[7]") + ", '^\"(.*)\"$', '\\1')")}, '') AS volume,
  CASE WHEN len(f) <> 7 THEN line END AS corrupt_record,
  file_modified_at
FROM (
  SELECT *, regexp_extract_all(line || ',', '("[^"]*"|[^,]*),', 1) AS f
  FROM (
    SELECT file_path, line_no, file_modified_at,
      CASE WHEN starts_with(l1, chr(65279)) THEN substr(l1, 2) ELSE l1 END AS line
    FROM (SELECT *, CASE WHEN ends_with(line, chr(13)) THEN substr(line, 1, length(line) - 1) ELSE line END AS l1
          FROM history_lines))
  WHERE line_no <> 1 AND {_trim('line')} <> '')
"""

HISTORY_CANDIDATES = f"""
SELECT file_path, line_no, file_modified_at, corrupt_record,
  CASE WHEN corrupt_record IS NULL THEN symbol END AS symbol,
  CASE WHEN corrupt_record IS NULL THEN trade_date END AS trade_date,
  CASE WHEN corrupt_record IS NULL THEN open END AS open,
  CASE WHEN corrupt_record IS NULL THEN high END AS high,
  CASE WHEN corrupt_record IS NULL THEN low END AS low,
  CASE WHEN corrupt_record IS NULL THEN close END AS close,
  CASE WHEN corrupt_record IS NULL THEN volume END AS volume,
  CASE WHEN corrupt_record IS NOT NULL THEN ['well_formed'] ELSE {_BAR_FAILS} END AS failed_rules
FROM ({_typed_bars('history_parsed', 'trade_date', 'file_path, line_no, file_modified_at, corrupt_record')})
"""

HISTORY_CHECKED = "SELECT * FROM history_candidates WHERE corrupt_record IS NULL AND trade_date IS NOT NULL"

HISTORY_PASSING = """
SELECT symbol, trade_date, open, high, low, close, volume, file_modified_at AS ingest_ts, 'csv' AS source
FROM history_checked WHERE len(failed_rules) = 0
"""

SILVER_HISTORY = f"SELECT * FROM history_passing {_DEDUP_BARS}"

_POINT_FAILS = """list_filter([
    CASE WHEN NOT coalesce(price > 0, false) THEN 'price_positive' END,
    CASE WHEN volume IS NULL THEN 'volume_present' END,
    CASE WHEN symbol IS NULL THEN 'symbol_present' END], lambda x: x IS NOT NULL)"""

_QTS = _trim("q_ts")
QUOTE_CANDIDATES = f"""
SELECT file_path, received_at, well_formed, symbol, quote_ts, price, volume,
  CASE WHEN NOT well_formed THEN ['well_formed'] ELSE {_POINT_FAILS} END AS failed_rules
FROM (
  SELECT file_path, received_at, well_formed,
    CASE WHEN well_formed THEN {_blank_null("try(body ->> '$.symbol')")} END AS symbol,
    CASE WHEN well_formed AND (regexp_full_match({_QTS}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}Z')
                               OR regexp_full_match({_QTS}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}\\+00:00'))
         THEN TRY_CAST({_QTS} AS TIMESTAMPTZ) END AS quote_ts,
    CASE WHEN well_formed THEN {_dec("try(body ->> '$.price')")} END AS price,
    CASE WHEN well_formed THEN {_whole("try(body ->> '$.volume')")} END AS volume
  FROM (SELECT *, {_is_object('body')} AS well_formed, try(body ->> '$.quote_ts') AS q_ts FROM quote_snapshots))
"""

QUOTES_CHECKED = "SELECT * FROM quote_candidates WHERE well_formed AND quote_ts IS NOT NULL"

SILVER_QUOTES = """
SELECT symbol, quote_ts, price, volume, received_at AS ingest_ts
FROM quotes_checked WHERE len(failed_rules) = 0
QUALIFY row_number() OVER (PARTITION BY symbol, quote_ts ORDER BY received_at DESC, file_path DESC) = 1
"""

_ETS = _trim("e_ts")
TICK_CANDIDATES = f"""
SELECT topic_partition, topic_offset, enqueued_at, well_formed, event_id, symbol, event_ts, price, volume,
  CASE WHEN NOT well_formed THEN ['well_formed'] ELSE {_POINT_FAILS} END AS failed_rules
FROM (
  SELECT topic_partition, topic_offset, enqueued_at, well_formed,
    CASE WHEN well_formed THEN {_whole("try(value ->> '$.event_id')")} END AS event_id,
    CASE WHEN well_formed THEN {_blank_null("try(value ->> '$.symbol')")} END AS symbol,
    CASE WHEN well_formed AND regexp_full_match({_ETS},
           '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\\.[0-9]{{1,6}})?Z')
         THEN TRY_CAST({_ETS} AS TIMESTAMPTZ) END AS event_ts,
    CASE WHEN well_formed THEN {_dec("try(value ->> '$.price')")} END AS price,
    CASE WHEN well_formed THEN {_whole("try(value ->> '$.volume')")} END AS volume
  FROM (SELECT *, {_is_object('value')} AS well_formed, try(value ->> '$.event_ts') AS e_ts FROM tick_messages))
"""

TICKS_CHECKED = "SELECT * FROM tick_candidates WHERE well_formed AND event_id IS NOT NULL AND event_ts IS NOT NULL"

SILVER_TICKS = """
SELECT event_id, symbol, event_ts, price, volume, enqueued_at AS ingest_ts
FROM ticks_checked WHERE len(failed_rules) = 0
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY enqueued_at, topic_partition, topic_offset) = 1
"""

TICK_BARS = f"""
SELECT symbol, {_utc_date('event_ts')} AS trade_date,
  arg_min(price, (event_ts, event_id)) AS open, max(price) AS high, min(price) AS low,
  arg_max(price, (event_ts, event_id)) AS close, CAST(sum(volume) AS BIGINT) AS volume,
  count(*) AS n_ticks
FROM silver_ticks GROUP BY ALL
"""

QUOTE_BARS = f"""
SELECT symbol, {_utc_date('quote_ts')} AS trade_date,
  arg_min(price, quote_ts) AS open, max(price) AS high, min(price) AS low,
  arg_max(price, quote_ts) AS close, arg_max(volume, quote_ts) AS volume, count(*) AS n_quotes
FROM silver_quotes GROUP BY ALL
"""

UNIFIED = """
SELECT symbol, trade_date, open, high, low, close, volume, source FROM (
  SELECT symbol, trade_date, open, high, low, close, volume, ingest_ts, 'api' AS source, 3 AS r FROM silver_api
  UNION ALL SELECT symbol, trade_date, open, high, low, close, volume, ingest_ts, 'csv', 3 FROM silver_history
  UNION ALL SELECT symbol, trade_date, open, high, low, close, volume, NULL, 'ticks', 2 FROM tick_bars
  UNION ALL SELECT symbol, trade_date, open, high, low, close, volume, NULL, 'quotes', 1 FROM quote_bars)
QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY r DESC, ingest_ts DESC NULLS LAST,
  close DESC, volume DESC, open DESC, high DESC, low DESC, (source = 'api') DESC) = 1
"""

DAILY = "SELECT symbol, trade_date, open, high, low, close, volume FROM unified"

RETURNS = """
SELECT symbol, trade_date, close, prev_close,
  CAST(CAST(close AS DOUBLE) / CAST(prev_close AS DOUBLE) - 1 AS DOUBLE) AS daily_return
FROM (SELECT symbol, trade_date, close, lag(close) OVER (PARTITION BY symbol ORDER BY trade_date) AS prev_close
      FROM daily)
"""

# Every layer, in dependency order.
_LAYERS = [
    ("classified", CLASSIFIED),
    ("accepted", ACCEPTED),
    ("landed", LANDED),
    ("documents", DOCUMENTS),
    ("flat", FLAT),
    ("api_checked", API_CHECKED),
    ("api_passing", API_PASSING),
    ("silver_api", SILVER_API),
    ("history_parsed", HISTORY_PARSED),
    ("history_candidates", HISTORY_CANDIDATES),
    ("history_checked", HISTORY_CHECKED),
    ("history_passing", HISTORY_PASSING),
    ("silver_history", SILVER_HISTORY),
    ("quote_candidates", QUOTE_CANDIDATES),
    ("quotes_checked", QUOTES_CHECKED),
    ("silver_quotes", SILVER_QUOTES),
    ("tick_candidates", TICK_CANDIDATES),
    ("ticks_checked", TICKS_CHECKED),
    ("silver_ticks", SILVER_TICKS),
    ("tick_bars", TICK_BARS),
    ("quote_bars", QUOTE_BARS),
    ("unified", UNIFIED),
    ("daily", DAILY),
    ("returns", RETURNS),
]
_DEPENDS = {
    "classified": [], "accepted": ["classified"], "landed": [], "documents": ["landed", "accepted"],
    "flat": ["documents"], "api_checked": ["flat"], "api_passing": ["api_checked"], "silver_api": ["api_passing"],
    "history_parsed": [], "history_candidates": ["history_parsed"], "history_checked": ["history_candidates"],
    "history_passing": ["history_checked"], "silver_history": ["history_passing"],
    "quote_candidates": [], "quotes_checked": ["quote_candidates"], "silver_quotes": ["quotes_checked"],
    "tick_candidates": [], "ticks_checked": ["tick_candidates"], "silver_ticks": ["ticks_checked"],
    "tick_bars": ["silver_ticks"], "quote_bars": ["silver_quotes"],
    "unified": ["silver_api", "silver_history", "tick_bars", "quote_bars"], "daily": ["unified"],
    "returns": ["daily"],
}


def with_layers(needs: list[str], body: str) -> str:
    """``body`` preceded by the CTEs of the layers it reads (and theirs)."""
    want: set[str] = set()

    def add(n: str) -> None:
        if n not in want:
            want.add(n)
            for d in _DEPENDS[n]:
                add(d)

    for n in needs:
        add(n)
    ctes = [f"{name} AS ({sql})" for name, sql in _LAYERS if name in want]
    return ("WITH " + ",\n".join(ctes) + "\n" + body) if ctes else body


def _report(checked: str, price_rule: str) -> str:
    return f"""
SELECT rule, n_checked, n_checked - n_failed AS n_passed, n_failed,
  CASE WHEN n_checked > 0 THEN n_failed / n_checked END AS failure_rate
FROM (
  SELECT 'price_positive' AS rule, count(*) AS n_checked, count(*) FILTER (WHERE NOT coalesce({price_rule}, false)) AS n_failed FROM {checked}
  UNION ALL SELECT 'volume_present', count(*), count(*) FILTER (WHERE volume IS NULL) FROM {checked}
  UNION ALL SELECT 'symbol_present', count(*), count(*) FILTER (WHERE symbol IS NULL) FROM {checked})
"""


_WATCH_ENTRIES = f"SELECT DISTINCT list_name, {_symbol('symbol')} AS symbol FROM watchlist WHERE {_symbol('symbol')} IS NOT NULL"


def _period(d: str, period: str) -> str:
    return f"CAST(date_trunc('{period}', {d}) AS DATE)"


def _ma(unit: str) -> str:
    if unit == "bars":
        f7, f30 = "ROWS BETWEEN 6 PRECEDING AND CURRENT ROW", "ROWS BETWEEN 29 PRECEDING AND CURRENT ROW"
    else:
        f7 = "RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW"
        f30 = "RANGE BETWEEN INTERVAL 29 DAYS PRECEDING AND CURRENT ROW"
    return f"""
SELECT symbol, trade_date, close,
  CAST(sum(close) OVER w7 AS DOUBLE) / count(close) OVER w7 AS ma_7,
  CAST(sum(close) OVER w30 AS DOUBLE) / count(close) OVER w30 AS ma_30,
  CAST(count(close) OVER w7 AS INTEGER) AS n_7, CAST(count(close) OVER w30 AS INTEGER) AS n_30
FROM daily
WINDOW w7 AS (PARTITION BY symbol ORDER BY trade_date {f7}),
       w30 AS (PARTITION BY symbol ORDER BY trade_date {f30})
"""


def _volatility(period: str) -> str:
    return f"""
SELECT symbol, {_period('trade_date', period)} AS period_start, count(*) AS n_bars,
  stddev_samp(CAST(close AS DOUBLE)) AS stddev_close, stddev_samp(daily_return) AS stddev_return
FROM returns GROUP BY ALL
"""


def _avg_volume(period: str) -> str:
    return f"""
SELECT symbol, {_period('trade_date', period)} AS period_start, count(*) AS n_bars,
  avg(CAST(volume AS DOUBLE)) AS avg_volume
FROM daily GROUP BY ALL
"""


def _comparison(period: str) -> str:
    return f"""
SELECT period_start, symbol, period_return, stddev_return, avg_volume,
  CAST(rank() OVER (PARTITION BY period_start ORDER BY round(period_return, 6) DESC) AS INTEGER) AS return_rank
FROM (
  SELECT {_period('d.trade_date', period)} AS period_start, d.symbol,
    CAST(arg_max(d.close, d.trade_date) AS DOUBLE) / CAST(arg_min(d.close, d.trade_date) AS DOUBLE) - 1 AS period_return,
    stddev_samp(r.daily_return) AS stddev_return, avg(CAST(d.volume AS DOUBLE)) AS avg_volume
  FROM daily d JOIN returns r USING (symbol, trade_date) GROUP BY ALL)
"""


_CARRY = """
WITH cal AS (SELECT DISTINCT trade_date FROM daily),
spans AS (SELECT symbol, min(trade_date) AS f, max(trade_date) AS l FROM daily GROUP BY symbol),
grid AS (SELECT s.symbol, c.trade_date FROM spans s JOIN cal c ON c.trade_date BETWEEN s.f AND s.l)
SELECT g.symbol, g.trade_date,
  last_value(d.close IGNORE NULLS) OVER (PARTITION BY g.symbol ORDER BY g.trade_date
                                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS close,
  d.close IS NULL AS filled
FROM grid g LEFT JOIN daily d USING (symbol, trade_date)
"""


def _nested(needs: list[str], inner_with: str) -> str:
    """A body that has its own WITH clause, wrapped as a subquery."""
    return with_layers(needs, f"SELECT * FROM ({inner_with})")


REQUEST_PLAN_SQL = f"""SELECT DISTINCT {_symbol('symbol')} AS symbol, 'TIME_SERIES_DAILY' AS function,
        'compact' AS outputsize FROM watchlist WHERE {_symbol('symbol')} IS NOT NULL"""

CLASSIFY_RESPONSES_SQL = with_layers(["classified"], """
        SELECT run_id, symbol, fetched_at, http_status, status, n_days, message FROM classified""")

REJECTED_RESPONSES_SQL = with_layers(["classified"], """
        SELECT run_id, symbol, fetched_at, http_status, status,
          CASE WHEN status IN ('api_error', 'rate_limited') THEN message
               WHEN status IN ('transport_error', 'http_error')
               THEN regexp_replace(error, 'https?://\\S*', '<url>', 'g') END AS reason
        FROM classified WHERE status <> 'ok'""")

INGEST_SUMMARY_SQL = with_layers(["classified"], f"""
        SELECT run_id, min(fetched_at) AS started_at, max(fetched_at) AS ended_at,
          count(*) AS n_requests, count(*) FILTER (WHERE status = 'ok') AS n_saved,
          count(*) FILTER (WHERE status <> 'ok') AS n_failed,
          coalesce(list_sort(list_distinct(list({_landing_path('symbol', 'fetched_at')}) FILTER (WHERE status = 'ok'))),
                   []) AS saved_paths,
          coalesce(list_sort(list_distinct(list(symbol) FILTER (WHERE NOT has_ok))), []) AS failed_symbols
        FROM (SELECT *, bool_or(status = 'ok') OVER (PARTITION BY run_id, symbol) AS has_ok FROM classified)
        GROUP BY run_id""")

SYMBOL_COVERAGE_SQL = with_layers(["classified"], f"""
        SELECT w.symbol, c.status AS latest_status, c.fetched_at AS latest_fetched_at, c.n_days,
          coalesce(c.status = 'ok' AND c.n_days > 0, false) AS has_data
        FROM (SELECT DISTINCT {_symbol('symbol')} AS symbol FROM watchlist WHERE {_symbol('symbol')} IS NOT NULL) w
        LEFT JOIN (SELECT symbol, status, fetched_at, n_days FROM classified
                   QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY fetched_at DESC,
                     (status = 'ok') DESC, status) = 1) c USING (symbol)""")

RESPONSE_STATUS_DAILY_SQL = with_layers(["classified"], f"""
        SELECT {_utc_date('fetched_at')} AS fetch_date, status, count(*) AS n_responses,
          count(DISTINCT symbol) AS n_symbols, count(DISTINCT run_id) AS n_runs
        FROM classified GROUP BY ALL""")

BRONZE_INGEST_RUN_SQL = with_layers(["accepted"], "SELECT * FROM accepted")

LANDING_INVENTORY_SQL = f"""
        SELECT path, name, {_date("regexp_extract(path, '(^|/)ingest_date=([^/]*)/', 2)")} AS ingest_date,
          length AS size_bytes, round_even(length / 1024, 1) AS size_kb, modified_at
        FROM (SELECT *, {_file_name('path')} AS name FROM landing_files)
        WHERE NOT (starts_with(name, '_') OR starts_with(name, '.'))"""

LANDED_PARTITION_LISTING_SQL = f"""
        SELECT name, round_even(length / 1024, 1) AS size_kb,
          CASE WHEN regexp_matches(name, '{_NAME_RE}') THEN regexp_extract(name, '{_NAME_RE}', 1) END AS symbol,
          CASE WHEN regexp_matches(name, '{_NAME_RE}') THEN regexp_extract(name, '{_NAME_RE}', 2) END AS stamp
        FROM (SELECT *, {_file_name('path')} AS name,
                {_date("regexp_extract(path, '(^|/)ingest_date=([^/]*)/', 2)")} AS ingest_date FROM landing_files)
        WHERE NOT (starts_with(name, '_') OR starts_with(name, '.'))
          AND ingest_date = (SELECT max({_date("regexp_extract(path, '(^|/)ingest_date=([^/]*)/', 2)")})
                             FROM landing_files
                             WHERE NOT (starts_with({_file_name('path')}, '_') OR starts_with({_file_name('path')}, '.')))"""

READ_LANDING_BATCH_SQL = with_layers(["landed"], "SELECT * FROM landed")

FLATTEN_DAILY_SERIES_SQL = with_layers(["flat"], "SELECT * FROM flat")

SILVER_API_BARS_SQL = with_layers(["silver_api"], """
        SELECT symbol, trade_date, open, high, low, close, volume, source, ingest_ts, now() AS processed_timestamp FROM silver_api""")

READ_HISTORY_CSV_SQL = with_layers(["history_parsed"], "SELECT * FROM history_parsed")

SILVER_HISTORY_BARS_SQL = with_layers(["silver_history"], """
        SELECT symbol, trade_date, open, high, low, close, volume, source, ingest_ts, now() AS processed_timestamp FROM silver_history""")

QUARANTINE_HISTORY_SQL = with_layers(["history_candidates"], """
        SELECT file_path, line_no, symbol, trade_date, open, high, low, close, volume, failed_rules
        FROM history_candidates
        WHERE corrupt_record IS NOT NULL OR (trade_date IS NOT NULL AND len(failed_rules) > 0)""")

EXPECTATION_REPORT_HISTORY_SQL = with_layers(
        ["history_checked"], _report("history_checked", "open > 0 AND high > 0 AND low > 0 AND close > 0"))

HISTORY_WINDOW_SQL = with_layers(["silver_history"], """
        SELECT symbol, trade_date, open, high, low, close, volume, source, ingest_ts FROM silver_history
        WHERE trade_date <= (SELECT max(trade_date) FROM silver_history)
          AND trade_date > (SELECT max(trade_date) FROM silver_history) - INTERVAL 60 MONTH""")

SILVER_QUOTES_SQL = with_layers(["silver_quotes"], "SELECT *, now() AS processed_timestamp FROM silver_quotes")

QUARANTINE_QUOTES_SQL = with_layers(["quote_candidates"], """
        SELECT file_path, symbol, quote_ts, price, volume, failed_rules FROM quote_candidates
        WHERE NOT well_formed OR (quote_ts IS NOT NULL AND len(failed_rules) > 0)""")

EXPECTATION_REPORT_QUOTES_SQL = with_layers(["quotes_checked"], _report("quotes_checked", "price > 0"))

SILVER_TICKS_SQL = with_layers(["silver_ticks"], "SELECT *, now() AS processed_timestamp FROM silver_ticks")

QUARANTINE_TICKS_SQL = with_layers(["tick_candidates"], """
        SELECT topic_partition, topic_offset, event_id, symbol, event_ts, price, volume, failed_rules
        FROM tick_candidates
        WHERE NOT well_formed OR (event_id IS NOT NULL AND event_ts IS NOT NULL AND len(failed_rules) > 0)""")

EXPECTATION_REPORT_TICKS_SQL = with_layers(["ticks_checked"], _report("ticks_checked", "price > 0"))

DAILY_METRICS_FROM_TICKS_SQL = with_layers(["tick_bars"], "SELECT * FROM tick_bars")

DAILY_METRICS_FROM_QUOTES_SQL = with_layers(["quote_bars"], "SELECT * FROM quote_bars")

TICK_DAILY_MOVING_AVERAGES_SQL = with_layers(["tick_bars"], """
        SELECT symbol, trade_date, open, high, low, close, volume,
          CAST(sum(close) OVER w7 AS DOUBLE) / count(*) OVER w7 AS ma_7,
          CAST(sum(close) OVER w30 AS DOUBLE) / count(*) OVER w30 AS ma_30,
          CAST(count(*) OVER w7 AS INTEGER) AS n_7, CAST(count(*) OVER w30 AS INTEGER) AS n_30
        FROM tick_bars
        WINDOW w7 AS (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW),
               w30 AS (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)""")

UNIFIED_DAILY_BARS_SQL = with_layers(["unified"], "SELECT * FROM unified")

LATEST_BARS_SQL = with_layers(["unified"], """
        SELECT symbol, trade_date, close, volume, source,
          CAST(row_number() OVER (PARTITION BY symbol ORDER BY trade_date DESC) AS INTEGER) AS bar_rank
        FROM unified QUALIFY bar_rank <= 100""")

REVISED_BARS_SQL = with_layers(["api_passing", "history_passing"], """
        SELECT symbol, trade_date, count(DISTINCT (open, high, low, close, volume)) AS n_versions,
          min(ingest_ts) AS first_ingest_ts, max(ingest_ts) AS last_ingest_ts,
          arg_max(close, (ingest_ts, close, volume, open, high, low)) AS kept_close
        FROM (SELECT * FROM api_passing UNION ALL SELECT * FROM history_passing)
        GROUP BY ALL HAVING count(DISTINCT (open, high, low, close, volume)) >= 2""")

VENDOR_FEED_RECONCILIATION_SQL = with_layers(["silver_api", "silver_history"], """
        SELECT a.symbol, a.trade_date, a.close AS api_close, c.close AS csv_close,
          a.volume AS api_volume, c.volume AS csv_volume, a.close - c.close AS close_diff,
          (a.open = c.open AND a.high = c.high AND a.low = c.low AND a.close = c.close
           AND a.volume = c.volume) AS same_bar
        FROM silver_api a JOIN silver_history c USING (symbol, trade_date)""")

BAR_SOURCE_COVERAGE_SQL = with_layers(["unified"], """
        SELECT trade_date, source, count(*) AS n_symbols,
          CAST(count(*) AS DOUBLE) / sum(count(*)) OVER (PARTITION BY trade_date) AS share
        FROM unified GROUP BY trade_date, source""")

GOLD_DAILY_METRICS_SQL = with_layers(["daily"], "SELECT * FROM daily")

GOLD_DAILY_RETURNS_SQL = with_layers(["returns"], "SELECT * FROM returns")

GOLD_MOVING_AVERAGES_SQL = with_layers(["daily"], _ma("bars"))

GOLD_MOVING_AVERAGES_CALENDAR_SQL = with_layers(["daily"], _ma("calendar"))

GOLD_DAILY_VOLATILITY_SQL = with_layers(["daily", "returns"], """
        SELECT r.symbol, r.trade_date,
          stddev_samp(r.daily_return) OVER (PARTITION BY r.symbol ORDER BY r.trade_date
                                            ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS volatility,
          CAST(d.high - d.low AS DOUBLE) / CAST(d.close AS DOUBLE) AS range_pct
        FROM returns r JOIN daily d USING (symbol, trade_date)""")

GOLD_VOLATILITY_MONTHLY_SQL = with_layers(["returns"], _volatility("month"))

GOLD_VOLATILITY_WEEKLY_SQL = with_layers(["returns"], _volatility("week"))

GOLD_VOLATILITY_QUARTERLY_SQL = with_layers(["returns"], _volatility("quarter"))

GOLD_AVERAGE_VOLUME_MONTHLY_SQL = with_layers(["daily"], _avg_volume("month"))

GOLD_AVERAGE_VOLUME_WEEKLY_SQL = with_layers(["daily"], _avg_volume("week"))

GOLD_COMPARISON_MONTHLY_SQL = with_layers(["daily", "returns"], _comparison("month"))

GOLD_COMPARISON_WEEKLY_SQL = with_layers(["daily", "returns"], _comparison("week"))

GOLD_COMPARISON_YEARLY_SQL = with_layers(["daily", "returns"], _comparison("year"))

GOLD_COMPARISON_PAIRS_SQL = with_layers(["returns"], f"""
        SELECT p.symbol_a, p.symbol_b, count(j.trade_date) AS n_days,
          CASE WHEN count(j.trade_date) >= 2 AND stddev_samp(j.rx) > 0 AND stddev_samp(j.ry) > 0
               THEN covar_samp(j.rx, j.ry) / (stddev_samp(j.rx) * stddev_samp(j.ry)) END AS correlation
        FROM (SELECT DISTINCT a.symbol AS symbol_a, b.symbol AS symbol_b
              FROM ({_WATCH_ENTRIES}) a JOIN ({_WATCH_ENTRIES}) b
              ON a.list_name = b.list_name AND a.symbol < b.symbol) p
        LEFT JOIN (
          SELECT x.symbol AS sa, y.symbol AS sb, x.trade_date, x.daily_return AS rx, y.daily_return AS ry
          FROM returns x JOIN returns y ON x.trade_date = y.trade_date
          WHERE x.daily_return IS NOT NULL AND y.daily_return IS NOT NULL) j
        ON j.sa = p.symbol_a AND j.sb = p.symbol_b
        GROUP BY ALL""")

CARRY_FORWARD_CLOSES_SQL = _nested(["daily"], _CARRY)

SYMBOL_HISTORY_COVERAGE_SQL = with_layers(["daily"], f"""
        SELECT s.symbol, s.first_date, s.last_date, s.n_bars,
          coalesce(m.n_missing, 0) AS n_missing,
          s.first_date <= (SELECT max(trade_date) FROM daily) - INTERVAL 60 MONTH AS full_five_years
        FROM (SELECT symbol, min(trade_date) AS first_date, max(trade_date) AS last_date, count(*) AS n_bars
              FROM daily GROUP BY symbol) s
        LEFT JOIN (SELECT symbol, count(*) FILTER (WHERE filled) AS n_missing FROM ({_CARRY}) GROUP BY symbol) m
        USING (symbol)""")

WATCHLIST_SNAPSHOT_SQL = with_layers(["daily", "returns"], f"""
        SELECT e.list_name, e.symbol, l.trade_date AS last_date, l.close, l.daily_return, l.ma_7, l.ma_30,
          l.volatility
        FROM ({_WATCH_ENTRIES}) e
        LEFT JOIN (
          SELECT symbol, trade_date, close, daily_return,
            CAST(sum(close) OVER w7 AS DOUBLE) / count(*) OVER w7 AS ma_7,
            CAST(sum(close) OVER w30 AS DOUBLE) / count(*) OVER w30 AS ma_30,
            stddev_samp(daily_return) OVER w30 AS volatility
          FROM returns
          WINDOW w7 AS (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW),
                 w30 AS (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)
          QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY trade_date DESC) = 1) l
        USING (symbol)""")

SILVER_BARS_INCREMENTAL_MERGE_SQL = with_layers(["api_passing", "history_passing"], """
        SELECT symbol, trade_date, open, high, low, close, volume, source, ingest_ts
        FROM (SELECT * FROM api_passing UNION ALL SELECT * FROM history_passing)
        QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY ingest_ts DESC, close DESC,
          volume DESC, open DESC, high DESC, low DESC, (source = 'api') DESC) = 1""")


QUARANTINE_API_BARS_SQL = with_layers(["flat"], f"""
    SELECT source_path, date_key, symbol, trade_date, open, high, low, close, volume, ingest_ts, failed_rules
    FROM (SELECT *, {_BAR_FAILS} AS failed_rules
          FROM ({_typed_bars('(SELECT *, date_key AS d FROM flat)', 'd', 'ingest_ts, source_path, date_key')})
          WHERE trade_date IS NOT NULL)
    WHERE len(failed_rules) > 0""")
EXPECTATION_REPORT_API_BARS_SQL = with_layers(
    ["api_checked"], _report("api_checked", "open > 0 AND high > 0 AND low > 0 AND close > 0"))

# After every correction is applied, the refreshed table equals the moving averages over all inputs.
GOLD_LATE_CORRECTION_REFRESH_SQL = GOLD_MOVING_AVERAGES_SQL


API_RUN_LATENCY_SQL = """
SELECT run_id, count(*) AS n_calls, min(fetched_at) AS started_at, max(fetched_at) AS ended_at,
  (epoch_us(max(fetched_at)) - epoch_us(min(fetched_at))) / 1e6 AS duration_s,
  max(gap_us) / 1e6 AS max_gap_s, avg(gap_us) / 1e6 AS avg_gap_s
FROM (SELECT run_id, fetched_at,
        epoch_us(fetched_at) - epoch_us(lag(fetched_at) OVER (PARTITION BY run_id ORDER BY fetched_at)) AS gap_us
      FROM api_responses)
GROUP BY run_id
"""

STALE_QUOTES_SQL = with_layers(["quotes_checked"], """
SELECT file_path, symbol, quote_ts, received_at, prev_file_path, prev_quote_ts FROM (
  SELECT file_path, symbol, quote_ts, received_at,
    lag(file_path) OVER w AS prev_file_path, lag(quote_ts) OVER w AS prev_quote_ts
  FROM quotes_checked WHERE symbol IS NOT NULL
  WINDOW w AS (PARTITION BY symbol ORDER BY received_at, file_path))
WHERE quote_ts <= prev_quote_ts""")

QUOTE_TICK_DIVERGENCE_SQL = with_layers(["tick_bars", "quote_bars"], """
SELECT t.symbol, t.trade_date, t.close AS tick_close, q.close AS quote_close, t.close - q.close AS close_diff,
  CAST(t.close - q.close AS DOUBLE) / CAST(q.close AS DOUBLE) AS close_diff_pct,
  t.volume AS tick_volume, q.volume AS quote_volume
FROM tick_bars t JOIN quote_bars q USING (symbol, trade_date)""")

# A layer of its own: the winning vendor bar of each symbol and day.
_VENDOR_BARS = """SELECT * FROM (SELECT * FROM api_passing UNION ALL SELECT * FROM history_passing)
  QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY ingest_ts DESC, close DESC,
    volume DESC, open DESC, high DESC, low DESC, (source = 'api') DESC) = 1"""


def _contents(name: str, table: str, date: str) -> str:
    return (f"SELECT '{name}' AS table_name, count(*) AS n_rows, count(DISTINCT symbol) AS n_symbols, "
            f"min({date}) AS first_date, max({date}) AS last_date FROM ({table})")


PUBLISHED_TABLES_SQL = with_layers(["daily", "returns", "api_passing", "history_passing"], " UNION ALL ".join([
    _contents("silver.bars", _VENDOR_BARS, "trade_date"),
    _contents("silver.quotes", "silver_quotes", _utc_date("quote_ts")),
    _contents("silver.ticks", "silver_ticks", _utc_date("event_ts")),
    _contents("gold.daily_metrics", "daily", "trade_date"),
    _contents("gold.moving_averages", "daily", "trade_date"),
    _contents("gold.volatility", _volatility("month"), "period_start"),
    _contents("gold.comparison", _comparison("month"), "period_start")]))

BRONZE_FEEDS_LOAD_SQL = f"""
SELECT 'csv' AS source, file_path AS source_path, CAST(line_no AS BIGINT) AS record_no, NULL AS record_key, line AS payload,
  file_modified_at AS ingest_ts, {_utc_date('file_modified_at')} AS ingest_date FROM history_lines
UNION ALL SELECT 'quotes', file_path, 1, NULL, body, received_at, {_utc_date('received_at')} FROM quote_snapshots
UNION ALL SELECT 'ticks', CAST(topic_partition AS VARCHAR), topic_offset, key, value, enqueued_at, {_utc_date('enqueued_at')}
FROM tick_messages"""

STREAM_WATCHLIST_BOARD_SQL = with_layers(["ticks_checked", "api_passing", "history_passing"], f"""
SELECT list_name, symbol, last_ts, last_price, prev_close, CAST(last_price AS DOUBLE) / CAST(prev_close AS DOUBLE) - 1 AS change
FROM (
  SELECT t.symbol, t.event_ts AS last_ts, t.price AS last_price,
    (SELECT arg_max(b.close, b.trade_date) FROM ({_VENDOR_BARS}) b
     WHERE b.symbol = t.symbol AND b.trade_date < {_utc_date('t.event_ts')}) AS prev_close
  FROM (SELECT * FROM ticks_checked WHERE len(failed_rules) = 0
        QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY event_ts DESC, event_id DESC, enqueued_at,
          topic_partition, topic_offset) = 1) t)
JOIN ({_WATCH_ENTRIES}) USING (symbol)""")


def _account(feed: str, records: str, silver: str, unreadable: str, timeless: str) -> str:
    return f"""
SELECT '{feed}' AS feed, count(*) AS n_records, (SELECT count(*) FROM {silver}) AS n_silver,
  count(*) FILTER (WHERE {unreadable} OR (NOT {timeless} AND len(failed_rules) > 0)) AS n_quarantined,
  count(*) FILTER (WHERE NOT {unreadable} AND {timeless}) AS n_dropped,
  count(*) FILTER (WHERE NOT {unreadable} AND NOT {timeless} AND len(failed_rules) = 0) - (SELECT count(*) FROM {silver}) AS n_duplicates
FROM ({records})"""


LAYER_RECONCILIATION_SQL = with_layers(
    ["silver_api", "silver_history", "silver_quotes", "silver_ticks"], " UNION ALL ".join([
        _account("api", f"SELECT *, {_BAR_FAILS} AS failed_rules FROM ({_typed_bars('flat', 'date_key', 'ingest_ts')})",
                 "silver_api", "false", "trade_date IS NULL"),
        _account("csv", "history_candidates", "silver_history", "corrupt_record IS NOT NULL", "trade_date IS NULL"),
        _account("quotes", "quote_candidates", "silver_quotes", "(NOT well_formed)", "quote_ts IS NULL"),
        _account("ticks", "tick_candidates", "silver_ticks", "(NOT well_formed)", "(event_id IS NULL OR event_ts IS NULL)")]))


def _json_fields(source: str, table: str, column: str) -> str:
    return f"""
SELECT '{source}' AS source, field, json_extract_string({column}, '$."' || field || '"') AS value
FROM (SELECT {column}, unnest(json_keys({column})) AS field FROM {table} WHERE {_is_object(column)})"""


_CSV_FIELDS = " UNION ALL ".join(f"SELECT 'csv', '{c}', {c} FROM history_parsed WHERE corrupt_record IS NULL"
                                 for c in ("symbol", "trade_date", "open", "high", "low", "close", "volume"))
_DAY_ENTRIES = f"""(SELECT json_extract(s, '$."' || k || '"') AS e FROM (
  SELECT s, unnest(json_keys(s)) AS k FROM (
    SELECT json_extract(payload, '$."Time Series (Daily)"') AS s FROM documents WHERE {_is_object('payload')})
  WHERE json_type(s) = 'OBJECT'))"""

RAW_FIELD_PROFILE_SQL = with_layers(["documents", "history_parsed"], f"""
SELECT source, field, count(*) AS n_present, count(*) FILTER (WHERE k = 'null') AS n_null,
  count(*) FILTER (WHERE k = 'integer') AS n_integer, count(*) FILTER (WHERE k = 'decimal') AS n_decimal,
  count(*) FILTER (WHERE k = 'date') AS n_date, count(*) FILTER (WHERE k = 'text') AS n_text,
  CASE WHEN bool_and(k = 'null') THEN 'string' WHEN bool_and(k IN ('null', 'integer')) THEN 'bigint'
       WHEN bool_and(k IN ('null', 'integer', 'decimal')) THEN 'decimal' WHEN bool_and(k IN ('null', 'date')) THEN 'date'
       ELSE 'string' END AS inferred_type
FROM (SELECT source, field, CASE WHEN coalesce({_trim('value')}, '') = '' THEN 'null'
        WHEN regexp_full_match({_trim('value')}, '[+-]?[0-9]+') THEN 'integer'
        WHEN regexp_full_match({_trim('value')}, '[+-]?[0-9]+\\.[0-9]+') THEN 'decimal'
        WHEN {_date('value')} IS NOT NULL THEN 'date' ELSE 'text' END AS k
      FROM ({_json_fields('api', _DAY_ENTRIES, 'e')} UNION ALL {_CSV_FIELDS}
            UNION ALL {_json_fields('quotes', 'quote_snapshots', 'body')} UNION ALL {_json_fields('ticks', 'tick_messages', 'value')}))
GROUP BY ALL""")

GOLD_DRAWDOWNS_SQL = with_layers(["daily"], """
, p AS (SELECT symbol, trade_date, close, max(close) OVER (PARTITION BY symbol ORDER BY trade_date) AS peak FROM daily),
low AS (SELECT * FROM p QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY CAST(close AS DOUBLE) / CAST(peak AS DOUBLE), trade_date) = 1)
SELECT symbol, CAST(close AS DOUBLE) / CAST(peak AS DOUBLE) - 1 AS max_drawdown,
  CASE WHEN close < peak THEN (SELECT max(d.trade_date) FROM daily d WHERE d.symbol = low.symbol AND d.trade_date <= low.trade_date
                               AND d.close = low.peak) END AS peak_date,
  CASE WHEN close < peak THEN peak END AS peak_close, CASE WHEN close < peak THEN trade_date END AS trough_date,
  CASE WHEN close < peak THEN (SELECT min(d.trade_date) FROM daily d WHERE d.symbol = low.symbol AND d.trade_date > low.trade_date
                               AND d.close >= low.peak) END AS recovery_date
FROM low""").replace("\n\n, p AS", ", p AS")

TICKS_WITH_LATEST_QUOTE_SQL = with_layers(["silver_ticks", "quotes_checked"], """
SELECT event_id, t.symbol, event_ts, t.price, q.quote_ts, q.price AS quote_price,
  epoch_us(event_ts) - epoch_us(q.quote_ts) AS quote_age_us, t.price - q.price AS price_gap
FROM silver_ticks t LEFT JOIN (SELECT * FROM quotes_checked WHERE len(failed_rules) = 0) q
  ON q.symbol = t.symbol AND q.received_at <= t.event_ts
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY q.quote_ts DESC NULLS LAST, q.received_at DESC, q.file_path DESC) = 1""")

BACKFILL_PLAN_SQL = with_layers(["daily"], f"""
, c AS (SELECT trade_date, row_number() OVER (ORDER BY trade_date DESC) AS age FROM (SELECT DISTINCT trade_date FROM daily
        WHERE trade_date > (SELECT max(trade_date) - INTERVAL 60 MONTH FROM daily)))
SELECT symbol, CASE WHEN age <= 100 THEN 'api' ELSE 'csv' END AS feed, count(*) AS n_missing,
  min(trade_date) AS first_missing, max(trade_date) AS last_missing
FROM (SELECT DISTINCT symbol FROM ({_WATCH_ENTRIES})) CROSS JOIN c ANTI JOIN daily USING (symbol, trade_date)
GROUP BY ALL""").replace("\n\n, c AS", ", c AS")

BAR_LINEAGE_SQL = with_layers(["unified", "api_checked", "history_checked"], f"""
, v AS (SELECT symbol, trade_date, open, high, low, close, volume, ingest_ts, 'api' AS source, source_path, 1 AS record_no
        FROM api_checked WHERE len(failed_rules) = 0
        UNION ALL SELECT symbol, trade_date, open, high, low, close, volume, file_modified_at, 'csv', file_path, line_no
        FROM history_checked WHERE len(failed_rules) = 0),
won AS ({_VENDOR_BARS})
SELECT DISTINCT v.symbol, v.trade_date, v.source, source_path, CAST(record_no AS BIGINT) AS record_no
FROM v JOIN won USING (symbol, trade_date, source, ingest_ts, open, high, low, close, volume)
UNION ALL SELECT u.symbol, u.trade_date, 'ticks', CAST(topic_partition AS VARCHAR), topic_offset
FROM unified u JOIN (SELECT * FROM ticks_checked WHERE len(failed_rules) = 0
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY enqueued_at, topic_partition, topic_offset) = 1) t
  ON u.source = 'ticks' AND t.symbol = u.symbol AND {_utc_date('event_ts')} = u.trade_date
UNION ALL SELECT u.symbol, u.trade_date, 'quotes', file_path, 1
FROM unified u JOIN (SELECT * FROM quotes_checked WHERE len(failed_rules) = 0
  QUALIFY row_number() OVER (PARTITION BY symbol, quote_ts ORDER BY received_at DESC, file_path DESC) = 1) q
  ON u.source = 'quotes' AND q.symbol = u.symbol AND {_utc_date('quote_ts')} = u.trade_date""").replace("\n\n, v AS", ", v AS")

# Each job's statement, by job name.
QUERIES_SQL: dict[str, str] = {
    "request_plan": REQUEST_PLAN_SQL,
    "classify_responses": CLASSIFY_RESPONSES_SQL,
    "rejected_responses": REJECTED_RESPONSES_SQL,
    "ingest_summary": INGEST_SUMMARY_SQL,
    "symbol_coverage": SYMBOL_COVERAGE_SQL,
    "response_status_daily": RESPONSE_STATUS_DAILY_SQL,
    "bronze_ingest_run": BRONZE_INGEST_RUN_SQL,
    "landing_inventory": LANDING_INVENTORY_SQL,
    "landed_partition_listing": LANDED_PARTITION_LISTING_SQL,
    "read_landing_batch": READ_LANDING_BATCH_SQL,
    "flatten_daily_series": FLATTEN_DAILY_SERIES_SQL,
    "silver_api_bars": SILVER_API_BARS_SQL,
    "read_history_csv": READ_HISTORY_CSV_SQL,
    "silver_history_bars": SILVER_HISTORY_BARS_SQL,
    "quarantine_history": QUARANTINE_HISTORY_SQL,
    "expectation_report_history": EXPECTATION_REPORT_HISTORY_SQL,
    "history_window": HISTORY_WINDOW_SQL,
    "silver_quotes": SILVER_QUOTES_SQL,
    "quarantine_quotes": QUARANTINE_QUOTES_SQL,
    "expectation_report_quotes": EXPECTATION_REPORT_QUOTES_SQL,
    "silver_ticks": SILVER_TICKS_SQL,
    "quarantine_ticks": QUARANTINE_TICKS_SQL,
    "expectation_report_ticks": EXPECTATION_REPORT_TICKS_SQL,
    "daily_metrics_from_ticks": DAILY_METRICS_FROM_TICKS_SQL,
    "daily_metrics_from_quotes": DAILY_METRICS_FROM_QUOTES_SQL,
    "tick_daily_moving_averages": TICK_DAILY_MOVING_AVERAGES_SQL,
    "unified_daily_bars": UNIFIED_DAILY_BARS_SQL,
    "latest_bars": LATEST_BARS_SQL,
    "revised_bars": REVISED_BARS_SQL,
    "vendor_feed_reconciliation": VENDOR_FEED_RECONCILIATION_SQL,
    "bar_source_coverage": BAR_SOURCE_COVERAGE_SQL,
    "gold_daily_metrics": GOLD_DAILY_METRICS_SQL,
    "gold_daily_returns": GOLD_DAILY_RETURNS_SQL,
    "gold_moving_averages": GOLD_MOVING_AVERAGES_SQL,
    "gold_moving_averages_calendar": GOLD_MOVING_AVERAGES_CALENDAR_SQL,
    "gold_daily_volatility": GOLD_DAILY_VOLATILITY_SQL,
    "gold_volatility_monthly": GOLD_VOLATILITY_MONTHLY_SQL,
    "gold_volatility_weekly": GOLD_VOLATILITY_WEEKLY_SQL,
    "gold_volatility_quarterly": GOLD_VOLATILITY_QUARTERLY_SQL,
    "gold_average_volume_monthly": GOLD_AVERAGE_VOLUME_MONTHLY_SQL,
    "gold_average_volume_weekly": GOLD_AVERAGE_VOLUME_WEEKLY_SQL,
    "gold_comparison_monthly": GOLD_COMPARISON_MONTHLY_SQL,
    "gold_comparison_weekly": GOLD_COMPARISON_WEEKLY_SQL,
    "gold_comparison_yearly": GOLD_COMPARISON_YEARLY_SQL,
    "gold_comparison_pairs": GOLD_COMPARISON_PAIRS_SQL,
    "carry_forward_closes": CARRY_FORWARD_CLOSES_SQL,
    "symbol_history_coverage": SYMBOL_HISTORY_COVERAGE_SQL,
    "watchlist_snapshot": WATCHLIST_SNAPSHOT_SQL,
    "silver_bars_incremental_merge": SILVER_BARS_INCREMENTAL_MERGE_SQL,
    "quarantine_api_bars": QUARANTINE_API_BARS_SQL,
    "expectation_report_api_bars": EXPECTATION_REPORT_API_BARS_SQL,
    "gold_late_correction_refresh": GOLD_LATE_CORRECTION_REFRESH_SQL,
    "api_run_latency": API_RUN_LATENCY_SQL,
    "stale_quotes": STALE_QUOTES_SQL,
    "quote_tick_divergence": QUOTE_TICK_DIVERGENCE_SQL,
    "published_tables": PUBLISHED_TABLES_SQL,
    "bronze_feeds_load": BRONZE_FEEDS_LOAD_SQL,
    "stream_watchlist_board": STREAM_WATCHLIST_BOARD_SQL,
    "layer_reconciliation": LAYER_RECONCILIATION_SQL,
    "raw_field_profile": RAW_FIELD_PROFILE_SQL,
    "gold_drawdowns": GOLD_DRAWDOWNS_SQL,
    "ticks_with_latest_quote": TICKS_WITH_LATEST_QUOTE_SQL,
    "backfill_plan": BACKFILL_PLAN_SQL,
    "bar_lineage": BAR_LINEAGE_SQL,
}
