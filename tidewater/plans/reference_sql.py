"""Reference SQL (DuckDB dialect) for queries whose result SQL can state.

Each constant is a standalone SELECT over the landing-zone tables registered
as views under their own names (``tick_lines``, ``card_lines``, ...). They are
independent restatements of the parsing and validation rules, used by the
tests to check the Spark jobs. Timestamps are compared in UTC.
"""

from __future__ import annotations

# Characters Python's str.strip() removes by default, as text for DuckDB's
# trim(): tab, LF, VT, FF, CR, 0x1C-0x1F, space, 0x85, 0xA0, 0x1680,
# 0x2000-0x200A, 0x2028, 0x2029, 0x202F, 0x205F, 0x3000.
_WS = "".join(
    chr(c)
    for c in [0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x1C, 0x1D, 0x1E, 0x1F, 0x20, 0x85, 0xA0, 0x1680]
    + list(range(0x2000, 0x200B))
    + [0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
)


def _strip(x: str) -> str:
    return f"trim({x}, '{_WS}')"


def _decimal(x: str) -> str:
    s = _strip(x)
    return (
        f"(CASE WHEN regexp_full_match({s}, '[+-]?(?:(?:[0-9]+(?:\\.[0-9]*)?|\\.[0-9]+)(?:[eE][+-]?[0-9]+)?)') "
        f"THEN TRY_CAST({s} AS DOUBLE) "
        f"WHEN lower({s}) IN ('nan', '+nan', '-nan') THEN 'nan'::DOUBLE "
        f"WHEN lower({s}) IN ('inf', '+inf', 'infinity', '+infinity') THEN 'inf'::DOUBLE "
        f"WHEN lower({s}) IN ('-inf', '-infinity') THEN '-inf'::DOUBLE END)"
    )


def _tick_time(x: str) -> str:
    return (
        f"(CASE WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}} [0-9]{{1,2}}:[0-9]{{1,2}}:[0-9]{{1,2}}') "
        f"THEN try_strptime({x}, '%Y-%m-%d %H:%M:%S') END)"
    )


_ISO = "([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[T ]([0-9]{2}:[0-9]{2})(?::([0-9]{2})(?:\\.([0-9]+))?)?)?(Z|[+-][0-9]{2}:[0-9]{2})?"


def _iso_time(x: str) -> str:
    def g(i: int) -> str:
        return f"regexp_extract({x}, '{_ISO}', {i})"

    canonical = (
        f"{g(1)} || ' ' || coalesce(nullif({g(2)}, ''), '00:00') || ':' || coalesce(nullif({g(3)}, ''), '00') "
        f"|| CASE WHEN {g(4)} = '' THEN '' ELSE '.' || left({g(4)}, 6) END "
        f"|| CASE WHEN {g(5)} IN ('', 'Z') THEN '+00:00' ELSE {g(5)} END"
    )
    return (
        f"(CASE WHEN regexp_full_match({x}, '{_ISO}') "
        f"THEN timezone('UTC', TRY_CAST({canonical} AS TIMESTAMPTZ)) END)"
    )


def _card_time(x: str) -> str:
    return (
        f"(CASE WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[ T][0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
        f"THEN try_strptime(replace({x}, 'T', ' '), '%Y-%m-%d %H:%M:%S') END)"
    )


def _luhn_ok(d: str) -> str:
    """Luhn checksum of a digit string d (ASCII digits already checked)."""
    digit = f"CAST(substr({d}, length({d}) - i + 1, 1) AS INTEGER)"
    term = f"CASE WHEN i % 2 = 0 THEN (CASE WHEN 2 * {digit} > 9 THEN 2 * {digit} - 9 ELSE 2 * {digit} END) ELSE {digit} END"
    return f"(list_sum(list_transform(range(1, length({d}) + 1), lambda i: {term})) % 10 = 0)"


def _window_start(ts: str, seconds: int) -> str:
    w = seconds * 1_000_000
    return f"make_timestamp(epoch_us({ts}) - (((epoch_us({ts}) % {w}) + {w}) % {w}))"


_TIMED_TICKS = f"""
timed AS (
  SELECT bucket, object_name, line_no, landed_at, p[1] AS f1, p[2] AS ticker, p[4] AS volume_text,
         {_tick_time('p[1]')} AS ts, {_decimal('p[3]')} AS price
  FROM (SELECT *, string_split(line, ',') AS p FROM tick_lines)
  WHERE len(p) = 4
),
ticks AS (SELECT * FROM timed WHERE ts IS NOT NULL AND price IS NOT NULL)"""

_TOLERANT_TICKS = f"""
tolerant AS (
  SELECT bucket, object_name, line_no, landed_at, {_strip('p[1]')} AS timestamp, {_strip('p[2]')} AS ticker,
         {_decimal('p[3]')} AS price, {_decimal('p[4]')} AS volume
  FROM (SELECT *, string_split(line, ',') AS p FROM tick_lines)
  WHERE len(p) = 4
),
tol AS (SELECT * FROM tolerant WHERE price IS NOT NULL AND volume IS NOT NULL)"""

_TRANSACTIONS = f"""
parsed AS (
  SELECT bucket, object_name, line_no, landed_at,
         p[1] AS transaction_id, p[2] AS user_id, {_decimal('p[3]')} AS amount, p[4] AS currency,
         p[5] AS transaction_type, {_iso_time('p[6]')} AS transaction_time, p[7] AS merchant,
         p[8] AS location, p[9] AS status
  FROM (SELECT *, string_split(line, ',') AS p FROM txn_lines)
  WHERE len(p) >= 9
),
txn AS (SELECT * FROM parsed WHERE amount IS NOT NULL AND transaction_time IS NOT NULL)"""

_LOOKUPS = f"""
lookups AS (
  SELECT list_name, key_value, bool_or(coalesce(lower({_strip('valid')}) = 'true', false)) AS valid
  FROM (
    SELECT 'issuer' AS list_name, issuer_name AS key_value, valid FROM issuer_flags
    UNION ALL
    SELECT 'card_type', card_type, valid FROM card_type_flags
  )
  GROUP BY list_name, key_value
)"""

def _card_route(source: str) -> str:
    """CTEs classifying the non-header lines of ``source`` (a card line table
    or delivered card lines): ``cards`` with the fields and ``routed`` with
    the stage."""
    return f"""{_LOOKUPS},
cards AS (
  SELECT *, len(p) AS n,
         p[1] AS transaction_id, p[2] AS event_timestamp, p[3] AS Card_Number, p[4] AS CVV,
         p[5] AS ExpiryDate, p[6] AS Issued_Date, p[7] AS Credit_Card_Name, p[8] AS First_Name,
         p[9] AS Last_Name, p[10] AS IssuerName, p[11] AS CardType,
         replace(replace({_strip('p[3]')}, ' ', ''), '-', '') AS digits
  FROM (SELECT *, string_split(line, ',') AS p FROM {source})
  WHERE p[1] IS DISTINCT FROM 'transaction_id'
),
routed AS (
  SELECT c.*,
    CASE
      WHEN n <> 11 THEN 'parse'
      WHEN length(Card_Number) = 0 OR length(CVV) = 0 OR length(ExpiryDate) = 0 THEN 'required'
      WHEN NOT EXISTS (SELECT 1 FROM lookups l WHERE l.list_name = 'issuer' AND l.valid AND l.key_value = c.IssuerName) THEN 'issuer'
      WHEN NOT EXISTS (SELECT 1 FROM lookups l WHERE l.list_name = 'card_type' AND l.valid AND l.key_value = c.CardType) THEN 'card_type'
      WHEN NOT regexp_full_match(digits, '[0-9]+') THEN 'card_format'
      WHEN NOT {_luhn_ok('digits')} THEN 'luhn'
      WHEN NOT regexp_full_match(CVV, '[0-9]+') OR TRY_CAST(CVV AS BIGINT) IS NULL
           OR {_card_time('event_timestamp')} IS NULL THEN 'type'
    END AS stage
  FROM cards c
)"""


_CARD_ROUTE = _card_route("card_lines")

_CARD_FIELDS = (
    "transaction_id, event_timestamp, Card_Number, CVV, ExpiryDate, Issued_Date, Credit_Card_Name, "
    "First_Name, Last_Name, IssuerName, CardType"
)

# Mean price per ticker and 60 s window over strictly parsed ticks.
MEAN_PRICE_PER_TICKER_MINUTE = f"""
WITH {_TIMED_TICKS}
SELECT ticker AS Ticker, {_window_start('ts', 60)} AS window_start,
       {_window_start('ts', 60)} + INTERVAL 60 SECOND AS window_end,
       avg(price) AS Avg_Price, count(*) AS ticks
FROM ticks GROUP BY ALL
"""

# Ticker and mean price per 60 s window, window dropped.
MEAN_PRICE_PAIRS = f"""
WITH {_TIMED_TICKS}
SELECT ticker AS Ticker, avg(price) AS Avg_Price
FROM ticks GROUP BY ticker, {_window_start('ts', 60)}
"""

# All-time price total per ticker over leniently parsed ticks.
PRICE_TOTAL_PER_TICKER = f"""
WITH {_TOLERANT_TICKS}
SELECT ticker AS Ticker, round(sum(price), 4) AS Total_Price, count(*) AS ticks
FROM tol GROUP BY ticker
"""

# Leniently parsed ticks.
TOLERANT_TICKS = f"""
WITH {_TOLERANT_TICKS}
SELECT bucket, object_name, line_no, timestamp, ticker, price, volume FROM tol
"""

# Strictly parsed ticks.
TIMED_TICKS = f"""
WITH {_TIMED_TICKS}
SELECT bucket, object_name, line_no, ts, ticker, price FROM ticks
"""

# Ticks with their 60 s window.
TICK_WINDOWS = f"""
WITH {_TIMED_TICKS}
SELECT bucket, object_name, line_no, ticker, ts, {_window_start('ts', 60)} AS window_start,
       {_window_start('ts', 60)} + INTERVAL 60 SECOND AS window_end
FROM ticks
"""

# Open/high/low/close bars per ticker and 60 s window.
PRICE_BARS_PER_MINUTE = f"""
WITH {_TIMED_TICKS}
SELECT ticker AS Ticker, {_window_start('ts', 60)} AS window_start,
       {_window_start('ts', 60)} + INTERVAL 60 SECOND AS window_end,
       arg_min(price, (ts, landed_at, bucket, object_name, line_no)) AS open_price,
       max(price) AS high_price, min(price) AS low_price,
       arg_max(price, (ts, landed_at, bucket, object_name, line_no)) AS close_price,
       sum({_decimal('volume_text')}) AS volume, count(*) AS ticks
FROM ticks GROUP BY ALL
"""

# Price dispersion per ticker and 60 s window with two or more ticks.
PRICE_DISPERSION_PER_MINUTE = f"""
WITH {_TIMED_TICKS}
SELECT ticker AS Ticker, {_window_start('ts', 60)} AS window_start,
       {_window_start('ts', 60)} + INTERVAL 60 SECOND AS window_end,
       count(*) AS ticks, avg(price) AS mean_price, stddev_pop(price) AS stddev_price,
       CASE WHEN min(price) <> 0 THEN (max(price) - min(price)) / min(price) * 100 END AS range_pct
FROM ticks GROUP BY ALL HAVING count(*) >= 2
"""

# Latest event time and last price per ticker.
LAST_PRICE_PER_TICKER = f"""
WITH {_TIMED_TICKS}
SELECT ticker AS Ticker, max(ts) AS last_ts,
       arg_max(price, (ts, landed_at, bucket, object_name, line_no)) AS price, count(*) AS ticks
FROM ticks GROUP BY ticker
"""

# Back-dated and future-dated ticks per tick file (threshold one hour).
LATE_TICKS_PER_FILE = f"""
WITH {_TIMED_TICKS}, lagged AS (
  SELECT *, (epoch_us(timezone('UTC', landed_at)) - epoch_us(ts)) / 1e6 AS lag FROM ticks
)
SELECT bucket, object_name, timezone('UTC', max(landed_at)) AS landed_at, count(*) AS ticks,
       count(*) FILTER (WHERE lag > 3600) AS late, count(*) FILTER (WHERE lag < 0) AS future,
       max(lag) AS max_lag_s
FROM lagged GROUP BY bucket, object_name
"""

# Daily volume and VWAP per ticker over tolerant ticks with a valid time.
DAILY_VOLUME_PER_TICKER = f"""
WITH {_TOLERANT_TICKS}, dated AS (SELECT *, {_tick_time('timestamp')} AS ts FROM tol)
SELECT ticker AS Ticker, CAST(ts AS DATE) AS day, count(*) AS ticks, sum(volume) AS volume,
       CASE WHEN sum(volume) <> 0 THEN sum(price * volume) / sum(volume) END AS vwap
FROM dated WHERE ts IS NOT NULL GROUP BY ALL
"""

# Distinct tick records with their first arrival and copies.
DISTINCT_TICK_RECORDS = f"""
WITH {_TOLERANT_TICKS}
SELECT timestamp, ticker, price + 0.0 AS price, volume + 0.0 AS volume,
       timezone('UTC', min(landed_at)) AS first_arrival, count(*) AS copies
FROM tol GROUP BY timestamp, ticker, price + 0.0, volume + 0.0
"""

# Expiring deduplication (60 s) of tolerant ticks, arrival = landing time:
# a walk along "next arrival at least 60 s later" pointers from the first.
ADMITTED_TICKS = f"""
WITH RECURSIVE {_TOLERANT_TICKS},
arr AS (
  SELECT DISTINCT timestamp, ticker, price + 0.0 AS price, volume + 0.0 AS volume,
         epoch_us(timezone('UTC', landed_at)) AS t
  FROM tol
),
nxt AS (
  SELECT a.*, (SELECT min(b.t) FROM arr b
               WHERE b.timestamp = a.timestamp AND b.ticker = a.ticker
                 AND b.price IS NOT DISTINCT FROM a.price AND b.volume IS NOT DISTINCT FROM a.volume
                 AND b.t >= a.t + 60000000) AS next_t
  FROM arr a
),
walk AS (
  SELECT timestamp, ticker, price, volume, min(t) AS t FROM arr GROUP BY ALL
  UNION ALL
  SELECT n.timestamp, n.ticker, n.price, n.volume, n.next_t
  FROM walk w JOIN nxt n
    ON n.timestamp = w.timestamp AND n.ticker = w.ticker AND n.price IS NOT DISTINCT FROM w.price
   AND n.volume IS NOT DISTINCT FROM w.volume AND n.t = w.t
  WHERE n.next_t IS NOT NULL
)
SELECT timestamp, ticker, price, volume, make_timestamp(t) AS arrival FROM walk
"""

# Typed transactions from transaction lines.
TYPED_TRANSACTIONS = f"""
WITH {_TRANSACTIONS}
SELECT bucket, object_name, line_no, transaction_id, user_id, amount, currency, transaction_type,
       transaction_time, merchant, location, status
FROM txn
"""

# Daily counts, amounts and users per currency and status.
DAILY_TRANSACTION_TOTALS = f"""
WITH {_TRANSACTIONS}
SELECT CAST(transaction_time AS DATE) AS day, currency, status, count(*) AS transactions,
       sum(amount) AS amount_total, count(DISTINCT user_id) AS users
FROM txn GROUP BY ALL
"""

# Current version per transaction id in landing order.
CURRENT_TRANSACTIONS = f"""
WITH {_TRANSACTIONS}
SELECT transaction_id,
       arg_max(user_id, (landed_at, bucket, object_name, line_no)) AS user_id,
       arg_max(amount, (landed_at, bucket, object_name, line_no)) AS amount,
       arg_max(currency, (landed_at, bucket, object_name, line_no)) AS currency,
       arg_max(transaction_type, (landed_at, bucket, object_name, line_no)) AS transaction_type,
       arg_max(transaction_time, (landed_at, bucket, object_name, line_no)) AS transaction_time,
       arg_max(merchant, (landed_at, bucket, object_name, line_no)) AS merchant,
       arg_max(location, (landed_at, bucket, object_name, line_no)) AS location,
       arg_max(status, (landed_at, bucket, object_name, line_no)) AS status,
       timezone('UTC', max(landed_at)) AS landed_at, count(*) AS versions
FROM txn GROUP BY transaction_id
"""

# Successful spend per user, merchant and currency on current records.
SUCCESSFUL_SPEND_PER_USER_MERCHANT = f"""
WITH cur AS ({CURRENT_TRANSACTIONS})
SELECT user_id, merchant, currency, count(*) AS transactions, sum(amount) AS amount_total,
       min(transaction_time) AS first_time, max(transaction_time) AS last_time
FROM cur WHERE status = 'SUCCESS' GROUP BY ALL
"""

# Transaction ids occurring more than once.
REPEATED_TRANSACTION_IDS = f"""
WITH {_TRANSACTIONS}
SELECT transaction_id, count(*) AS row_count, count(DISTINCT (bucket, object_name)) AS objects,
       list_sort(list_distinct(list(status))) AS statuses,
       count(*) - count(DISTINCT (transaction_id, user_id, amount, currency, transaction_type,
                                  transaction_time, merchant, location, status)) AS exact_repeats
FROM txn GROUP BY transaction_id HAVING count(*) > 1
"""

# Allow-lists as unique keys with a boolean flag.
ALLOW_LIST_KEYS = f"""
WITH {_LOOKUPS}
SELECT list_name, key_value, valid FROM lookups
"""

# Validation stage of every non-header card line.
CARD_LINE_STAGES = f"""
WITH {_CARD_ROUTE}
SELECT bucket, object_name, line_no, stage FROM routed
"""

# Card lines per landing day and outcome.
CARD_LINES_PER_DAY_AND_STAGE = f"""
WITH {_CARD_ROUTE}
SELECT CAST(timezone('UTC', landed_at) AS DATE) AS day, coalesce(stage, 'accepted') AS stage, count(*) AS lines
FROM routed GROUP BY ALL
"""

# Rejected card lines with their text and stage.
REJECTED_CARD_LINES = f"""
WITH {_CARD_ROUTE}
SELECT bucket, object_name, line_no, line, stage FROM routed WHERE stage IS NOT NULL
"""

# Per issuer: lines, accepted and failures per stage (parse failures excluded).
ISSUER_STAGE_COUNTS = f"""
WITH {_CARD_ROUTE}
SELECT IssuerName, count(*) AS lines, count(*) FILTER (WHERE stage IS NULL) AS accepted,
       count(*) FILTER (WHERE stage = 'required') AS required,
       count(*) FILTER (WHERE stage = 'issuer') AS issuer,
       count(*) FILTER (WHERE stage = 'card_type') AS card_type,
       count(*) FILTER (WHERE stage = 'card_format') AS card_format,
       count(*) FILTER (WHERE stage = 'luhn') AS luhn,
       count(*) FILTER (WHERE stage = 'type') AS type
FROM routed WHERE stage IS DISTINCT FROM 'parse' GROUP BY IssuerName
"""

# Card rows of exactly eleven fields.
ELEVEN_FIELD_CARD_ROWS = f"""
WITH {_CARD_ROUTE}
SELECT bucket, object_name, line_no, transaction_id, event_timestamp, Card_Number, CVV, ExpiryDate,
       Issued_Date, Credit_Card_Name, First_Name, Last_Name, IssuerName, CardType
FROM cards WHERE n = 11
"""

# Distinct card number texts with digits and status.
CARD_NUMBER_STATUS = f"""
WITH {_CARD_ROUTE}
SELECT DISTINCT Card_Number, digits,
       CASE WHEN NOT regexp_full_match(digits, '[0-9]+') THEN 'card_format'
            WHEN NOT {_luhn_ok('digits')} THEN 'luhn' ELSE 'valid' END AS status
FROM cards WHERE n = 11
"""

_NOTICES = """
decoded AS (
  SELECT notice_id, publish_time, topic, txt,
         CASE WHEN txt IS NOT NULL AND json_valid(txt) THEN txt END AS doc
  FROM (SELECT notice_id, publish_time, topic, try(decode(payload)) AS txt
        FROM (SELECT notice_id, arg_min(publish_time, (publish_time, payload)) AS publish_time,
                     arg_min(topic, (publish_time, payload)) AS topic,
                     arg_min(payload, (publish_time, payload)) AS payload
              FROM bucket_notices GROUP BY notice_id))
),
located AS (
  SELECT notice_id, publish_time, topic,
         CASE WHEN json_type(doc) = 'OBJECT' AND json_type(doc, '$.bucket') = 'VARCHAR'
              THEN json_extract_string(doc, '$.bucket') END AS bucket,
         CASE WHEN json_type(doc) = 'OBJECT' AND json_type(doc, '$.name') = 'VARCHAR'
              THEN json_extract_string(doc, '$.name') END AS name
  FROM decoded
),
usable AS (SELECT * FROM located WHERE length(bucket) > 0 AND length(name) > 0)"""

# Usable notices with the path of the object each names.
NOTICE_PATHS = f"""
WITH {_NOTICES}
SELECT notice_id, timezone('UTC', publish_time) AS publish_time, topic, bucket, name,
       'gs://' || bucket || '/' || name AS path
FROM usable
"""

# Stand-in ticks from events: mean price per ticker and 60 s / 3600 s window.
EVENT_MEAN_PRICE_PER_MINUTE = f"""
WITH ticks AS (SELECT date_trunc('second', ts) AS ts, event_type AS ticker, value AS price FROM events)
SELECT ticker AS Ticker, {_window_start('ts', 60)} AS window_start,
       {_window_start('ts', 60)} + INTERVAL 60 SECOND AS window_end, avg(price) AS Avg_Price, count(*) AS ticks
FROM ticks GROUP BY ALL
"""

EVENT_MEAN_PRICE_PER_HOUR = f"""
WITH ticks AS (SELECT date_trunc('second', ts) AS ts, event_type AS ticker, value AS price FROM events)
SELECT ticker AS Ticker, {_window_start('ts', 3600)} AS window_start,
       {_window_start('ts', 3600)} + INTERVAL 3600 SECOND AS window_end, avg(price) AS Avg_Price, count(*) AS ticks
FROM ticks GROUP BY ALL
"""

# Stand-in repeated arrivals from events under the 60 s expiring deduplication.
EVENT_ADMITTED_ARRIVALS = """
WITH RECURSIVE arr AS (
  SELECT event_id, 0 AS offset_s FROM events
  UNION ALL SELECT event_id, 30 FROM events WHERE event_id % 10 = 0
  UNION ALL SELECT event_id, 70 FROM events WHERE event_id % 20 = 0
  UNION ALL SELECT event_id, 100 FROM events WHERE event_id % 40 = 0
),
d AS (SELECT DISTINCT event_id, offset_s FROM arr),
walk AS (
  SELECT event_id, min(offset_s) AS offset_s FROM d GROUP BY event_id
  UNION ALL
  SELECT w.event_id, (SELECT min(d.offset_s) FROM d WHERE d.event_id = w.event_id AND d.offset_s >= w.offset_s + 60)
  FROM walk w
  WHERE (SELECT min(d.offset_s) FROM d WHERE d.event_id = w.event_id AND d.offset_s >= w.offset_s + 60) IS NOT NULL
)
SELECT event_id, CAST(offset_s AS BIGINT) AS offset_s FROM walk
"""

# Stand-in card lines from orders through the validation stages; a missing
# value is an empty field.
ORDER_CARD_STAGES = f"""
WITH cards AS (
  SELECT o_orderkey, '4' || lpad(CAST(o_orderkey AS VARCHAR), 15, '0') AS Card_Number,
         CASE WHEN o_orderkey % 97 = 0 THEN ''
              ELSE coalesce(lpad(CAST(o_custkey % 1000 AS VARCHAR), 3, '0'), '') END AS CVV,
         coalesce(strftime(o_orderdate, '%Y-%m-%d %H:%M:%S'), '') AS event_timestamp,
         coalesce(o_orderpriority, '') AS IssuerName, coalesce(o_orderstatus, '') AS CardType
  FROM orders
)
SELECT o_orderkey, Card_Number,
  CASE
    WHEN length(CVV) = 0 THEN 'required'
    WHEN IssuerName NOT IN ('1-URGENT', '2-HIGH', '3-MEDIUM') THEN 'issuer'
    WHEN CardType NOT IN ('F', 'O') THEN 'card_type'
    WHEN NOT {_luhn_ok('Card_Number')} THEN 'luhn'
    WHEN {_card_time('event_timestamp')} IS NULL THEN 'type'
  END AS stage
FROM cards
"""

# Stand-in transaction lines from events through the ingest rules; a missing
# value is an empty field, so a row without value or time is rejected.
EVENT_TRANSACTIONS = """
SELECT CAST(event_id AS VARCHAR) AS transaction_id, coalesce(CAST(user_id AS VARCHAR), '') AS user_id,
       value AS amount, coalesce(event_type, '') AS transaction_type, ts AS transaction_time
FROM events
WHERE event_id % 13 <> 0 AND event_id % 17 <> 0 AND value IS NOT NULL AND ts IS NOT NULL
"""

# Stand-in notices from events through the notice rules: per event_id the
# earliest copy counts.
EVENT_NOTICE_PATHS = """
WITH first AS (
  SELECT event_id,
         arg_min_null(event_type, (coalesce(ts, TIMESTAMP '0001-01-01'), '{"bucket":"' || coalesce(event_type, '') || '"'))
           AS event_type
  FROM events GROUP BY event_id
)
SELECT event_id AS notice_id, 'gs://' || event_type || '/' || CAST(event_id AS VARCHAR) || '.csv' AS path
FROM first WHERE event_id % 7 <> 0 AND event_id % 11 <> 0 AND length(event_type) > 0
"""


def _decoded_notices(source: str) -> str:
    """CTE ``located``: every row of ``source`` with its decoded bucket and
    name (null when the payload is not usable)."""
    return f"""
located AS (
  SELECT notice_id, publish_time, topic,
         CASE WHEN json_type(doc) = 'OBJECT' AND json_type(doc, '$.bucket') = 'VARCHAR'
              THEN json_extract_string(doc, '$.bucket') END AS raw_bucket,
         CASE WHEN json_type(doc) = 'OBJECT' AND json_type(doc, '$.name') = 'VARCHAR'
              THEN json_extract_string(doc, '$.name') END AS raw_name
  FROM (SELECT *, CASE WHEN txt IS NOT NULL AND json_valid(txt) THEN txt END AS doc
        FROM (SELECT *, try(decode(payload)) AS txt FROM {source}))
),
rows_decoded AS (
  SELECT notice_id, publish_time, topic,
         CASE WHEN length(raw_bucket) > 0 AND length(raw_name) > 0 THEN raw_bucket END AS bucket,
         CASE WHEN length(raw_bucket) > 0 AND length(raw_name) > 0 THEN raw_name END AS name
  FROM located
)"""


_ALL_LINES = """
all_lines AS (
  SELECT 'transactions' AS topic, bucket, object_name, line_no, line, landed_at FROM txn_lines
  UNION ALL SELECT 'ticks', bucket, object_name, line_no, line, landed_at FROM tick_lines
  UNION ALL SELECT 'cards', bucket, object_name, line_no, line, landed_at FROM card_lines
)"""

# Lines of every object a usable notice names, once per notice.
NOTIFIED_LINES = f"""
WITH {_NOTICES}, {_ALL_LINES}
SELECT u.notice_id, u.topic, l.bucket, l.object_name, l.line_no, l.line, timezone('UTC', u.publish_time) AS arrival
FROM usable u JOIN all_lines l ON l.topic = u.topic AND l.bucket = u.bucket AND l.object_name = u.name
"""

# Non-header lines of the three line tables.
NON_HEADER_LINES = """
SELECT 'txn_lines' AS source, bucket, object_name, line_no, line FROM txn_lines
WHERE split_part(line, ',', 1) <> 'transaction_id'
UNION ALL
SELECT 'tick_lines', bucket, object_name, line_no, line FROM tick_lines WHERE split_part(line, ',', 1) <> 'timestamp'
UNION ALL
SELECT 'card_lines', bucket, object_name, line_no, line FROM card_lines WHERE split_part(line, ',', 1) <> 'transaction_id'
"""

# Non-header lines each ingest rule rejects.
REJECTED_INGEST_LINES = f"""
WITH {_TRANSACTIONS}, {_TOLERANT_TICKS}, {_TIMED_TICKS}
SELECT 'transactions' AS rule, bucket, object_name, line_no, line FROM txn_lines t
WHERE split_part(line, ',', 1) <> 'transaction_id'
  AND NOT EXISTS (SELECT 1 FROM txn a WHERE a.bucket = t.bucket AND a.object_name = t.object_name AND a.line_no = t.line_no)
UNION ALL
SELECT 'ticks_tolerant', bucket, object_name, line_no, line FROM tick_lines t
WHERE split_part(line, ',', 1) <> 'timestamp'
  AND NOT EXISTS (SELECT 1 FROM tol a WHERE a.bucket = t.bucket AND a.object_name = t.object_name AND a.line_no = t.line_no)
UNION ALL
SELECT 'ticks_timed', bucket, object_name, line_no, line FROM tick_lines t
WHERE split_part(line, ',', 1) <> 'timestamp'
  AND NOT EXISTS (SELECT 1 FROM ticks a WHERE a.bucket = t.bucket AND a.object_name = t.object_name AND a.line_no = t.line_no)
"""

# Strict ticks with event time, arrival and lateness in seconds.
TICK_EVENT_TIMES = f"""
WITH {_TIMED_TICKS}
SELECT bucket, object_name, line_no, ticker, price, ts AS event_time, timezone('UTC', landed_at) AS arrival,
       (epoch_us(timezone('UTC', landed_at)) - epoch_us(ts)) / 1e6 AS lateness_s
FROM ticks
"""

# Card rows of eleven fields with card number, CVV and expiry present.
CARD_ROWS_WITH_REQUIRED_FIELDS = f"""
WITH {_CARD_ROUTE}
SELECT bucket, object_name, line_no, {_CARD_FIELDS} FROM cards
WHERE n = 11 AND length(Card_Number) > 0 AND length(CVV) > 0 AND length(ExpiryDate) > 0
"""

# Card rows of eleven fields with an allowed issuer.
CARD_ROWS_WITH_ALLOWED_ISSUER = f"""
WITH {_CARD_ROUTE}
SELECT bucket, object_name, line_no, {_CARD_FIELDS} FROM cards c
WHERE n = 11 AND EXISTS (SELECT 1 FROM lookups l WHERE l.list_name = 'issuer' AND l.valid AND l.key_value = c.IssuerName)
"""

# Card rows of eleven fields with an allowed issuer and card type.
CARD_ROWS_WITH_ALLOWED_ISSUER_AND_TYPE = f"""
WITH {_CARD_ROUTE}
SELECT bucket, object_name, line_no, {_CARD_FIELDS} FROM cards c
WHERE n = 11 AND EXISTS (SELECT 1 FROM lookups l WHERE l.list_name = 'issuer' AND l.valid AND l.key_value = c.IssuerName)
  AND EXISTS (SELECT 1 FROM lookups l WHERE l.list_name = 'card_type' AND l.valid AND l.key_value = c.CardType)
"""

# Accepted card lines with typed time and CVV.
ACCEPTED_CARD_LINES = f"""
WITH {_CARD_ROUTE}
SELECT bucket, object_name, line_no, transaction_id, {_card_time('event_timestamp')} AS event_timestamp,
       Card_Number, CAST(CVV AS BIGINT) AS CVV, ExpiryDate, Issued_Date, Credit_Card_Name, First_Name, Last_Name,
       IssuerName, CardType, true AS is_luhn_valid
FROM routed WHERE stage IS NULL
"""

# Every non-header card line with its fields by position and stage.
CARD_LINE_FIELDS_AND_STAGES = f"""
WITH {_CARD_ROUTE}
SELECT bucket, object_name, line_no, {_CARD_FIELDS}, stage FROM routed
"""

# Every delivered non-header card line with its fields and stage.
DELIVERED_CARD_STAGES = f"""
WITH {_NOTICES},
delivered AS (
  SELECT u.notice_id, l.line_no, l.line FROM usable u
  JOIN card_lines l ON u.topic = 'cards' AND l.bucket = u.bucket AND l.object_name = u.name
),
{_card_route("delivered")}
SELECT notice_id, line_no, {_CARD_FIELDS}, stage FROM routed
"""

# Cards seen with more than one holder name.
CARDS_WITH_SEVERAL_HOLDERS = f"""
WITH {_CARD_ROUTE}
SELECT digits AS card, list_sort(list_distinct(list(First_Name || ' ' || Last_Name))) AS names, count(*) AS lines
FROM cards WHERE n = 11 AND length(digits) > 0
GROUP BY digits HAVING count(DISTINCT (First_Name, Last_Name)) > 1
"""

# Accepted rows and distinct cards per event day, issuer and card type.
ACCEPTED_CARDS_PER_DAY = f"""
WITH {_CARD_ROUTE}
SELECT CAST({_card_time('event_timestamp')} AS DATE) AS day, IssuerName, CardType,
       count(*) AS accepted, count(DISTINCT digits) AS cards
FROM routed WHERE stage IS NULL GROUP BY ALL
"""

# Accepted uses of a card with at least 5 uses in the closed 10 minutes before.
FREQUENT_CARD_USES = f"""
WITH {_CARD_ROUTE},
acc AS (
  SELECT bucket, object_name, line_no, digits AS card, transaction_id,
         {_card_time('event_timestamp')} AS event_timestamp
  FROM routed WHERE stage IS NULL
),
counted AS (
  SELECT *, count(*) OVER (PARTITION BY card ORDER BY epoch_us(event_timestamp)
                           RANGE BETWEEN 600000000 PRECEDING AND CURRENT ROW) AS count_in_span
  FROM acc
)
SELECT bucket, object_name, line_no, card, transaction_id, event_timestamp, count_in_span
FROM counted WHERE count_in_span >= 5
"""

# Objects against notices: missing, unannounced, repeated or ok.
OBJECTS_AGAINST_NOTICES = f"""
WITH {_NOTICES}, {_ALL_LINES},
objects AS (SELECT topic AS kind, bucket, object_name, count(*) AS lines FROM all_lines GROUP BY ALL),
announced AS (
  SELECT topic AS kind, bucket, name AS object_name, count(DISTINCT notice_id) AS notices
  FROM usable WHERE topic IN ('transactions', 'ticks', 'cards') GROUP BY ALL
)
SELECT coalesce(o.kind, a.kind) AS kind, coalesce(o.bucket, a.bucket) AS bucket,
       coalesce(o.object_name, a.object_name) AS object_name,
       coalesce(a.notices, 0) AS notices, coalesce(o.lines, 0) AS lines,
       CASE WHEN coalesce(o.lines, 0) = 0 THEN 'missing'
            WHEN coalesce(a.notices, 0) = 0 THEN 'unannounced'
            WHEN a.notices > 1 THEN 'repeated' ELSE 'ok' END AS status
FROM objects o FULL OUTER JOIN announced a
  ON o.kind = a.kind AND o.bucket = a.bucket AND o.object_name = a.object_name
"""

# Notices per topic and publish day: messages, redeliveries, unusable, objects.
NOTICE_FEED_PER_DAY = f"""
WITH {_decoded_notices("bucket_notices")},
per_id AS (
  SELECT topic, CAST(timezone('UTC', publish_time) AS DATE) AS day, notice_id, count(*) AS copies,
         min(bucket) AS bucket, min(name) AS name
  FROM rows_decoded GROUP BY ALL
),
per_object AS (
  SELECT topic, day, count(*) AS objects, count(*) FILTER (WHERE ids > 1) AS repeated_objects
  FROM (SELECT topic, day, bucket, name, count(*) AS ids FROM per_id WHERE bucket IS NOT NULL GROUP BY ALL)
  GROUP BY ALL
)
SELECT p.topic, p.day, sum(copies) AS messages, count(*) AS distinct_ids, sum(copies) - count(*) AS redelivered,
       count(*) FILTER (WHERE bucket IS NULL) AS unusable,
       coalesce(any_value(o.objects), 0) AS objects, coalesce(any_value(o.repeated_objects), 0) AS repeated_objects
FROM per_id p LEFT JOIN per_object o ON o.topic = p.topic AND o.day = p.day
GROUP BY p.topic, p.day
"""

# Typed transactions with their UTC day.
TRANSACTIONS_BY_DAY = f"""
WITH {_TRANSACTIONS}
SELECT transaction_id, user_id, amount, currency, transaction_type, transaction_time, merchant, location, status,
       CAST(transaction_time AS DATE) AS txn_day
FROM txn
"""

# Typed transactions of 2024-05-06 to 2024-05-12.
TRANSACTIONS_OF_FIRST_WEEK = f"""
WITH {_TRANSACTIONS}
SELECT transaction_id, user_id, amount, currency, transaction_type, transaction_time, merchant, location, status,
       CAST(transaction_time AS DATE) AS txn_day
FROM txn WHERE CAST(transaction_time AS DATE) BETWEEN DATE '2024-05-06' AND DATE '2024-05-12'
"""

# Typed transactions of every line a usable transactions notice delivers.
DELIVERED_TRANSACTIONS = f"""
WITH {_NOTICES},
delivered AS (
  SELECT l.* FROM usable u
  JOIN txn_lines l ON u.topic = 'transactions' AND l.bucket = u.bucket AND l.object_name = u.name
),
parsed AS (
  SELECT p[1] AS transaction_id, p[2] AS user_id, {_decimal('p[3]')} AS amount, p[4] AS currency,
         p[5] AS transaction_type, {_iso_time('p[6]')} AS transaction_time, p[7] AS merchant,
         p[8] AS location, p[9] AS status
  FROM (SELECT *, string_split(line, ',') AS p FROM delivered) WHERE len(p) >= 9
)
SELECT *, CAST(transaction_time AS DATE) AS txn_day FROM parsed
WHERE amount IS NOT NULL AND transaction_time IS NOT NULL
"""

# Transactions and amount per user, day and currency.
SPEND_PER_USER_DAY = f"""
WITH {_TRANSACTIONS}
SELECT user_id, CAST(transaction_time AS DATE) AS day, currency, count(*) AS transactions, sum(amount) AS amount_total
FROM txn GROUP BY ALL
"""

# Consecutive successful transactions of a user in different places within an hour.
LOCATION_JUMPS = f"""
WITH cur AS ({CURRENT_TRANSACTIONS}),
ordered AS (
  SELECT user_id, transaction_id, location, transaction_time,
         lag(transaction_id) OVER w AS from_transaction_id, lag(location) OVER w AS from_location,
         lag(transaction_time) OVER w AS from_time
  FROM cur WHERE status = 'SUCCESS'
  WINDOW w AS (PARTITION BY user_id ORDER BY transaction_time, transaction_id)
)
SELECT user_id, from_transaction_id, transaction_id AS to_transaction_id, from_location, location AS to_location,
       from_time, transaction_time AS to_time, (epoch_us(transaction_time) - epoch_us(from_time)) / 1e6 AS gap_s
FROM ordered
WHERE from_transaction_id IS NOT NULL AND location <> from_location
  AND epoch_us(transaction_time) - epoch_us(from_time) <= 3600000000
"""

# Per ticker over all strict ticks: ticks, objects, first and last event.
TICKER_TOTAL_STATE = f"""
WITH {_TIMED_TICKS}
SELECT ticker AS Ticker, count(*) AS ticks, count(DISTINCT (bucket, object_name)) AS objects,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM ticks GROUP BY ticker
"""

# Landed objects of the three line tables.
LANDED_OBJECTS = f"""
WITH {_ALL_LINES}
SELECT topic AS kind, bucket, object_name, timezone('UTC', max(landed_at)) AS landed_at, count(*) AS line_count
FROM all_lines GROUP BY ALL
"""

_TICK_BATCHES = """
objs AS (SELECT bucket, object_name, max(landed_at) AS landed_at FROM tick_lines GROUP BY ALL),
batches AS (
  SELECT bucket, object_name, row_number() OVER (ORDER BY landed_at, bucket, object_name) - 1 AS batch_id FROM objs
)"""

# Lenient ticks with the landing-order number of their object.
TICKS_WITH_BATCH_IDS = f"""
WITH {_TOLERANT_TICKS}, {_TICK_BATCHES}
SELECT b.batch_id, t.timestamp, t.ticker, t.price, t.volume FROM tol t JOIN batches b USING (bucket, object_name)
"""

# Cumulative window means per batch that touches the window.
CUMULATIVE_WINDOW_MEANS = f"""
WITH {_TIMED_TICKS}, {_TICK_BATCHES},
per_batch AS (
  SELECT b.batch_id, t.ticker, {_window_start('t.ts', 60)} AS window_start, sum(t.price) AS s, count(*) AS n
  FROM ticks t JOIN batches b USING (bucket, object_name) GROUP BY ALL
)
SELECT batch_id, ticker AS Ticker, window_start, window_start + INTERVAL 60 SECOND AS window_end,
       sum(s) OVER w / sum(n) OVER w AS Avg_Price
FROM per_batch
WINDOW w AS (PARTITION BY ticker, window_start ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

# All-time totals per ticker after every batch that touches the ticker.
CUMULATIVE_TICKER_TOTALS = f"""
WITH {_TOLERANT_TICKS}, {_TICK_BATCHES},
per_batch AS (
  SELECT b.batch_id, t.ticker, sum(t.price) AS s FROM tol t JOIN batches b USING (bucket, object_name) GROUP BY ALL
)
SELECT batch_id, ticker AS Ticker,
       round(sum(s) OVER (PARTITION BY ticker ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 4)
         AS Total_Price
FROM per_batch
"""

_PRIOR_MAX = """
batch_max AS (
  SELECT b.batch_id, b.bucket, b.object_name, max(t.ts) AS mx
  FROM batches b LEFT JOIN ticks t USING (bucket, object_name) GROUP BY ALL
),
prior AS (
  SELECT bucket, object_name, batch_id,
         max(mx) OVER (ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
  FROM batch_max
),
placed AS (
  SELECT t.*, p.batch_id, p.prior_max, """ + _window_start("t.ts", 60) + """ AS window_start
  FROM ticks t JOIN prior p USING (bucket, object_name)
)"""

# Window means with the count of ticks arriving after their window had passed.
LATE_WINDOW_MEANS = f"""
WITH {_TIMED_TICKS}, {_TICK_BATCHES}, {_PRIOR_MAX}
SELECT ticker AS Ticker, window_start, window_start + INTERVAL 60 SECOND AS window_end, avg(price) AS Avg_Price,
       count(*) FILTER (WHERE window_start + INTERVAL 60 SECOND <= prior_max) AS late_ticks,
       max(batch_id) AS last_batch
FROM placed GROUP BY ALL
"""

# Window means under a 10 minute watermark.
WATERMARKED_WINDOW_MEANS = f"""
WITH {_TIMED_TICKS}, {_TICK_BATCHES}, {_PRIOR_MAX},
kept AS (
  SELECT *, (prior_max IS NULL OR window_start + INTERVAL 60 SECOND > prior_max - INTERVAL 600 SECOND) AS k
  FROM placed
)
SELECT ticker AS Ticker, window_start, window_start + INTERVAL 60 SECOND AS window_end,
       avg(price) FILTER (WHERE k) AS Avg_Price, count(*) FILTER (WHERE k) AS kept,
       count(*) FILTER (WHERE NOT k) AS dropped
FROM kept GROUP BY ALL
"""

# Window means over admitted ticks with a valid tick time.
ADMITTED_WINDOW_MEANS = f"""
WITH admitted AS ({ADMITTED_TICKS}),
timed AS (SELECT *, {_tick_time('timestamp')} AS ts FROM admitted)
SELECT ticker AS Ticker, {_window_start('ts', 60)} AS window_start,
       {_window_start('ts', 60)} + INTERVAL 60 SECOND AS window_end, avg(price) AS Avg_Price, count(*) AS ticks
FROM timed WHERE ts IS NOT NULL GROUP BY ALL
"""

# Status changes between consecutive versions of each transaction id.
STATUS_TRANSITIONS = f"""
WITH {_TRANSACTIONS},
v AS (
  SELECT *, lag(status) OVER (PARTITION BY transaction_id ORDER BY landed_at, bucket, object_name, line_no)
              AS from_status
  FROM txn
)
SELECT CAST(timezone('UTC', landed_at) AS DATE) AS day, currency, from_status, status AS to_status,
       count(*) AS transitions
FROM v WHERE from_status IS NOT NULL AND from_status <> status GROUP BY ALL
"""

# Files sharing records with an earlier file of their kind, by comparing every two files.
RESENT_FILES = f"""
WITH {_TRANSACTIONS}, {_TOLERANT_TICKS}, {_CARD_ROUTE},
rec AS (
  SELECT DISTINCT 'transactions' AS kind, bucket, object_name, landed_at,
         CAST(ROW(transaction_id, user_id, amount, currency, transaction_type, transaction_time, merchant,
                  location, status) AS VARCHAR) AS record FROM txn
  UNION ALL
  SELECT DISTINCT 'ticks', bucket, object_name, landed_at,
         CAST(ROW(timestamp, ticker, price, volume) AS VARCHAR) FROM tol
  UNION ALL
  SELECT DISTINCT 'cards', c.bucket, c.object_name, l.landed_at,
         CAST(ROW(transaction_id, event_timestamp, Card_Number, CVV, ExpiryDate, Issued_Date, Credit_Card_Name,
                  First_Name, Last_Name, IssuerName, CardType) AS VARCHAR)
  FROM cards c JOIN (SELECT DISTINCT bucket, object_name, landed_at FROM card_lines) l USING (bucket, object_name)
  WHERE n = 11),
links AS (
  SELECT a.kind, a.bucket, a.object_name, a.record, b.landed_at, b.bucket AS ob, b.object_name AS oo
  FROM rec a JOIN rec b ON a.kind = b.kind AND a.record = b.record
   AND (b.landed_at, b.bucket, b.object_name) < (a.landed_at, a.bucket, a.object_name)),
best AS (
  SELECT kind, bucket, object_name, ob, oo, count(*) AS shared,
         row_number() OVER (PARTITION BY kind, bucket, object_name
                            ORDER BY count(*) DESC, landed_at, ob, oo) AS place
  FROM links GROUP BY kind, bucket, object_name, landed_at, ob, oo)
SELECT kind, bucket, object_name, r.records, l.repeated, ob AS original_bucket, oo AS original_name, shared
FROM best
JOIN (SELECT kind, bucket, object_name, count(*) AS records FROM rec GROUP BY ALL) r USING (kind, bucket, object_name)
JOIN (SELECT kind, bucket, object_name, count(DISTINCT record) AS repeated FROM links GROUP BY ALL) l
  USING (kind, bucket, object_name)
WHERE place = 1
"""
