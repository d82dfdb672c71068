"""DuckDB SQL stating what the quote response jobs return, using DuckDB's JSON functions."""

# Each request with its expected series key and the body's top-level keys
# (NULL unless the body is a JSON object).
CHECKED = r"""
checked AS (
  SELECT *,
         CASE function WHEN 'FX_DAILY' THEN 'Time Series FX (Daily)'
                       WHEN 'TIME_SERIES_INTRADAY' THEN 'Time Series (' || interval || ')' END AS series_key,
         CASE WHEN payload IS NOT NULL AND json_valid(payload) AND json_type(payload) = 'OBJECT'
              THEN json_keys(payload) END AS top_keys
  FROM quote_payloads
),
flagged AS (
  SELECT *, coalesce(list_contains(top_keys, series_key), false) AS is_valid FROM checked
)"""

# Entries of valid responses' series objects; a key repeated in a document keeps its later entry.
ENTRIES = CHECKED + r""",
series AS (
  SELECT *, json_extract(payload, '$."' || series_key || '"') AS s FROM flagged WHERE is_valid
),
all_entries AS (
  SELECT * EXCLUDE (payload, s), unnest(json_keys(s)) AS entry_key, unnest(json_extract(s, '$.*')) AS entry,
         unnest(range(len(json_keys(s)))) AS pos
  FROM series WHERE json_type(s) = 'OBJECT'
),
entries AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY request_id, entry_key ORDER BY pos DESC) AS rn FROM all_entries)
  WHERE rn = 1
),
parsed AS (
  SELECT *,
    CASE WHEN regexp_full_match(regexp_replace(json_extract_string(entry, '$."1. open"'), '^\s+|\s+$', '', 'g'),
                                '[+-]?(\d+(\.\d*)?|\.\d+)')
         THEN CAST(regexp_replace(json_extract_string(entry, '$."1. open"'), '^\s+|\s+$', '', 'g') AS DOUBLE) END AS open,
    CASE WHEN regexp_full_match(regexp_replace(json_extract_string(entry, '$."2. high"'), '^\s+|\s+$', '', 'g'),
                                '[+-]?(\d+(\.\d*)?|\.\d+)')
         THEN CAST(regexp_replace(json_extract_string(entry, '$."2. high"'), '^\s+|\s+$', '', 'g') AS DOUBLE) END AS high,
    CASE WHEN regexp_full_match(regexp_replace(json_extract_string(entry, '$."3. low"'), '^\s+|\s+$', '', 'g'),
                                '[+-]?(\d+(\.\d*)?|\.\d+)')
         THEN CAST(regexp_replace(json_extract_string(entry, '$."3. low"'), '^\s+|\s+$', '', 'g') AS DOUBLE) END AS low,
    CASE WHEN regexp_full_match(regexp_replace(json_extract_string(entry, '$."4. close"'), '^\s+|\s+$', '', 'g'),
                                '[+-]?(\d+(\.\d*)?|\.\d+)')
         THEN CAST(regexp_replace(json_extract_string(entry, '$."4. close"'), '^\s+|\s+$', '', 'g') AS DOUBLE) END AS close,
    CASE WHEN regexp_full_match(regexp_replace(json_extract_string(entry, '$."5. volume"'), '^\s+|\s+$', '', 'g'),
                                '[+-]?\d+')
         THEN CAST(regexp_replace(json_extract_string(entry, '$."5. volume"'), '^\s+|\s+$', '', 'g') AS BIGINT) END AS volume
  FROM entries
)"""

VALIDATE_PAYLOADS_SQL = "WITH " + CHECKED + """
SELECT request_id, function, is_valid, list_sort(list_distinct(top_keys)) AS found_keys FROM flagged"""

PARSE_DAILY_BARS_SQL = "WITH " + ENTRIES + """
SELECT request_id, entry_key AS date, open, high, low, close FROM parsed WHERE function = 'FX_DAILY'"""

PARSE_INTRADAY_BARS_SQL = "WITH " + ENTRIES + """
SELECT request_id, entry_key AS timestamp, open, high, low, close, volume, symbol, interval
FROM parsed WHERE function = 'TIME_SERIES_INTRADAY'"""

PAYLOAD_QUALITY_SQL = "WITH " + ENTRIES + """,
counts AS (
  SELECT request_id, count(*) AS entries,
         count(*) FILTER (WHERE open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL) AS bad_entries
  FROM parsed GROUP BY request_id
)
SELECT f.request_id, f.function, f.status_code,
       CASE WHEN f.payload IS NULL THEN 'no_body' WHEN f.top_keys IS NULL THEN 'unparseable'
            WHEN NOT f.is_valid THEN 'missing_series_key' ELSE 'ok' END AS outcome,
       CASE WHEN f.is_valid THEN coalesce(c.entries, 0) END AS entries,
       CASE WHEN f.is_valid THEN coalesce(c.bad_entries, 0) END AS bad_entries
FROM flagged f LEFT JOIN counts c USING (request_id)"""

LATEST_VALID = CHECKED + r""",
identified AS (
  SELECT *,
         CASE function
           WHEN 'FX_DAILY' THEN upper(regexp_replace(from_symbol, '^\s+|\s+$', '', 'g')) || '_'
                                || upper(regexp_replace(to_symbol, '^\s+|\s+$', '', 'g'))
           WHEN 'TIME_SERIES_INTRADAY' THEN upper(regexp_replace(symbol, '^\s+|\s+$', '', 'g')) || '@' || interval
         END AS series,
         CAST(timezone('UTC', requested_at) AS DATE) AS fetch_date
  FROM flagged WHERE is_valid
),
latest_valid AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY function, series, fetch_date
                                 ORDER BY requested_at DESC, request_id DESC) AS rn
    FROM identified)
  WHERE rn = 1
)"""

LATEST_VALID_PAYLOADS_SQL = "WITH " + LATEST_VALID + """
SELECT function, series, fetch_date, request_id, requested_at FROM latest_valid"""

INGEST_DAILY_PAYLOADS_SQL = "WITH " + ENTRIES + "," + LATEST_VALID.split(CHECKED + ",", 1)[1] + r"""
SELECT l.series AS pair, strftime(l.fetch_date, '%Y-%m-%d') AS ingest_date, p.entry_key AS date,
       p.open, p.high, p.low, p.close,
       upper(regexp_replace(p.from_symbol, '^\s+|\s+$', '', 'g')) AS from_symbol,
       upper(regexp_replace(p.to_symbol, '^\s+|\s+$', '', 'g')) AS to_symbol,
       'forex' AS market, 'daily' AS frequency, p.request_id
FROM parsed p JOIN latest_valid l ON l.request_id = p.request_id
WHERE l.function = 'FX_DAILY' AND l.series IS NOT NULL"""

INGEST_INTRADAY_PAYLOADS_SQL = "WITH " + ENTRIES + r""",
ranked AS (
  SELECT *, upper(regexp_replace(symbol, '^\s+|\s+$', '', 'g')) AS sym,
         row_number() OVER (PARTITION BY upper(regexp_replace(symbol, '^\s+|\s+$', '', 'g')), interval, entry_key
                            ORDER BY requested_at DESC, request_id DESC) AS rn
  FROM parsed WHERE function = 'TIME_SERIES_INTRADAY'
)
SELECT entry_key AS timestamp, open, high, low, close, volume, sym AS symbol, interval FROM ranked WHERE rn = 1"""


INGEST_LEDGER_SQL = "WITH " + ENTRIES + r""",
counted AS (SELECT request_id, count(*) AS n FROM entries GROUP BY request_id),
account AS (
  SELECT f.request_id, requested_at, strftime(timezone('UTC', requested_at), '%Y-%m-%d') AS ingest_date, coalesce(n, 0) AS n,
         upper(regexp_replace(from_symbol, '^\s+|\s+$', '', 'g')) || '_' || upper(regexp_replace(to_symbol, '^\s+|\s+$', '', 'g')) AS pair,
         CASE WHEN NOT is_valid THEN 'no_series' WHEN from_symbol IS NULL OR to_symbol IS NULL THEN 'no_pair' END AS reason
  FROM flagged f LEFT JOIN counted c ON c.request_id = f.request_id WHERE function = 'FX_DAILY'
),
placed AS (
  SELECT *, row_number() OVER (PARTITION BY pair, ingest_date, reason ORDER BY requested_at DESC, request_id DESC) AS rn FROM account
)
SELECT request_id, pair, ingest_date,
       CASE WHEN reason IS NOT NULL THEN 'rejected' WHEN rn = 1 THEN 'written' ELSE 'superseded' END AS outcome, reason,
       CASE WHEN reason IS NULL AND rn = 1 THEN n ELSE 0 END AS rows_written
FROM placed"""
