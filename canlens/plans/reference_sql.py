"""Reference SQL (DuckDB) for the jobs whose results can be stated exactly.

Each constant is one query over the input tables registered as views under
their own names. The SQL is written independently of the Spark code: it
groups DBC lines with window functions instead of splitting blocks, and
decodes bit fields by mask-and-shift on 128-bit integers instead of shifting
fields to the top of a 64-bit word. Tests run both and compare.
"""

from __future__ import annotations

# --- shared pieces --------------------------------------------------------

MSG_RE = r"^BO_ +(\d+) +([^\s:]+) *: *(\d+)[ \t]*([^\s]*)"
SG_RE = (
    r"^[ \t]*SG_ +([^\s:]+)(?: +([^\s:]+))? *: *(\d+)\|(\d+)@([01])([+-]) *"
    r"\(([^,)]*),([^)]*)\) *\[([^|\]]*)\|([^\]]*)\] *\"([^\"]*)\" *(.*)$"
)
TX_RE = r"^BO_TX_BU_ +(\d+) *: *([^;]*);"
# DuckDB extracts at most nine groups, so fields are read with two halves.
SG_HEAD_RE = r"^[ \t]*SG_ +([^\s:]+)(?: +([^\s:]+))? *: *(\d+)\|(\d+)@([01])([+-])"
SG_TAIL_RE = r"\(([^,)]*),([^)]*)\) *\[([^|\]]*)\|([^\]]*)\] *\"([^\"]*)\" *(.*)$"


def _nodes(expr: str) -> str:
    """A comma list as node names: trimmed, no empty parts, `Vector__XXX` as
    `Unknown`, and [Unknown] when empty."""
    cleaned = (
        f"list_transform(list_filter(list_transform(string_split(coalesce({expr}, ''), ','), lambda p: trim(p)),"
        f" lambda p: p <> ''), lambda p: CASE WHEN p = 'Vector__XXX' THEN 'Unknown' ELSE p END)"
    )
    return f"(CASE WHEN len({cleaned}) = 0 THEN ['Unknown'] ELSE {cleaned} END)"


def _sg(group: int) -> str:
    if group <= 6:
        return f"regexp_extract(line, '{SG_HEAD_RE}', {group})"
    return f"regexp_extract(line, '{SG_TAIL_RE}', {group - 6})"


def _num(text: str) -> str:
    return f"TRY_CAST(trim({text}) AS DOUBLE)"


PARSE_CTES = f"""
bodies AS (
  SELECT dbc, replace(CASE WHEN starts_with(body, chr(65279)) THEN substr(body, 2) ELSE body END,
                      chr(13) || chr(10), chr(10)) AS body
  FROM dbc_files
),
lines AS (
  SELECT dbc, unnest(string_split(body, chr(10))) AS line, generate_subscripts(string_split(body, chr(10)), 1) AS ln
  FROM bodies
),
grouped AS (
  SELECT dbc, ln, line,
         regexp_matches(line, '^BO_ ') AS is_bo,
         regexp_matches(line, '^[ \\t]*SG_ ') AS is_sg,
         max(CASE WHEN regexp_matches(line, '^BO_ ') THEN ln END) OVER w AS bo_ln,
         max(CASE WHEN NOT regexp_matches(line, '^[ \\t]*SG_ ') THEN ln END) OVER w AS last_other
  FROM lines
  WINDOW w AS (PARTITION BY dbc ORDER BY ln ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
msg_lines AS (
  SELECT dbc, ln,
         regexp_extract(line, '{MSG_RE}', 1)::BIGINT AS raw_id,
         regexp_extract(line, '{MSG_RE}', 2) AS message,
         regexp_extract(line, '{MSG_RE}', 3)::INTEGER AS data_length,
         regexp_extract(line, '{MSG_RE}', 4) AS sender
  FROM grouped WHERE is_bo AND regexp_matches(line, '{MSG_RE}')
),
tx AS (
  SELECT dbc, regexp_extract(line, '{TX_RE}', 1)::BIGINT AS raw_id,
         flatten(list(list_filter(list_transform(string_split(regexp_extract(line, '{TX_RE}', 2), ','),
                                                 lambda p: trim(p)), lambda p: p <> ''))) AS extra
  FROM lines WHERE regexp_matches(line, '{TX_RE}')
  GROUP BY ALL
),
sig_lines AS (
  SELECT g.dbc, g.bo_ln, g.ln,
         {_sg(1)} AS signal,
         NULLIF({_sg(2)}, '') AS mux,
         {_sg(3)}::INTEGER AS bit_start,
         {_sg(4)}::INTEGER AS bit_length,
         CASE WHEN {_sg(5)} = '1' THEN 'LittleEndian' ELSE 'BigEndian' END AS byte_order,
         {_sg(6)} = '-' AS signed,
         coalesce({_num(_sg(7))}, 1.0) AS multiplier,
         coalesce({_num(_sg(8))}, 0.0) AS value_offset,
         {_num(_sg(9))} AS lo,
         {_num(_sg(10))} AS hi,
         NULLIF({_sg(11)}, '') AS raw_unit,
         {_nodes(_sg(12))} AS receivers
  FROM grouped g
  WHERE is_sg AND bo_ln IS NOT NULL AND last_other = bo_ln AND regexp_matches(line, '{SG_RE}')
),
p_messages AS (
  SELECT m.dbc, m.ln, m.message, m.raw_id & 536870911 AS frame_id, (m.raw_id & 2147483648) <> 0 AS extended,
         m.data_length,
         list_sort(list_distinct(list_transform(
           CASE WHEN len(list_concat(CASE WHEN m.sender <> '' THEN [m.sender] ELSE [] END, coalesce(t.extra, []))) = 0
                THEN ['Unknown']
                ELSE list_concat(CASE WHEN m.sender <> '' THEN [m.sender] ELSE [] END, coalesce(t.extra, [])) END,
           lambda p: CASE WHEN p = 'Vector__XXX' THEN 'Unknown' ELSE p END))) AS transmitters
  FROM msg_lines m LEFT JOIN tx t ON t.dbc = m.dbc AND t.raw_id = m.raw_id
),
p_signals AS (
  SELECT s.dbc, m.message, m.frame_id, s.ln, s.signal, s.mux, s.bit_start, s.bit_length, s.byte_order, s.signed,
         s.multiplier, s.value_offset,
         CASE WHEN s.lo = 0 AND s.hi = 0 THEN NULL ELSE s.lo END AS min_value,
         CASE WHEN s.lo = 0 AND s.hi = 0 THEN NULL ELSE s.hi END AS max_value,
         s.raw_unit, s.receivers
  FROM sig_lines s JOIN p_messages m ON m.dbc = s.dbc AND m.ln = s.bo_ln
)"""

UNIT_CTES = """
unit_entries AS (
  SELECT map_name, unnest(map_keys(m)) AS raw_unit, unnest(map_values(m)) AS unit
  FROM (SELECT map_name, body::JSON::MAP(VARCHAR, VARCHAR) AS m FROM unit_maps)
),
unit_keys AS (
  SELECT lower(raw_unit) AS k,
         coalesce(min(unit) FILTER (WHERE raw_unit = lower(raw_unit)), min(unit)) AS std
  FROM unit_entries GROUP BY 1
),
c_signals AS (
  SELECT s.dbc, s.message, s.signal, s.signal || 'Encoding' AS encoding,
         CASE WHEN s.raw_unit IS NULL OR regexp_replace(s.raw_unit, '^\\s+|\\s+$', '', 'g') = '' THEN NULL
              ELSE coalesce(u.std, s.raw_unit) END AS unit,
         s.raw_unit, u.std IS NOT NULL AS mapped, s.receivers,
         coalesce(ds.sensors, []::VARCHAR[]) AS sensors
  FROM p_signals s
  LEFT JOIN unit_keys u ON u.k = lower(regexp_replace(s.raw_unit, '^\\s+|\\s+$', '', 'g'))
  LEFT JOIN dbc_sensors ds ON ds.dbc = s.dbc
)"""

SENSOR_CTES = """
dbc_sensors AS (
  SELECT dbc, list_sort(list_distinct(list(sensor))) AS sensors FROM deployments GROUP BY dbc
),
c_messages AS (
  SELECT m.dbc, m.message, m.frame_id, m.data_length,
         coalesce((SELECT list(s.signal ORDER BY s.ln) FROM p_signals s WHERE s.dbc = m.dbc AND s.message = m.message AND s.frame_id = m.frame_id), []::VARCHAR[]) AS signals,
         coalesce((SELECT list(s.signal || 'Encoding' ORDER BY s.ln) FROM p_signals s WHERE s.dbc = m.dbc AND s.message = m.message AND s.frame_id = m.frame_id), []::VARCHAR[]) AS encodings,
         m.transmitters,
         coalesce(ds.sensors, []::VARCHAR[]) AS sensors
  FROM p_messages m LEFT JOIN dbc_sensors ds ON ds.dbc = m.dbc
)"""

FRAME_CTES = """
frames AS (
  SELECT source_path,
         replace(regexp_extract(replace(source_path, '\\', '/'), '([^/]*)$', 1), '.csv', '') AS sensor,
         bus_channel AS bus, ts, ide, data,
         CASE WHEN regexp_full_match(ide, '[0-9A-Fa-f]{1,8}') THEN upper(ide) END AS ide_norm,
         CASE WHEN regexp_full_match(ide, '[0-9A-Fa-f]{1,8}') THEN ('0x' || ide)::UBIGINT::BIGINT END AS frame_id,
         CASE WHEN regexp_full_match(data, '([0-9A-Fa-f]{2})*') THEN upper(data) END AS data_norm,
         CASE WHEN regexp_full_match(data, '([0-9A-Fa-f]{2})*') THEN (length(data) // 2)::INTEGER END AS n_bytes
  FROM frame_log
),
bus_dbc AS (SELECT DISTINCT platform AS bus, dbc FROM deployments),
matched AS (
  SELECT f.*, m.dbc, m.message, m.data_length
  FROM frames f JOIN bus_dbc b ON b.bus = f.bus
  JOIN p_messages m ON m.dbc = b.dbc AND m.frame_id = f.frame_id
  WHERE f.ts IS NOT NULL AND f.frame_id IS NOT NULL
)"""


def _decoded_cte(name: str, source: str) -> str:
    """Decode rows of `source` (frames joined to a message's dbc and name)."""
    word_be = "('0x' || rpad(left(x.data_norm, 16), 16, '0'))::UBIGINT::HUGEINT"
    p = "rpad(left(x.data_norm, 16), 16, '0')"
    le_digits = " || ".join(f"substr({p}, {i}, 2)" for i in range(15, 0, -2))
    word_le = f"('0x' || {le_digits})::UBIGINT::HUGEINT"
    msb = "(8 * (7 - s.bit_start // 8) + s.bit_start % 8)"
    lsb = f"(CASE WHEN s.byte_order = 'LittleEndian' THEN s.bit_start ELSE {msb} - s.bit_length + 1 END)"
    m = "least(x.n_bytes, 8)"
    fits = (
        f"(CASE WHEN s.byte_order = 'LittleEndian' THEN s.bit_start + s.bit_length <= 8 * {m}"
        f" ELSE {lsb} >= 0 AND 64 - {lsb} <= 8 * {m} END)"
    )
    word = f"(CASE WHEN s.byte_order = 'LittleEndian' THEN {word_le} ELSE {word_be} END)"
    unsigned = f"(({word} >> greatest({lsb}, 0)) & ((1::HUGEINT << s.bit_length) - 1))"
    raw = (
        f"(CASE WHEN s.signed AND {unsigned} >= (1::HUGEINT << (s.bit_length - 1))"
        f" THEN {unsigned} - (1::HUGEINT << s.bit_length) ELSE {unsigned} END)"
    )
    return f"""
{name} AS (
  SELECT x.sensor, x.bus, x.ts, x.ide, x.data, x.dbc, x.message, s.signal, s.min_value, s.max_value,
         CASE WHEN x.data_norm IS NOT NULL AND {fits} THEN {raw}::DOUBLE * s.multiplier + s.value_offset END AS value
  FROM {source} x JOIN p_signals s ON s.dbc = x.dbc AND s.message = x.message AND s.frame_id = x.frame_id
)"""


DECODED = _decoded_cte("decoded", "matched")
READINGS = "\nreadings AS (SELECT * FROM decoded WHERE value IS NOT NULL AND ts IS NOT NULL)"


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes) + "\n"


CATALOG = _with(PARSE_CTES, SENSOR_CTES, UNIT_CTES)
DECODE = _with(PARSE_CTES, FRAME_CTES, DECODED, READINGS)
DECODE_UNITS = _with(PARSE_CTES, SENSOR_CTES, UNIT_CTES, FRAME_CTES, DECODED, READINGS)
UTC_TS = "(ts AT TIME ZONE 'UTC')"

# --- sources and catalog --------------------------------------------------

PARSE_DBC_MESSAGES_SQL = _with(PARSE_CTES) + """
SELECT dbc, message, frame_id, extended, data_length, transmitters,
       (SELECT count(*) FROM p_signals s WHERE s.dbc = m.dbc AND s.message = m.message AND s.frame_id = m.frame_id)::INTEGER AS n_signals
FROM p_messages m"""

PARSE_DBC_SIGNALS_SQL = _with(PARSE_CTES) + """
SELECT dbc, message, signal, bit_start, bit_length, byte_order, signed, multiplier, value_offset,
       min_value, max_value, raw_unit, receivers, mux
FROM p_signals"""

PARSE_UNIT_MAP_SQL = _with(UNIT_CTES.split("unit_keys AS")[0].rstrip().rstrip(",")) + """
SELECT map_name, raw_unit, unit FROM unit_entries"""

CATALOG_MESSAGES_SQL = CATALOG + """
SELECT dbc, message, frame_id, data_length, signals, encodings, transmitters, sensors FROM c_messages"""

CATALOG_SIGNALS_SQL = CATALOG + """
SELECT dbc, message, signal, encoding, unit, receivers, sensors FROM c_signals"""

CATALOG_ENCODINGS_SQL = _with(PARSE_CTES) + """
SELECT dbc, message, signal || 'Encoding' AS encoding, bit_start, bit_length, signed, byte_order,
       multiplier, value_offset, min_value, max_value
FROM p_signals"""

CATALOG_NODES_SQL = _with(PARSE_CTES) + """
SELECT DISTINCT node FROM (
  SELECT unnest(transmitters) AS node FROM p_messages
  UNION ALL SELECT unnest(receivers) AS node FROM p_signals
) ORDER BY node"""

CATALOG_PLATFORMS_SQL = "SELECT DISTINCT platform, sensor FROM deployments"

CATALOG_SENSORS_SQL = _with(PARSE_CTES) + """
SELECT d.sensor, min(d.platform) AS platform, NULL::VARCHAR AS made_observation,
       coalesce(list_sort(list_distinct(list(m.message) FILTER (WHERE m.message IS NOT NULL))), []::VARCHAR[]) AS observes
FROM deployments d LEFT JOIN p_messages m ON m.dbc = d.dbc
GROUP BY d.sensor"""

UNKNOWN_UNITS_SQL = CATALOG + """
SELECT raw_unit, count(*) AS n_signals FROM c_signals
WHERE NOT mapped AND raw_unit IS NOT NULL AND regexp_replace(raw_unit, '^\\s+|\\s+$', '', 'g') <> ''
GROUP BY raw_unit ORDER BY n_signals DESC, raw_unit"""

# --- catalog questions ----------------------------------------------------

LIST_SIGNALS_SQL = _with(PARSE_CTES) + "SELECT DISTINCT signal FROM p_signals"
LIST_MESSAGES_SQL = _with(PARSE_CTES) + "SELECT DISTINCT message FROM p_messages"
MESSAGE_SIGNAL_PAIRS_SQL = _with(PARSE_CTES) + "SELECT DISTINCT message, signal FROM p_signals"
SIGNAL_UNITS_ENCODINGS_SQL = CATALOG + "SELECT DISTINCT signal, unit, encoding FROM c_signals WHERE unit IS NOT NULL"
LARGEST_MESSAGE_SQL = _with(PARSE_CTES) + """
SELECT m.dbc, m.message, count(DISTINCT s.signal) AS signal_count
FROM p_messages m LEFT JOIN p_signals s ON s.dbc = m.dbc AND s.message = m.message AND s.frame_id = m.frame_id
GROUP BY m.dbc, m.message, m.ln ORDER BY signal_count DESC, m.message, m.dbc LIMIT 1"""
SIGNALS_WITH_UNIT_SQL = CATALOG + "SELECT DISTINCT signal FROM c_signals WHERE unit = 'V'"
SIGNALS_OF_MESSAGE_SQL = _with(PARSE_CTES) + "SELECT DISTINCT signal FROM p_signals WHERE message = 'EngineCtl1'"
MESSAGE_OF_SIGNAL_SQL = _with(PARSE_CTES) + "SELECT DISTINCT message FROM p_signals WHERE signal = 'Counter'"
SIGNALS_FOR_RECEIVER_SQL = _with(PARSE_CTES) + """
SELECT DISTINCT signal FROM p_signals WHERE list_contains(receivers, 'Unknown') ORDER BY signal"""
FRAME_ID_OF_SIGNAL_SQL = _with(PARSE_CTES) + "SELECT DISTINCT frame_id FROM p_signals WHERE signal = 'EngSpeed'"
SENSOR_TRANSMITTERS_SQL = _with(PARSE_CTES) + """
SELECT DISTINCT d.sensor, unnest(m.transmitters) AS node
FROM deployments d JOIN p_messages m ON m.dbc = d.dbc ORDER BY d.sensor"""
PLATFORM_SENSORS_SQL = "SELECT DISTINCT platform, sensor FROM deployments ORDER BY platform"
MESSAGE_PLATFORMS_SQL = _with(PARSE_CTES) + """
SELECT o.message, p.platform
FROM (SELECT DISTINCT d.sensor, m.message FROM deployments d JOIN p_messages m ON m.dbc = d.dbc) o
JOIN (SELECT DISTINCT platform, sensor FROM deployments) p ON p.sensor = o.sensor
ORDER BY o.message"""
PLATFORM_OF_SENSOR_SQL = "SELECT DISTINCT platform FROM deployments WHERE sensor = 'tap v07 can1'"
TRANSMITTERS_FOR_SENSOR_SQL = _with(PARSE_CTES) + """
SELECT DISTINCT unnest(m.transmitters) AS transmitter
FROM deployments d JOIN p_messages m ON m.dbc = d.dbc WHERE d.sensor = 'tap-v03-can1'"""
ENCODINGS_OF_LARGEST_MESSAGE_SQL = _with(PARSE_CTES) + """
SELECT DISTINCT s.message, s.signal || 'Encoding' AS encoding
FROM p_signals s JOIN (
  SELECT m.dbc, m.message FROM p_messages m
  LEFT JOIN p_signals s ON s.dbc = m.dbc AND s.message = m.message AND s.frame_id = m.frame_id
  GROUP BY m.dbc, m.message, m.ln ORDER BY count(DISTINCT s.signal) DESC, m.message, m.dbc LIMIT 1
) t ON t.dbc = s.dbc AND t.message = s.message"""
SHARED_FRAME_IDS_SQL = _with(PARSE_CTES) + """,
layouts AS (
  SELECT m.dbc, m.message, m.frame_id,
         m.data_length::VARCHAR || '|' || coalesce(string_agg(
           s.signal || ',' || s.bit_start || ',' || s.bit_length || ',' || s.byte_order || ',' || s.signed || ',' ||
           s.multiplier || ',' || s.value_offset, ';' ORDER BY s.signal), '') AS layout
  FROM p_messages m LEFT JOIN p_signals s ON s.dbc = m.dbc AND s.message = m.message AND s.frame_id = m.frame_id
  GROUP BY m.dbc, m.message, m.frame_id, m.data_length, m.ln
)
SELECT frame_id, count(DISTINCT dbc) AS n_dbcs, list_sort(list_distinct(list(message))) AS names,
       count(DISTINCT layout) = 1 AS same_layout
FROM layouts GROUP BY frame_id HAVING count(DISTINCT dbc) >= 2"""
SIGNAL_NAME_COLLISIONS_SQL = _with(PARSE_CTES) + """
SELECT signal, count(DISTINCT (dbc, message)) AS n_messages,
       count(DISTINCT (bit_start, bit_length, byte_order, signed, multiplier, value_offset)) AS n_layouts
FROM p_signals GROUP BY signal HAVING count(DISTINCT (dbc, message)) >= 2"""

# --- frames ---------------------------------------------------------------

HEX_IDS_ON_BUS_SQL = """
SELECT DISTINCT ide AS hex_id FROM frame_log
WHERE bus_channel = 'v03-can1' AND ide IS NOT NULL AND ts IS NOT NULL AND data IS NOT NULL
ORDER BY hex_id COLLATE C"""
BUSES_WITH_TRAFFIC_SQL = """
SELECT DISTINCT bus_channel AS platform FROM frame_log
WHERE bus_channel IS NOT NULL AND ide IS NOT NULL AND ts IS NOT NULL AND data IS NOT NULL"""
RECENT_FRAMES_SQL = """
SELECT frame_iri, data FROM (
  SELECT DISTINCT 'http://example.org/message_log/' || ide || '/' || strftime(ts AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%f')
                  || '/' || data AS frame_iri, data, ts
  FROM frame_log
  WHERE bus_channel = 'v10-can1' AND ide IS NOT NULL AND ts IS NOT NULL AND data IS NOT NULL
) ORDER BY ts DESC, frame_iri LIMIT 300"""
REPEATED_FRAME_ROWS_SQL = """
SELECT source_path, sum(n) AS n_rows, count(*) AS n_distinct, sum(n) - count(*) AS n_repeated
FROM (SELECT source_path, ts, bus_channel, ide, data, count(*) AS n FROM frame_log GROUP BY ALL)
GROUP BY source_path HAVING sum(n) > count(*)"""
LATE_FILE_ARRIVALS_SQL = """
SELECT f.file_id, f.source_path, l.last_ts AT TIME ZONE 'UTC' AS last_ts, f.arrived_at AT TIME ZONE 'UTC' AS arrived_at,
       ((epoch_us(f.arrived_at) - epoch_us(l.last_ts)) // 1000000)::BIGINT AS lag_seconds
FROM log_files f JOIN (SELECT source_path, max(ts) AS last_ts FROM frame_log WHERE ts IS NOT NULL GROUP BY 1) l
  ON l.source_path = f.source_path
WHERE epoch_us(f.arrived_at) - epoch_us(l.last_ts) > 86400000000"""
LATEST_FRAME_PER_ID_SQL = _with(FRAME_CTES.split("bus_dbc AS")[0].rstrip().rstrip(",")) + """
SELECT bus, ide_norm, ts AT TIME ZONE 'UTC' AS ts, data, n_frames FROM (
  SELECT bus, ide_norm, ts, data, count(*) OVER (PARTITION BY bus, ide_norm) AS n_frames,
         row_number() OVER (PARTITION BY bus, ide_norm ORDER BY ts DESC, data DESC NULLS LAST) AS rk
  FROM frames WHERE ts IS NOT NULL AND bus IS NOT NULL AND ide_norm IS NOT NULL
) WHERE rk = 1"""
FRAME_QUALITY_BY_DAY_SQL = _with(FRAME_CTES.split("bus_dbc AS")[0].rstrip().rstrip(",")) + """
SELECT sensor, (ts AT TIME ZONE 'UTC')::DATE AS day,
       CASE WHEN ts IS NULL THEN 'null_ts' WHEN bus IS NULL THEN 'null_bus' WHEN ide_norm IS NULL THEN 'bad_id'
            WHEN data_norm IS NULL THEN 'bad_payload' ELSE 'ok' END AS reason,
       count(*) AS n_frames
FROM frames GROUP BY ALL"""
UNMATCHED_FRAMES_SQL = _with(PARSE_CTES, FRAME_CTES) + """
SELECT f.bus, f.ide_norm, count(*) AS n_frames, min(f.ts) AT TIME ZONE 'UTC' AS first_ts, max(f.ts) AT TIME ZONE 'UTC' AS last_ts
FROM frames f
WHERE f.frame_id IS NOT NULL AND f.bus IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM bus_dbc b JOIN p_messages m ON m.dbc = b.dbc WHERE b.bus = f.bus AND m.frame_id = f.frame_id)
GROUP BY f.bus, f.ide_norm"""

# --- decoded readings -----------------------------------------------------

DECODE_SIGNALS_SQL = DECODE + f"""
SELECT sensor, bus, {UTC_TS} AS ts, ide, data, dbc, message, signal, value FROM decoded"""

DECODE_SIGNALS_ANY_BUS_SQL = _with(
    PARSE_CTES,
    FRAME_CTES,
    """
matched_any AS (
  SELECT f.*, m.dbc, m.message, m.data_length
  FROM frames f JOIN p_messages m ON m.frame_id = f.frame_id
  WHERE f.ts IS NOT NULL AND f.frame_id IS NOT NULL
)""",
    _decoded_cte("decoded_any", "matched_any"),
) + f"""
SELECT sensor, bus, {UTC_TS} AS ts, ide, data, dbc, message, signal, value FROM decoded_any"""

OBSERVATION_IDS_SQL = DECODE + f"""
SELECT signal || '_' || strftime({UTC_TS}, '%Y%m%d%H%M%S') || '_' ||
       left(md5(concat_ws('/', sensor, bus, ide, epoch_us(ts)::VARCHAR, coalesce(data, ''))), 16) AS observation_id,
       CASE WHEN data IS NOT NULL THEN 'http://example.org/message_log/' || ide || '/' ||
            strftime({UTC_TS}, '%Y-%m-%dT%H:%M:%S.%f') || '/' || data END AS frame_iri,
       sensor, bus, signal, {UTC_TS} AS ts, value
FROM decoded"""

LATEST_VALUE_SQL = DECODE + f"""
SELECT value, {UTC_TS} AS latest_time FROM readings WHERE signal = 'EngCoolantTemp'
ORDER BY ts DESC, value DESC LIMIT 1"""

MEAN_SINCE_SQL = DECODE + """
SELECT avg(value) AS mean_value FROM readings
WHERE signal = 'EngOilPressure' AND ts >= TIMESTAMPTZ '2024-01-28 00:00:00+00'"""

MAX_AFTER_SQL = DECODE + """
SELECT max(value) AS max_value FROM readings
WHERE signal = 'EngSpeed' AND ts > TIMESTAMPTZ '2024-01-30 14:00:00+00'"""

DAILY_SIGNAL_SUMMARY_SQL = DECODE + f"""
SELECT sensor, dbc, message, signal, {UTC_TS}::DATE AS day, count(*) AS n,
       min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value
FROM readings GROUP BY ALL"""

MESSAGE_RATES_SQL = DECODE + f"""
SELECT bus, dbc, message, date_trunc('hour', {UTC_TS}) AS hour, count(*) AS n_frames
FROM matched GROUP BY ALL"""

PAYLOAD_LENGTH_MISMATCH_SQL = DECODE + """
SELECT dbc, message, data_length, n_bytes, count(*) AS n_frames
FROM matched WHERE data_norm IS NOT NULL AND n_bytes <> data_length GROUP BY ALL"""

OUT_OF_RANGE_READINGS_SQL = DECODE + f"""
SELECT sensor, bus, {UTC_TS} AS ts, dbc, message, signal, value, min_value, max_value
FROM decoded
WHERE value IS NOT NULL AND min_value IS NOT NULL AND max_value IS NOT NULL
  AND (value < min_value OR value > max_value)"""

SILENT_MESSAGES_SQL = DECODE + """
SELECT d.platform, d.dbc, m.message, m.frame_id
FROM deployments d JOIN p_messages m ON m.dbc = d.dbc
WHERE NOT EXISTS (SELECT 1 FROM matched x WHERE x.bus = d.platform AND x.dbc = d.dbc AND x.message = m.message)"""

OBSERVED_UNITS_SQL = DECODE_UNITS + """
SELECT DISTINCT c.unit FROM c_signals c
WHERE c.unit IS NOT NULL AND EXISTS (
  SELECT 1 FROM decoded x WHERE x.value IS NOT NULL AND x.dbc = c.dbc AND x.message = c.message AND x.signal = c.signal)"""

UNIT_OF_LOGGED_SIGNAL_SQL = DECODE_UNITS + """
SELECT DISTINCT unit FROM c_signals
WHERE signal = 'EngCoolantTemp' AND unit IS NOT NULL
  AND EXISTS (SELECT 1 FROM decoded WHERE signal = 'EngCoolantTemp')"""

CORRELATE_ON_THRESHOLD_SQL = DECODE + f""",
ids AS (
  SELECT *, signal || '_' || strftime({UTC_TS}, '%Y%m%d%H%M%S') || '_' ||
            left(md5(concat_ws('/', sensor, bus, ide, epoch_us(ts)::VARCHAR, coalesce(data, ''))), 16) AS oid,
            date_trunc('second', {UTC_TS}) AS sec
  FROM readings
  WHERE ts >= TIMESTAMPTZ '2024-01-15 00:00:00+00' AND ts < TIMESTAMPTZ '2024-01-16 00:00:00+00'
)
SELECT t.oid AS trigger_id, t.value AS trigger_value, t.ts AT TIME ZONE 'UTC' AS ts, o.oid AS other_id, o.value AS other_value
FROM ids t LEFT JOIN ids o ON o.signal = 'EngFuelRate' AND o.sensor = t.sensor AND o.sec = t.sec
WHERE t.signal = 'EngCoolantTemp' AND t.value > 70.0
ORDER BY t.ts"""

ABOVE_WINDOW_MEAN_SQL = DECODE + """,
win AS (
  SELECT * FROM readings
  WHERE ts BETWEEN TIMESTAMPTZ '2024-01-15 00:00:00+00' AND TIMESTAMPTZ '2024-01-15 12:00:00+00'
),
means AS (SELECT dbc, message, signal, avg(value) AS mean_value FROM win GROUP BY ALL)
SELECT w.dbc, w.message, w.signal, w.ts AT TIME ZONE 'UTC' AS ts, w.value, m.mean_value
FROM win w JOIN means m USING (dbc, message, signal)
WHERE w.value > 1.2 * m.mean_value ORDER BY w.ts"""

# Query name -> reference SQL.
ALL = {
    "parse_dbc_messages": PARSE_DBC_MESSAGES_SQL,
    "parse_dbc_signals": PARSE_DBC_SIGNALS_SQL,
    "parse_unit_map": PARSE_UNIT_MAP_SQL,
    "catalog_messages": CATALOG_MESSAGES_SQL,
    "catalog_signals": CATALOG_SIGNALS_SQL,
    "catalog_encodings": CATALOG_ENCODINGS_SQL,
    "catalog_nodes": CATALOG_NODES_SQL,
    "catalog_platforms": CATALOG_PLATFORMS_SQL,
    "catalog_sensors": CATALOG_SENSORS_SQL,
    "unknown_units": UNKNOWN_UNITS_SQL,
    "list_signals": LIST_SIGNALS_SQL,
    "list_messages": LIST_MESSAGES_SQL,
    "message_signal_pairs": MESSAGE_SIGNAL_PAIRS_SQL,
    "signal_units_encodings": SIGNAL_UNITS_ENCODINGS_SQL,
    "largest_message": LARGEST_MESSAGE_SQL,
    "signals_with_unit": SIGNALS_WITH_UNIT_SQL,
    "signals_of_message": SIGNALS_OF_MESSAGE_SQL,
    "message_of_signal": MESSAGE_OF_SIGNAL_SQL,
    "signals_for_receiver": SIGNALS_FOR_RECEIVER_SQL,
    "frame_id_of_signal": FRAME_ID_OF_SIGNAL_SQL,
    "sensor_transmitters": SENSOR_TRANSMITTERS_SQL,
    "platform_sensors": PLATFORM_SENSORS_SQL,
    "message_platforms": MESSAGE_PLATFORMS_SQL,
    "platform_of_sensor": PLATFORM_OF_SENSOR_SQL,
    "transmitters_for_sensor": TRANSMITTERS_FOR_SENSOR_SQL,
    "encodings_of_largest_message": ENCODINGS_OF_LARGEST_MESSAGE_SQL,
    "shared_frame_ids": SHARED_FRAME_IDS_SQL,
    "signal_name_collisions": SIGNAL_NAME_COLLISIONS_SQL,
    "hex_ids_on_bus": HEX_IDS_ON_BUS_SQL,
    "buses_with_traffic": BUSES_WITH_TRAFFIC_SQL,
    "recent_frames": RECENT_FRAMES_SQL,
    "repeated_frame_rows": REPEATED_FRAME_ROWS_SQL,
    "late_file_arrivals": LATE_FILE_ARRIVALS_SQL,
    "latest_frame_per_id": LATEST_FRAME_PER_ID_SQL,
    "frame_quality_by_day": FRAME_QUALITY_BY_DAY_SQL,
    "unmatched_frames": UNMATCHED_FRAMES_SQL,
    "decode_signals": DECODE_SIGNALS_SQL,
    "decode_signals_any_bus": DECODE_SIGNALS_ANY_BUS_SQL,
    "observation_ids": OBSERVATION_IDS_SQL,
    "latest_value": LATEST_VALUE_SQL,
    "mean_since": MEAN_SINCE_SQL,
    "max_after": MAX_AFTER_SQL,
    "daily_signal_summary": DAILY_SIGNAL_SUMMARY_SQL,
    "message_rates": MESSAGE_RATES_SQL,
    "payload_length_mismatch": PAYLOAD_LENGTH_MISMATCH_SQL,
    "out_of_range_readings": OUT_OF_RANGE_READINGS_SQL,
    "silent_messages": SILENT_MESSAGES_SQL,
    "observed_units": OBSERVED_UNITS_SQL,
    "unit_of_logged_signal": UNIT_OF_LOGGED_SIGNAL_SQL,
    "correlate_on_threshold": CORRELATE_ON_THRESHOLD_SQL,
    "above_window_mean": ABOVE_WINDOW_MEAN_SQL,
}
