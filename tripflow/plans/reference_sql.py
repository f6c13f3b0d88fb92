"""Reference SQL for DuckDB: each query restated plainly, for testing.

These statements are independent, brute-force formulations of what the Spark
jobs compute (staged cohorts joined by outer joins, a point-in-polygon test
against every edge of every candidate zone, a nearest-place search over all
places). They run on DuckDB over views named after the tables
(``taxi_trips``, ``neighborhoods``, ``route_responses``, ``places``,
``ride_requests``) and use the jobs' default parameters.
"""

from __future__ import annotations

AS_OF = "TIMESTAMP '2023-10-25 08:30:00'"
DEFAULT_ORIGIN = "(SELECT name FROM neighborhoods ORDER BY cartodb_id LIMIT 1)"

_CLEAN_COLUMNS = (
    "unique_key, taxi_id, trip_start_timestamp, trip_end_timestamp, trip_seconds, trip_miles, "
    "fare, tips, tolls, extras, trip_total, payment_type, company, pickup_latitude, "
    "pickup_longitude, pickup_location, dropoff_latitude, dropoff_longitude, dropoff_location, ingest_seq"
)
_DOUBLES = (
    "trip_miles fare tips tolls extras trip_total pickup_latitude pickup_longitude "
    "dropoff_latitude dropoff_longitude"
).split()
_COMPLETE = " AND ".join(
    [f"{c.strip()} IS NOT NULL" for c in _CLEAN_COLUMNS.split(",")] + [f"NOT isnan({c})" for c in _DOUBLES]
)

# Complete rows (sparse columns removed), first complete row per key, and the
# zone polygons' edges.
_BASE = f"""
complete AS (
  SELECT {_CLEAN_COLUMNS} FROM taxi_trips
  WHERE dropoff_location IS NOT NULL AND pickup_latitude IS NOT NULL AND NOT isnan(pickup_latitude)
    AND {_COMPLETE}
),
firsts AS (
  SELECT * FROM complete QUALIFY row_number() OVER (PARTITION BY unique_key ORDER BY ingest_seq) = 1
),
zone_polys AS (
  SELECT cartodb_id, name,
    CASE json_extract_string(geometry, '$.type')
      WHEN 'MultiPolygon' THEN json_extract(geometry, '$.coordinates')::DOUBLE[][][][]
      WHEN 'Polygon' THEN [json_extract(geometry, '$.coordinates')::DOUBLE[][][]]
    END AS polys
  FROM neighborhoods
),
zone_rings AS (
  SELECT cartodb_id, name, unnest(part) AS ring
  FROM (SELECT cartodb_id, name, unnest(polys) AS part FROM zone_polys WHERE polys IS NOT NULL)
),
zone_edges AS (
  SELECT cartodb_id, name, ring[i][1] AS x1, ring[i][2] AS y1,
         ring[CASE WHEN i = len(ring) THEN 1 ELSE i + 1 END][1] AS x2,
         ring[CASE WHEN i = len(ring) THEN 1 ELSE i + 1 END][2] AS y2
  FROM zone_rings, range(1, len(ring) + 1) t(i)
  WHERE i < len(ring) OR ring[1] <> ring[len(ring)]
),
zone_boxes AS (
  SELECT cartodb_id, name, min(least(x1, x2)) AS xmin, max(greatest(x1, x2)) AS xmax,
         min(least(y1, y2)) AS ymin, max(greatest(y1, y2)) AS ymax
  FROM zone_edges GROUP BY ALL
)"""


def _containment(points: str, key: str) -> str:
    """CTEs ``cand`` and ``contained``: (key, cartodb_id, name) strictly inside."""
    return f"""
cand AS (
  SELECT p.{key} AS pk, p.pickup_longitude AS x, p.pickup_latitude AS y, b.cartodb_id, b.name
  FROM {points} p JOIN zone_boxes b
    ON p.pickup_longitude > b.xmin AND p.pickup_longitude < b.xmax
   AND p.pickup_latitude > b.ymin AND p.pickup_latitude < b.ymax
),
tested AS (
  SELECT c.pk, c.cartodb_id, c.name,
    sum(CASE WHEN ((e.y1 > c.y) <> (e.y2 > c.y))
              AND (((e.x2 - e.x1) * (c.y - e.y1) - (c.x - e.x1) * (e.y2 - e.y1) > 0) = (e.y2 > e.y1))
             THEN 1 ELSE 0 END) AS crossings,
    bool_or(((e.x2 - e.x1) * (c.y - e.y1) - (c.x - e.x1) * (e.y2 - e.y1) = 0)
            AND c.x BETWEEN least(e.x1, e.x2) AND greatest(e.x1, e.x2)
            AND c.y BETWEEN least(e.y1, e.y2) AND greatest(e.y1, e.y2)) AS on_edge
  FROM cand c JOIN zone_edges e ON c.cartodb_id = e.cartodb_id
  GROUP BY ALL
),
contained AS (
  SELECT pk, cartodb_id, name FROM tested WHERE crossings % 2 = 1 AND NOT on_edge
)"""


_PREPARED = (
    _BASE
    + ","
    + _containment("firsts", "unique_key")
    + """,
prepared AS (
  SELECT f.*, c.name, c.cartodb_id FROM firsts f JOIN contained c ON f.unique_key = c.pk
),
typed AS (
  SELECT * REPLACE (
           try_strptime(left(trip_start_timestamp, 19), '%Y-%m-%d %H:%M:%S') AS trip_start_timestamp,
           try_strptime(left(trip_end_timestamp, 19), '%Y-%m-%d %H:%M:%S') AS trip_end_timestamp),
         dayofweek(try_strptime(left(trip_start_timestamp, 19), '%Y-%m-%d %H:%M:%S')) + 1 AS day_of_week
  FROM prepared
)"""
)

PREPARED_TRIPS = "WITH" + _PREPARED + "\nSELECT * FROM prepared"

ZONE_CENTROIDS = (
    "WITH"
    + _PREPARED
    + """
SELECT name, CAST(sum(CAST(pickup_longitude AS DECIMAL(38,18))) AS DOUBLE) / count(*) AS average_longitude,
       CAST(sum(CAST(pickup_latitude AS DECIMAL(38,18))) AS DOUBLE) / count(*) AS average_latitude,
       count(*) AS n_trips
FROM prepared GROUP BY name"""
)

PICKUP_ZONES = (
    "WITH"
    + _BASE
    + ", pts AS (SELECT * FROM taxi_trips WHERE NOT isnan(pickup_longitude) AND NOT isnan(pickup_latitude)),"
    + _containment("pts", "ingest_seq")
    + """
SELECT t.ingest_seq, t.pickup_longitude, t.pickup_latitude, c.name, c.cartodb_id
FROM pts t JOIN contained c ON t.ingest_seq = c.pk"""
)

ZONE_JOIN_REPORT = (
    "WITH"
    + _BASE
    + ","
    + _containment("firsts", "unique_key")
    + """,
per_trip AS (
  SELECT f.unique_key, count(c.pk) AS k FROM firsts f LEFT JOIN contained c ON f.unique_key = c.pk GROUP BY ALL
)
SELECT count(*) AS n_trips, count(*) FILTER (WHERE k = 0) AS n_unmatched,
       count(*) FILTER (WHERE k = 1) AS n_single, count(*) FILTER (WHERE k >= 2) AS n_multi,
       CAST(sum(k) AS BIGINT) AS n_rows_out
FROM per_trip"""
)

# Travel minutes from stored routing answers, fully read and first number.
_ROUTES = """
route_text AS (
  SELECT *, json_extract_string(response, '$.rows[0].elements[0].duration.text') AS duration_text
  FROM route_responses
),
route_latest AS (
  SELECT origin_name AS origin, destination_name AS destination, requested_at, duration_text,
    CASE WHEN regexp_matches(duration_text, '(\\d+)\\s*day') OR regexp_matches(duration_text, '(\\d+)\\s*hour')
              OR regexp_matches(duration_text, '(\\d+)\\s*min')
         THEN 1440 * coalesce(TRY_CAST(nullif(regexp_extract(duration_text, '(\\d+)\\s*day', 1), '') AS BIGINT), 0)
            + 60 * coalesce(TRY_CAST(nullif(regexp_extract(duration_text, '(\\d+)\\s*hour', 1), '') AS BIGINT), 0)
            + coalesce(TRY_CAST(nullif(regexp_extract(duration_text, '(\\d+)\\s*min', 1), '') AS BIGINT), 0)
    END AS minutes_full,
    TRY_CAST(nullif(regexp_extract(duration_text, '^\\s*(\\d+)', 1), '') AS BIGINT) AS minutes_leading
  FROM route_text WHERE duration_text IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY origin_name, destination_name
                             ORDER BY requested_at DESC, response_id DESC) = 1
)"""

TRAVEL_MATRIX = (
    "WITH"
    + _ROUTES
    + "\nSELECT origin, destination, requested_at, minutes_full AS travel_minutes FROM route_latest"
)

TRAVEL_TIMES = (
    "WITH"
    + _ROUTES
    + f"""
SELECT destination, duration_text, minutes_full AS travel_minutes
FROM route_latest WHERE origin = {DEFAULT_ORIGIN}"""
)

ROUTE_DURATION_MINUTES = """
SELECT response_id, origin_name, destination_name,
  json_extract_string(response, '$.status') AS status,
  json_extract_string(response, '$.rows[0].elements[0].status') AS element_status,
  json_extract_string(response, '$.rows[0].elements[0].duration.text') AS duration_text,
  CASE WHEN regexp_matches(duration_text, '(\\d+)\\s*(day|hour|min)')
       THEN 1440 * coalesce(TRY_CAST(nullif(regexp_extract(duration_text, '(\\d+)\\s*day', 1), '') AS BIGINT), 0)
          + 60 * coalesce(TRY_CAST(nullif(regexp_extract(duration_text, '(\\d+)\\s*hour', 1), '') AS BIGINT), 0)
          + coalesce(TRY_CAST(nullif(regexp_extract(duration_text, '(\\d+)\\s*min', 1), '') AS BIGINT), 0)
  END AS minutes_full,
  TRY_CAST(nullif(regexp_extract(duration_text, '(\\d+)', 1), '') AS BIGINT) AS minutes_first
FROM route_responses"""


def _staged_scores(weekday_expr: str, minutes_col: str, weights=(0.2, 0.4, 0.4)) -> str:
    """Scores computed in stages: three cohort tables, rate tables per cohort,
    an outer-joined paid blend and a unioned rides blend."""
    wr, wm, ws = weights
    return f"""
c_recent AS (
  SELECT * FROM typed
  WHERE trip_start_timestamp BETWEEN {AS_OF} - INTERVAL 70 DAY AND {AS_OF}
    AND hour(trip_start_timestamp) = hour({AS_OF})
),
c_month AS (
  SELECT * FROM typed
  WHERE trip_start_timestamp < date_trunc('year', {AS_OF})
    AND month(trip_start_timestamp) = month({AS_OF})
    AND day_of_week = {weekday_expr}
),
c_day AS (
  SELECT * FROM typed
  WHERE trip_start_timestamp < date_trunc('year', {AS_OF})
    AND month(trip_start_timestamp) = month({AS_OF}) AND day(trip_start_timestamp) = day({AS_OF})
),
r_recent AS (SELECT name, sum(trip_total) / nullif(sum(trip_seconds) / 60.0, 0) AS paid,
                    count(*) / nullif(sum(trip_seconds) / 60.0, 0) AS rides FROM c_recent GROUP BY name),
r_month AS (SELECT name, sum(trip_total) / nullif(sum(trip_seconds) / 60.0, 0) AS paid,
                   count(*) / nullif(sum(trip_seconds) / 60.0, 0) AS rides FROM c_month GROUP BY name),
r_day AS (SELECT name, sum(trip_total) / nullif(sum(trip_seconds) / 60.0, 0) AS paid,
                 count(*) / nullif(sum(trip_seconds) / 60.0, 0) AS rides FROM c_day GROUP BY name),
paid_blend AS (
  SELECT coalesce(a.name, b.name, c.name) AS name,
         coalesce(a.paid * {wr}, 0) + coalesce(b.paid * {wm}, 0) + coalesce(c.paid * {ws}, 0) AS paid_blend
  FROM r_recent a FULL JOIN r_month b ON a.name = b.name
  FULL JOIN r_day c ON coalesce(a.name, b.name) = c.name
),
rides_blend AS (
  SELECT name, sum(w) AS rides_blend FROM (
    SELECT name, rides * {wr} AS w FROM r_recent UNION ALL
    SELECT name, rides * {wm} FROM r_month UNION ALL
    SELECT name, rides * {ws} FROM r_day) GROUP BY name
),
blends AS (
  SELECT p.name, p.paid_blend, r.rides_blend, r.rides_blend * p.paid_blend AS revenue_potential
  FROM paid_blend p JOIN rides_blend r ON p.name = r.name
),
scores AS (
  SELECT b.*, t.{minutes_col} AS travel_minutes,
         b.revenue_potential * (60 - t.{minutes_col}) AS final_potential
  FROM blends b JOIN route_latest t ON t.destination = b.name AND t.origin = {DEFAULT_ORIGIN}
)"""


_ALIGNED = f"dayofweek({AS_OF}) + 1"
_LITERAL = f"isodow({AS_OF}) - 1"

ZONE_RATE_BLENDS = "WITH" + _PREPARED + "," + _ROUTES + "," + _staged_scores(_ALIGNED, "minutes_full") + "\nSELECT * FROM blends"

SCORE_ZONES = (
    "WITH"
    + _PREPARED
    + ","
    + _ROUTES
    + ","
    + _staged_scores(_ALIGNED, "minutes_full")
    + "\nSELECT name, paid_blend, rides_blend, revenue_potential, travel_minutes, final_potential FROM scores"
)

SCORE_ZONES_LITERAL = (
    "WITH"
    + _PREPARED
    + ","
    + _ROUTES
    + ","
    + _staged_scores(_LITERAL, "minutes_leading")
    + "\nSELECT name, paid_blend, rides_blend, revenue_potential, travel_minutes, final_potential FROM scores"
)

_BEST = """
SELECT name, final_potential,
  'Based on the time and your current location, the neighborhood with the highest final potential '
  || 'revenue per minute is ' || name || ' with a value of $' || printf('%.2f', round(final_potential, 2)) || '.'
  AS message
FROM scores WHERE final_potential IS NOT NULL
ORDER BY final_potential DESC, name LIMIT 1"""

RECOMMEND_ZONE = SCORE_ZONES.rsplit("\nSELECT", 1)[0] + _BEST
RECOMMEND_ZONE_LITERAL = SCORE_ZONES_LITERAL.rsplit("\nSELECT", 1)[0] + _BEST

TOP_ZONES = (
    SCORE_ZONES.rsplit("\nSELECT", 1)[0]
    + """
SELECT CAST(row_number() OVER (ORDER BY final_potential DESC, name) AS INTEGER) AS rank, name, final_potential
FROM scores WHERE final_potential IS NOT NULL
ORDER BY final_potential DESC, name LIMIT 5"""
)

COHORT_ZONE_RATES = (
    "WITH"
    + _PREPARED
    + ","
    + _ROUTES
    + ","
    + _staged_scores(_ALIGNED, "minutes_full")
    + """
SELECT cohort, name, count(*) AS n_trips, sum(trip_total) AS total_paid,
       CAST(sum(trip_seconds) AS BIGINT) AS total_seconds,
       sum(trip_total) / nullif(sum(trip_seconds) / 60.0, 0) AS paid_per_minute,
       count(*) / nullif(sum(trip_seconds) / 60.0, 0) AS rides_per_minute
FROM (SELECT 'recent' AS cohort, * FROM c_recent UNION ALL
      SELECT 'month_weekday', * FROM c_month UNION ALL
      SELECT 'same_day', * FROM c_day)
GROUP BY cohort, name"""
)

# Every request scored against its own moment, brute force over the trips.
RECOMMEND_FOR_REQUESTS = (
    "WITH"
    + _PREPARED
    + ","
    + _ROUTES
    + """,
reqs AS (
  SELECT DISTINCT ON (request_id) r.request_id, r.taxi_id, z.name AS origin, r.requested_at AS as_of,
         r.horizon_minutes
  FROM ride_requests r JOIN neighborhoods z ON lower(trim(r.origin_name)) = lower(z.name)
  ORDER BY request_id
),
flags AS (
  SELECT q.request_id, t.name, t.trip_total, t.trip_seconds,
    (t.trip_start_timestamp BETWEEN q.as_of - INTERVAL 70 DAY AND q.as_of
      AND hour(t.trip_start_timestamp) = hour(q.as_of)) AS in_recent,
    (t.trip_start_timestamp < date_trunc('year', q.as_of) AND month(t.trip_start_timestamp) = month(q.as_of)
      AND t.day_of_week = dayofweek(q.as_of) + 1) AS in_month,
    (t.trip_start_timestamp < date_trunc('year', q.as_of) AND month(t.trip_start_timestamp) = month(q.as_of)
      AND day(t.trip_start_timestamp) = day(q.as_of)) AS in_day
  FROM reqs q JOIN typed t
    ON (t.trip_start_timestamp BETWEEN q.as_of - INTERVAL 70 DAY AND q.as_of)
    OR (t.trip_start_timestamp < date_trunc('year', q.as_of) AND month(t.trip_start_timestamp) = month(q.as_of))
),
sums AS (
  SELECT request_id, name,
    sum(trip_total) FILTER (WHERE in_recent) AS p_r, sum(trip_seconds) FILTER (WHERE in_recent) AS s_r,
    count(*) FILTER (WHERE in_recent) AS n_r,
    sum(trip_total) FILTER (WHERE in_month) AS p_m, sum(trip_seconds) FILTER (WHERE in_month) AS s_m,
    count(*) FILTER (WHERE in_month) AS n_m,
    sum(trip_total) FILTER (WHERE in_day) AS p_d, sum(trip_seconds) FILTER (WHERE in_day) AS s_d,
    count(*) FILTER (WHERE in_day) AS n_d
  FROM flags WHERE in_recent OR in_month OR in_day GROUP BY ALL
),
blends AS (
  SELECT request_id, name,
    coalesce(0.2 * p_r / nullif(s_r / 60.0, 0), 0) + coalesce(0.4 * p_m / nullif(s_m / 60.0, 0), 0)
      + coalesce(0.4 * p_d / nullif(s_d / 60.0, 0), 0) AS paid_blend,
    CASE WHEN nullif(s_r, 0) IS NULL AND nullif(s_m, 0) IS NULL AND nullif(s_d, 0) IS NULL THEN NULL
      ELSE coalesce(0.2 * n_r / nullif(s_r / 60.0, 0), 0) + coalesce(0.4 * n_m / nullif(s_m / 60.0, 0), 0)
         + coalesce(0.4 * n_d / nullif(s_d / 60.0, 0), 0) END AS rides_blend
  FROM sums
),
scored AS (
  SELECT q.request_id, q.taxi_id, q.origin, q.as_of AS requested_at, b.name,
         b.rides_blend * b.paid_blend * (q.horizon_minutes - t.minutes_full) AS final_potential
  FROM reqs q JOIN blends b ON b.request_id = q.request_id
  JOIN route_latest t ON t.origin = q.origin AND t.destination = b.name
)
SELECT * FROM scored WHERE final_potential IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY final_potential DESC, name) = 1"""
)

NULL_COUNTS = "SELECT column_name, missing FROM (UNPIVOT (SELECT " + ", ".join(
    [
        f"count(*) FILTER (WHERE {c} IS NULL{' OR isnan(' + c + ')' if c in _DOUBLES else ''}) AS {c}"
        for c in (
            "unique_key taxi_id trip_start_timestamp trip_end_timestamp trip_seconds trip_miles "
            "pickup_census_tract dropoff_census_tract pickup_community_area dropoff_community_area "
            "fare tips tolls extras trip_total payment_type company pickup_latitude pickup_longitude "
            "pickup_location dropoff_latitude dropoff_longitude dropoff_location ingest_seq"
        ).split()
    ]
) + " FROM taxi_trips) ON COLUMNS(*) INTO NAME column_name VALUE missing)"

DEDUP_FIRST_COMPLETE = "WITH" + _BASE + "\nSELECT * FROM firsts"

DUPLICATE_KEYS = """
SELECT unique_key, count(*) AS n_rows,
       count(DISTINCT (taxi_id, trip_start_timestamp, trip_end_timestamp, trip_seconds, trip_miles,
              pickup_census_tract, dropoff_census_tract, pickup_community_area, dropoff_community_area,
              fare, tips, tolls, extras, trip_total, payment_type, company, pickup_latitude, pickup_longitude,
              pickup_location, dropoff_latitude, dropoff_longitude, dropoff_location)) AS n_versions,
       min(ingest_seq) AS first_seq, max(ingest_seq) AS last_seq
FROM taxi_trips GROUP BY unique_key HAVING count(*) >= 2"""

_NUMERIC = (
    "trip_seconds trip_miles pickup_census_tract dropoff_census_tract pickup_community_area "
    "dropoff_community_area fare tips tolls extras trip_total pickup_latitude pickup_longitude "
    "dropoff_latitude dropoff_longitude ingest_seq"
).split()

DESCRIBE_TRIPS = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
  quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max
FROM (SELECT CAST({c} AS DOUBLE) AS v FROM taxi_trips WHERE {c} IS NOT NULL AND NOT isnan(CAST({c} AS DOUBLE)))"""
    for c in _NUMERIC
)

LATE_ARRIVAL_REPORT = """
WITH t AS (
  SELECT ingest_seq, try_strptime(left(trip_start_timestamp, 19), '%Y-%m-%d %H:%M:%S') AS ts FROM taxi_trips
),
l AS (
  SELECT ts, max(ts) OVER (ORDER BY ingest_seq RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
  FROM t
),
g AS (
  SELECT CASE WHEN prev IS NULL OR ts IS NULL OR prev <= ts THEN 0
              ELSE date_diff('second', ts, prev) END AS lag FROM l
)
SELECT CASE WHEN lag = 0 THEN '0' WHEN lag < 86400 THEN 'under_1d' WHEN lag < 7 * 86400 THEN '1d_7d'
            WHEN lag < 30 * 86400 THEN '7d_30d' ELSE 'over_30d' END AS bucket, count(*) AS n
FROM g GROUP BY 1"""

REVERSE_GEOCODE_PICKUPS = (
    "WITH"
    + _PREPARED
    + """,
pos AS (SELECT pickup_longitude, pickup_latitude, count(*) AS n_trips FROM prepared GROUP BY ALL),
d AS (
  SELECT p.pickup_longitude, p.pickup_latitude, l.place_id, l.address,
    2 * 6371.0 * asin(sqrt(least(1.0,
        pow(sin(radians(l.latitude - p.pickup_latitude) / 2), 2)
      + cos(radians(p.pickup_latitude)) * cos(radians(l.latitude))
        * pow(sin(radians(l.longitude - p.pickup_longitude) / 2), 2)))) AS distance_km
  FROM pos p, places l
),
best AS (
  SELECT * FROM d WHERE distance_km <= 0.5
  QUALIFY row_number() OVER (PARTITION BY pickup_longitude, pickup_latitude ORDER BY distance_km, place_id) = 1
)
SELECT p.pickup_longitude, p.pickup_latitude, p.n_trips, b.place_id, b.address, b.distance_km
FROM pos p LEFT JOIN best b USING (pickup_longitude, pickup_latitude)"""
)

_RAW_COLUMNS = (
    "unique_key taxi_id trip_start_timestamp trip_end_timestamp trip_seconds trip_miles "
    "pickup_census_tract dropoff_census_tract pickup_community_area dropoff_community_area "
    "fare tips tolls extras trip_total payment_type company pickup_latitude pickup_longitude "
    "pickup_location dropoff_latitude dropoff_longitude dropoff_location ingest_seq"
).split()
_SPARSE = ["pickup_census_tract", "dropoff_census_tract", "pickup_community_area", "dropoff_community_area"]
_KEPT = [c for c in _RAW_COLUMNS if c not in _SPARSE]
_START = "try_strptime(left(trip_start_timestamp, 19), '%Y-%m-%d %H:%M:%S')"
_END = "try_strptime(left(trip_end_timestamp, 19), '%Y-%m-%d %H:%M:%S')"


def _missing(c: str) -> str:
    return f"({c} IS NULL{' OR isnan(' + c + ')' if c in _DOUBLES else ''})"


_LOCATED = "dropoff_location IS NOT NULL AND NOT " + _missing("pickup_latitude")
_COMPLETE_RAW = _LOCATED + " AND " + " AND ".join(f"NOT {_missing(c)}" for c in _KEPT)

DROP_TRIPS_MISSING_LOCATION = f"SELECT * FROM taxi_trips WHERE {_LOCATED}"

DROP_INCOMPLETE_TRIPS = f"SELECT {', '.join(_KEPT)} FROM taxi_trips WHERE " + " AND ".join(
    f"NOT {_missing(c)}" for c in _KEPT
)

UNIQUE_KEY_FREQUENCIES = f"SELECT unique_key, count(*) AS n FROM taxi_trips WHERE {_COMPLETE_RAW} GROUP BY unique_key"

DISTINCT_COUNTS = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(DISTINCT {c}) AS n_distinct FROM taxi_trips WHERE {_COMPLETE_RAW}"
    for c in _KEPT
)

COLUMN_INFO = "\nUNION ALL\n".join(
    f"""SELECT CAST({i + 1} AS INTEGER) AS position, '{c}' AS column_name,
  CASE typeof(any_value({c})) WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'bigint' WHEN 'DOUBLE' THEN 'double' END
    AS data_type,
  count({c}) AS non_null FROM taxi_trips"""
    for i, c in enumerate(_RAW_COLUMNS)
)

_STAGES = [
    ("raw", "TRUE", _RAW_COLUMNS),
    ("no_missing_dropoff", "dropoff_location IS NOT NULL", _RAW_COLUMNS),
    ("no_missing_pickup", _LOCATED, _RAW_COLUMNS),
    ("sparse_removed", _LOCATED, _KEPT),
    ("complete", _COMPLETE_RAW, _KEPT),
]

CLEANING_NULL_REPORT = "\nUNION ALL\n".join(
    f"SELECT '{s}' AS stage, '{c}' AS column_name, count(*) FILTER (WHERE {_missing(c)}) AS missing "
    f"FROM taxi_trips WHERE {cond}"
    for s, cond, cols in _STAGES
    for c in cols
)

TABLE_SHAPE = (
    "WITH"
    + _PREPARED
    + f"""
SELECT 'raw' AS stage, count(*) AS n_rows, CAST(24 AS INTEGER) AS n_columns FROM taxi_trips
UNION ALL SELECT 'located', count(*), CAST(24 AS INTEGER) FROM taxi_trips WHERE {_LOCATED}
UNION ALL SELECT 'complete', count(*), CAST(20 AS INTEGER) FROM complete
UNION ALL SELECT 'deduplicated', count(*), CAST(20 AS INTEGER) FROM firsts
UNION ALL SELECT 'zoned', count(*), CAST(22 AS INTEGER) FROM prepared"""
)

PARSE_TRIP_TIMESTAMPS = f"""
SELECT ingest_seq, {_START} AS start_ts, {_END} AS end_ts,
       date_diff('second', {_START}, {_END}) AS duration_check
FROM taxi_trips"""

CALENDAR_PARTS = f"""
SELECT ingest_seq, year(s) AS year, month(s) AS month, day(s) AS day, hour(s) AS hour,
       dayofweek(s) + 1 AS day_of_week, isodow(s) - 1 AS weekday
FROM (SELECT ingest_seq, {_START} AS s FROM taxi_trips)"""

FIRST_ROWS = "SELECT * FROM taxi_trips ORDER BY ingest_seq LIMIT 5"

TRIP_PAGE = f"""
SELECT * EXCLUDE (ts) FROM (
  SELECT *, {_START} AS ts,
         row_number() OVER (ORDER BY {_START}, ingest_seq) AS position
  FROM taxi_trips
  WHERE {_START} >= TIMESTAMP '2020-11-01 00:00:00' AND {_START} < TIMESTAMP '2023-11-01 00:00:00'
) WHERE position <= 100000"""

LOOKUP_TRIP_KEY = """
SELECT * FROM taxi_trips WHERE unique_key = (
  SELECT unique_key FROM taxi_trips GROUP BY unique_key ORDER BY count(*) DESC, unique_key LIMIT 1)"""

EXPORT_TRIP_RANGE = f"""
SELECT * FROM taxi_trips
WHERE {_START} >= TIMESTAMP '2020-11-01 00:00:00' AND {_START} < TIMESTAMP '2023-11-01 00:00:00'"""

_TOKENS = "('NA', 'N/A', 'NaN', 'null', 'None')"

READ_TRIPS_CSV = "SELECT " + ", ".join(
    (
        f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}"
        if c in _DOUBLES
        else f"CASE WHEN {c} IN {_TOKENS} THEN NULL ELSE {c} END AS {c}"
        if c in ("unique_key", "taxi_id", "trip_start_timestamp", "trip_end_timestamp", "payment_type", "company",
                 "pickup_location", "dropoff_location")
        else c
    )
    for c in _RAW_COLUMNS
) + " FROM taxi_trips"

REQUEST_TIME_CONTEXT = """
SELECT DISTINCT ON (request_id) request_id, requested_at AS as_of, requested_at - INTERVAL 70 DAY AS cutoff,
  hour(requested_at) AS hour, isodow(requested_at) - 1 AS weekday, dayofweek(requested_at) + 1 AS day_of_week,
  month(requested_at) AS month, day(requested_at) AS day, date_trunc('year', requested_at)::TIMESTAMP AS year_start
FROM ride_requests ORDER BY request_id"""

ROUTE_RESPONSE_STATUS = """
SELECT json_extract_string(response, '$.status') AS status,
       json_extract_string(response, '$.rows[0].elements[0].status') AS element_status,
       count(*) AS n,
       count(json_extract_string(response, '$.rows[0].elements[0].duration.text')) AS n_with_duration
FROM route_responses GROUP BY ALL"""

NORMALIZE_TRIPS = "WITH" + _PREPARED + "\nSELECT * FROM typed"

_RATES = """count(*) AS n_trips, sum(trip_total) AS total_paid, CAST(sum(trip_seconds) AS BIGINT) AS total_seconds,
  sum(trip_total) / nullif(sum(trip_seconds) / 60.0, 0) AS paid_per_minute,
  count(*) / nullif(sum(trip_seconds) / 60.0, 0) AS rides_per_minute"""

ZONE_HISTORY_PROFILE = (
    "WITH"
    + _PREPARED
    + """
SELECT name, count(*) AS n_trips, min(trip_start_timestamp) AS first_start, max(trip_start_timestamp) AS last_start,
  sum(trip_total) AS total_paid, CAST(sum(trip_seconds) AS BIGINT) AS total_seconds,
  sum(trip_total) / nullif(sum(trip_seconds) / 60.0, 0) AS paid_per_minute,
  count(*) / nullif(sum(trip_seconds) / 60.0, 0) AS rides_per_minute,
  avg(pickup_longitude) AS average_longitude, avg(pickup_latitude) AS average_latitude
FROM typed GROUP BY name"""
)

ZONE_HOUR_RATES = (
    "WITH"
    + _PREPARED
    + f"""
SELECT name, CAST(hour(trip_start_timestamp) AS INTEGER) AS hour, {_RATES}
FROM typed WHERE trip_start_timestamp IS NOT NULL GROUP BY ALL"""
)

STREAM_ZONE_DAILY_RATES = (
    "WITH"
    + _PREPARED
    + f"""
SELECT name, CAST(trip_start_timestamp AS DATE) AS trip_date, {_RATES}
FROM typed WHERE trip_start_timestamp IS NOT NULL GROUP BY ALL"""
)

PUBLISH_TRIPS_BY_MONTH = (
    "WITH"
    + _PREPARED
    + """
SELECT CAST(year(trip_start_timestamp) AS INTEGER) AS year, CAST(month(trip_start_timestamp) AS INTEGER) AS month,
       count(*) AS n_rows
FROM typed GROUP BY ALL"""
)

COMPANY_TRIP_COUNTS = (
    "WITH"
    + _PREPARED
    + """,
k AS (SELECT DISTINCT unique_key, company FROM prepared)
SELECT company, count(*) AS n_trips, count(*) / sum(count(*)) OVER () AS share FROM k GROUP BY company"""
)

UNMATCHED_PICKUP_POINTS = (
    "WITH"
    + _BASE
    + ","
    + _containment("firsts", "unique_key")
    + """
SELECT pickup_longitude, pickup_latitude, count(*) AS n_trips
FROM firsts WHERE unique_key NOT IN (SELECT pk FROM contained) GROUP BY ALL"""
)

REJECTED_TRIPS = (
    "WITH"
    + _BASE
    + ","
    + _containment("firsts", "unique_key")
    + f""",
first_seq AS (SELECT unique_key, min(ingest_seq) AS s FROM complete GROUP BY unique_key)
SELECT ingest_seq, unique_key, 'missing_dropoff_location' AS reason FROM taxi_trips WHERE dropoff_location IS NULL
UNION ALL
SELECT ingest_seq, unique_key, 'missing_pickup_latitude' FROM taxi_trips
  WHERE dropoff_location IS NOT NULL AND {_missing("pickup_latitude")}
UNION ALL
SELECT ingest_seq, unique_key, 'incomplete' FROM taxi_trips WHERE {_LOCATED} AND NOT ({_COMPLETE_RAW})
UNION ALL
SELECT c.ingest_seq, c.unique_key, 'duplicate_key' FROM complete c JOIN first_seq f USING (unique_key)
  WHERE c.ingest_seq > f.s
UNION ALL
SELECT c.ingest_seq, c.unique_key, 'outside_zones' FROM complete c JOIN first_seq f USING (unique_key)
  WHERE c.ingest_seq = f.s AND c.unique_key NOT IN (SELECT pk FROM contained)"""
)

_COHORTS = "WITH" + _PREPARED + "," + _ROUTES + "," + _staged_scores(_ALIGNED, "minutes_full")

RECENT_COHORT = _COHORTS + "\nSELECT * FROM c_recent"
MONTH_WEEKDAY_COHORT = _COHORTS + "\nSELECT * FROM c_month"
SAME_DAY_COHORT = _COHORTS + "\nSELECT * FROM c_day"

COHORT_SIZES = (
    _COHORTS
    + f""",
c_literal AS (
  SELECT * FROM typed
  WHERE trip_start_timestamp < date_trunc('year', {AS_OF})
    AND month(trip_start_timestamp) = month({AS_OF}) AND day_of_week = {_LITERAL}
)
SELECT 'recent' AS cohort, count(*) AS n_rows, count(DISTINCT name) AS n_zones FROM c_recent
UNION ALL SELECT 'month_weekday', count(*), count(DISTINCT name) FROM c_month
UNION ALL SELECT 'same_day', count(*), count(DISTINCT name) FROM c_day
UNION ALL SELECT 'month_weekday_literal', count(*), count(DISTINCT name) FROM c_literal"""
)

SAVE_SCORING_TABLES = (
    _COHORTS
    + """
SELECT 'past_4_weeks' AS table_name, count(*) AS row_count FROM c_recent
UNION ALL SELECT 'same_month_last_years', count(*) FROM c_month
UNION ALL SELECT 'same_day_prior_years', count(*) FROM c_day
UNION ALL SELECT 'avg_paid_per_minute_past_4_weeks', count(DISTINCT name) FROM c_recent
UNION ALL SELECT 'avg_rides_per_minute_past_4_weeks', count(DISTINCT name) FROM c_recent
UNION ALL SELECT 'avg_paid_per_minute_same_month_last_years', count(DISTINCT name) FROM c_month
UNION ALL SELECT 'avg_rides_per_minute_same_month_last_years', count(DISTINCT name) FROM c_month
UNION ALL SELECT 'avg_paid_per_minute_same_day_prior_years', count(DISTINCT name) FROM c_day
UNION ALL SELECT 'avg_rides_per_minute_same_day_prior_years', count(DISTINCT name) FROM c_day"""
)

SCORE_ALL_ORIGINS = (
    _COHORTS
    + """
SELECT t.origin, b.name, b.revenue_potential * (60 - t.minutes_full) AS final_potential
FROM blends b JOIN route_latest t ON t.destination = b.name
WHERE t.origin IN (SELECT name FROM neighborhoods)
  AND b.revenue_potential * (60 - t.minutes_full) IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY t.origin ORDER BY final_potential DESC, b.name) = 1"""
)

_CENTROIDS = """
centroids AS (
  SELECT name, CAST(sum(CAST(pickup_longitude AS DECIMAL(38,18))) AS DOUBLE) / count(*) AS lon,
         CAST(sum(CAST(pickup_latitude AS DECIMAL(38,18))) AS DOUBLE) / count(*) AS lat
  FROM prepared GROUP BY name
),
estimates AS (
  SELECT c.name AS destination,
    2 * 6371.0 * asin(sqrt(least(1.0,
        pow(sin(radians(c.lat - o.lat) / 2), 2)
      + cos(radians(o.lat)) * cos(radians(c.lat)) * pow(sin(radians(c.lon - o.lon) / 2), 2)))) AS distance_km
  FROM centroids c, (SELECT lat, lon FROM centroids WHERE name = """ + DEFAULT_ORIGIN + """) o
)"""

ESTIMATED_TRAVEL_TIMES = (
    "WITH"
    + _PREPARED
    + ","
    + _CENTROIDS
    + "\nSELECT destination, distance_km, distance_km / 30.0 * 60 AS travel_minutes FROM estimates"
)

RECOMMEND_ZONE_ESTIMATED = (
    _COHORTS
    + ","
    + _CENTROIDS
    + """,
scores_est AS (
  SELECT b.name, b.revenue_potential * (60 - e.distance_km / 30.0 * 60) AS final_potential
  FROM blends b JOIN estimates e ON e.destination = b.name
)
SELECT name, final_potential,
  'Based on the time and your current location, the neighborhood with the highest final potential '
  || 'revenue per minute is ' || name || ' with a value of $' || printf('%.2f', round(final_potential, 2)) || '.'
  AS message
FROM scores_est WHERE final_potential IS NOT NULL
ORDER BY final_potential DESC, name LIMIT 1"""
)


def _moment_best(contexts: str, key: str, weekday_of: str, minutes_col: str, origin_of: str, horizon_of: str) -> str:
    """Brute-force best zone per context row: CTE ``best`` (key, origin, name, final_potential)."""
    return f"""
ctx AS ({contexts}),
flags AS (
  SELECT q.{key} AS k, t.name, t.trip_total, t.trip_seconds,
    (t.trip_start_timestamp BETWEEN q.as_of - INTERVAL 70 DAY AND q.as_of
      AND hour(t.trip_start_timestamp) = hour(q.as_of)) AS in_recent,
    (t.trip_start_timestamp < date_trunc('year', q.as_of) AND month(t.trip_start_timestamp) = month(q.as_of)
      AND t.day_of_week = {weekday_of}) AS in_month,
    (t.trip_start_timestamp < date_trunc('year', q.as_of) AND month(t.trip_start_timestamp) = month(q.as_of)
      AND day(t.trip_start_timestamp) = day(q.as_of)) AS in_day
  FROM (SELECT DISTINCT {key}, as_of FROM ctx) q JOIN typed t
    ON (t.trip_start_timestamp BETWEEN q.as_of - INTERVAL 70 DAY AND q.as_of)
    OR (t.trip_start_timestamp < date_trunc('year', q.as_of) AND month(t.trip_start_timestamp) = month(q.as_of))
),
sums AS (
  SELECT k, name,
    sum(trip_total) FILTER (WHERE in_recent) AS p_r, sum(trip_seconds) FILTER (WHERE in_recent) AS s_r,
    count(*) FILTER (WHERE in_recent) AS n_r,
    sum(trip_total) FILTER (WHERE in_month) AS p_m, sum(trip_seconds) FILTER (WHERE in_month) AS s_m,
    count(*) FILTER (WHERE in_month) AS n_m,
    sum(trip_total) FILTER (WHERE in_day) AS p_d, sum(trip_seconds) FILTER (WHERE in_day) AS s_d,
    count(*) FILTER (WHERE in_day) AS n_d
  FROM flags WHERE in_recent OR in_month OR in_day GROUP BY ALL
),
bl AS (
  SELECT k, name,
    coalesce(0.2 * p_r / nullif(s_r / 60.0, 0), 0) + coalesce(0.4 * p_m / nullif(s_m / 60.0, 0), 0)
      + coalesce(0.4 * p_d / nullif(s_d / 60.0, 0), 0) AS paid_blend,
    CASE WHEN nullif(s_r, 0) IS NULL AND nullif(s_m, 0) IS NULL AND nullif(s_d, 0) IS NULL THEN NULL
      ELSE coalesce(0.2 * n_r / nullif(s_r / 60.0, 0), 0) + coalesce(0.4 * n_m / nullif(s_m / 60.0, 0), 0)
         + coalesce(0.4 * n_d / nullif(s_d / 60.0, 0), 0) END AS rides_blend
  FROM sums
),
best AS (
  SELECT q.*, b.name, b.rides_blend * b.paid_blend * ({horizon_of} - t.{minutes_col}) AS final_potential
  FROM ctx q JOIN bl b ON b.k = q.{key}
  JOIN route_latest t ON t.origin = {origin_of} AND t.destination = b.name
  WHERE b.rides_blend * b.paid_blend * ({horizon_of} - t.{minutes_col}) IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY q.{key}, {origin_of} ORDER BY final_potential DESC, b.name) = 1
)"""


HOURLY_RECOMMENDATION_GRID = (
    "WITH"
    + _PREPARED
    + ","
    + _ROUTES
    + ","
    + _moment_best(
        """SELECT CAST(h AS INTEGER) AS hour, TIMESTAMP '2023-10-25 00:30:00' + h * INTERVAL 1 HOUR AS as_of,
                  n.name AS origin
           FROM range(24) r(h), (SELECT name FROM neighborhoods) n""",
        "hour",
        "dayofweek(q.as_of) + 1",
        "minutes_full",
        "q.origin",
        "60",
    )
    + "\nSELECT origin, hour, name, final_potential FROM best"
)

_REQUESTS = """SELECT DISTINCT ON (request_id) r.request_id, r.taxi_id, z.name AS origin, r.requested_at AS as_of,
         r.horizon_minutes
  FROM ride_requests r JOIN neighborhoods z ON lower(trim(r.origin_name)) = lower(z.name)
  ORDER BY request_id"""

SCORING_MODE_COMPARISON = (
    "WITH"
    + _PREPARED
    + ","
    + _ROUTES
    + ",\n"
    + "aligned AS (WITH"
    + _moment_best(_REQUESTS, "request_id", "dayofweek(q.as_of) + 1", "minutes_full", "q.origin", "q.horizon_minutes")
    + " SELECT request_id, name, final_potential FROM best),\n"
    + "literal AS (WITH"
    + _moment_best(_REQUESTS, "request_id", "isodow(q.as_of) - 1", "minutes_leading", "q.origin", "q.horizon_minutes")
    + """ SELECT request_id, name, final_potential FROM best)
SELECT coalesce(a.request_id, l.request_id) AS request_id, a.name AS name_default, a.final_potential AS potential_default,
       l.name AS name_literal, l.final_potential AS potential_literal,
       a.name IS DISTINCT FROM l.name AS differs
FROM aligned a FULL JOIN literal l ON a.request_id = l.request_id"""
)

LOAD_NEIGHBORHOODS = """
SELECT cartodb_id, name, polys AS polygons,
  coalesce((SELECT sum(len(r)) FROM (SELECT unnest(p) AS r FROM (SELECT unnest(polys) AS p))), 0) AS n_vertices
FROM (
  SELECT cartodb_id, name,
    CASE json_extract_string(geometry, '$.type')
      WHEN 'MultiPolygon' THEN json_extract(geometry, '$.coordinates')::DOUBLE[][][][]
      WHEN 'Polygon' THEN [json_extract(geometry, '$.coordinates')::DOUBLE[][][]]
    END AS polys
  FROM neighborhoods)"""

ROUTING_REQUEST_BATCH = (
    "WITH"
    + _PREPARED
    + ","
    + _CENTROIDS
    + """
SELECT c.name AS destination, CAST(o.lat AS VARCHAR) || ',' || CAST(o.lon AS VARCHAR) AS origin_text,
       CAST(c.lat AS VARCHAR) || ',' || CAST(c.lon AS VARCHAR) AS destination_text
FROM centroids c, (SELECT lat, lon FROM centroids WHERE name = """
    + DEFAULT_ORIGIN
    + ") o"
)

RECOMMENDATION_BACKTEST = (
    RECOMMEND_FOR_REQUESTS.rsplit("\nSELECT * FROM scored", 1)[0]
    + """,
answers AS (
  SELECT s.*, q.horizon_minutes FROM scored s JOIN reqs q USING (request_id)
  WHERE s.final_potential IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY s.request_id ORDER BY s.final_potential DESC, s.name) = 1
),
met AS (
  SELECT a.request_id,
    count(*) FILTER (WHERE t.name = a.name) AS zone_trips,
    coalesce(sum(t.trip_total) FILTER (WHERE t.name = a.name), 0) AS zone_paid,
    count(*) FILTER (WHERE t.name = a.origin) AS origin_trips,
    coalesce(sum(t.trip_total) FILTER (WHERE t.name = a.origin), 0) AS origin_paid
  FROM answers a JOIN typed t
    ON t.trip_start_timestamp > a.requested_at
   AND t.trip_start_timestamp <= a.requested_at + a.horizon_minutes * INTERVAL 1 MINUTE
   AND (t.name = a.name OR t.name = a.origin)
  GROUP BY a.request_id
)
SELECT a.request_id, a.origin, a.name, a.requested_at, a.horizon_minutes,
       coalesce(m.zone_trips, 0) AS zone_trips, coalesce(m.zone_paid, 0.0) AS zone_paid,
       coalesce(m.origin_trips, 0) AS origin_trips, coalesce(m.origin_paid, 0.0) AS origin_paid
FROM answers a LEFT JOIN met m USING (request_id)"""
)

ZONE_WEEKDAY_HOUR_RATES = (
    "WITH"
    + _PREPARED
    + f"""
SELECT name, day_of_week, CAST(hour(trip_start_timestamp) AS INTEGER) AS hour, {_RATES}
FROM typed WHERE trip_start_timestamp IS NOT NULL GROUP BY ALL"""
)

TAXI_ACTIVITY_PROFILE = (
    "WITH"
    + _PREPARED
    + """,
k AS (SELECT DISTINCT unique_key, taxi_id, trip_start_timestamp, trip_total, trip_seconds FROM prepared)
SELECT taxi_id, count(*) AS n_trips, count(DISTINCT CAST(try_strptime(left(trip_start_timestamp, 19),
       '%Y-%m-%d %H:%M:%S') AS DATE)) AS active_days,
       sum(trip_total) AS total_paid, CAST(sum(trip_seconds) AS BIGINT) AS total_seconds,
       count(*) / sum(count(*)) OVER () AS share
FROM k GROUP BY taxi_id"""
)
