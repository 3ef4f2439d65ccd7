"""Reference SQL for jobs whose result SQL can state exactly, in DuckDB's dialect.

Each statement reads the input tables as views named after them (``event_history``,
``app_records``, ``web_records``, ``feed_responses``, ``run_log``, ``feeds``).  The
tests run the job on Spark and this SQL on DuckDB over the same files and compare the
rows as multisets.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def _strip(sql: str) -> str:
    return "\n".join(line for line in sql.splitlines() if not line.lstrip().startswith("--"))

_STRING_LENGTHS = ("greatest(length(id), length(device_id), length(ip_address), length(user_id), length(uuid), "
                   "length(event_type), length(platform), length(device_type), length(event_source), "
                   "length(ep_questiontype), length(ep_screen), length(ep_label), length(user_email), "
                   "length(meta_browser_user_agent), length(meta_page_origin), length(meta_page_path), "
                   "length(meta_page_title), length(meta_page_url), length(meta_page_search))")
_FIELDS = ("ID, CREATED_AT, DEVICE_ID, IP_ADDRESS, USER_ID, UUID, EVENT_TYPE, PLATFORM, DEVICE_TYPE, "
           "USER_EMAIL, EVENT_PROPERTIES, METADATA")
_EVENT_COLUMNS = ("id, created_at, device_id, ip_address, user_id, uuid, event_type, platform, device_type, "
                  "event_source, ep_questiontype, ep_session_id, ep_screen, ep_from_background, ep_label, "
                  "user_email, meta_browser_user_agent, meta_page_origin, meta_page_path, meta_page_title, "
                  "meta_page_url, meta_page_search")

# Chain order of a user's events: time ascending with NULL last, then id.
CHAIN_WINDOW = "PARTITION BY user_id ORDER BY created_at ASC NULLS LAST, id ASC NULLS LAST"

EVENT_SEQUENCE = f"""
SELECT id AS event_id, user_id,
       lag(id) OVER (w) AS event_previous_id, lead(id) OVER (w) AS event_next_id
FROM event_history WHERE user_id IS NOT NULL
WINDOW w AS ({CHAIN_WINDOW})"""

LAG_PREVIOUS_EVENT = f"""
SELECT id AS event_id, user_id, lag(id) OVER (w) AS event_previous_id
FROM event_history WHERE user_id IS NOT NULL WINDOW w AS ({CHAIN_WINDOW})"""

LEAD_NEXT_EVENT = f"""
SELECT id AS event_id, user_id, lead(id) OVER (w) AS event_next_id
FROM event_history WHERE user_id IS NOT NULL WINDOW w AS ({CHAIN_WINDOW})"""

EVENT_POSITION = f"""
SELECT id AS event_id, user_id, row_number() OVER (w) AS position,
       count(*) OVER (PARTITION BY user_id) AS chain_length
FROM event_history WHERE user_id IS NOT NULL WINDOW w AS ({CHAIN_WINDOW})"""

# Rows equal in (user, time, id) are further ordered by source and type, as the chain
# operator does, so pair counts do not depend on how ties fall.
CHAIN_PAIRS = f"""
SELECT *, lead(event_source) OVER (w) AS next_source, lead(event_type) OVER (w) AS next_type,
       lead(created_at) OVER (w) AS next_created_at,
       row_number() OVER (w) AS position, count(*) OVER (PARTITION BY user_id) AS chain_length
FROM event_history WHERE user_id IS NOT NULL
WINDOW w AS ({CHAIN_WINDOW}, event_source ASC NULLS LAST, event_type ASC NULLS LAST)"""

NEXT_EVENT_TRANSITIONS = f"""
SELECT event_source AS from_source, event_type AS from_type, next_source AS to_source,
       next_type AS to_type, count(*) AS n
FROM ({CHAIN_PAIRS}) WHERE position < chain_length GROUP BY ALL"""

CROSS_FEED_HANDOFFS = f"""
SELECT user_id,
       count(*) FILTER (WHERE position < chain_length AND event_source = 'APP' AND next_source = 'WEB') AS app_to_web,
       count(*) FILTER (WHERE position < chain_length AND event_source = 'WEB' AND next_source = 'APP') AS web_to_app,
       count(*) FILTER (WHERE position < chain_length) AS pairs
FROM ({CHAIN_PAIRS}) GROUP BY user_id"""

TIME_TO_NEXT_EVENT = f"""
SELECT event_source, event_type, count(*) AS n_pairs,
       count(*) FILTER (WHERE gap = 0) AS zero_gaps, avg(gap) AS mean_gap_seconds, max(gap) AS max_gap_seconds
FROM (SELECT *, epoch_us(next_created_at) / 1e6 - epoch_us(created_at) / 1e6 AS gap FROM ({CHAIN_PAIRS})
      WHERE position < chain_length AND created_at IS NOT NULL AND next_created_at IS NOT NULL)
GROUP BY ALL"""

FILTER_TIME_WINDOW = """
SELECT id, created_at, user_id, event_source FROM event_history
WHERE created_at >= TIMESTAMP '2021-04-27 00:00:00' AND created_at < TIMESTAMP '2021-04-28 00:00:00'"""

FILTER_TIME_WINDOW_EXCLUSIVE = """
SELECT id, created_at, user_id, event_source FROM event_history
WHERE created_at > TIMESTAMP '2021-04-27 00:00:00' AND created_at < TIMESTAMP '2021-04-28 00:00:00'"""

FILTER_DATE_BETWEEN = """
SELECT id, created_at, user_id, event_source, event_date FROM event_history
WHERE CAST(created_at AS DATE) BETWEEN DATE '2021-04-25' AND DATE '2021-04-27'"""

COUNT_ROWS = """
SELECT 'app_records' AS table_name, count(*) AS row_count FROM app_records
UNION ALL SELECT 'web_records', count(*) FROM web_records
UNION ALL SELECT 'feed_responses', count(*) FROM feed_responses
UNION ALL SELECT 'event_history', count(*) FROM event_history"""

DAILY_EVENT_COUNTS = """
SELECT event_date, event_source, event_type, count(*) AS events, count(DISTINCT id) AS distinct_ids,
       count(user_id) AS identified
FROM event_history GROUP BY ALL"""

DAILY_ACTIVE_USERS = """
SELECT event_date, scope, users FROM (
  SELECT event_date,
         count(DISTINCT user_id) FILTER (WHERE event_source = 'APP') AS "APP",
         count(DISTINCT user_id) FILTER (WHERE event_source = 'WEB') AS "WEB",
         count(DISTINCT user_id) AS "ALL"
  FROM event_history WHERE event_date IS NOT NULL GROUP BY event_date)
UNPIVOT (users FOR scope IN ("APP", "WEB", "ALL"))"""

TOP_PAGE_PATHS = """
SELECT event_date, CAST(rank AS INTEGER) AS rank, meta_page_path, views FROM (
  SELECT event_date, meta_page_path, count(*) AS views,
         row_number() OVER (PARTITION BY event_date ORDER BY count(*) DESC, meta_page_path ASC) AS rank
  FROM event_history
  WHERE event_source = 'WEB' AND event_date IS NOT NULL AND meta_page_path IS NOT NULL
  GROUP BY event_date, meta_page_path)
WHERE rank <= 5"""

TOP_USERS = """
SELECT CAST(row_number() OVER (ORDER BY events DESC, user_id ASC) AS INTEGER) AS rank, user_id, events,
       events / (SELECT count(*) FROM event_history WHERE user_id IS NOT NULL) AS share
FROM (SELECT user_id, count(*) AS events FROM event_history WHERE user_id IS NOT NULL GROUP BY user_id)
ORDER BY events DESC, user_id ASC LIMIT 10"""

USER_FIRST_LAST_SEEN = f"""
SELECT user_id,
       first(id ORDER BY created_at ASC NULLS LAST, id ASC NULLS LAST) AS first_event_id,
       last(id ORDER BY created_at ASC NULLS LAST, id ASC NULLS LAST) AS last_event_id,
       min(created_at) AS first_seen, max(created_at) AS last_seen,
       count(*) AS n_events, count(DISTINCT event_date) AS n_days
FROM event_history WHERE user_id IS NOT NULL GROUP BY user_id"""

APP_SESSION_SUMMARY = """
SELECT user_id, ep_session_id, count(*) AS n_events, min(created_at) AS first_at, max(created_at) AS last_at,
       (epoch_us(max(created_at)) - epoch_us(min(created_at))) / 1e6 AS duration_seconds,
       count(DISTINCT ep_screen) AS n_screens
FROM event_history
WHERE event_source = 'APP' AND user_id IS NOT NULL AND ep_session_id IS NOT NULL
GROUP BY user_id, ep_session_id"""

RUN_DATE_WINDOW = """
SELECT run_id, ds, CAST(ds - INTERVAL 1 DAY AS DATE) AS day,
       CAST(ds - INTERVAL 1 DAY AS TIMESTAMP) AS window_start, CAST(ds AS TIMESTAMP) AS window_end,
       'dt=' || strftime(ds - INTERVAL 1 DAY, '%Y-%m-%d') AS dt_key
FROM run_log"""

DELETE_DATE_RANGE = """
SELECT * FROM event_history
WHERE created_at IS NULL OR CAST(created_at AS DATE) NOT BETWEEN DATE '2021-04-28' AND DATE '2021-04-30'"""

_FETCHES = """
SELECT workspace, feed, dt, run_id, count(*) AS pages, count(DISTINCT page) AS distinct_pages,
       min(page) AS min_page, max(page) AS max_page,
       count(*) FILTER (WHERE error IS NOT NULL) AS errors,
       arg_min(error, page) FILTER (WHERE error IS NOT NULL) AS first_error,
       count(*) FILTER (WHERE "offset" IS NULL) AS last_pages,
       max(page) FILTER (WHERE "offset" IS NULL) AS last_page,
       arg_min(fetched_at, page) AS first_page_at, min(fetched_at) AS first_fetched_at,
       max(fetched_at) AS last_fetched_at
FROM feed_responses GROUP BY workspace, feed, dt, run_id"""

_GOOD = ("errors = 0 AND min_page = 0 AND max_page = pages - 1 AND distinct_pages = pages "
         "AND last_pages = 1 AND last_page = max_page")

SOURCE_ERROR_GUARD = f"""
SELECT workspace, feed, dt, run_id,
       CASE WHEN errors > 0 THEN 'error' ELSE 'incomplete' END AS reason,
       CASE WHEN errors > 0 THEN first_error END AS error
FROM ({_FETCHES}) WHERE NOT ({_GOOD})"""

FETCH_AUDIT = f"""
WITH f AS (SELECT *, ({_GOOD}) AS good FROM ({_FETCHES})),
used AS (SELECT workspace, feed, dt, arg_max(run_id, first_page_at) AS run_id FROM f WHERE good GROUP BY ALL),
recs AS (SELECT response_id, count(*) AS n FROM (SELECT response_id FROM app_records UNION ALL
                                                SELECT response_id FROM web_records) GROUP BY response_id),
per_fetch AS (SELECT r.workspace, r.feed, r.dt, r.run_id, CAST(coalesce(sum(n), 0) AS BIGINT) AS records
              FROM feed_responses r LEFT JOIN recs USING (response_id) GROUP BY ALL)
SELECT f.workspace, f.feed, f.dt, f.run_id, f.pages, coalesce(p.records, 0) AS records, f.good,
       u.run_id IS NOT NULL AS used, f.first_fetched_at, f.last_fetched_at
FROM f LEFT JOIN per_fetch p USING (workspace, feed, dt, run_id)
       LEFT JOIN used u USING (workspace, feed, dt, run_id)"""

PARSE_TIMESTAMP_PATTERN = r"^(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?)(Z|([+-])([01]\d|2[0-3]):([0-5]\d))$"

PARSE_TIMESTAMP = f"""
WITH r AS (
  SELECT 'App events' AS feed, record_id, response_id, CREATED_AT FROM app_records
  UNION ALL SELECT 'Web events', record_id, response_id, CREATED_AT FROM web_records),
p AS (
  SELECT *, regexp_extract(CREATED_AT, '{PARSE_TIMESTAMP_PATTERN}', 1) AS loc,
            regexp_extract(CREATED_AT, '{PARSE_TIMESTAMP_PATTERN}', 4) AS sgn,
            regexp_extract(CREATED_AT, '{PARSE_TIMESTAMP_PATTERN}', 5) AS hh,
            regexp_extract(CREATED_AT, '{PARSE_TIMESTAMP_PATTERN}', 6) AS mi FROM r),
t AS (
  SELECT feed, record_id, response_id, CREATED_AT,
         TRY_CAST(NULLIF(loc, '') AS TIMESTAMP)
           - to_minutes(CASE WHEN sgn = '' THEN 0 ELSE (CAST(hh AS INT) * 60 + CAST(mi AS INT))
                        * CASE WHEN sgn = '-' THEN -1 ELSE 1 END END) AS parsed_at FROM p)
SELECT feed, record_id, response_id, CREATED_AT, parsed_at,
       CASE WHEN CREATED_AT IS NOT NULL THEN parsed_at IS NOT NULL END AS readable FROM t"""

LATE_ARRIVALS_REPORT = f"""
WITH f AS (SELECT * FROM ({_FETCHES}) WHERE {_GOOD}),
ends AS (SELECT workspace, feed, dt, arg_min(run_id, first_page_at) AS first_run,
                arg_max(run_id, first_page_at) AS last_run FROM f GROUP BY ALL HAVING first_run <> last_run),
recs AS (SELECT r.workspace, r.feed, r.dt, r.run_id, x.record_id, x.record_created
         FROM feed_responses r JOIN (SELECT response_id, record_id, record_created FROM app_records
                                     UNION ALL SELECT response_id, record_id, record_created FROM web_records) x
           USING (response_id)),
latest AS (SELECT recs.workspace, recs.feed, recs.dt, record_id, max(record_created) AS record_created
           FROM recs JOIN ends ON recs.workspace = ends.workspace AND recs.feed = ends.feed
                              AND recs.dt = ends.dt AND recs.run_id = ends.last_run GROUP BY ALL),
earliest AS (SELECT DISTINCT recs.workspace, recs.feed, recs.dt, record_id
             FROM recs JOIN ends ON recs.workspace = ends.workspace AND recs.feed = ends.feed
                                AND recs.dt = ends.dt AND recs.run_id = ends.first_run)
SELECT l.workspace, l.feed, l.dt, l.record_id, l.record_created,
       (epoch_us(l.record_created) - epoch_us(CAST(l.dt + INTERVAL 1 DAY AS TIMESTAMP))) / 3600e6 AS lag_hours
FROM latest l ANTI JOIN earliest e USING (workspace, feed, dt, record_id)"""

FETCH_LATENCY_REPORT = f"""
WITH f AS (SELECT *, ({_GOOD}) AS good FROM ({_FETCHES})),
tried AS (SELECT workspace, feed, dt, count(*) AS fetches, count(*) FILTER (WHERE NOT good) AS failed
          FROM f GROUP BY ALL),
chosen AS (SELECT workspace, feed, dt, arg_max(run_id, first_page_at) AS run_id, max(first_page_at) AS at
           FROM f WHERE good GROUP BY ALL)
SELECT t.workspace, t.feed, t.dt, t.fetches, t.failed, c.run_id AS defining_run_id, r.kind AS defining_kind,
       (epoch_us(c.at) - epoch_us(CAST(t.dt + INTERVAL 1 DAY AS TIMESTAMP))) / 3600e6 AS delay_hours
FROM tried t LEFT JOIN chosen c USING (workspace, feed, dt) LEFT JOIN run_log r ON r.run_id = c.run_id"""

CLUSTER_TABLES = "SELECT * FROM event_history"

DUPLICATE_EVENT_IDS = f"""
SELECT id, count(*) AS n_rows, count(DISTINCT ({_EVENT_COLUMNS})) AS n_versions,
       count(DISTINCT ({_EVENT_COLUMNS})) = 1 AS identical,
       min(insert_dtime) AS first_insert, max(insert_dtime) AS last_insert
FROM event_history GROUP BY id HAVING count(*) >= 2"""

RUN_SQL_STEPS = """
SELECT event_source, user_id IS NOT NULL AS identified, count(*) AS events
FROM event_history WHERE event_date = DATE '2021-05-01' GROUP BY 1, 2"""

USER_SESSIONS = f"""
WITH o AS (
  SELECT id, user_id, created_at, row_number() OVER (w) AS pos, lag(created_at) OVER (w) AS prev_at
  FROM event_history WHERE user_id IS NOT NULL WINDOW w AS ({CHAIN_WINDOW})),
s AS (SELECT *, CASE WHEN pos = 1 OR (epoch_us(created_at) - epoch_us(prev_at)) / 1e6 > 1800 THEN 1 ELSE 0 END AS start
      FROM o),
g AS (SELECT *, CAST(sum(start) OVER (PARTITION BY user_id ORDER BY pos) AS BIGINT) AS session_index FROM s),
agg AS (SELECT user_id, session_index, arg_min(id, pos) AS first_event_id, arg_min(created_at, pos) AS start_at,
               count(*) AS n_events, max(pos) AS last_pos FROM g GROUP BY user_id, session_index),
last_time AS (SELECT user_id, max(created_at) AS last_at FROM event_history WHERE user_id IS NOT NULL GROUP BY 1),
nxt AS (SELECT a.*, lead(session_index) OVER (PARTITION BY a.user_id ORDER BY session_index) AS next_index FROM agg a)
SELECT n.user_id, n.session_index, n.first_event_id, n.start_at,
       CASE WHEN n.next_index IS NULL THEN t.last_at ELSE g.created_at END AS end_at, n.n_events,
       (epoch_us(CASE WHEN n.next_index IS NULL THEN t.last_at ELSE g.created_at END) - epoch_us(n.start_at)) / 1e6
         AS duration_seconds
FROM nxt n JOIN last_time t USING (user_id) JOIN g ON g.user_id = n.user_id AND g.pos = n.last_pos"""

PARSE_JSON_PAYLOAD = """
WITH p AS (
  SELECT record_id, response_id, EVENT_PROPERTIES AS t,
         CASE WHEN EVENT_PROPERTIES IS NOT NULL AND json_valid(EVENT_PROPERTIES)
              THEN json_type(EVENT_PROPERTIES::JSON) END AS ptype
  FROM app_records),
k AS (
  SELECT *, CASE WHEN ptype = 'OBJECT' THEN json_type(t::JSON, '$.session_id') END AS sid_t,
            CASE WHEN ptype = 'OBJECT' THEN json_type(t::JSON, '$.from_background') END AS fb_t FROM p),
s AS (
  SELECT *, CASE WHEN t IS NULL THEN 'absent'
                 WHEN coalesce(ptype, '') <> 'OBJECT' THEN 'malformed'
                 WHEN (sid_t IS NOT NULL AND sid_t NOT IN ('NULL', 'BIGINT', 'UBIGINT'))
                   OR (fb_t IS NOT NULL AND fb_t NOT IN ('NULL', 'BOOLEAN')) THEN 'mistyped'
                 ELSE 'ok' END AS status FROM k)
SELECT record_id, response_id, status,
       CASE WHEN status = 'ok' THEN t ->> '$.questionType' END AS ep_questiontype,
       CASE WHEN status = 'ok' AND sid_t IN ('BIGINT', 'UBIGINT') THEN CAST(t ->> '$.session_id' AS BIGINT) END
         AS ep_session_id,
       CASE WHEN status = 'ok' THEN t ->> '$.screen' END AS ep_screen,
       CASE WHEN status = 'ok' AND fb_t = 'BOOLEAN' THEN CAST(t ->> '$.from_background' AS BOOLEAN) END
         AS ep_from_background,
       CASE WHEN status = 'ok' THEN t ->> '$.label' END AS ep_label
FROM s"""

_GOOD_RECORDS = f"""
SELECT r.workspace, r.feed, r.dt, r.run_id, f.first_page_at, x.*
FROM feed_responses r
JOIN (SELECT * FROM ({_FETCHES}) WHERE {_GOOD}) f USING (workspace, feed, dt, run_id)
JOIN (SELECT response_id, record_id, ID, CREATED_AT, DEVICE_ID, IP_ADDRESS, USER_ID, UUID, EVENT_TYPE, PLATFORM,
             DEVICE_TYPE, NULL::VARCHAR AS USER_EMAIL, EVENT_PROPERTIES, NULL::VARCHAR AS METADATA FROM app_records
      UNION ALL
      SELECT response_id, record_id, ID, CREATED_AT, DEVICE_ID, IP_ADDRESS, USER_ID, UUID, EVENT_TYPE, NULL, NULL,
             USER_EMAIL, NULL, METADATA FROM web_records) x USING (response_id)"""

RECORD_EDITS = f"""
WITH recs AS ({_GOOD_RECORDS}),
ends AS (SELECT workspace, feed, dt, record_id, arg_min(run_id, first_page_at) AS first_run,
                arg_max(run_id, first_page_at) AS last_run FROM recs GROUP BY ALL),
pick AS (SELECT DISTINCT CASE WHEN r.run_id = e.first_run THEN 'first' ELSE 'last' END AS side,
                r.workspace, r.feed, r.dt, r.record_id, {_FIELDS}
         FROM recs r JOIN ends e USING (workspace, feed, dt, record_id)
         WHERE r.run_id = e.first_run OR r.run_id = e.last_run),
long AS (SELECT * FROM pick UNPIVOT INCLUDE NULLS (v FOR field IN ({_FIELDS}))),
f AS (SELECT * FROM long WHERE side = 'first'), l AS (SELECT * FROM long WHERE side = 'last')
SELECT f.workspace, f.feed, f.dt, f.record_id, f.field, f.v AS first_value, l.v AS last_value
FROM f JOIN l USING (workspace, feed, dt, record_id, field)
WHERE f.v IS DISTINCT FROM l.v"""

CHAIN_POSITIONS_FROM_LINKS = f"""
WITH d AS (SELECT * FROM event_history
           QUALIFY row_number() OVER (PARTITION BY id ORDER BY insert_dtime DESC, created_at DESC NULLS LAST) = 1)
SELECT id AS event_id, user_id, first_value(id) OVER (w) AS head_id, row_number() OVER (w) AS position,
       count(*) OVER (PARTITION BY user_id) AS chain_length
FROM d WHERE user_id IS NOT NULL WINDOW w AS ({CHAIN_WINDOW})"""

NORMALIZE_COLUMN_NAMES = """
WITH names AS (
  SELECT CASE WHEN table_name = 'app_records' THEN 'App events' ELSE 'Web events' END AS feed,
         column_name AS source_name
  FROM information_schema.columns WHERE table_name IN ('app_records', 'web_records')
  UNION
  SELECT feed, prefix || k AS source_name FROM (SELECT feed, prefix, unnest(allowlist) AS k FROM feeds)),
n AS (SELECT feed, source_name, replace(lower(source_name), '.', '_') AS column_name FROM names)
SELECT feed, source_name, column_name, count(*) OVER (PARTITION BY feed, column_name) > 1 AS collides FROM n"""

_ADMITTED = f"""id IS NOT NULL AND coalesce({_STRING_LENGTHS}, 0) <= 256
  AND created_at >= CAST(dt AS TIMESTAMP) AND created_at < CAST(dt AS TIMESTAMP) + INTERVAL 1 DAY"""

def sequence_over(table_sql: str) -> str:
    """event_sequence over the rows of another statement."""
    return f"""
SELECT id AS event_id, user_id,
       lag(id) OVER (w) AS event_previous_id, lead(id) OVER (w) AS event_next_id
FROM ({table_sql}) WHERE user_id IS NOT NULL
WINDOW w AS ({CHAIN_WINDOW})"""

DEDUP_EVENT_HISTORY = """
SELECT * FROM event_history
QUALIFY row_number() OVER (PARTITION BY id ORDER BY insert_dtime DESC, created_at DESC NULLS LAST) = 1"""

WITHOUT_LOAD_TIME = {
    "rebuild_event_sequence": EVENT_SEQUENCE,
}


SEQUENCE_GAP_SESSIONS_BY_FEED = """
WITH r AS (
  SELECT *, row_number() OVER w AS n, lag(created_at) OVER w AS before
  FROM event_history WHERE user_id IS NOT NULL AND created_at IS NOT NULL
  WINDOW w AS (PARTITION BY user_id ORDER BY created_at, id, event_source)),
s AS (
  SELECT *, sum(CASE WHEN before IS NULL OR created_at - before > INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
            OVER (PARTITION BY user_id ORDER BY n) AS session FROM r)
SELECT arg_min(event_source, n) AS start_source, user_id, min(created_at) AS started_at, max(created_at) AS ended_at,
       count(*) AS n_events, epoch_us(max(created_at) - min(created_at)) / 1e6 AS duration_seconds
FROM s GROUP BY user_id, session"""

FUNNEL_CONVERSION = """
WITH r AS (
  SELECT *, row_number() OVER w AS n, lag(created_at) OVER w AS before
  FROM visit_events WHERE user_id IS NOT NULL AND created_at IS NOT NULL
  WINDOW w AS (PARTITION BY user_id ORDER BY created_at, id, event_type)),
s AS (
  SELECT *, sum(CASE WHEN before IS NULL OR created_at - before > INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
            OVER (PARTITION BY user_id ORDER BY n) AS session FROM r),
a AS (SELECT user_id, session, min(n) AS n FROM s WHERE event_type = 'page_view' GROUP BY ALL),
b AS (SELECT s.user_id, s.session, min(s.n) AS n FROM s JOIN a USING (user_id, session)
      WHERE event_type = 'form_start' AND s.n > a.n GROUP BY ALL),
c AS (SELECT s.user_id, s.session, min(s.n) AS n FROM s JOIN b USING (user_id, session)
      WHERE event_type = 'form_submit' AND s.n > b.n GROUP BY ALL),
u AS (SELECT 1 AS step, 'page_view' AS event_type, count(DISTINCT user_id) AS users FROM a
      UNION ALL SELECT 2, 'form_start', count(DISTINCT user_id) FROM b
      UNION ALL SELECT 3, 'form_submit', count(DISTINCT user_id) FROM c)
SELECT step, event_type, users, users / nullif((SELECT count(DISTINCT user_id) FROM visit_events), 0) AS share FROM u"""

CAMPAIGN_ATTRIBUTION = r"""
WITH t AS (
  SELECT user_id, created_at, min(campaign) AS campaign FROM (
    SELECT user_id, created_at, nullif(list_filter(string_split(regexp_replace(meta_page_search, '^\?', ''), '&'),
             lambda p: starts_with(p, 'utm_campaign='))[1][14:], '') AS campaign
    FROM event_history WHERE event_source = 'WEB' AND user_id IS NOT NULL AND created_at IS NOT NULL)
  WHERE campaign IS NOT NULL GROUP BY user_id, created_at),
c AS (SELECT * FROM event_history WHERE event_source = 'APP' AND event_type = 'quote_completed'
        AND user_id IS NOT NULL AND created_at IS NOT NULL)
SELECT t.campaign, count(DISTINCT c.id) AS conversions, count(DISTINCT c.user_id) AS users
FROM c ASOF LEFT JOIN t ON c.user_id = t.user_id AND c.created_at >= t.created_at GROUP BY t.campaign"""

STITCHED_EVENT_SEQUENCE = """
WITH k AS (SELECT device_id, created_at, min(user_id) AS user_id FROM event_history
           WHERE user_id IS NOT NULL AND device_id IS NOT NULL AND created_at IS NOT NULL GROUP BY ALL),
r AS (
  SELECT id, user_id, created_at, false AS claimed FROM event_history WHERE user_id IS NOT NULL
  UNION ALL
  SELECT e.id, k.user_id, e.created_at, true
  FROM (SELECT * FROM event_history WHERE user_id IS NULL) e
  ASOF JOIN k ON e.device_id = k.device_id AND e.created_at >= k.created_at)
SELECT id AS event_id, user_id, claimed, lag(id) OVER w AS event_previous_id, lead(id) OVER w AS event_next_id
FROM r WINDOW w AS (PARTITION BY user_id ORDER BY created_at NULLS LAST, id NULLS LAST, claimed)"""


def all_sql() -> dict[str, str]:
    """Job name -> reference SQL, for every job that has one."""
    return {
        "parse_timestamp": PARSE_TIMESTAMP,
        "source_error_guard": SOURCE_ERROR_GUARD,
        "fetch_audit": FETCH_AUDIT,
        "late_arrivals_report": LATE_ARRIVALS_REPORT,
        "event_sequence": EVENT_SEQUENCE,
        "lag_previous_event": LAG_PREVIOUS_EVENT,
        "lead_next_event": LEAD_NEXT_EVENT,
        "event_position": EVENT_POSITION,
        "next_event_transitions": NEXT_EVENT_TRANSITIONS,
        "cross_feed_handoffs": CROSS_FEED_HANDOFFS,
        "time_to_next_event": TIME_TO_NEXT_EVENT,
        "filter_time_window": FILTER_TIME_WINDOW,
        "filter_time_window_exclusive": FILTER_TIME_WINDOW_EXCLUSIVE,
        "filter_date_between": FILTER_DATE_BETWEEN,
        "count_rows": COUNT_ROWS,
        "daily_event_counts": DAILY_EVENT_COUNTS,
        "daily_active_users": DAILY_ACTIVE_USERS,
        "top_page_paths": TOP_PAGE_PATHS,
        "top_users": TOP_USERS,
        "user_first_last_seen": USER_FIRST_LAST_SEEN,
        "app_session_summary": APP_SESSION_SUMMARY,
        "run_date_window": RUN_DATE_WINDOW,
        "delete_date_range": DELETE_DATE_RANGE,
        "fetch_latency_report": FETCH_LATENCY_REPORT,
        "cluster_tables": CLUSTER_TABLES,
        "duplicate_event_ids": DUPLICATE_EVENT_IDS,
        "run_sql_steps": RUN_SQL_STEPS,
        "user_sessions": USER_SESSIONS,
        "sequence_gap_sessions_by_feed": SEQUENCE_GAP_SESSIONS_BY_FEED,
        "funnel_conversion": FUNNEL_CONVERSION,
        "campaign_attribution": CAMPAIGN_ATTRIBUTION,
        "stitched_event_sequence": STITCHED_EVENT_SEQUENCE,
        "parse_json_payload": PARSE_JSON_PAYLOAD,
        "record_edits": RECORD_EDITS,
        "chain_positions_from_links": CHAIN_POSITIONS_FROM_LINKS,
        "normalize_column_names": NORMALIZE_COLUMN_NAMES,
        "dedup_event_history": DEDUP_EVENT_HISTORY,
    }
