"""Check SQL (DuckDB dialect) for the feedback jobs of `feedback.py` and the streams."""

from wayfarer.plans.catalog_sql import _CATALOG, _VISITS

_EVENTS = r"""
lg0 AS (SELECT log_offset, line, json_valid(line) AS ok FROM feedback_log),
lg1 AS (SELECT log_offset, line, ok, CASE WHEN ok THEN line ELSE 'null' END AS jl0 FROM lg0),
lg AS (SELECT log_offset, line, ok AND json_type(jl0) = 'OBJECT' AS obj,
              CASE WHEN ok AND json_type(jl0) = 'OBJECT' THEN line ELSE '{}' END AS jl FROM lg1),
px AS (SELECT log_offset, line, jl, obj,
              CASE WHEN obj THEN json_type(jl, '$.timestamp') END AS ts_kind,
              CASE WHEN obj THEN json_extract_string(jl, '$.timestamp') END AS ts_text,
              CASE WHEN obj THEN json_type(jl, '$.user_id') END AS u_kind,
              CASE WHEN obj THEN json_type(jl, '$.destination_id') END AS d_kind,
              CASE WHEN obj THEN json_type(jl, '$.feedback') END AS f_kind,
              CASE WHEN obj THEN json_extract_string(jl, '$.feedback') END AS fb
       FROM lg),
ty AS (SELECT *,
              CASE WHEN ts_kind = 'VARCHAR'
                    AND regexp_matches(ts_text, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$')
                   THEN TRY_CAST(replace(ts_text, 'T', ' ') AS TIMESTAMP) END AS ts,
              coalesce(obj, false) AND (u_kind IS NULL OR u_kind IN ('NULL', 'BIGINT', 'UBIGINT'))
                AND d_kind IN ('BIGINT', 'UBIGINT') AND f_kind = 'VARCHAR' AND fb IN ('interested', 'not_interested')
                AS shape_ok
       FROM px),
events AS (SELECT log_offset, ts AS timestamp,
                  CASE WHEN u_kind IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(jl, '$.user_id') AS BIGINT) END AS user_id,
                  TRY_CAST(json_extract(jl, '$.destination_id') AS BIGINT) AS destination_id,
                  fb AS feedback
           FROM ty WHERE shape_ok AND ts IS NOT NULL
             AND TRY_CAST(json_extract(jl, '$.destination_id') AS BIGINT) IS NOT NULL)
"""

FEEDBACK_EVENTS_SQL = f"WITH {_EVENTS} SELECT * FROM events"

FEEDBACK_CORRUPT_LINES_SQL = f"""WITH {_EVENTS}
SELECT log_offset, line FROM feedback_log WHERE log_offset NOT IN (SELECT log_offset FROM events)"""

FEEDBACK_SUMMARY_SQL = f"""WITH {_EVENTS}
SELECT count(*) AS total_feedback, count(*) FILTER (WHERE feedback = 'interested') AS interested,
       count(*) FILTER (WHERE feedback = 'not_interested') AS not_interested FROM events"""

FEEDBACK_PER_DESTINATION_SQL = f"""WITH {_EVENTS}
SELECT destination_id, count(*) FILTER (WHERE feedback = 'interested') AS interested,
       count(*) FILTER (WHERE feedback = 'not_interested') AS not_interested, count(*) AS total,
       count(*) FILTER (WHERE user_id IS NULL) AS anonymous
FROM events GROUP BY destination_id"""

FEEDBACK_LATEST_STATE_SQL = f"""WITH {_EVENTS}
SELECT log_offset, timestamp, user_id, destination_id, feedback FROM
 (SELECT *, row_number() OVER (PARTITION BY user_id, destination_id ORDER BY timestamp DESC, log_offset DESC) AS rn
  FROM events WHERE user_id IS NOT NULL) WHERE rn = 1"""

FEEDBACK_HISTORY_BY_USER_SQL = f"""WITH {_EVENTS}
SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY log_offset) AS arrival_rank
FROM events WHERE user_id IS NOT NULL"""

FEEDBACK_LATE_ARRIVALS_SQL = f"""WITH {_EVENTS},
l AS (SELECT epoch_us(lag(timestamp) OVER (ORDER BY log_offset)) - epoch_us(timestamp) AS lag_us FROM events)
SELECT count(*) AS events, count(*) FILTER (WHERE lag_us > 3600000000) AS late_events,
       coalesce(max(lag_us) FILTER (WHERE lag_us > 3600000000) / 1e6, 0.0) AS max_lateness_seconds FROM l"""

FEEDBACK_DAILY_COUNTS_SQL = f"""WITH {_EVENTS}
SELECT CAST(timestamp AS DATE) AS event_date, feedback, count(*) AS events FROM events GROUP BY ALL"""

FEEDBACK_BY_DESTINATION_TYPE_SQL = f"""WITH {_EVENTS}, {_CATALOG}
SELECT c.Type, count(*) AS events, count(*) FILTER (WHERE e.feedback = 'interested') AS interested,
       count(*) FILTER (WHERE e.feedback = 'interested') / count(*) AS interest_rate
FROM events e JOIN catalog c ON e.destination_id = c.DestinationID GROUP BY c.Type"""

DESTINATION_PERFORMANCE_REPORT_SQL = f"""WITH {_EVENTS}, {_CATALOG},
vh AS (SELECT DISTINCT * FROM visit_history)
SELECT c.DestinationID,
       (SELECT count(*) FROM vh WHERE vh.DestinationID = c.DestinationID) AS visits,
       (SELECT count(DISTINCT UserID) FROM vh WHERE vh.DestinationID = c.DestinationID) AS visitors,
       (SELECT count(*) FROM rv WHERE rv.DestinationID = c.DestinationID) AS reviews,
       c.AvgRating, c.CompositeScore,
       (SELECT count(*) FROM events e WHERE e.destination_id = c.DestinationID AND e.feedback = 'interested') AS interested,
       (SELECT count(*) FROM events e WHERE e.destination_id = c.DestinationID AND e.feedback = 'not_interested')
         AS not_interested
FROM catalog c"""

FEEDBACK_HISTORY_SQL = f"""WITH {_EVENTS}
SELECT *, row_number() OVER (ORDER BY log_offset) AS arrival_position FROM events"""

FEEDBACK_HISTORY_EXPORT_SQL = f"""WITH {_EVENTS}
SELECT * FROM events WHERE timestamp >= (SELECT max(timestamp) FROM events) - INTERVAL 720 HOUR"""

FEEDBACK_ADJUSTED_POPULARITY_SQL = f"""WITH {_EVENTS}, {_CATALOG},
recent AS (SELECT destination_id AS id, CAST(feedback = 'interested' AS INTEGER) AS yes FROM events
           WHERE timestamp > (SELECT max(timestamp) FROM events) - INTERVAL 2160 HOUR
             AND destination_id IN (SELECT DestinationID FROM catalog))
SELECT DestinationID, any_value(CompositeScore) AS CompositeScore, count(yes) AS recent_events, avg(yes) AS interest_rate,
       any_value(CompositeScore) + coalesce(0.3 * (avg(yes) - (SELECT avg(yes) FROM recent)), 0) AS AdjustedScore
FROM catalog LEFT JOIN recent ON id = DestinationID GROUP BY DestinationID"""

FEEDBACK_VISIT_CONVERSION_SQL = f"""WITH {_EVENTS}, {_VISITS},
first AS (SELECT e.log_offset, e.destination_id, e.feedback,
                 min(CAST(v.VisitDate AS DATE) - CAST(e.timestamp AS DATE)) AS wait
          FROM events e LEFT JOIN vd v ON v.UserID = e.user_id AND v.DestinationID = e.destination_id
           AND CAST(v.VisitDate AS DATE) - CAST(e.timestamp AS DATE) BETWEEN 0 AND 180
          WHERE e.user_id IS NOT NULL GROUP BY ALL)
SELECT destination_id, feedback, count(*) AS events, count(wait) AS converted, count(wait) / count(*) AS conversion_rate,
       avg(wait) AS mean_days FROM first GROUP BY ALL"""
