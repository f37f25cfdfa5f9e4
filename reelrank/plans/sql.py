"""Plain-SQL statements of what the report, evaluation and store jobs return.

DuckDB over the raw tables registered as views; tests compare the Spark jobs
with these independent statements.
"""

from __future__ import annotations

from reelrank.operators.sql import EDGES_CTE, USABLE_VECTORS_CTE
from reelrank.sources.sql import (
    HISTORY_CTE,
    MESSAGE_CHECKS_CTE,
    NEIGHBOR_LINES_CTE,
    NEIGHBORS_CTE,
    RATING_LINE_CHECKS_CTE,
    SIMILARITY_LINES_CTE,
    STORED_PAIRS_CTE,
    VALID_RATINGS_CTE,
    EVENTS_CTE,
    query,
    trimmed,
)

_RATINGS = [RATING_LINE_CHECKS_CTE, VALID_RATINGS_CTE]

PREDICTIONS_CTE = """
probe AS (SELECT * FROM ratings WHERE file = 'probe'),
preds AS (
  SELECT p.line_id, p.user_id, p.item_id, p.rating, list_dot_product(u.features, m.features) AS prediction
  FROM probe p
  JOIN user_factors u ON u.user_id = p.user_id
  JOIN movie_factors m ON m.movie_id = p.item_id
)"""

PREDICT_RATINGS_SQL = query(_RATINGS + [PREDICTIONS_CTE], "SELECT * FROM preds")

PREDICTION_ERRORS_SQL = query(
    _RATINGS + [PREDICTIONS_CTE],
    "SELECT line_id, rating - prediction AS err, (rating - prediction) * (rating - prediction) AS sq FROM preds",
)

SAVED_MODEL_EVALUATION_SQL = query(
    _RATINGS + [PREDICTIONS_CTE],
    """SELECT sqrt(avg((rating - prediction) * (rating - prediction))) AS rmse, count(*) AS n_scored,
              (SELECT count(*) FROM probe) - count(*) AS n_dropped FROM preds""",
)

RMSE_REFERENCE_WEIGHTING_SQL = query(
    _RATINGS + [PREDICTIONS_CTE],
    """SELECT coalesce(sqrt(avg((a.rating - a.prediction) * (a.rating - a.prediction))), 0.0) AS rmse, count(*) AS n_terms
       FROM preds a JOIN preds b ON a.user_id = b.user_id AND a.item_id = b.item_id""",
)

TRAIN_PROBE_OVERLAP_SQL = query(
    _RATINGS,
    """SELECT p.line_id, p.user_id, p.item_id, t.train_rating IS NOT NULL AS in_train, t.train_rating,
              CASE WHEN t.train_rating IS NOT NULL THEN t.train_rating = p.rating END AS same_rating
       FROM ratings p
       LEFT JOIN (SELECT user_id, item_id, arg_max(rating, line_id) AS train_rating FROM ratings WHERE file = 'train' GROUP BY ALL) t
         ON t.user_id = p.user_id AND t.item_id = p.item_id
       WHERE p.file = 'probe'""",
)

COLD_START_REPORT_SQL = query(
    _RATINGS
    + [
        """
probe AS (SELECT * FROM ratings WHERE file = 'probe'),
tagged AS (
  SELECT 'train' AS basis, user_id, item_id,
         user_id IN (SELECT user_id FROM ratings WHERE file = 'train') AS ku,
         item_id IN (SELECT item_id FROM ratings WHERE file = 'train') AS ki
  FROM probe
  UNION ALL
  SELECT 'factors', user_id, item_id,
         user_id IN (SELECT user_id FROM user_factors), item_id IN (SELECT movie_id FROM movie_factors)
  FROM probe
),
reasons AS (
  SELECT basis, CASE WHEN ku AND ki THEN 'scored' WHEN ki THEN 'user' WHEN ku THEN 'item' ELSE 'both' END AS reason,
         user_id, item_id FROM tagged
),
grid AS (SELECT * FROM (VALUES ('train'), ('factors')) b(basis), (VALUES ('scored'), ('user'), ('item'), ('both')) r(reason))"""
    ],
    """SELECT g.basis, g.reason, count(r.user_id) AS lines, count(DISTINCT r.user_id) AS users, count(DISTINCT r.item_id) AS items
       FROM grid g LEFT JOIN reasons r ON r.basis = g.basis AND r.reason = g.reason
       GROUP BY g.basis, g.reason""",
)

RATING_FILE_PROFILE_SQL = query(
    _RATINGS,
    f"""SELECT f.file, f.lines, coalesce(v.valid, 0) AS valid, coalesce(v.users, 0) AS users, coalesce(v.items, 0) AS items,
              coalesce(r.repeated, 0) AS repeated, v.mean_rating, t.top_item, t.top_n / v.valid AS top_share
       FROM (SELECT file, count(*) AS lines FROM rating_lines GROUP BY file) f
       LEFT JOIN (SELECT file, count(*) AS valid, count(DISTINCT user_id) AS users, count(DISTINCT item_id) AS items,
                         avg(rating) AS mean_rating FROM ratings GROUP BY file) v USING (file)
       LEFT JOIN (SELECT file, sum(n - 1) AS repeated FROM (
                    SELECT file, {trimmed('line')} AS t, count(*) AS n FROM rl_checked WHERE reason IS NULL GROUP BY ALL) GROUP BY file) r USING (file)
       LEFT JOIN (SELECT file, arg_max(item_id, n * 10000000000 - item_id) AS top_item, max(n) AS top_n
                  FROM (SELECT file, item_id, count(*) AS n FROM ratings GROUP BY ALL) GROUP BY file) t USING (file)""",
)

FACTOR_VECTOR_AUDIT_SQL = """
WITH rows AS (
  SELECT 'item' AS side, movie_id AS id, features FROM movie_factors
  UNION ALL SELECT 'user', user_id, features FROM user_factors
),
checked AS (
  SELECT side, id, CAST(len(features) AS INTEGER) AS dims,
         coalesce(list_bool_and(list_transform(features, lambda x: coalesce(isfinite(x), false))), true) AS fin,
         sqrt(coalesce(list_sum(list_transform(features, lambda x: x * x)), 0.0)) AS nrm
  FROM rows
),
modes AS (
  SELECT side, arg_max(dims, n * 100000 - dims) AS mode FROM (SELECT side, dims, count(*) AS n FROM checked GROUP BY ALL) GROUP BY side
)
SELECT c.side, c.id, c.dims, CASE WHEN c.fin THEN c.nrm END AS norm,
       CASE WHEN NOT c.fin THEN 'nonfinite' WHEN c.nrm = 0 THEN 'zero' WHEN c.dims <> m.mode THEN 'length' ELSE 'ok' END AS status
FROM checked c JOIN modes m USING (side)
"""

SIMILARITY_DIRECTION_AUDIT_SQL = query(
    [SIMILARITY_LINES_CTE, STORED_PAIRS_CTE],
    """SELECT least(item_a, item_b) AS lo, greatest(item_a, item_b) AS hi,
              CASE WHEN bool_or(item_a < item_b) THEN 'smaller' ELSE 'larger' END AS stored_under,
              max(sim) AS sim, bool_or(item_a < item_b) AS visible
       FROM stored WHERE item_a <> item_b GROUP BY 1, 2 HAVING count(*) = 1""",
)

SERVING_INDEX_CONSISTENCY_SQL = query(
    [NEIGHBOR_LINES_CTE, NEIGHBORS_CTE, SIMILARITY_LINES_CTE, STORED_PAIRS_CTE],
    """SELECT * FROM (
         SELECT n.item_id, n.neighbor_id, n.rank, coalesce(l.sim, 0.0) AS sim
         FROM neighbors n LEFT JOIN lookup l ON l.lo = least(n.item_id, n.neighbor_id) AND l.hi = greatest(n.item_id, n.neighbor_id)
       ) WHERE sim <= 0.7""",
)

INDEX_DRIFT_CHECK_SQL = query(
    [SIMILARITY_LINES_CTE, STORED_PAIRS_CTE, USABLE_VECTORS_CTE],
    """SELECT * FROM (
         SELECT s.item_a, s.item_b, s.sim AS stored,
                list_dot_product(a.features, b.features) / (a.nrm * b.nrm) AS recomputed,
                s.sim - list_dot_product(a.features, b.features) / (a.nrm * b.nrm) AS diff
         FROM stored s LEFT JOIN usable a ON a.id = s.item_a LEFT JOIN usable b ON b.id = s.item_b
       ) WHERE recomputed IS NULL OR abs(diff) > 1e-6""",
)

HOT_ITEMS_SQL = query(
    [HISTORY_CTE],
    """SELECT CAST(row_number() OVER (ORDER BY n DESC, item_id) AS INTEGER) AS rank, item_id, n
       FROM (SELECT item_id, count(*) AS n FROM hist GROUP BY item_id) ORDER BY n DESC, item_id LIMIT 5""",
)

HISTORY_FOR_EVENT_USERS_SQL = query(
    [MESSAGE_CHECKS_CTE, EVENTS_CTE, HISTORY_CTE], "SELECT * FROM hist WHERE user_id IN (SELECT user_id FROM events)"
)

HISTORY_STREAM_OVERLAP_SQL = query(
    [MESSAGE_CHECKS_CTE, EVENTS_CTE, HISTORY_CTE],
    """SELECT e.event_id, count(*) AS matches, min(h.record_id) AS first_record_id
       FROM events e JOIN hist h ON h.user_id = e.user_id AND h.item_id = e.item_id AND h.rating = e.rating AND h.ts = e.ts
       GROUP BY e.event_id""",
)

MESSAGE_QUALITY_REPORT_SQL = query(
    [MESSAGE_CHECKS_CTE],
    """SELECT topic, coalesce(reason, 'ok') AS reason, count(*) AS messages,
              count(*) FILTER (WHERE value IS NOT NULL AND EXISTS (
                  SELECT 1 FROM rating_messages o WHERE o.topic = m.topic AND o.value = m.value
                    AND (o.kafka_ts < m.kafka_ts OR (o.kafka_ts = m.kafka_ts AND o.msg_id < m.msg_id)))) AS redelivered,
              count(*) FILTER (WHERE reason IS NULL AND epoch_ms(kafka_ts) - CAST(p[4] AS BIGINT) > 3600000) AS late
       FROM msg_checked m GROUP BY 1, 2""",
)

REDELIVERY_AUDIT_SQL = """
SELECT msg_id, first_msg_id, lag_s, CAST(copy AS INTEGER) AS copy FROM (
  SELECT msg_id,
         first_value(msg_id) OVER w AS first_msg_id,
         (epoch_us(kafka_ts) - epoch_us(first_value(kafka_ts) OVER w)) / 1e6 AS lag_s,
         row_number() OVER w AS copy
  FROM rating_messages WHERE value IS NOT NULL
  WINDOW w AS (PARTITION BY topic, value ORDER BY kafka_ts, msg_id)
) WHERE copy > 1
"""

RESPONSE_DELAY_SUMMARY_SQL = """
SELECT CAST(to_timestamp(CAST(('0x' || substr(record_id, 1, 8)) AS BIGINT)) AT TIME ZONE 'UTC' AS DATE) AS day,
       count(*) AS records, count(timedelay) AS with_delay, avg(timedelay) AS mean_s, min(timedelay) AS min_s,
       max(timedelay) AS max_s, count(*) FILTER (WHERE recommending = '') AS empty
FROM prior_recommendations GROUP BY 1
"""

USER_RECENT_SNAPSHOT_SQL = query(
    [HISTORY_CTE],
    """SELECT user_id,
              list(struct_pack(item_id := item_id, rating := rating, ts := ts) ORDER BY ts DESC, record_id DESC)[1:20] AS recent,
              count(*) AS n_total
       FROM hist GROUP BY user_id""",
)

NEIGHBOR_INDEX_DIFF_SQL = query(
    [NEIGHBOR_LINES_CTE, NEIGHBORS_CTE, USABLE_VECTORS_CTE, EDGES_CTE],
    """, fresh AS (
         SELECT item_a AS item_id, item_b AS neighbor_id,
                row_number() OVER (PARTITION BY item_a ORDER BY sim DESC, item_b) AS rnk
         FROM edges
       ),
       joined AS (
         SELECT coalesce(s.item_id, f.item_id) AS item_id, s.rank AS old_rank, f.rnk AS new_rank
         FROM neighbors s FULL OUTER JOIN (SELECT * FROM fresh WHERE rnk <= 20) f
           ON s.item_id = f.item_id AND s.neighbor_id = f.neighbor_id
       )
       SELECT item_id, count(old_rank) AS served, count(new_rank) AS rebuilt,
              count(*) FILTER (WHERE old_rank IS NULL) AS added,
              count(*) FILTER (WHERE new_rank IS NULL) AS dropped,
              count(*) FILTER (WHERE old_rank IS NOT NULL AND new_rank IS NOT NULL) AS kept,
              count(*) FILTER (WHERE old_rank <> new_rank) AS moved,
              coalesce(sum(abs(new_rank - old_rank)), 0) AS rank_shift
       FROM joined GROUP BY item_id""",
)

USER_TASTE_DRIFT_SQL = query(
    [MESSAGE_CHECKS_CTE, EVENTS_CTE, HISTORY_CTE],
    """, live AS (
         SELECT user_id, count(*) AS live_ratings, avg(rating) AS live_mean,
                avg(CASE WHEN rating >= 3.0 THEN 1.0 ELSE 0.0 END) AS live_liked
         FROM (SELECT DISTINCT user_id, item_id, rating, ts FROM events) GROUP BY user_id
       ),
       stored AS (
         SELECT user_id, count(*) AS stored_ratings, avg(rating) AS stored_mean,
                avg(CASE WHEN rating >= 3.0 THEN 1.0 ELSE 0.0 END) AS stored_liked
         FROM hist GROUP BY user_id
       )
       SELECT l.user_id, live_ratings, live_mean, live_liked, stored_ratings, stored_mean, stored_liked,
              live_mean - stored_mean AS mean_shift, live_liked - stored_liked AS liked_shift,
              abs(live_mean - stored_mean) >= 1.0 OR abs(live_liked - stored_liked) >= 0.5 AS drifted
       FROM live l LEFT JOIN stored s ON s.user_id = l.user_id""",
)
