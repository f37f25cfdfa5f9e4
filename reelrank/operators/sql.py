"""Plain-SQL statements of what the scoring operators return.

Written for DuckDB over the raw tables registered as views; each states the
per-event rules directly (correlated ``NOT EXISTS``, per-event ranking) so
tests can check the join-based Spark plans against an independent reading.
"""

from __future__ import annotations

from reelrank.sources.sql import (
    EVENTS_CTE,
    HISTORY_CTE,
    MESSAGE_CHECKS_CTE,
    NEIGHBOR_LINES_CTE,
    NEIGHBORS_CTE,
    SIMILARITY_LINES_CTE,
    STORED_PAIRS_CTE,
    query,
)

# Recent ratings: the event's own plus the user's 19 newest history rows.
RECENT_CTE = """
hist_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, record_id DESC) AS slot FROM hist
),
recent AS (
  SELECT event_id, 0 AS slot, CAST(NULL AS VARCHAR) AS record_id, item_id, rating FROM events
  UNION ALL
  SELECT e.event_id, CAST(h.slot AS INTEGER), h.record_id, h.item_id, h.rating
  FROM events e JOIN hist_ranked h ON h.user_id = e.user_id AND h.slot <= 19
)"""

CANDIDATES_CTE = """
candidates AS (
  SELECT e.event_id, e.user_id, e.item_id, n.rank, n.neighbor_id AS candidate_id
  FROM events e JOIN neighbors n ON n.item_id = e.item_id
),
kept AS (
  SELECT * FROM candidates c
  WHERE NOT EXISTS (SELECT 1 FROM hist h WHERE h.user_id = c.user_id AND h.item_id = c.candidate_id)
)"""

EVIDENCE_CTE = """
pairs AS (
  SELECT k.event_id, k.user_id, k.candidate_id, r.slot, r.item_id AS recent_item, r.rating,
         coalesce((SELECT l.sim FROM lookup l
                   WHERE l.lo = least(k.candidate_id, r.item_id) AND l.hi = greatest(k.candidate_id, r.item_id)), 0.0) AS sim
  FROM kept k JOIN recent r ON r.event_id = k.event_id
),
evidence AS (
  SELECT event_id, user_id, candidate_id, slot, sim, rating, sim * rating AS weighted FROM pairs WHERE sim > 0.7
),
scores AS (
  SELECT event_id, user_id, candidate_id,
         sum(weighted) / count(*)
         + log2(greatest(1, count(*) FILTER (WHERE rating >= 3.0)))
         - log2(greatest(1, count(*) FILTER (WHERE rating < 3.0))) AS score
  FROM evidence GROUP BY event_id, user_id, candidate_id
)"""

_BASE = [
    MESSAGE_CHECKS_CTE,
    EVENTS_CTE,
    HISTORY_CTE,
    NEIGHBOR_LINES_CTE,
    NEIGHBORS_CTE,
    SIMILARITY_LINES_CTE,
    STORED_PAIRS_CTE,
]

RECENT_RATINGS_SQL = query(_BASE + [RECENT_CTE], "SELECT * FROM recent")

CANDIDATE_ITEMS_SQL = query(_BASE + [CANDIDATES_CTE], "SELECT * FROM candidates")

EXCLUDE_RATED_SQL = query(_BASE + [CANDIDATES_CTE], "SELECT event_id, user_id, candidate_id FROM kept")

PAIR_SIMILARITY_SQL = query(
    _BASE + [RECENT_CTE, CANDIDATES_CTE, EVIDENCE_CTE],
    "SELECT event_id, candidate_id, slot, recent_item, sim FROM pairs",
)

CANDIDATE_EVIDENCE_SQL = query(
    _BASE + [RECENT_CTE, CANDIDATES_CTE, EVIDENCE_CTE],
    "SELECT event_id, candidate_id, slot, sim, rating, weighted FROM evidence",
)

EVIDENCE_COUNTS_SQL = query(
    _BASE + [RECENT_CTE, CANDIDATES_CTE, EVIDENCE_CTE],
    """SELECT event_id, candidate_id, count(*) AS n, count(*) FILTER (WHERE rating >= 3.0) AS liked,
              count(*) FILTER (WHERE rating < 3.0) AS disliked
       FROM evidence GROUP BY event_id, candidate_id""",
)

SCORE_CANDIDATES_SQL = query(
    _BASE + [RECENT_CTE, CANDIDATES_CTE, EVIDENCE_CTE], "SELECT event_id, user_id, candidate_id, score FROM scores"
)

_ITEMS = """coalesce(list(struct_pack(item_id := s.candidate_id, score := s.score) ORDER BY s.score DESC, s.candidate_id)
                FILTER (WHERE s.candidate_id IS NOT NULL), [])"""

RECOMMEND_SQL = query(
    _BASE + [RECENT_CTE, CANDIDATES_CTE, EVIDENCE_CTE],
    f"""SELECT e.event_id, e.user_id, e.item_id, e.ts, {_ITEMS} AS items
        FROM events e LEFT JOIN scores s ON s.event_id = e.event_id
        GROUP BY e.event_id, e.user_id, e.item_id, e.ts""",
)

CANDIDATE_FUNNEL_SQL = query(
    _BASE + [RECENT_CTE, CANDIDATES_CTE, EVIDENCE_CTE],
    """SELECT e.event_id,
              CAST((SELECT count(DISTINCT candidate_id) FROM candidates c WHERE c.event_id = e.event_id) AS INTEGER) AS listed,
              CAST((SELECT count(DISTINCT candidate_id) FROM candidates c WHERE c.event_id = e.event_id)
                 - (SELECT count(DISTINCT candidate_id) FROM kept k WHERE k.event_id = e.event_id) AS INTEGER) AS excluded,
              CAST((SELECT count(DISTINCT candidate_id) FROM kept k WHERE k.event_id = e.event_id) AS INTEGER) AS kept,
              CAST((SELECT count(*) FROM scores s WHERE s.event_id = e.event_id) AS INTEGER) AS scored,
              CAST((SELECT count(*) FROM recent r WHERE r.event_id = e.event_id) AS INTEGER) AS recent
       FROM events e""",
)

# The original exclusion defect: history of the user whose id equals the rated movie's id.
_REFERENCE_KEPT_CTE = """
candidates AS (
  SELECT e.event_id, e.user_id, e.item_id, n.rank, n.neighbor_id AS candidate_id
  FROM events e JOIN neighbors n ON n.item_id = e.item_id
),
kept AS (
  SELECT * FROM candidates c
  WHERE NOT EXISTS (SELECT 1 FROM hist h WHERE h.user_id = c.item_id AND h.item_id = c.candidate_id)
)"""

RECOMMEND_REFERENCE_EXCLUSION_SQL = query(
    _BASE + [RECENT_CTE, _REFERENCE_KEPT_CTE, EVIDENCE_CTE],
    f"""SELECT e.event_id, e.user_id, e.item_id, {_ITEMS} AS items
        FROM events e LEFT JOIN scores s ON s.event_id = e.event_id
        GROUP BY e.event_id, e.user_id, e.item_id""",
)

# As-of history: stored rows older than the event plus the user's earlier events.
_AS_OF_CTE = """
visible AS (
  SELECT e.event_id, h.item_id, h.rating, h.ts, 0 AS kind, h.record_id, CAST(NULL AS BIGINT) AS other_event
  FROM events e JOIN hist h ON h.user_id = e.user_id AND h.ts < e.ts
  UNION ALL
  SELECT e.event_id, o.item_id, o.rating, o.ts, 1, NULL, o.event_id
  FROM events e JOIN events o ON o.user_id = e.user_id AND (o.ts < e.ts OR (o.ts = e.ts AND o.event_id < e.event_id))
),
recent AS (
  SELECT event_id, 0 AS slot, item_id, rating FROM events
  UNION ALL
  SELECT event_id, slot, item_id, rating FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ts DESC, kind DESC, record_id DESC, other_event DESC) AS slot
    FROM visible) WHERE slot <= 19
),
candidates AS (
  SELECT e.event_id, e.user_id, e.item_id, n.rank, n.neighbor_id AS candidate_id
  FROM events e JOIN neighbors n ON n.item_id = e.item_id
),
kept AS (
  SELECT * FROM candidates c
  WHERE NOT EXISTS (SELECT 1 FROM visible v WHERE v.event_id = c.event_id AND v.item_id = c.candidate_id)
)"""

RECOMMEND_AS_OF_SQL = query(
    _BASE + [_AS_OF_CTE, EVIDENCE_CTE],
    f"""SELECT e.event_id, e.user_id, e.item_id, e.ts, {_ITEMS} AS items
        FROM events e LEFT JOIN scores s ON s.event_id = e.event_id
        GROUP BY e.event_id, e.user_id, e.item_id, e.ts""",
)

# Usable item vectors and all ordered pairs with cosine at or above 0.6.
USABLE_VECTORS_CTE = """
vec AS (
  SELECT CAST(movie_id AS INTEGER) AS id, features,
         sqrt(list_sum(list_transform(features, lambda x: x * x))) AS nrm
  FROM movie_factors
  WHERE coalesce(list_bool_and(list_transform(features, lambda x: coalesce(isfinite(x), false))), true)
),
usable AS (SELECT * FROM vec WHERE nrm > 0)"""

EDGES_CTE = """
edges AS (
  SELECT a.id AS item_a, b.id AS item_b, list_dot_product(a.features, b.features) / (a.nrm * b.nrm) AS sim
  FROM usable a JOIN usable b ON a.id <> b.id
  WHERE list_dot_product(a.features, b.features) / (a.nrm * b.nrm) >= 0.6
)"""

ITEM_SIMILARITY_SQL = query([USABLE_VECTORS_CTE, EDGES_CTE], "SELECT * FROM edges")

TOP_K_NEIGHBORS_SQL = query(
    [USABLE_VECTORS_CTE, EDGES_CTE],
    """SELECT item_id, CAST(rank AS INTEGER) AS rank, neighbor_id, sim FROM (
         SELECT item_a AS item_id, item_b AS neighbor_id, sim,
                row_number() OVER (PARTITION BY item_a ORDER BY sim DESC, item_b) AS rank
         FROM edges) WHERE rank <= 20""",
)

FILTER_SIMILARITY_SQL = query([SIMILARITY_LINES_CTE, STORED_PAIRS_CTE], "SELECT item_a, item_b, sim FROM stored WHERE sim > 0.7")
