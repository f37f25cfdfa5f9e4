"""Plain-SQL statements of what the source readers return.

They run on DuckDB over the raw tables registered as views under their own
names, and state the parsing rules a second time, independently of the Spark
expressions, so tests can compare the two.  Each ``*_CTE`` is a named common
table expression; :func:`query` joins the ones a statement needs.
"""

from __future__ import annotations

_INT32 = "(regexp_full_match({x}, '-?[0-9]+') AND TRY_CAST({x} AS BIGINT) BETWEEN -2147483648 AND 2147483647)"
_DEC = "(regexp_full_match({x}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST({x} AS DOUBLE)))"
_MILLIS = "(regexp_full_match({x}, '-?[0-9]+') AND TRY_CAST({x} AS BIGINT) BETWEEN -9223372036854775 AND 9223372036854775)"
_TRIM = "regexp_replace({x}, '^[ \\t\\r\\n]+|[ \\t\\r\\n]+$', '', 'g')"


def is_int32(x: str) -> str:
    return _INT32.format(x=x)


def is_decimal(x: str) -> str:
    return _DEC.format(x=x)


def trimmed(x: str) -> str:
    return _TRIM.format(x=x)


def query(ctes: list[str], body: str) -> str:
    """A statement ``WITH <ctes> <body>``."""
    return "WITH " + ",\n".join(ctes) + "\n" + body


# Every rating line split into fields, with the first failing check as reason.
RATING_LINE_CHECKS_CTE = f"""
rl_split AS (
  SELECT line_id, file, line, string_split({trimmed('line')}, ',') AS p FROM rating_lines
),
rl_checked AS (
  SELECT *,
    CASE WHEN len(p) < 3 THEN 'fields'
         WHEN NOT coalesce({is_int32('p[2]')}, false) THEN 'user'
         WHEN NOT coalesce({is_int32('p[1]')}, false) THEN 'item'
         WHEN NOT coalesce({is_decimal('p[3]')}, false) THEN 'rating'
    END AS reason
  FROM rl_split
)"""

# Valid rating lines as typed ratings.
VALID_RATINGS_CTE = """
ratings AS (
  SELECT line_id, file, CAST(p[2] AS INTEGER) AS user_id, CAST(p[1] AS INTEGER) AS item_id,
         CAST(p[3] AS DOUBLE) AS rating,
         CASE WHEN regexp_full_match(p[4], '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(p[4] AS DATE) END AS rated_on
  FROM rl_checked WHERE reason IS NULL
)"""

PARSE_RATING_LINES_SQL = query([RATING_LINE_CHECKS_CTE, VALID_RATINGS_CTE], "SELECT * FROM ratings")

RATING_LINE_REJECTS_SQL = query(
    [RATING_LINE_CHECKS_CTE], "SELECT line_id, file, line, reason FROM rl_checked WHERE reason IS NOT NULL"
)

# Every message split into fields, with the first failing check as reason.
MESSAGE_CHECKS_CTE = f"""
msg_split AS (
  SELECT *, string_split(value, '|') AS p FROM rating_messages
),
msg_checked AS (
  SELECT *,
    CASE WHEN value IS NULL THEN 'null'
         WHEN len(p) < 4 THEN 'fields'
         WHEN NOT coalesce({is_int32('p[1]')}, false) THEN 'user'
         WHEN NOT coalesce({is_int32('p[2]')}, false) THEN 'item'
         WHEN NOT coalesce({is_decimal('p[3]')}, false) THEN 'rating'
         WHEN NOT coalesce({_MILLIS.format(x='p[4]')}, false) THEN 'time'
    END AS reason
  FROM msg_split
)"""

# Valid messages as typed events.
EVENTS_CTE = """
events AS (
  SELECT msg_id AS event_id, topic, CAST(p[1] AS INTEGER) AS user_id, CAST(p[2] AS INTEGER) AS item_id,
         CAST(p[3] AS DOUBLE) AS rating, epoch_ms(CAST(p[4] AS BIGINT)) AS ts,
         CAST(kafka_ts AS TIMESTAMP) AS received_at
  FROM msg_checked WHERE reason IS NULL
)"""

DECODE_RATING_EVENTS_SQL = query([MESSAGE_CHECKS_CTE, EVENTS_CTE], "SELECT * FROM events")

RATING_MESSAGE_REJECTS_SQL = query(
    [MESSAGE_CHECKS_CTE],
    "SELECT msg_id, topic, kafka_partition, kafka_offset, value, reason FROM msg_checked WHERE reason IS NOT NULL",
)

# Usable history documents.
HISTORY_CTE = """
hist AS (
  SELECT record_id, CAST(user_id AS INTEGER) AS user_id, CAST(movie_id AS INTEGER) AS item_id,
         CAST(rate AS DOUBLE) AS rating, epoch_ms(ts_millis) AS ts
  FROM rating_records
  WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rate IS NOT NULL AND ts_millis IS NOT NULL
    AND user_id BETWEEN -2147483648 AND 2147483647 AND movie_id BETWEEN -2147483648 AND 2147483647
)"""

READ_HISTORY_SQL = query([HISTORY_CTE], "SELECT * FROM hist")


def _index_lines_cte(name: str, table: str, entry_ok: str, sep: str) -> str:
    return f"""
{name}_split AS (
  SELECT line_no, line, {trimmed('line')} AS t FROM {table}
),
{name}_parts AS (
  SELECT line_no, line, t,
         CASE WHEN strpos(t, ':') > 0 THEN split_part(t, ':', 1) END AS head,
         CASE WHEN strpos(t, ':') > 0 THEN substr(t, strpos(t, ':') + 1) END AS tail
  FROM {name}_split
),
{name}_checked AS (
  SELECT line_no, line, t,
         CASE WHEN {is_int32(trimmed('head'))} THEN CAST({trimmed('head')} AS INTEGER) END AS item_id,
         coalesce(head IS NOT NULL AND {is_int32('head')} AND length(tail) > 0
                  AND list_bool_and(list_transform(string_split(tail, '{sep}'), lambda x: {entry_ok})), false) AS valid,
         string_split(tail, '{sep}') AS entries
  FROM {name}_parts
),
{name}_win AS (
  SELECT item_id, arg_max(entries, line_no) AS entries FROM {name}_checked WHERE valid GROUP BY item_id
)"""


_PAIR_OK = (
    "coalesce(len(string_split(x, ',')) = 2 AND "
    + is_int32("string_split(x, ',')[1]")
    + " AND "
    + is_decimal("string_split(x, ',')[2]")
    + ", false)"
)

NEIGHBOR_LINES_CTE = _index_lines_cte("nbl", "neighbor_lines", f"coalesce({is_int32('x')}, false)", ",")
SIMILARITY_LINES_CTE = _index_lines_cte("siml", "similarity_lines", _PAIR_OK, " ")

# Ranked neighbours: first occurrence of each neighbour, ranks closed up.
NEIGHBORS_CTE = """
nb_entries AS (
  SELECT item_id, CAST(unnest(entries) AS INTEGER) AS neighbor_id, unnest(range(1, len(entries) + 1)) AS pos
  FROM nbl_win
),
neighbors AS (
  SELECT item_id, CAST(row_number() OVER (PARTITION BY item_id ORDER BY min(pos)) AS INTEGER) AS rank, neighbor_id
  FROM nb_entries GROUP BY item_id, neighbor_id
)"""

# Stored pairs: a repeated neighbour within a line keeps its last value.
STORED_PAIRS_CTE = """
sim_entries AS (
  SELECT item_id AS item_a, unnest(entries) AS pair, unnest(range(1, len(entries) + 1)) AS pos FROM siml_win
),
stored AS (
  SELECT item_a, CAST(string_split(pair, ',')[1] AS INTEGER) AS item_b,
         arg_max(CAST(string_split(pair, ',')[2] AS DOUBLE), pos) AS sim
  FROM sim_entries GROUP BY ALL
),
lookup AS (
  SELECT item_a AS lo, item_b AS hi, sim FROM stored WHERE item_a < item_b
)"""

PARSE_NEIGHBOR_LISTS_SQL = query([NEIGHBOR_LINES_CTE, NEIGHBORS_CTE], "SELECT * FROM neighbors")
PARSE_SIMILARITY_LISTS_SQL = query([SIMILARITY_LINES_CTE, STORED_PAIRS_CTE], "SELECT item_a, item_b, sim FROM stored")

SERVING_FILE_REJECTS_SQL = query(
    [NEIGHBOR_LINES_CTE, SIMILARITY_LINES_CTE],
    """
SELECT 'neighbor' AS file, line_no, line, item_id,
       CASE WHEN NOT valid THEN 'malformed' ELSE 'superseded' END AS reason
FROM nbl_checked c
WHERE length(t) > 0 AND (NOT valid OR line_no < (SELECT max(line_no) FROM nbl_checked d WHERE d.valid AND d.item_id = c.item_id))
UNION ALL
SELECT 'similarity', line_no, line, item_id,
       CASE WHEN NOT valid THEN 'malformed' ELSE 'superseded' END
FROM siml_checked c
WHERE length(t) > 0 AND (NOT valid OR line_no < (SELECT max(line_no) FROM siml_checked d WHERE d.valid AND d.item_id = c.item_id))
""",
)

# Prior recommendation records flattened to one row per entry.
PARSE_PRIOR_RECOMMENDATIONS_SQL = """
WITH entries AS (
  SELECT record_id, user_id, unnest(string_split(recommending, '|')) AS pair,
         unnest(range(1, len(string_split(recommending, '|')) + 1)) AS pos
  FROM prior_recommendations WHERE recommending <> ''
)
SELECT record_id, CAST(pos AS INTEGER) AS position, user_id,
       CAST(string_split(pair, ',')[1] AS INTEGER) AS item_id,
       CAST(string_split(pair, ',')[2] AS DOUBLE) AS score,
       make_timestamp(CAST(('0x' || substr(record_id, 1, 8)) AS BIGINT) * 1000000) AS written_at
FROM entries
"""

LATEST_RECOMMENDATIONS_SQL = """
WITH newest AS (
  SELECT user_id, arg_max(record_id, record_id) AS record_id FROM prior_recommendations GROUP BY user_id
)
SELECT p.user_id, p.record_id,
       CASE WHEN p.recommending = '' THEN []
            ELSE list_transform(string_split(p.recommending, '|'),
                 lambda x: struct_pack(item_id := CAST(string_split(x, ',')[1] AS INTEGER),
                                       score := CAST(string_split(x, ',')[2] AS DOUBLE))) END AS items,
       p.timedelay
FROM prior_recommendations p JOIN newest USING (user_id, record_id)
"""
