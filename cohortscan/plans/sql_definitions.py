"""The results of the jobs in :mod:`cohortscan.plans.jobs`, stated as plain
SQL (DuckDB dialect) over the input tables registered as views under their
own names.

They are written the direct way, without the expansion tricks of the Spark
plans: combinations come from self-joins of each user's tags, the marker
rule is its literal predicate, rankings are ``ROW_NUMBER`` over whole
groups.  The test suite runs them next to the Spark jobs and compares.
"""

# Users of tag_users with a row id and their analysed tags in 1..100.
_TAGGED = """
u AS (
  SELECT row_number() OVER () AS rid, dt, id, fx,
         list_distinct(list_filter(tags, lambda x: x BETWEEN 1 AND 100)) AS t,
         tags
  FROM tag_users
),
x AS (SELECT rid, dt, id, fx, unnest(t) AS tag FROM u)
"""

_TRIPLES = """
tri AS (
  SELECT x1.dt, x1.tag AS a, x2.tag AS b, x3.tag AS c,
         COALESCE(SUM(x1.fx), 0)::DOUBLE AS sumfx, COUNT(*)::DOUBLE AS sumzx
  FROM x x1 JOIN x x2 ON x1.rid = x2.rid AND x1.tag < x2.tag
            JOIN x x3 ON x1.rid = x3.rid AND x2.tag < x3.tag
  GROUP BY ALL
)
"""

_QUADS = """
quad AS (
  SELECT x1.dt, x1.tag AS a, x2.tag AS b, x3.tag AS c, x4.tag AS d,
         COALESCE(SUM(x1.fx), 0)::DOUBLE AS sumfx, COUNT(*)::DOUBLE AS sumzx
  FROM x x1 JOIN x x2 ON x1.rid = x2.rid AND x1.tag < x2.tag
            JOIN x x3 ON x1.rid = x3.rid AND x2.tag < x3.tag
            JOIN x x4 ON x1.rid = x4.rid AND x3.tag < x4.tag
  GROUP BY ALL
)
"""

# Marker rule, literally: a, b, c among the user's tags and exactly four
# members of {a, b, c, d, 800} among its full tag set.
_MARKER_QUADS = """
mtrip AS (
  SELECT x1.rid, x1.dt, x1.fx, x1.tag AS a, x2.tag AS b, x3.tag AS c
  FROM x x1 JOIN x x2 ON x1.rid = x2.rid AND x1.tag < x2.tag
            JOIN x x3 ON x1.rid = x3.rid AND x2.tag < x3.tag
),
mcand AS (
  SELECT m.*, unnest(range(m.c, 101)) AS d FROM mtrip m
),
mquad AS (
  SELECT mc.dt, a, b, c, d, COALESCE(SUM(mc.fx), 0)::DOUBLE AS sumfx, COUNT(*)::DOUBLE AS sumzx
  FROM mcand mc JOIN u ON u.rid = mc.rid
  WHERE len(list_filter(list_distinct([a, b, c, d, 800]),
                        lambda v: list_contains(u.tags, v))) = 4
  GROUP BY ALL
)
"""


def _with(*parts: str) -> str:
    return "WITH " + ",".join(parts)


TRIPLE_STATS_SQL = _with(_TAGGED, _TRIPLES) + """
SELECT dt, a || '_' || b || '_' || c AS zuhe, sumfx, sumzx FROM tri
"""

QUAD_STATS_SQL = _with(_TAGGED, _QUADS) + """
SELECT dt, a || '_' || b || '_' || c || '_' || d AS zuhe, sumfx, sumzx FROM quad
"""

MARKER_QUAD_STATS_SQL = _with(_TAGGED, _MARKER_QUADS) + """
SELECT dt, a || '_' || b || '_' || c || '_' || d AS zuhe, sumfx, sumzx FROM mquad
"""

COMBINATION_REPORT_SQL = _with(_TAGGED, _TRIPLES, _QUADS) + """
SELECT dt, a || '_' || b || '_' || c AS zuhe, sumfx, sumzx FROM tri
UNION ALL
SELECT dt, a || '_' || b || '_' || c || '_' || d, sumfx, sumzx FROM quad
"""

COMBINATION_SCORES_SQL = _with(_TAGGED, _TRIPLES, _QUADS) + """
SELECT dt, a || '_' || b || '_' || c AS zuhe, 3 AS size, sumfx, sumzx, sumfx / sumzx AS score FROM tri
UNION ALL
SELECT dt, a || '_' || b || '_' || c || '_' || d, 4, sumfx, sumzx, sumfx / sumzx FROM quad
"""

TAG_SUPPORT_SQL = """
WITH u AS (SELECT dt, fx, list_distinct(list_filter(tags, lambda x: x >= 0)) AS t FROM tag_users),
x AS (SELECT dt, fx, unnest(t) AS tag FROM u)
SELECT dt, tag, COUNT(*) AS users, COALESCE(SUM(fx), 0)::DOUBLE AS sumfx,
       COALESCE(SUM(fx), 0)::DOUBLE / COUNT(*) AS score
FROM x GROUP BY dt, tag
"""

EXPANSION_WORKLOAD_SQL = """
WITH n AS (
  SELECT dt, COALESCE(len(list_distinct(list_filter(tags, lambda x: x BETWEEN 1 AND 100))), 0)::BIGINT AS n
  FROM tag_users
)
SELECT dt, COUNT(*) AS users, SUM(n)::BIGINT AS tag_refs,
       SUM(n * (n - 1) * (n - 2) // 6)::BIGINT AS triple_pairs,
       SUM(n * (n - 1) * (n - 2) * (n - 3) // 24)::BIGINT AS quad_pairs,
       MAX(n)::INTEGER AS max_tags
FROM n GROUP BY dt
"""

_SCORED_QUADS = """
sq AS (SELECT *, sumfx / sumzx AS score FROM quad WHERE sumfx / sumzx > 0)
"""

BEST_QUAD_PER_MONTH_SQL = _with(_TAGGED, _QUADS, _SCORED_QUADS) + """
SELECT dt, zuhe, sumfx, sumzx, score FROM (
  SELECT dt, a || '_' || b || '_' || c || '_' || d AS zuhe, sumfx, sumzx, score,
         ROW_NUMBER() OVER (PARTITION BY dt ORDER BY score DESC, a, b, c, d) AS r
  FROM sq) WHERE r = 1
"""

BEST_TRIPLE_PER_MONTH_SQL = _with(_TAGGED, _TRIPLES) + """
SELECT dt, zuhe, sumfx, sumzx, score FROM (
  SELECT dt, a || '_' || b || '_' || c AS zuhe, sumfx, sumzx, sumfx / sumzx AS score,
         ROW_NUMBER() OVER (PARTITION BY dt ORDER BY sumfx / sumzx DESC, a, b, c) AS r
  FROM tri WHERE sumfx / sumzx > 0) WHERE r = 1
"""

BEST_QUAD_PER_LEAD_TAG_SQL = _with(_TAGGED, _QUADS, _SCORED_QUADS) + """
SELECT dt, lead, zuhe, sumfx, sumzx, score FROM (
  SELECT dt, a AS lead, a || '_' || b || '_' || c || '_' || d AS zuhe, sumfx, sumzx, score,
         ROW_NUMBER() OVER (PARTITION BY dt, a ORDER BY score DESC, b, c, d) AS r
  FROM sq) WHERE r = 1
"""

MIN_SUPPORT_BEST_QUAD_SQL = _with(_TAGGED, _QUADS, _SCORED_QUADS) + """
SELECT dt, zuhe, sumfx, sumzx, score FROM (
  SELECT dt, a || '_' || b || '_' || c || '_' || d AS zuhe, sumfx, sumzx, score,
         ROW_NUMBER() OVER (PARTITION BY dt ORDER BY score DESC, a, b, c, d) AS r
  FROM sq WHERE sumzx >= 30) WHERE r = 1
"""

TOP_K_QUADS_SQL = """
WITH u AS (
  SELECT row_number() OVER () AS rid, fx,
         list_distinct(list_filter(tags, lambda x: x BETWEEN 1 AND 100)) AS t
  FROM tag_users
),
x AS (SELECT rid, fx, unnest(t) AS tag FROM u),
quad AS (
  SELECT x1.tag AS a, x2.tag AS b, x3.tag AS c, x4.tag AS d,
         COALESCE(SUM(x1.fx), 0)::DOUBLE AS sumfx, COUNT(*)::DOUBLE AS sumzx
  FROM x x1 JOIN x x2 ON x1.rid = x2.rid AND x1.tag < x2.tag
            JOIN x x3 ON x1.rid = x3.rid AND x2.tag < x3.tag
            JOIN x x4 ON x1.rid = x4.rid AND x3.tag < x4.tag
  GROUP BY ALL
)
SELECT rank, zuhe, sumfx, sumzx, score FROM (
  SELECT a || '_' || b || '_' || c || '_' || d AS zuhe, sumfx, sumzx, sumfx / sumzx AS score,
         ROW_NUMBER() OVER (ORDER BY sumfx / sumzx DESC, a, b, c, d)::INTEGER AS rank
  FROM quad WHERE sumfx / sumzx > 0) WHERE rank <= 10
"""

TOP_K_QUADS_PER_MONTH_SQL = _with(_TAGGED, _QUADS, _SCORED_QUADS) + """
SELECT dt, rank, zuhe, sumfx, sumzx, score FROM (
  SELECT dt, a || '_' || b || '_' || c || '_' || d AS zuhe, sumfx, sumzx, score,
         ROW_NUMBER() OVER (PARTITION BY dt ORDER BY score DESC, a, b, c, d)::INTEGER AS rank
  FROM sq) WHERE rank <= 10
"""

NAMED_TOP_QUADS_SQL = _with(_TAGGED, _QUADS, _SCORED_QUADS) + """,
top AS (
  SELECT * FROM (
    SELECT dt, a, b, c, d, a || '_' || b || '_' || c || '_' || d AS zuhe, sumzx, score,
           ROW_NUMBER() OVER (PARTITION BY dt ORDER BY score DESC, a, b, c, d)::INTEGER AS rank
    FROM sq) WHERE rank <= 10
)
SELECT dt, rank, zuhe, score, sumzx,
       [(SELECT name FROM tag_dict WHERE id = a), (SELECT name FROM tag_dict WHERE id = b),
        (SELECT name FROM tag_dict WHERE id = c), (SELECT name FROM tag_dict WHERE id = d)] AS names
FROM top
"""

BEST_EXTENSION_PER_TRIPLE_SQL = _with(_TAGGED, _QUADS, _SCORED_QUADS) + """
SELECT dt, prefix, zuhe, sumfx, sumzx, score FROM (
  SELECT dt, a || '_' || b || '_' || c AS prefix, a || '_' || b || '_' || c || '_' || d AS zuhe,
         sumfx, sumzx, score,
         ROW_NUMBER() OVER (PARTITION BY dt, a, b, c ORDER BY score DESC, d) AS r
  FROM sq) WHERE r = 1
"""

BEST_QUAD_AFTER_PREFIX_SQL = _with(_TAGGED, _QUADS, _SCORED_QUADS) + """,
ext AS (
  SELECT * FROM (
    SELECT dt, a, b, c, d, sumfx, sumzx, score,
           ROW_NUMBER() OVER (PARTITION BY dt, a, b, c ORDER BY score DESC, d) AS r
    FROM sq) WHERE r = 1
),
pairs AS (
  SELECT p.dt, p.a, p.b, p.c, e.b AS eb, e.c AS ec, e.d AS ed, e.sumfx, e.sumzx, e.score,
         ROW_NUMBER() OVER (PARTITION BY p.dt, p.a, p.b, p.c
                            ORDER BY e.score DESC, e.b, e.c, e.d) AS r
  FROM ext p JOIN ext e ON p.dt = e.dt AND p.a = e.a AND (e.b < p.b OR (e.b = p.b AND e.c <= p.c))
)
SELECT dt, a || '_' || b || '_' || c AS prefix, a || '_' || eb || '_' || ec || '_' || ed AS zuhe,
       sumfx, sumzx, score
FROM pairs WHERE r = 1
"""

COMBINATION_COHORT_SQL = """
SELECT id, fx, zx, tags, dt, loaded_at FROM tag_users
WHERE list_contains(tags, 3) AND list_contains(tags, 7) AND list_contains(tags, 12)
"""

EXACT_MASK_MATCH_SQL = """
SELECT id, fx, zx, tags, dt, loaded_at FROM tag_users
WHERE COALESCE(len(list_filter([3, 7, 12, 15, 800], lambda v: list_contains(tags, v))), 0) = 4
"""

COHORT_SIZE_SQL = """
SELECT dt, SUM(CASE WHEN list_contains(tags, 3) AND list_contains(tags, 7)
                     AND list_contains(tags, 12) THEN 1 ELSE 0 END)::BIGINT AS users
FROM tag_users GROUP BY dt
"""

CANDIDATE_TRIPLES_SQL = """
WITH u AS (SELECT DISTINCT id::INTEGER AS t FROM tag_dict WHERE id BETWEEN 1 AND 100)
SELECT u1.t AS a, u2.t AS b, u3.t AS c, u1.t || '_' || u2.t || '_' || u3.t AS zuhe
FROM u u1 JOIN u u2 ON u1.t <= u2.t JOIN u u3 ON u2.t <= u3.t
"""

CANDIDATE_QUADS_SQL = """
WITH u AS (SELECT DISTINCT id::INTEGER AS t FROM tag_dict WHERE id BETWEEN 1 AND 100)
SELECT u1.t AS a, u2.t AS b, u3.t AS c, u4.t AS d,
       u1.t || '_' || u2.t || '_' || u3.t || '_' || u4.t AS zuhe
FROM u u1 JOIN u u2 ON u1.t <= u2.t JOIN u u3 ON u2.t <= u3.t JOIN u u4 ON u3.t <= u4.t
"""

COMBINATION_USER_MATCHES_SQL = "WITH " + _TAGGED + """
SELECT x1.dt, x1.tag || '_' || x2.tag || '_' || x3.tag AS zuhe, x1.id, x1.fx
FROM x x1 JOIN x x2 ON x1.rid = x2.rid AND x1.tag < x2.tag
          JOIN x x3 ON x1.rid = x3.rid AND x2.tag < x3.tag
"""

QUAD_EXTENSION_MATCHES_SQL = "WITH " + _TAGGED + """
SELECT x1.dt, x1.tag || '_' || x2.tag || '_' || x3.tag || '_' || x4.tag AS zuhe, x1.id, x1.fx
FROM x x1 JOIN x x2 ON x1.rid = x2.rid AND x1.tag < x2.tag
          JOIN x x3 ON x1.rid = x3.rid AND x2.tag < x3.tag
          JOIN x x4 ON x1.rid = x4.rid AND x3.tag < x4.tag
"""

TYPED_USER_VALIDATION_SQL = """
SELECT * FROM (
  SELECT id, fx, zx, tags, dt, loaded_at,
    CASE WHEN tags IS NULL THEN 'null_tags'
         WHEN fx IS NULL THEN 'null_fx'
         WHEN fx NOT IN (0.0, 1.0) THEN 'bad_fx'
         WHEN len(list_filter(tags, lambda t: t IS NULL OR t < 0)) > 0 THEN 'bad_tag'
         WHEN regexp_replace(id, '^\\s+|\\s+$', '', 'g') = '' THEN 'bad_id'
    END AS reason
  FROM tag_users) WHERE reason IS NOT NULL
"""

NORMALIZE_USER_TAGS_SQL = """
SELECT id, fx, 1.0::DOUBLE AS zx,
       COALESCE(list_sort(list_distinct(list_filter(tags, lambda t: t >= 0))), []::INTEGER[]) AS tags, dt
FROM tag_users
"""

RESTRICT_TAG_UNIVERSE_SQL = """
SELECT id, fx, 1.0::DOUBLE AS zx,
       COALESCE(list_sort(list_distinct(list_filter(tags, lambda t: t BETWEEN 1 AND 100))), []::INTEGER[]) AS tags,
       dt
FROM tag_users
"""

HISTORY_DEDUP_SQL = "SELECT DISTINCT zuhe, sumfx, sumzx, dt FROM combo_history"

HISTORY_MONTH_SUMMARY_SQL = """
WITH h AS (SELECT *, CASE WHEN zuhe IS NULL THEN NULL ELSE len(string_split(zuhe, '_')) END AS parts
           FROM combo_history),
d AS (SELECT dt, COUNT(*) AS distinct_rows FROM (SELECT DISTINCT dt, zuhe, sumfx, sumzx FROM combo_history) GROUP BY dt)
SELECT h.dt, COUNT(*) AS rows, ANY_VALUE(d.distinct_rows) AS distinct_rows,
       COUNT(*) FILTER (WHERE parts = 3) AS three_part,
       COUNT(*) FILTER (WHERE parts = 4) AS four_part,
       COUNT(*) FILTER (WHERE parts IS NULL OR parts NOT IN (3, 4)) AS other,
       SUM(sumzx) FILTER (WHERE parts = 3) AS triple_pairs
FROM h JOIN d ON h.dt = d.dt GROUP BY h.dt
"""

# A canonical key: three or four positive integers without leading zeros,
# in non-decreasing order.
_CANONICAL = """
(regexp_full_match(zuhe, '[1-9][0-9]*(_[1-9][0-9]*){2,3}')
 AND list_sort(list_transform(string_split(zuhe, '_'), lambda p: {'length': len(p), 'digits': p}))
     = list_transform(string_split(zuhe, '_'), lambda p: {'length': len(p), 'digits': p}))
"""

HISTORY_INTEGRITY_CHECK_SQL = """
WITH m AS (
  SELECT zuhe, sumfx, sumzx, dt,
    CASE WHEN zuhe IS NULL THEN 'null_key'
         WHEN NOT """ + _CANONICAL + """ THEN 'bad_key'
         WHEN sumfx IS NULL OR sumzx IS NULL THEN 'null_sum'
         WHEN sumzx <= 0 OR sumfx < 0 OR sumfx > sumzx THEN 'bad_sum'
    END AS reason
  FROM combo_history
),
ok AS (
  SELECT zuhe, sumfx, sumzx, dt,
         ROW_NUMBER() OVER (PARTITION BY zuhe, sumfx, sumzx, dt) AS copy
  FROM m WHERE reason IS NULL
)
SELECT zuhe, sumfx, sumzx, dt, reason FROM m WHERE reason IS NOT NULL
UNION ALL
SELECT zuhe, sumfx, sumzx, dt, 'repeat' FROM ok WHERE copy > 1
"""

HISTORY_KEY_PARSE_SQL = """
SELECT zuhe, dt,
  CASE WHEN regexp_full_match(zuhe, '[0-9]+(_[0-9]+){2,3}')
        AND len(list_filter(string_split(zuhe, '_'), lambda p: TRY_CAST(p AS INTEGER) IS NULL)) = 0
       THEN list_transform(string_split(zuhe, '_'), lambda p: TRY_CAST(p AS INTEGER)) END AS tags,
  CASE WHEN regexp_full_match(zuhe, '[0-9]+(_[0-9]+){2,3}')
        AND len(list_filter(string_split(zuhe, '_'), lambda p: TRY_CAST(p AS INTEGER) IS NULL)) = 0
       THEN len(string_split(zuhe, '_'))::INTEGER END AS size
FROM combo_history
"""

HISTORY_BEST_PER_MONTH_SQL = """
WITH f AS (
  SELECT dt, zuhe, sumfx, sumzx, sumfx / sumzx AS score,
         list_transform(string_split(zuhe, '_'), lambda p: {'length': len(p), 'digits': p}) AS t
  FROM combo_history
  WHERE zuhe IS NOT NULL AND """ + _CANONICAL + """
    AND len(string_split(zuhe, '_')) = 4 AND sumfx IS NOT NULL AND sumzx > 0
)
SELECT dt, zuhe, sumfx, sumzx, score FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY dt ORDER BY score DESC, t[1], t[2], t[3], t[4]) AS r
  FROM f WHERE score > 0) WHERE r = 1
"""

RESULT_TABLE_READBACK_SQL = "SELECT zuhe, sumfx FROM combo_history"

RESULT_DELIMITED_EXPORT_SQL = "SELECT zuhe, sumfx, sumzx, dt FROM combo_history"

RESULT_MONTH_APPEND_SQL = """
SELECT zuhe, sumfx, sumzx, dt FROM combo_history
UNION ALL SELECT '931_944_951_967', 6.0, 24.0, '202212'
UNION ALL SELECT '1_2_3', 0.0, 1.0, '202212'
"""

STORED_MONTH_RECONCILE_SQL = """
WITH u AS (
  SELECT row_number() OVER () AS rid, fx,
         list_distinct(list_filter(tags, lambda x: x BETWEEN 1 AND 20)) AS t
  FROM tag_users WHERE dt = '202301'
),
x AS (SELECT rid, fx, unnest(t) AS tag FROM u),
new AS (
  SELECT x1.tag || '_' || x2.tag || '_' || x3.tag AS zuhe,
         COALESCE(SUM(x1.fx), 0)::DOUBLE AS new_sumfx, COUNT(*)::DOUBLE AS new_sumzx
  FROM x x1 JOIN x x2 ON x1.rid = x2.rid AND x1.tag < x2.tag
            JOIN x x3 ON x1.rid = x3.rid AND x2.tag < x3.tag
  GROUP BY ALL
  UNION ALL
  SELECT x1.tag || '_' || x2.tag || '_' || x3.tag || '_' || x4.tag,
         COALESCE(SUM(x1.fx), 0)::DOUBLE, COUNT(*)::DOUBLE
  FROM x x1 JOIN x x2 ON x1.rid = x2.rid AND x1.tag < x2.tag
            JOIN x x3 ON x1.rid = x3.rid AND x2.tag < x3.tag
            JOIN x x4 ON x1.rid = x4.rid AND x3.tag < x4.tag
  GROUP BY ALL
),
stored AS (SELECT DISTINCT zuhe, sumfx AS stored_sumfx, sumzx AS stored_sumzx
           FROM combo_history WHERE dt = '202301')
SELECT COALESCE(s.zuhe, n.zuhe) AS zuhe, stored_sumfx, stored_sumzx, new_sumfx, new_sumzx
FROM stored s FULL OUTER JOIN new n ON s.zuhe = n.zuhe
WHERE NOT (stored_sumfx IS NOT DISTINCT FROM new_sumfx AND stored_sumzx IS NOT DISTINCT FROM new_sumzx)
"""

MONTH_OVER_MONTH_CHANGE_SQL = _with(_TAGGED, _TRIPLES) + """,
t AS (SELECT dt, a || '_' || b || '_' || c AS zuhe, sumfx, sumzx FROM tri),
months AS (SELECT DISTINCT dt FROM tag_users),
pairs AS (
  SELECT m.dt, strftime(strptime(m.dt || '01', '%Y%m%d') - INTERVAL 1 MONTH, '%Y%m') AS p
  FROM months m
  WHERE strftime(strptime(m.dt || '01', '%Y%m%d') - INTERVAL 1 MONTH, '%Y%m') IN (SELECT dt FROM months)
),
keys AS (
  SELECT pr.dt, pr.p, t.zuhe FROM pairs pr JOIN t ON t.dt = pr.dt
  UNION
  SELECT pr.dt, pr.p, t.zuhe FROM pairs pr JOIN t ON t.dt = pr.p
)
SELECT k.dt, k.zuhe, COALESCE(n.sumzx, 0) AS users_now, COALESCE(o.sumzx, 0) AS users_prev,
       n.sumfx / n.sumzx AS score_now, o.sumfx / o.sumzx AS score_prev,
       n.sumfx / n.sumzx - o.sumfx / o.sumzx AS change
FROM keys k LEFT JOIN t n ON n.dt = k.dt AND n.zuhe = k.zuhe
            LEFT JOIN t o ON o.dt = k.p AND o.zuhe = k.zuhe
"""

MARKER_RULE_AUDIT_SQL = _with(_TAGGED, _QUADS, _MARKER_QUADS) + """,
p AS (SELECT dt, a || '_' || b || '_' || c || '_' || d AS zuhe, sumfx, sumzx FROM quad),
m AS (SELECT dt, a || '_' || b || '_' || c || '_' || d AS zuhe, sumfx, sumzx FROM mquad)
SELECT COALESCE(p.dt, m.dt) AS dt, COALESCE(p.zuhe, m.zuhe) AS zuhe,
       COALESCE(p.sumfx, 0) AS plain_sumfx, COALESCE(p.sumzx, 0) AS plain_sumzx,
       COALESCE(m.sumfx, 0) AS marker_sumfx, COALESCE(m.sumzx, 0) AS marker_sumzx
FROM p FULL OUTER JOIN m ON p.dt = m.dt AND p.zuhe = m.zuhe
WHERE COALESCE(p.sumfx, 0) <> COALESCE(m.sumfx, 0) OR COALESCE(p.sumzx, 0) <> COALESCE(m.sumzx, 0)
"""

# Raw lines: cleaned text, fields and validity, by the line format's rules.
_LINES = """
c AS (
  SELECT line_id, file_name, line_no, dt, arrived_at, line,
         regexp_replace(regexp_replace(line, '^\\x{FEFF}', ''), '^\\s+|\\s+$', '', 'g') AS s
  FROM user_lines
),
p AS (
  SELECT *, regexp_extract(s, ',\\[([^\\[]*)\\]$', 1) AS lst,
            regexp_extract(s, '^[^,]*,([^,]*)', 1) AS fxs,
            regexp_extract(s, '^([^,]*),', 1) AS uid
  FROM c
),
v AS (
  SELECT *,
    list_transform(list_filter(string_split(lst, ','), lambda e: trim(e) <> ''),
                   lambda e: TRY_CAST(trim(e) AS INTEGER)) AS tl,
    regexp_full_match(fxs, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') AS fx_ok,
    contains(s, ',[') AND ends_with(s, ']') AS has_list,
    regexp_full_match(s, '[^,]*,[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?(,[^,\\[]*)*,\\[( *[0-9]+ *(, *[0-9]+ *)*,?)?\\]') AS shape_ok
  FROM p
),
w AS (
  SELECT *, s <> '' AND has_list AND fx_ok AND shape_ok
            AND len(list_filter(tl, lambda t: t IS NULL)) = 0 AS valid
  FROM v
),
good AS (
  SELECT line_id, dt, uid AS id, TRY_CAST(fxs AS DOUBLE) AS fx, 1.0::DOUBLE AS zx,
         list_sort(list_distinct(tl)) AS tags
  FROM w WHERE valid
)
"""

PARSE_USER_LINES_SQL = "WITH " + _LINES + "SELECT * FROM good"

USER_LINE_QUARANTINE_SQL = "WITH " + _LINES + """
SELECT line_id, file_name, line_no, dt, line,
  CASE WHEN s = '' THEN 'blank' WHEN NOT has_list THEN 'no_list'
       WHEN NOT fx_ok THEN 'bad_fx' ELSE 'bad_tag' END AS reason
FROM w WHERE NOT valid
"""

INPUT_QUALITY_SUMMARY_SQL = "WITH " + _LINES + """
SELECT file_name, MIN(dt) AS dt, COUNT(*) AS lines,
       COUNT(*) FILTER (WHERE valid) AS valid, COUNT(*) FILTER (WHERE NOT valid) AS malformed,
       COUNT(*) - COUNT(DISTINCT line) AS repeated,
       COUNT(DISTINCT CASE WHEN valid THEN uid END) AS distinct_ids,
       MIN(arrived_at) AS first_arrival, MAX(arrived_at) AS last_arrival
FROM w GROUP BY file_name
"""

LATE_LINE_REPORT_SQL = """
WITH d AS (
  SELECT line_id, file_name, dt, arrived_at,
         strptime(dt || '01', '%Y%m%d') + INTERVAL 1 MONTH + INTERVAL 7 DAY AS deadline
  FROM user_lines
)
SELECT line_id, file_name, dt, arrived_at,
       FLOOR(epoch(arrived_at - deadline) / 86400)::INTEGER AS days_late
FROM d WHERE arrived_at > deadline
"""

_LINE_QUADS = """
lu AS (SELECT row_number() OVER () AS rid, dt, fx,
              list_filter(tags, lambda x: x BETWEEN 1 AND 100) AS t FROM good),
lx AS (SELECT rid, dt, fx, unnest(t) AS tag FROM lu),
lq AS (
  SELECT x1.dt, x1.tag AS a, x2.tag AS b, x3.tag AS c, x4.tag AS d,
         COALESCE(SUM(x1.fx), 0)::DOUBLE AS sumfx, COUNT(*)::DOUBLE AS sumzx
  FROM lx x1 JOIN lx x2 ON x1.rid = x2.rid AND x1.tag < x2.tag
             JOIN lx x3 ON x1.rid = x3.rid AND x2.tag < x3.tag
             JOIN lx x4 ON x1.rid = x4.rid AND x3.tag < x4.tag
  GROUP BY ALL
)
"""

BEST_QUAD_SEARCH_SQL = "WITH " + _LINES + "," + _LINE_QUADS + """
SELECT dt, zuhe, sumfx, sumzx, score FROM (
  SELECT dt, a || '_' || b || '_' || c || '_' || d AS zuhe, sumfx, sumzx, sumfx / sumzx AS score,
         ROW_NUMBER() OVER (PARTITION BY dt ORDER BY sumfx / sumzx DESC, a, b, c, d) AS r
  FROM lq WHERE sumfx / sumzx > 0) WHERE r = 1
"""

BEST_MARKER_QUAD_PER_MONTH_SQL = "WITH " + _LINES + """,
u AS (SELECT row_number() OVER () AS rid, dt, fx, tags FROM good),
x AS (SELECT rid, dt, fx, unnest(list_filter(tags, lambda t: t BETWEEN 1 AND 100)) AS tag FROM u),
""" + _MARKER_QUADS + """
SELECT dt, a || '_' || b || '_' || c || '_' || d AS zuhe, sumfx, sumzx, sumfx / sumzx AS score FROM mquad
WHERE sumfx / sumzx > 0
QUALIFY ROW_NUMBER() OVER (PARTITION BY dt ORDER BY sumfx / sumzx DESC, a, b, c, d) = 1
"""

USER_NAME_COUNT_SQL = "SELECT 'GuestUser0' AS id, COUNT(*) AS n FROM tag_users WHERE id = 'GuestUser0'"

BEST_QUAD_TRAIL_SQL = "WITH " + _LINES + "," + _LINE_QUADS + """
SELECT dt, lead, zuhe, sumfx, sumzx, score FROM (
  SELECT dt, a AS lead, a || '_' || b || '_' || c || '_' || d AS zuhe, sumfx, sumzx,
         sumfx / sumzx AS score,
         MAX(sumfx / sumzx) OVER (PARTITION BY dt, a ORDER BY b, c, d
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
  FROM lq)
WHERE score > 0 AND (prev IS NULL OR score > prev)
"""

USERS_EXPORT_BY_MONTH_SQL = """
SELECT dt, id || ',' || CASE WHEN fx = floor(fx) THEN fx::BIGINT || '.0' ELSE fx::VARCHAR END
          || ',1.0,[' || array_to_string(COALESCE(list_sort(list_distinct(list_filter(tags, lambda t: t >= 0))), []), ', ') || ']' AS line
FROM tag_users WHERE fx IS NOT NULL
"""

_LINE_TRIPLES = """
lu AS (SELECT row_number() OVER () AS rid, dt, fx,
              list_filter(tags, lambda x: x BETWEEN 1 AND 100) AS t FROM good),
lx AS (SELECT rid, dt, fx, unnest(t) AS tag FROM lu),
lt AS (
  SELECT x1.dt, x1.tag || '_' || x2.tag || '_' || x3.tag AS zuhe,
         COALESCE(SUM(x1.fx), 0)::DOUBLE AS sumfx, COUNT(*)::DOUBLE AS sumzx
  FROM lx x1 JOIN lx x2 ON x1.rid = x2.rid AND x1.tag < x2.tag
             JOIN lx x3 ON x1.rid = x3.rid AND x2.tag < x3.tag
  GROUP BY ALL
)
"""

# Triple sums over every valid line, late ones included.
LINE_TRIPLE_STATS_SQL = "WITH " + _LINES + "," + _LINE_TRIPLES + "SELECT * FROM lt"

# Triple sums over the valid lines that arrived by their month's deadline
# (first instant of the next month plus 7 days).
ON_TIME_LINE_TRIPLE_STATS_SQL = "WITH " + _LINES.replace(
    "FROM user_lines\n)",
    "FROM user_lines WHERE arrived_at <= strptime(dt || '01', '%Y%m%d') "
    "+ INTERVAL 1 MONTH + INTERVAL 7 DAY\n)") + "," + _LINE_TRIPLES + "SELECT * FROM lt"

# Per month and tag over every valid line: users, outcome total, mean.
LINE_TAG_SUPPORT_SQL = "WITH " + _LINES + """,
x AS (SELECT dt, fx, unnest(tags) AS tag FROM good)
SELECT dt, tag, COUNT(*) AS users, COALESCE(SUM(fx), 0)::DOUBLE AS sumfx,
       COALESCE(SUM(fx), 0)::DOUBLE / COUNT(*) AS score
FROM x GROUP BY dt, tag
"""

# Users with and without a tag whose other analysed tags are the same, per month.
TAG_EFFECT_MATCHED_USERS_SQL = """
WITH s AS (
  SELECT dt, list_sort(list_distinct(list_filter(COALESCE(tags, []), lambda x: x BETWEEN 1 AND 100))) AS t,
         COUNT(*) AS n, SUM(fx) AS s
  FROM tag_users WHERE fx IN (0, 1) GROUP BY ALL
),
x AS (SELECT dt, t, n, s, unnest(t) AS tag FROM s),
g AS (
  SELECT x.tag, x.n AS n1, x.s AS s1, s.n AS n0, s.s AS s0, x.n + s.n AS n, x.s + s.s AS s,
         x.n * s.n / (x.n + s.n) AS w
  FROM x JOIN s ON s.dt = x.dt AND s.t = list_filter(x.t, lambda v: v <> x.tag)
)
SELECT tag, COUNT(*) AS groups, SUM(n1)::BIGINT AS users_with, SUM(n0)::BIGINT AS users_without,
       SUM(w * s1 / n1) / SUM(w) AS score_with, SUM(w * s0 / n0) / SUM(w) AS score_without,
       sqrt(SUM(w * s * (n - s) / (n * (n - 1)))) / SUM(w) AS std_error
FROM g GROUP BY tag
"""
