"""Expected-result SQL (DuckDB dialect) for the lookup, activity and popularity operators.

Each constant is one self-contained statement over the staged tables registered as views under
their own names. Templates carry ``{site}``, ``{start}``, ``{end}``, ``{days}`` placeholders for
``str.format``. The statements state the results plainly (windowed row numbers, cross-joined
grids); they are test oracles, not the execution plans.
"""

TIME_PATTERN = r"\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?"


def day_sql(col: str) -> str:
    """DuckDB expression: the UTC day of a time text, null unless it is a valid time."""
    return (
        f"(CASE WHEN regexp_full_match({col}, '{TIME_PATTERN}') "
        f"THEN CAST(TRY_CAST(replace({col}, 'T', ' ') AS TIMESTAMP) AS DATE) END)"
    )


def time_sql(col: str) -> str:
    """DuckDB expression: the UTC wall-clock timestamp of a time text, or null."""
    return (
        f"(CASE WHEN regexp_full_match({col}, '{TIME_PATTERN}') "
        f"THEN TRY_CAST(replace({col}, 'T', ' ') AS TIMESTAMP) END)"
    )


def tags_sql(col: str) -> str:
    """DuckDB expression: raw tag text to the distinct names in first-seen order."""
    stripped = f"(CASE WHEN starts_with({col}, '<') THEN {col}[2:] ELSE {col} END)"
    body = f"(CASE WHEN ends_with({stripped}, '>') THEN {stripped}[:-2] ELSE {stripped} END)"
    parts = f"string_split({body}, '><')"
    return f"(CASE WHEN {col} IS NULL THEN NULL ELSE list_filter({parts}, lambda x, i: list_position({parts}, x) = i) END)"


CURRENT_POSTS_CTE = """current_posts AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY community, id ORDER BY last_activity_date DESC) AS rn FROM posts
  ) WHERE rn = 1
)"""

POST_TAGS_CTE = f"""questions AS (
  SELECT community, id AS post_id, TRUE AS is_question, {tags_sql('tags')} AS tags,
         {day_sql('creation_date')} AS creation_date
  FROM current_posts WHERE post_type_id = 1 AND tags IS NOT NULL
),
post_tags AS (
  SELECT * FROM questions
  UNION ALL
  SELECT a.community, a.id AS post_id, FALSE AS is_question, q.tags, {day_sql('a.creation_date')} AS creation_date
  FROM current_posts a JOIN questions q ON a.community = q.community AND a.parent_id = q.post_id
  WHERE a.post_type_id = 2
)"""

TAG_ACTIVITY_CTE = f"""pointer_rows AS (
  SELECT DISTINCT community, 'c' AS kind, id AS source_id, post_id, creation_date AS t FROM comments
  UNION ALL SELECT DISTINCT community, 'v', id, post_id, creation_date FROM votes
  UNION ALL SELECT DISTINCT community, 'ph', id, post_id, creation_date FROM post_history
  UNION ALL SELECT DISTINCT community, 'pl', id, post_id, creation_date FROM post_links
),
tag_activity AS (
  SELECT community, CASE WHEN is_question THEN 'q' ELSE 'a' END AS kind, post_id AS source_id,
         unnest(tags) AS tag, creation_date
  FROM post_tags WHERE creation_date IS NOT NULL
  UNION ALL
  SELECT r.community, r.kind, r.source_id, unnest(p.tags) AS tag, {day_sql('r.t')} AS creation_date
  FROM pointer_rows r JOIN post_tags p ON r.community = p.community AND r.post_id = p.post_id
  WHERE {day_sql('r.t')} IS NOT NULL
)"""

_DAILY_SUMS = """count(*) FILTER (WHERE kind = 'q') AS q__entries_count_for_day_and_tag,
    count(*) FILTER (WHERE kind = 'a') AS a__entries_count_for_day_and_tag,
    count(*) FILTER (WHERE kind = 'c') AS c__entries_count_for_day_and_tag,
    count(*) FILTER (WHERE kind = 'v') AS v__entries_count_for_day_and_tag,
    count(*) FILTER (WHERE kind = 'ph') AS ph__entries_count_for_day_and_tag,
    count(*) FILTER (WHERE kind = 'pl') AS pl__entries_count_for_day_and_tag"""

_ALL_KINDS = """HAVING count(*) FILTER (WHERE kind = 'q') > 0 AND count(*) FILTER (WHERE kind = 'a') > 0
     AND count(*) FILTER (WHERE kind = 'c') > 0 AND count(*) FILTER (WHERE kind = 'v') > 0
     AND count(*) FILTER (WHERE kind = 'ph') > 0 AND count(*) FILTER (WHERE kind = 'pl') > 0"""

_BASE = f"WITH {CURRENT_POSTS_CTE},\n{POST_TAGS_CTE},\n{TAG_ACTIVITY_CTE}"

POST_TAGS_SQL = f"WITH {CURRENT_POSTS_CTE},\n{POST_TAGS_CTE}\nSELECT community, post_id, is_question, tags, creation_date FROM post_tags"

TAG_ACTIVITY_SQL = f"{_BASE}\nSELECT community, kind, source_id, tag, creation_date FROM tag_activity"

DAILY_KIND_COUNTS_SQL = f"""{_BASE}
SELECT community, creation_date, tag,
    {_DAILY_SUMS}
FROM tag_activity GROUP BY community, creation_date, tag
{_ALL_KINDS}"""


def _popularity_ctes(day_rule: str, multi_site: bool, window_hours: int | None = None) -> str:
    """CTEs up to per-window counts with totals, as text with format placeholders.

    With ``window_hours`` the windows are that many hours long (epoch-aligned), a day belongs to
    the window holding its midnight, and ``start``/``end`` are the days of the window's bounds.
    """
    having = _ALL_KINDS if day_rule == "all_kinds" else ""
    site_filter = "" if multi_site else "AND community = '{site}'"
    if window_hours is None:
        window_of = "CAST(floor((d - DATE '1970-01-01') / {days}) AS BIGINT)"
        day_of_bound = "CAST(DATE '1970-01-01' + CAST({{days}} * {b} AS INTEGER) AS DATE)"
    else:
        window_of = f"CAST(floor((d - DATE '1970-01-01') * 24 / {window_hours}) AS BIGINT)"
        day_of_bound = f"CAST(DATE '1970-01-01' + CAST(floor({{b}} * {window_hours} / 24) AS INTEGER) AS DATE)"
    return f"""{_BASE},
daily AS (
  SELECT community, creation_date, tag,
    {_DAILY_SUMS}
  FROM tag_activity
  WHERE creation_date BETWEEN DATE '{{start}}' AND DATE '{{end}}' {site_filter}
  GROUP BY community, creation_date, tag
  {having}
),
dict AS (SELECT DISTINCT community, tag_name AS tag FROM tags WHERE tag_name IS NOT NULL {site_filter}),
days AS (SELECT CAST(unnest(generate_series(DATE '{{start}}', DATE '{{end}}', INTERVAL 1 DAY)) AS DATE) AS d),
windows AS (
  SELECT DISTINCT {window_of} AS w FROM days
),
grid AS (
  SELECT community, tag, w, {day_of_bound.format(b="w")} AS start, {day_of_bound.format(b="(w + 1)")} AS "end"
  FROM dict CROSS JOIN windows
),
counts AS (
  SELECT g.community, g.tag, g.w, g.start, g."end",
    CAST(sum(q__entries_count_for_day_and_tag) AS BIGINT) AS q__entries_count_for_aggregation_interval_and_tag,
    CAST(sum(a__entries_count_for_day_and_tag) AS BIGINT) AS a__entries_count_for_aggregation_interval_and_tag,
    CAST(sum(c__entries_count_for_day_and_tag) AS BIGINT) AS c__entries_count_for_aggregation_interval_and_tag,
    CAST(sum(v__entries_count_for_day_and_tag) AS BIGINT) AS v__entries_count_for_aggregation_interval_and_tag,
    CAST(sum(ph__entries_count_for_day_and_tag) AS BIGINT) AS ph__entries_count_for_aggregation_interval_and_tag,
    CAST(sum(pl__entries_count_for_day_and_tag) AS BIGINT) AS pl__entries_count_for_aggregation_interval_and_tag
  FROM grid g LEFT JOIN daily d
    ON d.community = g.community AND d.tag = g.tag AND {window_of.replace("(d -", "(d.creation_date -")} = g.w
  GROUP BY g.community, g.tag, g.w, g.start, g."end"
),
levels AS (
  SELECT *,
    q__entries_count_for_aggregation_interval_and_tag AS lv_q,
    lv_q + a__entries_count_for_aggregation_interval_and_tag AS lv_q_a,
    lv_q_a + c__entries_count_for_aggregation_interval_and_tag AS lv_q_a_c,
    lv_q_a_c + v__entries_count_for_aggregation_interval_and_tag AS lv_q_a_c_v,
    lv_q_a_c_v + ph__entries_count_for_aggregation_interval_and_tag AS lv_q_a_c_v_ph,
    lv_q_a_c_v_ph + pl__entries_count_for_aggregation_interval_and_tag AS lv_q_a_c_v_ph_pl
  FROM counts
),
totals AS (
  SELECT community, w,
    CAST(sum(lv_q) AS BIGINT) AS q__entries_count_for_aggregation_interval,
    CAST(sum(lv_q_a) AS BIGINT) AS q_a__entries_count_for_aggregation_interval,
    CAST(sum(lv_q_a_c) AS BIGINT) AS q_a_c__entries_count_for_aggregation_interval,
    CAST(sum(lv_q_a_c_v) AS BIGINT) AS q_a_c_v__entries_count_for_aggregation_interval,
    CAST(sum(lv_q_a_c_v_ph) AS BIGINT) AS q_a_c_v_ph__entries_count_for_aggregation_interval,
    CAST(sum(lv_q_a_c_v_ph_pl) AS BIGINT) AS q_a_c_v_ph_pl__entries_count_for_aggregation_interval
  FROM levels GROUP BY community, w
),
result AS (
  SELECT l.community, l.w, l.tag, l.start, l."end",
    l.q__entries_count_for_aggregation_interval_and_tag, l.a__entries_count_for_aggregation_interval_and_tag,
    l.c__entries_count_for_aggregation_interval_and_tag, l.v__entries_count_for_aggregation_interval_and_tag,
    l.ph__entries_count_for_aggregation_interval_and_tag, l.pl__entries_count_for_aggregation_interval_and_tag,
    t.q__entries_count_for_aggregation_interval, t.q_a__entries_count_for_aggregation_interval,
    t.q_a_c__entries_count_for_aggregation_interval, t.q_a_c_v__entries_count_for_aggregation_interval,
    t.q_a_c_v_ph__entries_count_for_aggregation_interval, t.q_a_c_v_ph_pl__entries_count_for_aggregation_interval,
    l.lv_q / NULLIF(t.q__entries_count_for_aggregation_interval, 0) AS q__share,
    l.lv_q_a / NULLIF(t.q_a__entries_count_for_aggregation_interval, 0) AS q_a__share,
    l.lv_q_a_c / NULLIF(t.q_a_c__entries_count_for_aggregation_interval, 0) AS q_a_c__share,
    l.lv_q_a_c_v / NULLIF(t.q_a_c_v__entries_count_for_aggregation_interval, 0) AS q_a_c_v__share,
    l.lv_q_a_c_v_ph / NULLIF(t.q_a_c_v_ph__entries_count_for_aggregation_interval, 0) AS q_a_c_v_ph__share,
    l.lv_q_a_c_v_ph_pl / NULLIF(t.q_a_c_v_ph_pl__entries_count_for_aggregation_interval, 0) AS q_a_c_v_ph_pl__share
  FROM levels l JOIN totals t ON l.community = t.community AND l.w = t.w
)"""


_RESULT_COLS = """tag, start, "end",
  q__entries_count_for_aggregation_interval_and_tag, a__entries_count_for_aggregation_interval_and_tag,
  c__entries_count_for_aggregation_interval_and_tag, v__entries_count_for_aggregation_interval_and_tag,
  ph__entries_count_for_aggregation_interval_and_tag, pl__entries_count_for_aggregation_interval_and_tag,
  q__entries_count_for_aggregation_interval, q_a__entries_count_for_aggregation_interval,
  q_a_c__entries_count_for_aggregation_interval, q_a_c_v__entries_count_for_aggregation_interval,
  q_a_c_v_ph__entries_count_for_aggregation_interval, q_a_c_v_ph_pl__entries_count_for_aggregation_interval,
  q__share, q_a__share, q_a_c__share, q_a_c_v__share, q_a_c_v_ph__share, q_a_c_v_ph_pl__share"""

RELATIVE_POPULARITY_SQL = _popularity_ctes("all_kinds", False) + f"\nSELECT {_RESULT_COLS} FROM result"
"""One site's popularity under the all-kinds day rule; placeholders site, start, end, days."""

RELATIVE_POPULARITY_ANY_KIND_SQL = _popularity_ctes("any_kind", False) + f"\nSELECT {_RESULT_COLS} FROM result"
"""One site's popularity under the any-kind day rule."""

COMMUNITY_RELATIVE_POPULARITY_SQL = (
    _popularity_ctes("all_kinds", True) + f"\nSELECT community, '{{label}}' AS interval, {_RESULT_COLS} FROM result"
)
"""Every site's popularity in one statement, labelled with the interval text."""

DENSE_DAILY_COUNTS_SQL = (
    _popularity_ctes("all_kinds", False)
    + """
SELECT CAST(d.d AS DATE) AS creation_date, x.tag, y.q__entries_count_for_day_and_tag, y.a__entries_count_for_day_and_tag,
  y.c__entries_count_for_day_and_tag, y.v__entries_count_for_day_and_tag, y.ph__entries_count_for_day_and_tag,
  y.pl__entries_count_for_day_and_tag
FROM dict x CROSS JOIN days d LEFT JOIN daily y ON y.community = x.community AND y.tag = x.tag AND y.creation_date = d.d"""
)

INTERVAL_TAG_COUNTS_SQL = (
    _popularity_ctes("all_kinds", False)
    + """
SELECT start, "end", tag, q__entries_count_for_aggregation_interval_and_tag, a__entries_count_for_aggregation_interval_and_tag,
  c__entries_count_for_aggregation_interval_and_tag, v__entries_count_for_aggregation_interval_and_tag,
  ph__entries_count_for_aggregation_interval_and_tag, pl__entries_count_for_aggregation_interval_and_tag
FROM counts"""
)

INTERVAL_TOTALS_SQL = (
    _popularity_ctes("all_kinds", False)
    + """
SELECT CAST(DATE '1970-01-01' + CAST({days} * w AS INTEGER) AS DATE) AS start,
  CAST(DATE '1970-01-01' + CAST({days} * (w + 1) AS INTEGER) AS DATE) AS "end", q__entries_count_for_aggregation_interval,
  q_a__entries_count_for_aggregation_interval, q_a_c__entries_count_for_aggregation_interval,
  q_a_c_v__entries_count_for_aggregation_interval, q_a_c_v_ph__entries_count_for_aggregation_interval,
  q_a_c_v_ph_pl__entries_count_for_aggregation_interval
FROM totals"""
)


def fill(template: str, **params: object) -> str:
    """Replace ``{name}`` placeholders; braces of regular expressions in the text stay untouched."""
    out = template
    for name, value in params.items():
        out = out.replace("{" + name + "}", str(value))
    return out


DAILY_ACTIVITY_COUNTS_SQL = f"""{_BASE}
SELECT community, creation_date, tag,
    {_DAILY_SUMS}
FROM tag_activity GROUP BY community, creation_date, tag"""
"""All-time daily counts of every tag under the any-kind day rule (absent kinds count 0)."""


RELATIVE_POPULARITY_36_HOURS_SQL = (
    _popularity_ctes("all_kinds", False, window_hours=36) + f"\nSELECT w AS window, {_RESULT_COLS} FROM result"
)
"""One site's popularity in 36-hour windows, keyed by the window index from the epoch."""
