"""Expected-result SQL (DuckDB dialect) for the loaders, reports and tag analyses.

Self-contained statements over the staged tables registered as views under their own names;
placeholders as in :mod:`tagtrends.operators.popularity_sql`. They state each result directly
and serve as test oracles.
"""

from tagtrends.operators.popularity_sql import (
    CURRENT_POSTS_CTE,
    POST_TAGS_CTE,
    TAG_ACTIVITY_CTE,
    _RESULT_COLS,
    _popularity_ctes,
    day_sql,
    tags_sql,
    time_sql,
)

_BASE = f"WITH {CURRENT_POSTS_CTE},\n{POST_TAGS_CTE},\n{TAG_ACTIVITY_CTE}"
_LOOKUP = f"WITH {CURRENT_POSTS_CTE},\n{POST_TAGS_CTE}"
_EXT = """ext AS (
  SELECT p.*, c.owner_user_id, c.parent_id, c.accepted_answer_id, c.score, c.view_count, c.answer_count,
         c.closed_date, c.creation_date AS created_text
  FROM post_tags p JOIN current_posts c ON p.community = c.community AND p.post_id = c.id
)"""


def _dated_year(col: str) -> str:
    return f"CAST(year({col}) AS INTEGER)"


LOAD_POSTS_SQL = f"""SELECT community, id, post_type_id, parent_id, accepted_answer_id, {day_sql('creation_date')} AS creation_date,
  score, view_count, body, owner_user_id, last_editor_user_id, {day_sql('last_edit_date')} AS last_edit_date,
  {day_sql('last_activity_date')} AS last_activity_date, title, {tags_sql('tags')} AS tags, answer_count, comment_count,
  favorite_count, {day_sql('closed_date')} AS closed_date, {day_sql('community_owned_date')} AS community_owned_date,
  {_dated_year(day_sql('creation_date'))} AS year, CAST(quarter({day_sql('creation_date')}) AS INTEGER) AS quarter
FROM posts"""

LOAD_COMMENTS_SQL = f"""SELECT community, id, post_id, score, text, {day_sql('creation_date')} AS creation_date, user_id,
  user_display_name, {_dated_year(day_sql('creation_date'))} AS year, CAST(quarter({day_sql('creation_date')}) AS INTEGER) AS quarter
FROM comments"""

LOAD_VOTES_SQL = f"""SELECT community, id, post_id, vote_type_id, user_id, {day_sql('creation_date')} AS creation_date,
  bounty_amount, {_dated_year(day_sql('creation_date'))} AS year, CAST(quarter({day_sql('creation_date')}) AS INTEGER) AS quarter
FROM votes"""

LOAD_POST_HISTORY_SQL = f"""SELECT community, id, post_history_type_id, post_id, revision_guid,
  {day_sql('creation_date')} AS creation_date, user_id, text, comment,
  {_dated_year(day_sql('creation_date'))} AS year, CAST(quarter({day_sql('creation_date')}) AS INTEGER) AS quarter
FROM post_history"""

LOAD_POST_LINKS_SQL = f"""SELECT community, id, post_id, related_post_id, link_type_id, {day_sql('creation_date')} AS creation_date,
  {_dated_year(day_sql('creation_date'))} AS year, CAST(quarter({day_sql('creation_date')}) AS INTEGER) AS quarter
FROM post_links"""

LOAD_TAGS_SQL = "SELECT community, id, tag_name, count, excerpt_post_id, wiki_post_id FROM tags"

LOAD_USERS_SQL = f"""SELECT community, id, reputation, {day_sql('creation_date')} AS creation_date, display_name,
  {day_sql('last_access_date')} AS last_access_date, website_url, location, about_me, views, up_votes, down_votes, account_id
FROM users"""

LOAD_BADGES_SQL = f"""SELECT community, id, user_id, name, {day_sql('date')} AS date, class, tag_based FROM badges"""

MERGE_POST_VERSIONS_SQL = f"""WITH {CURRENT_POSTS_CTE}
SELECT community, id, post_type_id, accepted_answer_id, parent_id, creation_date, score, view_count, body, owner_user_id,
  last_editor_user_id, last_edit_date, last_activity_date, title, tags, answer_count, comment_count, favorite_count,
  closed_date, community_owned_date
FROM current_posts"""


def _rate(flag_sql: str, name: str, extra_ctes: str = "") -> str:
    return f"""{_LOOKUP},
{_EXT}{extra_ctes}
SELECT community, tag, year, questions, {name}, {name} / questions AS rate FROM (
  SELECT community, tag, year, count(*) AS questions, count(*) FILTER (WHERE f) AS {name} FROM (
    SELECT q.community, unnest(q.tags) AS tag, {_dated_year('q.creation_date')} AS year, ({flag_sql}) AS f
    FROM ext q WHERE q.is_question AND q.creation_date IS NOT NULL
  ) GROUP BY community, tag, year
)"""


UNANSWERED_RATE_BY_TAG_SQL = _rate(
    "NOT EXISTS (SELECT 1 FROM ext a WHERE NOT a.is_question AND a.community = q.community AND a.parent_id = q.post_id)",
    "unanswered",
)

ACCEPTED_ANSWER_RATE_BY_TAG_SQL = _rate(
    "EXISTS (SELECT 1 FROM ext a WHERE NOT a.is_question AND a.community = q.community AND a.post_id = q.accepted_answer_id"
    " AND a.parent_id = q.post_id)",
    "accepted",
)

CLOSED_QUESTION_RATE_BY_TAG_SQL = _rate(f"{day_sql('q.closed_date')} IS NOT NULL", "closed")

DUPLICATE_RATE_BY_TAG_SQL = _rate(
    "EXISTS (SELECT 1 FROM post_links l WHERE l.link_type_id = 3 AND l.community = q.community AND l.post_id = q.post_id)",
    "duplicates",
)

QUESTION_SCORE_BY_TAG_SQL = f"""{_LOOKUP},
{_EXT}
SELECT community, tag, year, count(*) AS questions, avg(score) AS mean_score, CAST(sum(view_count) AS BIGINT) AS total_views,
  avg(answer_count) AS mean_answers
FROM (SELECT community, unnest(tags) AS tag, {_dated_year('creation_date')} AS year, score, view_count, answer_count
      FROM ext WHERE is_question AND creation_date IS NOT NULL)
GROUP BY community, tag, year"""

_LATENCY = f"""lat AS (
  SELECT q.community, q.post_id, q.tags, q.creation_date,
    date_diff('microsecond', {time_sql('q.created_text')}, min({time_sql('a.created_text')})) / 3600000000.0 AS hours
  FROM ext q JOIN ext a ON NOT a.is_question AND a.community = q.community AND a.parent_id = q.post_id
  WHERE q.is_question AND {time_sql('q.created_text')} IS NOT NULL AND {time_sql('a.created_text')} IS NOT NULL
  GROUP BY q.community, q.post_id, q.tags, q.creation_date, q.created_text
)"""

ANSWER_LATENCY_BY_TAG_SQL = f"""{_LOOKUP},
{_EXT},
{_LATENCY}
SELECT community, tag, year, count(*) AS answered_questions, median(hours) AS median_hours
FROM (SELECT community, unnest(tags) AS tag, {_dated_year('creation_date')} AS year, hours FROM lat WHERE creation_date IS NOT NULL)
GROUP BY community, tag, year"""

VOTE_TYPE_BREAKDOWN_BY_TAG_SQL = f"""{_BASE}
SELECT a.community, a.tag, {_dated_year('a.creation_date')} AS year, v.vote_type_id, count(*) AS votes
FROM tag_activity a JOIN (SELECT DISTINCT community, id, vote_type_id FROM votes) v
  ON a.kind = 'v' AND v.community = a.community AND v.id = a.source_id
GROUP BY a.community, a.tag, year, v.vote_type_id"""

EDIT_ACTIVITY_BY_TAG_SQL = f"""{_BASE}
SELECT community, tag, year, change, count(*) AS rows, count(DISTINCT revision_guid) AS revisions FROM (
  SELECT a.community, a.tag, {_dated_year('a.creation_date')} AS year, h.revision_guid,
    CASE WHEN h.post_history_type_id IN (1, 4, 7) THEN 'title' WHEN h.post_history_type_id IN (2, 5, 8) THEN 'body'
         WHEN h.post_history_type_id IN (3, 6, 9) THEN 'tags' ELSE 'other' END AS change
  FROM tag_activity a JOIN (SELECT DISTINCT community, id, post_history_type_id, revision_guid FROM post_history) h
    ON a.kind = 'ph' AND h.community = a.community AND h.id = a.source_id
) GROUP BY community, tag, year, change"""

TAG_BADGE_AWARDS_SQL = f"""WITH b AS (SELECT DISTINCT * FROM badges WHERE tag_based AND {day_sql('date')} IS NOT NULL)
SELECT community, name, {_dated_year(day_sql('date'))} AS year, class, count(*) AS awards, count(DISTINCT user_id) AS users,
  EXISTS (SELECT 1 FROM tags t WHERE t.community = b.community AND t.tag_name = b.name) AS in_dictionary
FROM b GROUP BY community, name, year, class"""

TOP_ANSWERERS_BY_TAG_SQL = f"""{_LOOKUP},
{_EXT},
per_user AS (
  SELECT community, tag, owner_user_id AS user_id, count(*) AS answers
  FROM (SELECT community, unnest(tags) AS tag, owner_user_id FROM ext WHERE NOT is_question AND owner_user_id IS NOT NULL)
  GROUP BY community, tag, owner_user_id
),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY community, tag ORDER BY answers DESC, user_id ASC) AS INTEGER) AS rank
  FROM per_user
)
SELECT r.community, r.tag, r.rank, r.user_id, r.answers, u.display_name
FROM ranked r LEFT JOIN users u ON u.community = r.community AND u.id = r.user_id
WHERE r.rank <= 5"""

USER_TAG_ACTIVITY_SQL = f"""{_LOOKUP},
{_EXT},
rows AS (
  SELECT community, owner_user_id AS user_id, unnest(tags) AS tag,
    CASE WHEN is_question THEN 1 ELSE 0 END AS q, CASE WHEN is_question THEN 0 ELSE 1 END AS a, 0 AS c
  FROM ext WHERE owner_user_id IS NOT NULL
  UNION ALL
  SELECT c.community, c.user_id, unnest(p.tags) AS tag, 0, 0, 1
  FROM (SELECT DISTINCT community, id, post_id, user_id FROM comments WHERE user_id IS NOT NULL) c
  JOIN post_tags p ON p.community = c.community AND p.post_id = c.post_id
)
SELECT community, user_id, tag, CAST(sum(q) AS BIGINT) AS questions, CAST(sum(a) AS BIGINT) AS answers,
  CAST(sum(c) AS BIGINT) AS comments
FROM rows GROUP BY community, user_id, tag"""

USER_SESSIONS_SQL = f"""WITH {CURRENT_POSTS_CTE},
ev AS (
  SELECT community, owner_user_id AS user_id, {time_sql('creation_date')} AS t FROM current_posts
  UNION ALL
  SELECT community, user_id, {time_sql('creation_date')} FROM (SELECT DISTINCT community, id, user_id, creation_date FROM comments)
),
marked AS (
  SELECT *, CASE WHEN lag(t) OVER w IS NULL OR t - lag(t) OVER w > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS new_s
  FROM ev WHERE user_id IS NOT NULL AND t IS NOT NULL
  WINDOW w AS (PARTITION BY community, user_id ORDER BY t)
),
numbered AS (
  SELECT *, sum(new_s) OVER (PARTITION BY community, user_id ORDER BY t ROWS UNBOUNDED PRECEDING) AS sid FROM marked
)
SELECT community, user_id, min(t) AS session_start, max(t) AS session_end, count(*) AS events
FROM numbered GROUP BY community, user_id, sid"""

NETWORK_TAG_POPULARITY_SQL = f"""{_BASE},
kept AS (
  SELECT a.* FROM tag_activity a WHERE EXISTS (SELECT 1 FROM tags t WHERE t.community = a.community AND t.tag_name = a.tag)
),
per AS (
  SELECT {_dated_year('creation_date')} AS year, tag, count(DISTINCT community) AS sites, count(*) AS activity
  FROM kept GROUP BY year, tag
)
SELECT year, tag, sites, activity, activity / sum(activity) OVER (PARTITION BY year) AS share FROM per"""

APPROX_TOP_TAGS_SQL = f"""{_BASE},
kept AS (
  SELECT a.* FROM tag_activity a WHERE EXISTS (SELECT 1 FROM tags t WHERE t.community = a.community AND t.tag_name = a.tag)
),
per AS (SELECT {_dated_year('creation_date')} AS year, tag, count(*) AS activity FROM kept GROUP BY year, tag),
shares AS (SELECT year, tag, activity / sum(activity) OVER (PARTITION BY year) AS share_estimate FROM per)
SELECT year, tag, share_estimate FROM shares WHERE share_estimate >= 0.01"""

COMMUNITY_ACTIVITY_SHARE_SQL = f"""{_BASE},
acts AS (SELECT DISTINCT community, kind, source_id, creation_date FROM tag_activity),
per AS (SELECT {_dated_year('creation_date')} AS year, community, count(*) AS activity FROM acts GROUP BY year, community)
SELECT year, community, activity, activity / sum(activity) OVER (PARTITION BY year) AS share FROM per"""

HOURLY_ACTIVITY_PROFILE_SQL = f"""{_LOOKUP},
{_EXT},
{TAG_ACTIVITY_CTE.split('tag_activity AS')[0].rstrip().rstrip(',')},
acts AS (
  SELECT community, CASE WHEN is_question THEN 'q' ELSE 'a' END AS kind, post_id AS source_id, {time_sql('created_text')} AS t
  FROM ext WHERE creation_date IS NOT NULL
  UNION ALL
  SELECT r.community, r.kind, r.source_id, {time_sql('r.t')} AS t FROM pointer_rows r
  WHERE {day_sql('r.t')} IS NOT NULL AND EXISTS (SELECT 1 FROM post_tags p WHERE p.community = r.community AND p.post_id = r.post_id)
)
SELECT community, kind, CAST(hour(t) AS INTEGER) AS hour, count(*) AS activities
FROM (SELECT DISTINCT community, kind, source_id, t FROM acts) GROUP BY community, kind, hour"""

QUARTERLY_ACTIVITY_COUNTS_SQL = f"""WITH {CURRENT_POSTS_CTE},
rows AS (
  SELECT community, 'posts' AS table_name, creation_date FROM current_posts
  UNION ALL SELECT community, 'comments', creation_date FROM (SELECT DISTINCT * FROM comments)
  UNION ALL SELECT community, 'votes', creation_date FROM (SELECT DISTINCT * FROM votes)
  UNION ALL SELECT community, 'post_history', creation_date FROM (SELECT DISTINCT * FROM post_history)
  UNION ALL SELECT community, 'post_links', creation_date FROM (SELECT DISTINCT * FROM post_links)
)
SELECT community, table_name, {_dated_year(day_sql('creation_date'))} AS year,
  CAST(quarter({day_sql('creation_date')}) AS INTEGER) AS quarter, count(*) AS row_count
FROM rows WHERE {day_sql('creation_date')} IS NOT NULL GROUP BY community, table_name, year, quarter"""

CROSS_SITE_ACCOUNTS_SQL = f"""WITH {CURRENT_POSTS_CTE},
per_owner AS (
  SELECT community, owner_user_id, count(*) AS n FROM current_posts WHERE owner_user_id IS NOT NULL GROUP BY 1, 2
)
SELECT u.account_id, count(DISTINCT u.community) AS sites, CAST(sum(u.reputation) AS BIGINT) AS total_reputation,
  CAST(coalesce(sum(p.n), 0) AS BIGINT) AS posts
FROM users u LEFT JOIN per_owner p ON p.community = u.community AND p.owner_user_id = u.id
WHERE u.account_id IS NOT NULL GROUP BY u.account_id"""

ACTIVITY_RANK_TAGS_SQL = f"""{_BASE},
dict AS (SELECT DISTINCT community, tag_name AS tag FROM tags),
per AS (
  SELECT community, tag, count(*) AS n FROM tag_activity
  WHERE creation_date BETWEEN DATE '{{start}}' AND DATE '{{end}}' GROUP BY community, tag
),
scored AS (
  SELECT d.community, d.tag, coalesce(p.n, 0) AS activity FROM dict d LEFT JOIN per p ON p.community = d.community AND p.tag = d.tag
),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY community ORDER BY activity DESC, tag ASC) AS INTEGER) AS rank FROM scored
)
SELECT community, rank, tag, activity FROM ranked WHERE rank <= {{k}}"""

ROLLING_TAG_SHARE_SQL = f"""{_BASE},
kept AS (
  SELECT a.tag, a.creation_date FROM tag_activity a
  WHERE a.community = '{{site}}' AND a.creation_date BETWEEN DATE '{{start}}' AND DATE '{{end}}'
    AND EXISTS (SELECT 1 FROM tags t WHERE t.community = a.community AND t.tag_name = a.tag)
),
placed AS (
  SELECT tag, CAST(creation_date - CAST((creation_date - DATE '1970-01-01') % 7 AS INTEGER) - CAST(7 * b AS INTEGER) AS DATE) AS start
  FROM kept, (SELECT unnest([0, 1, 2, 3]) AS b)
),
per AS (SELECT start, tag, count(*) AS activity FROM placed GROUP BY start, tag)
SELECT start, CAST(start + 28 AS DATE) AS "end", tag, activity, activity / sum(activity) OVER (PARTITION BY start) AS share
FROM per"""

TAG_FIRST_SEEN_SQL = f"""{_LOOKUP}
SELECT community, tag, min(creation_date) AS first_day, max(creation_date) AS last_day, count(*) AS questions FROM (
  SELECT community, unnest(tags) AS tag, creation_date FROM post_tags WHERE is_question AND creation_date IS NOT NULL
) x WHERE EXISTS (SELECT 1 FROM tags t WHERE t.community = x.community AND t.tag_name = x.tag)
GROUP BY community, tag"""

UNKNOWN_TAGS_SQL = f"""{_LOOKUP}
SELECT community, tag, count(*) AS question_count, min(creation_date) AS first_day FROM (
  SELECT community, unnest(tags) AS tag, creation_date FROM post_tags WHERE is_question
) x WHERE NOT EXISTS (SELECT 1 FROM tags t WHERE t.community = x.community AND t.tag_name = x.tag)
GROUP BY community, tag"""

TAG_COUNT_AUDIT_SQL = f"""{_LOOKUP},
computed AS (
  SELECT community, tag, count(*) AS n FROM (SELECT community, unnest(tags) AS tag FROM post_tags WHERE is_question)
  GROUP BY community, tag
)
SELECT d.community, d.tag_name, d.count AS stored_count, coalesce(c.n, 0) AS computed_count,
  d.count - coalesce(c.n, 0) AS difference
FROM (SELECT DISTINCT community, tag_name, count FROM tags) d
LEFT JOIN computed c ON c.community = d.community AND c.tag = d.tag_name"""

ORPHAN_ACTIVITY_SQL = f"""{_BASE},
status AS (
  SELECT c.community, c.id AS post_id, p.post_id IS NOT NULL AS tracked, coalesce(p.is_question, FALSE) AS lq
  FROM current_posts c LEFT JOIN post_tags p ON p.community = c.community AND p.post_id = c.id
),
rows AS (
  SELECT community, 'q' AS kind, id AS source_id, id AS post_id,
    CASE WHEN tags IS NULL THEN 'untagged' WHEN {day_sql('creation_date')} IS NULL THEN 'bad_date' END AS reason
  FROM current_posts WHERE post_type_id = 1
  UNION ALL
  SELECT a.community, 'a', a.id, a.parent_id,
    CASE WHEN a.parent_id IS NULL OR s.post_id IS NULL THEN 'missing_parent' WHEN NOT s.lq THEN 'parent_not_question'
         WHEN {day_sql('a.creation_date')} IS NULL THEN 'bad_date' END
  FROM current_posts a LEFT JOIN status s ON s.community = a.community AND s.post_id = a.parent_id
  WHERE a.post_type_id = 2
  UNION ALL
  SELECT r.community, r.kind, r.source_id, r.post_id,
    CASE WHEN s.post_id IS NULL THEN 'missing_post' WHEN NOT s.tracked THEN 'untracked_post'
         WHEN {day_sql('r.t')} IS NULL THEN 'bad_date' END
  FROM pointer_rows r LEFT JOIN status s ON s.community = r.community AND s.post_id = r.post_id
)
SELECT community, kind, source_id, post_id, reason FROM rows WHERE reason IS NOT NULL"""

_REPORT_CTE = """report AS (
  SELECT CAST(row_number() OVER (ORDER BY start, tag) AS BIGINT) AS position, tag, start, "end",
    coalesce(q__entries_count_for_aggregation_interval_and_tag, 0) AS q__entries_count_for_aggregation_interval_and_tag,
    coalesce(a__entries_count_for_aggregation_interval_and_tag, 0) AS a__entries_count_for_aggregation_interval_and_tag,
    coalesce(c__entries_count_for_aggregation_interval_and_tag, 0) AS c__entries_count_for_aggregation_interval_and_tag,
    coalesce(v__entries_count_for_aggregation_interval_and_tag, 0) AS v__entries_count_for_aggregation_interval_and_tag,
    coalesce(ph__entries_count_for_aggregation_interval_and_tag, 0) AS ph__entries_count_for_aggregation_interval_and_tag,
    coalesce(pl__entries_count_for_aggregation_interval_and_tag, 0) AS pl__entries_count_for_aggregation_interval_and_tag,
    coalesce(q__entries_count_for_aggregation_interval, 0) AS q__entries_count_for_aggregation_interval,
    coalesce(q_a__entries_count_for_aggregation_interval, 0) AS q_a__entries_count_for_aggregation_interval,
    coalesce(q_a_c__entries_count_for_aggregation_interval, 0) AS q_a_c__entries_count_for_aggregation_interval,
    coalesce(q_a_c_v__entries_count_for_aggregation_interval, 0) AS q_a_c_v__entries_count_for_aggregation_interval,
    coalesce(q_a_c_v_ph__entries_count_for_aggregation_interval, 0) AS q_a_c_v_ph__entries_count_for_aggregation_interval,
    coalesce(q_a_c_v_ph_pl__entries_count_for_aggregation_interval, 0) AS q_a_c_v_ph_pl__entries_count_for_aggregation_interval,
    coalesce(q__share, 0.0) AS q__share, coalesce(q_a__share, 0.0) AS q_a__share, coalesce(q_a_c__share, 0.0) AS q_a_c__share,
    coalesce(q_a_c_v__share, 0.0) AS q_a_c_v__share, coalesce(q_a_c_v_ph__share, 0.0) AS q_a_c_v_ph__share,
    coalesce(q_a_c_v_ph_pl__share, 0.0) AS q_a_c_v_ph_pl__share
  FROM result
)"""

POPULARITY_REPORT_SQL = _popularity_ctes("all_kinds", False) + ",\n" + _REPORT_CTE + "\nSELECT * FROM report"

CLIP_SERIES_SQL = (
    _popularity_ctes("all_kinds", False) + ",\n" + _REPORT_CTE
    + "\nSELECT * FROM report WHERE start BETWEEN DATE '{first}' AND DATE '{last}'"
)

REPORT_PREVIEW_SQL = (
    _popularity_ctes("all_kinds", False)
    + f"\nSELECT CAST(row_number() OVER (ORDER BY start, tag) AS BIGINT) AS position, {_RESULT_COLS}"
    + "\nFROM result ORDER BY start, tag LIMIT 20"
)

TAG_RANKING_SQL = """SELECT CAST(row_number() OVER (ORDER BY count DESC, tag_name ASC) AS BIGINT) AS position,
  id, tag_name, count, excerpt_post_id, wiki_post_id
FROM (SELECT DISTINCT id, tag_name, count, excerpt_post_id, wiki_post_id FROM tags WHERE community = '{site}')"""

TOP_TAGS_SQL = f"SELECT position, tag_name, count FROM ({TAG_RANKING_SQL}) WHERE position <= {{n}}"

_TOP = f"top AS (SELECT position, tag_name AS tag FROM ({TAG_RANKING_SQL}) WHERE position <= {{n}})"

_COUNT_SERIES = """SELECT r.tag, r.start, k.kind,
  CASE k.kind WHEN 'q' THEN q__entries_count_for_aggregation_interval_and_tag WHEN 'a' THEN a__entries_count_for_aggregation_interval_and_tag
    WHEN 'c' THEN c__entries_count_for_aggregation_interval_and_tag WHEN 'v' THEN v__entries_count_for_aggregation_interval_and_tag
    WHEN 'ph' THEN ph__entries_count_for_aggregation_interval_and_tag ELSE pl__entries_count_for_aggregation_interval_and_tag END AS count,
  CASE k.kind WHEN 'q' THEN q__entries_count_for_aggregation_interval_and_tag
    WHEN 'a' THEN q__entries_count_for_aggregation_interval_and_tag + a__entries_count_for_aggregation_interval_and_tag
    WHEN 'c' THEN q__entries_count_for_aggregation_interval_and_tag + a__entries_count_for_aggregation_interval_and_tag + c__entries_count_for_aggregation_interval_and_tag
    WHEN 'v' THEN q__entries_count_for_aggregation_interval_and_tag + a__entries_count_for_aggregation_interval_and_tag + c__entries_count_for_aggregation_interval_and_tag + v__entries_count_for_aggregation_interval_and_tag
    WHEN 'ph' THEN q__entries_count_for_aggregation_interval_and_tag + a__entries_count_for_aggregation_interval_and_tag + c__entries_count_for_aggregation_interval_and_tag + v__entries_count_for_aggregation_interval_and_tag + ph__entries_count_for_aggregation_interval_and_tag
    ELSE q__entries_count_for_aggregation_interval_and_tag + a__entries_count_for_aggregation_interval_and_tag + c__entries_count_for_aggregation_interval_and_tag + v__entries_count_for_aggregation_interval_and_tag + ph__entries_count_for_aggregation_interval_and_tag + pl__entries_count_for_aggregation_interval_and_tag END AS cumulative_count
FROM report r, (SELECT unnest(['q', 'a', 'c', 'v', 'ph', 'pl']) AS kind) k"""

_SHARE_SERIES = """SELECT r.tag, r.start, l.level,
  CASE l.level WHEN 'q' THEN q__share WHEN 'q_a' THEN q_a__share WHEN 'q_a_c' THEN q_a_c__share WHEN 'q_a_c_v' THEN q_a_c_v__share
    WHEN 'q_a_c_v_ph' THEN q_a_c_v_ph__share ELSE q_a_c_v_ph_pl__share END AS share
FROM report r, (SELECT unnest(['q', 'q_a', 'q_a_c', 'q_a_c_v', 'q_a_c_v_ph', 'q_a_c_v_ph_pl']) AS level) l"""

_SERIES_BASE = _popularity_ctes("all_kinds", False) + ",\n" + _REPORT_CTE

ALL_COUNT_SERIES_SQL = _SERIES_BASE + f",\ncs AS ({_COUNT_SERIES})\nSELECT tag, start, kind, count, cumulative_count FROM cs"
ALL_SHARE_SERIES_SQL = _SERIES_BASE + f",\nss AS ({_SHARE_SERIES})\nSELECT tag, start, level, share FROM ss"
TAG_COUNT_SERIES_SQL = (
    _SERIES_BASE + f",\ncs AS ({_COUNT_SERIES}),\n{_TOP}\n"
    "SELECT start, kind, count, cumulative_count FROM cs WHERE tag IN (SELECT tag FROM top WHERE position = 1)"
)
TAG_SHARE_SERIES_SQL = (
    _SERIES_BASE + f",\nss AS ({_SHARE_SERIES}),\n{_TOP}\n"
    "SELECT start, level, share FROM ss WHERE tag IN (SELECT tag FROM top WHERE position = 1)"
)
TOP_COUNT_SERIES_SQL = (
    _SERIES_BASE + f",\ncs AS ({_COUNT_SERIES}),\n{_TOP}\n"
    "SELECT t.position, cs.tag, cs.start, cs.kind, cs.count, cs.cumulative_count FROM cs JOIN top t ON t.tag = cs.tag"
)
TOP_SHARE_SERIES_SQL = (
    _SERIES_BASE + f",\nss AS ({_SHARE_SERIES}),\n{_TOP}\n"
    "SELECT t.position, ss.tag, ss.start, ss.level, ss.share FROM ss JOIN top t ON t.tag = ss.tag"
)
TOP_SHARE_COMPARISON_SQL = (
    _SERIES_BASE + f",\nss AS ({_SHARE_SERIES}),\n{_TOP},\n"
    "ranked AS (SELECT t.position, ss.start, ss.level, ss.share FROM ss JOIN top t ON t.tag = ss.tag),\n"
    "cells AS (SELECT DISTINCT level, start FROM ss WHERE start BETWEEN DATE '{first}' AND DATE '{last}')\n"
    "SELECT c.level, c.start, "
    + ", ".join(
        f"(SELECT share FROM ranked r WHERE r.level = c.level AND r.start = c.start AND r.position = {i}) AS share_{i}"
        for i in range(1, 11)
    )
    + "\nFROM cells c"
)
TAG_SHARE_CHANGE_SQL = (
    _SERIES_BASE
    + """
SELECT start, tag, q_a_c_v_ph_pl__share AS share,
  lag(q_a_c_v_ph_pl__share) OVER (PARTITION BY tag ORDER BY start) AS previous_share,
  q_a_c_v_ph_pl__share - lag(q_a_c_v_ph_pl__share) OVER (PARTITION BY tag ORDER BY start) AS change
FROM report"""
)
RISING_TAGS_SQL = (
    _SERIES_BASE
    + """,
changes AS (
  SELECT start, tag, q_a_c_v_ph_pl__share - lag(q_a_c_v_ph_pl__share) OVER (PARTITION BY tag ORDER BY start) AS change
  FROM report
),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY start ORDER BY change DESC, tag ASC) AS INTEGER) AS rank
  FROM changes WHERE change IS NOT NULL
)
SELECT start, rank, tag, change FROM ranked WHERE rank <= {k}"""
)

TAG_COOCCURRENCE_SQL = f"""{_LOOKUP},
dict AS (SELECT DISTINCT community, tag_name AS tag FROM tags),
qt AS (
  SELECT DISTINCT x.community, x.post_id, x.tag FROM (
    SELECT community, post_id, unnest(tags) AS tag FROM post_tags WHERE is_question
  ) x JOIN dict d ON d.community = x.community AND d.tag = x.tag
),
n AS (SELECT community, tag, count(*) AS n FROM qt GROUP BY community, tag),
pairs AS (
  SELECT a.community, a.tag AS tag_a, b.tag AS tag_b, count(*) AS questions
  FROM qt a JOIN qt b ON a.community = b.community AND a.post_id = b.post_id AND a.tag < b.tag
  GROUP BY a.community, a.tag, b.tag
)
SELECT p.community, p.tag_a, p.tag_b, p.questions, p.questions / (na.n + nb.n - p.questions) AS jaccard
FROM pairs p JOIN n na ON na.community = p.community AND na.tag = p.tag_a
JOIN n nb ON nb.community = p.community AND nb.tag = p.tag_b"""


def _quality_checks(table: str, time_col: str | None, post_ref: str | None) -> str:
    parts = [
        f"SELECT '{table}' AS table_name, 'rows' AS \"check\", (SELECT count(*) FROM {table}) AS value",
        f"SELECT '{table}', 'exact_copies', (SELECT count(*) FROM {table}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table}))",
        f"SELECT '{table}', 'keys_with_versions', (SELECT count(*) FROM (SELECT community, id FROM (SELECT DISTINCT * FROM {table}) "
        "GROUP BY community, id HAVING count(*) >= 2))",
    ]
    if time_col:
        parts.append(f"SELECT '{table}', 'null_time', (SELECT count(*) FROM (SELECT DISTINCT * FROM {table}) WHERE {time_col} IS NULL)")
        parts.append(
            f"SELECT '{table}', 'bad_time', (SELECT count(*) FROM (SELECT DISTINCT * FROM {table}) "
            f"WHERE {time_col} IS NOT NULL AND {day_sql(time_col)} IS NULL)"
        )
    if post_ref == "post_id":
        parts.append(
            f"SELECT '{table}', 'missing_post', (SELECT count(*) FROM (SELECT DISTINCT * FROM {table}) x "
            "WHERE NOT EXISTS (SELECT 1 FROM posts p WHERE p.community = x.community AND p.id = x.post_id))"
        )
    if post_ref == "parent_id":
        parts.append(
            f"SELECT '{table}', 'missing_post', (SELECT count(*) FROM (SELECT DISTINCT * FROM {table}) x "
            "WHERE x.post_type_id = 2 AND (x.parent_id IS NULL OR NOT EXISTS "
            "(SELECT 1 FROM posts p WHERE p.community = x.community AND p.id = x.parent_id)))"
        )
    return "\nUNION ALL ".join(parts)


DUMP_QUALITY_REPORT_SQL = "\nUNION ALL ".join(
    _quality_checks(t, tc, pr)
    for t, tc, pr in [
        ("posts", "creation_date", "parent_id"),
        ("comments", "creation_date", "post_id"),
        ("votes", "creation_date", "post_id"),
        ("post_history", "creation_date", "post_id"),
        ("post_links", "creation_date", "post_id"),
        ("tags", None, None),
        ("users", "creation_date", None),
        ("badges", "date", None),
    ]
)

TAG_CONCENTRATION_SQL = (
    _popularity_ctes("any_kind", True)
    + """,
agg AS (
  SELECT community, start, "end", count(*) FILTER (WHERE q_a_c_v_ph_pl__share > 0) AS active_tags,
    sum(q_a_c_v_ph_pl__share * q_a_c_v_ph_pl__share) AS hhi
  FROM result GROUP BY community, start, "end"
),
leaders AS (
  SELECT community, start, tag AS top_tag, q_a_c_v_ph_pl__share AS top_share,
    row_number() OVER (PARTITION BY community, start ORDER BY q_a_c_v_ph_pl__share DESC, tag ASC) AS r
  FROM result WHERE q_a_c_v_ph_pl__share > 0
)
SELECT a.community, a.start, a."end", a.active_tags, a.hhi, l.top_tag, l.top_share
FROM agg a LEFT JOIN leaders l ON l.community = a.community AND l.start = a.start AND l.r = 1"""
)

_ROW_TEXT = r"regexp_replace(regexp_replace(line, '^\x{FEFF}?\s*', ''), '\r$', '')"

STAGE_DUMPS_SQL = f"""WITH row_lines AS (
  SELECT community, file_name, {_ROW_TEXT} AS t FROM dump_lines
),
checked AS (
  SELECT community, file_name,
    regexp_full_match(t, '<row(\\s+[^\\s=/>"]+="[^"]*")*\\s*/>')
    AND NOT contains(regexp_replace(t, '&(amp|lt|gt|quot|apos|#[0-9]+|#x[0-9a-fA-F]+);', '', 'g'), '&')
    AND len(list_distinct(regexp_extract_all(t, '([^\\s=/>"]+)="[^"]*"', 1)))
        = len(regexp_extract_all(t, '([^\\s=/>"]+)="[^"]*"', 1)) AS ok
  FROM row_lines WHERE starts_with(t, '<row')
)
SELECT community, file_name, count(*) FILTER (WHERE ok) AS rows_loaded, count(*) FILTER (WHERE NOT ok) AS rows_quarantined
FROM checked GROUP BY community, file_name"""

LINKED_POST_CLUSTERS_SQL = f"""WITH RECURSIVE {CURRENT_POSTS_CTE},
edges AS (
  SELECT DISTINCT l.community, l.post_id AS a, l.related_post_id AS b FROM post_links l
  WHERE l.link_type_id = 3 AND l.post_id <> l.related_post_id
    AND EXISTS (SELECT 1 FROM current_posts p WHERE p.community = l.community AND p.id = l.post_id)
    AND EXISTS (SELECT 1 FROM current_posts p WHERE p.community = l.community AND p.id = l.related_post_id)
),
both_ways AS (SELECT community, a, b FROM edges UNION SELECT community, b, a FROM edges),
reach(community, node, other) AS (
  SELECT community, a, b FROM both_ways
  UNION
  SELECT r.community, r.node, w.b FROM reach r JOIN both_ways w ON w.community = r.community AND w.a = r.other
),
labels AS (SELECT community, node, least(node, min(other)) AS cluster_id FROM reach GROUP BY community, node)
SELECT community, node AS post_id, cluster_id, count(*) OVER (PARTITION BY community, cluster_id) AS cluster_size
FROM labels"""
