"""Every query with expected-result SQL gives the same rows as DuckDB over the same tables."""

from __future__ import annotations

import pytest

from tagtrends.operators import analysis_sql as A
from tagtrends.operators import popularity_sql as P
from tagtrends.operators import backtest as B, survival as S, tagsets as T, users as U, weekly as W
from tagtrends.plans import catalog as C
from tests.conftest import data_dir
from tests.oracle import assert_same_rows

CFG = C.STANDARD
PARAMS = dict(
    site=CFG.site, start=CFG.start, end=CFG.end, days=56, label="56days", n=CFG.top_n,
    first=CFG.chart_first, last=CFG.chart_last, k=CFG.rising_k,
)

CASES = {
    "post_tags": (C.post_tags, P.POST_TAGS_SQL),
    "tag_activity": (C.tag_activity, P.TAG_ACTIVITY_SQL),
    "daily_kind_counts": (C.daily_kind_counts, P.DAILY_KIND_COUNTS_SQL),
    "interval_tag_counts": (C.interval_tag_counts, P.INTERVAL_TAG_COUNTS_SQL),
    "interval_totals": (C.interval_totals, P.INTERVAL_TOTALS_SQL),
    "relative_popularity": (C.relative_popularity, P.RELATIVE_POPULARITY_SQL),
    "relative_popularity_any_kind": (C.relative_popularity_any_kind, P.RELATIVE_POPULARITY_ANY_KIND_SQL),
    "community_relative_popularity": (C.community_relative_popularity, P.COMMUNITY_RELATIVE_POPULARITY_SQL),
    "load_posts": (C.load_posts, A.LOAD_POSTS_SQL),
    "load_comments": (C.load_comments, A.LOAD_COMMENTS_SQL),
    "load_votes": (C.load_votes, A.LOAD_VOTES_SQL),
    "load_post_history": (C.load_post_history, A.LOAD_POST_HISTORY_SQL),
    "load_post_links": (C.load_post_links, A.LOAD_POST_LINKS_SQL),
    "load_tags": (C.load_tags, A.LOAD_TAGS_SQL),
    "load_users": (C.load_users, A.LOAD_USERS_SQL),
    "load_badges": (C.load_badges, A.LOAD_BADGES_SQL),
    "merge_post_versions": (C.merge_post_versions, A.MERGE_POST_VERSIONS_SQL),
    "popularity_report": (C.popularity_report, A.POPULARITY_REPORT_SQL),
    "clip_series": (C.clip_series, A.CLIP_SERIES_SQL),
    "report_preview": (C.report_preview, A.REPORT_PREVIEW_SQL),
    "tag_ranking": (C.tag_ranking, A.TAG_RANKING_SQL),
    "top_tags": (C.top_tags, A.TOP_TAGS_SQL),
    "all_count_series": (C.all_count_series, A.ALL_COUNT_SERIES_SQL),
    "all_share_series": (C.all_share_series, A.ALL_SHARE_SERIES_SQL),
    "tag_count_series": (C.tag_count_series, A.TAG_COUNT_SERIES_SQL),
    "tag_share_series": (C.tag_share_series, A.TAG_SHARE_SERIES_SQL),
    "top_count_series": (C.top_count_series, A.TOP_COUNT_SERIES_SQL),
    "top_share_series": (C.top_share_series, A.TOP_SHARE_SERIES_SQL),
    "top_share_comparison": (C.top_share_comparison, A.TOP_SHARE_COMPARISON_SQL),
    "tag_share_change": (C.tag_share_change, A.TAG_SHARE_CHANGE_SQL),
    "rising_tags": (C.rising_tags, A.RISING_TAGS_SQL),
    "unanswered_rate_by_tag": (C.unanswered_rate_by_tag, A.UNANSWERED_RATE_BY_TAG_SQL),
    "accepted_answer_rate_by_tag": (C.accepted_answer_rate_by_tag, A.ACCEPTED_ANSWER_RATE_BY_TAG_SQL),
    "closed_question_rate_by_tag": (C.closed_question_rate_by_tag, A.CLOSED_QUESTION_RATE_BY_TAG_SQL),
    "duplicate_rate_by_tag": (C.duplicate_rate_by_tag, A.DUPLICATE_RATE_BY_TAG_SQL),
    "question_score_by_tag": (C.question_score_by_tag, A.QUESTION_SCORE_BY_TAG_SQL),
    "answer_latency_by_tag": (C.answer_latency_by_tag, A.ANSWER_LATENCY_BY_TAG_SQL),
    "vote_type_breakdown_by_tag": (C.vote_type_breakdown_by_tag, A.VOTE_TYPE_BREAKDOWN_BY_TAG_SQL),
    "edit_activity_by_tag": (C.edit_activity_by_tag, A.EDIT_ACTIVITY_BY_TAG_SQL),
    "tag_badge_awards": (C.tag_badge_awards, A.TAG_BADGE_AWARDS_SQL),
    "top_answerers_by_tag": (C.top_answerers_by_tag, A.TOP_ANSWERERS_BY_TAG_SQL),
    "user_tag_activity": (C.user_tag_activity, A.USER_TAG_ACTIVITY_SQL),
    "user_sessions": (C.user_sessions, A.USER_SESSIONS_SQL),
    "network_tag_popularity": (C.network_tag_popularity, A.NETWORK_TAG_POPULARITY_SQL),
    "approx_top_tags": (C.approx_top_tags, A.APPROX_TOP_TAGS_SQL),
    "community_activity_share": (C.community_activity_share, A.COMMUNITY_ACTIVITY_SHARE_SQL),
    "hourly_activity_profile": (C.hourly_activity_profile, A.HOURLY_ACTIVITY_PROFILE_SQL),
    "quarterly_activity_counts": (C.quarterly_activity_counts, A.QUARTERLY_ACTIVITY_COUNTS_SQL),
    "cross_site_accounts": (C.cross_site_accounts, A.CROSS_SITE_ACCOUNTS_SQL),
    "activity_rank_tags": (C.activity_rank_tags, A.ACTIVITY_RANK_TAGS_SQL),
    "rolling_tag_share": (C.rolling_tag_share, A.ROLLING_TAG_SHARE_SQL),
    "tag_first_seen": (C.tag_first_seen, A.TAG_FIRST_SEEN_SQL),
    "tag_cooccurrence": (C.tag_cooccurrence, A.TAG_COOCCURRENCE_SQL),
    "dump_quality_report": (C.dump_quality_report, A.DUMP_QUALITY_REPORT_SQL),
    "tag_concentration": (C.tag_concentration, A.TAG_CONCENTRATION_SQL),
    "linked_post_clusters": (C.linked_post_clusters, A.LINKED_POST_CLUSTERS_SQL),
    "tag_contributor_flow": (C.tag_contributor_flow, U.TAG_CONTRIBUTOR_FLOW_SQL),
    "answer_survival_by_tag": (C.answer_survival_by_tag, S.ANSWER_SURVIVAL_BY_TAG_SQL),
    "tag_activity_anomalies": (C.tag_activity_anomalies, W.TAG_ACTIVITY_ANOMALIES_SQL),
    "tag_trend_breaks": (C.tag_trend_breaks, W.TAG_TREND_BREAKS_SQL),
    "tag_share_backtest": (C.tag_share_backtest, B.TAG_SHARE_BACKTEST_SQL),
    "frequent_tag_sets": (C.frequent_tag_sets, T.FREQUENT_TAG_SETS_SQL),
    "unknown_tags": (C.unknown_tags, A.UNKNOWN_TAGS_SQL),
    "tag_count_audit": (C.tag_count_audit, A.TAG_COUNT_AUDIT_SQL),
    "orphan_activity": (C.orphan_activity, A.ORPHAN_ACTIVITY_SQL),
}


def _sql(name: str, template: str) -> str:
    params = dict(PARAMS, k=CFG.rank_k) if name == "activity_rank_tags" else PARAMS
    return P.fill(template, **params)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, name):
    query, template = CASES[name]
    root = data_dir("sf0.01")
    assert_same_rows(query(spark, root), root, _sql(name, template))


@pytest.mark.parametrize(
    "name", ["relative_popularity", "relative_popularity_any_kind", "orphan_activity", "user_sessions", "tag_activity"]
)
def test_matches_sql_on_smallest_sample(spark, name):
    query, template = CASES[name]
    root = data_dir("sf0.001")
    assert_same_rows(query(spark, root), root, _sql(name, template))


@pytest.mark.parametrize(
    "name",
    ["relative_popularity", "merge_post_versions", "post_tags", "orphan_activity", "unknown_tags", "tag_count_audit",
     "tag_cooccurrence", "dump_quality_report", "tag_contributor_flow", "answer_survival_by_tag", "tag_activity_anomalies", "tag_trend_breaks",
     "tag_share_backtest", "frequent_tag_sets", "user_sessions", "dump_lines_free_loaders"],
)
def test_matches_sql_on_odd_rows(spark, name):
    from tests.conftest import odd_dir

    names = ["load_posts", "load_comments", "load_badges"] if name == "dump_lines_free_loaders" else [name]
    for n in names:
        query, template = CASES[n]
        assert_same_rows(query(spark, odd_dir()), odd_dir(), _sql(n, template))


def test_36_hour_windows_match_sql(spark):
    from tagtrends.operators.popularity import network_relative_popularity
    from tagtrends.sources import open_dump

    root = data_dir("sf0.01")
    start, end = "2021-01-01", "2021-04-30"
    df = network_relative_popularity(
        open_dump(spark, root).for_site(CFG.site), start, end, "36 hours", "any_kind", whole_days_only=False
    ).drop("community")
    sql = P.fill(P._popularity_ctes("any_kind", False, window_hours=36), site=CFG.site, start=start, end=end, days=56)
    assert_same_rows(df, root, sql + f"\nSELECT w AS window, {P._RESULT_COLS} FROM result")
