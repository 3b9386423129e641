"""Named queries over a staged dump root, each a function of (spark, root).

These bind the operators to the standard report configuration below, so a scheduler (or a
notebook) can run any report by name. Every function reads the whole staged tables under
``root`` (``<root>/<table>.parquet``) and returns a lazy DataFrame.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtrends.operators import backtest, graph, linkrank, network, quality, reports, retagging, sketches, survival, synonyms, tag_stats, tagsets, topics, users, weekly
from tagtrends.operators.activity import tag_activity as _tag_activity
from tagtrends.operators.popularity import (
    daily_kind_counts as _daily_kind_counts,
    dense_daily_counts as _dense_daily_counts,
    dictionary,
    interval_tag_counts as _interval_tag_counts,
    interval_totals as _interval_totals,
    network_relative_popularity,
    relative_popularity as _relative_popularity,
)
from tagtrends.operators.posts import current_post_tags, merge_post_versions as _merge_post_versions
from tagtrends.operators.windows import parse_date, parse_interval
from tagtrends.sources import open_dump
from tagtrends.sources import loaders
from tagtrends.session import checkpoint_dir


@dataclass(frozen=True)
class ReportConfig:
    """The standard configuration of the per-site reports."""

    site: str = "velocode"
    start: str = "2020-01-01"
    end: str = "2022-12-31"
    interval: str = "56 days"
    top_n: int = 10
    chart_first: str = "2021-01-01"
    chart_last: str = "2022-06-30"
    rank_k: int = 20
    rising_k: int = 5


STANDARD = ReportConfig()


# ---- loaders -------------------------------------------------------------------------------------

def load_posts(spark: SparkSession, root: str) -> DataFrame:
    """Posts as a typed table: five dates, the tag list, year and quarter; copies and versions kept."""
    return loaders.load_posts(open_dump(spark, root).posts)


def load_comments(spark: SparkSession, root: str) -> DataFrame:
    """Comments with a parsed day, year and quarter; text byte for byte."""
    return loaders.load_comments(open_dump(spark, root).comments)


def load_votes(spark: SparkSession, root: str) -> DataFrame:
    """Votes with a parsed day, year and quarter."""
    return loaders.load_votes(open_dump(spark, root).votes)


def load_post_history(spark: SparkSession, root: str) -> DataFrame:
    """Post history rows with a parsed day, year and quarter."""
    return loaders.load_post_history(open_dump(spark, root).post_history)


def load_post_links(spark: SparkSession, root: str) -> DataFrame:
    """Post links with both ends, the link type, a parsed day, year and quarter."""
    return loaders.load_post_links(open_dump(spark, root).post_links)


def load_tags(spark: SparkSession, root: str) -> DataFrame:
    """The tag dictionaries, unchanged."""
    return loaders.load_tags(open_dump(spark, root).tags)


def load_users(spark: SparkSession, root: str) -> DataFrame:
    """Users with parsed creation and last-access days."""
    return loaders.load_users(open_dump(spark, root).users)


def load_badges(spark: SparkSession, root: str) -> DataFrame:
    """Badges with a parsed award day and 64-bit user ids."""
    return loaders.load_badges(open_dump(spark, root).badges)


# ---- lookup and activity -------------------------------------------------------------------------

def merge_post_versions(spark: SparkSession, root: str) -> DataFrame:
    """Current state of every post: the latest version per (site, id), copies collapsed."""
    return _merge_post_versions(open_dump(spark, root).posts)


def post_tags(spark: SparkSession, root: str) -> DataFrame:
    """Tag lookup: questions and answers with the tag list they lend to activity on them."""
    return current_post_tags(open_dump(spark, root).posts)


def tag_activity(spark: SparkSession, root: str) -> DataFrame:
    """All activity of all sites as (kind, source row, tag, day), the input of every popularity measure."""
    d = open_dump(spark, root)
    return _tag_activity(current_post_tags(d.posts), d.comments, d.votes, d.post_history, d.post_links)


def daily_kind_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per site, day and tag, the six activity counts, kept where all six kinds occurred."""
    return _daily_kind_counts(open_dump(spark, root), "all_kinds")


# ---- one site's popularity -----------------------------------------------------------------------

def _site_daily(spark: SparkSession, root: str, cfg: ReportConfig, day_rule: str = "all_kinds"):
    d = open_dump(spark, root).for_site(cfg.site)
    start, end = parse_date(cfg.start), parse_date(cfg.end)
    return d, start, end, _daily_kind_counts(d, day_rule, start, end)


def dense_daily_counts(spark: SparkSession, root: str, cfg: ReportConfig = STANDARD) -> DataFrame:
    """The site's daily counts on every range day times every dictionary tag, gaps null."""
    d, start, end, daily = _site_daily(spark, root, cfg)
    return _dense_daily_counts(daily, dictionary(d.tags), start, end).drop("community")


def interval_tag_counts(spark: SparkSession, root: str, cfg: ReportConfig = STANDARD) -> DataFrame:
    """The site's six activity counts per window and dictionary tag (share numerators)."""
    d, start, end, daily = _site_daily(spark, root, cfg)
    counts = _interval_tag_counts(daily, dictionary(d.tags), parse_interval(cfg.interval), start, end)
    return counts.drop("community", "window")


def interval_totals(spark: SparkSession, root: str, cfg: ReportConfig = STANDARD) -> DataFrame:
    """The site's activity totals per window at each cumulative level (share denominators)."""
    d, start, end, daily = _site_daily(spark, root, cfg)
    counts = _interval_tag_counts(daily, dictionary(d.tags), parse_interval(cfg.interval), start, end)
    return _interval_totals(counts).drop("community", "window")


def relative_popularity(spark: SparkSession, root: str, cfg: ReportConfig = STANDARD) -> DataFrame:
    """Flagship: each dictionary tag's share of the site's activity per window, six levels."""
    return _relative_popularity(open_dump(spark, root), cfg.site, cfg.start, cfg.end, cfg.interval, "all_kinds")


def relative_popularity_any_kind(spark: SparkSession, root: str, cfg: ReportConfig = STANDARD) -> DataFrame:
    """The flagship where every active day counts, absent kinds as zero."""
    return _relative_popularity(open_dump(spark, root), cfg.site, cfg.start, cfg.end, cfg.interval, "any_kind")


def relative_popularity_sub_day_interval(spark: SparkSession, root: str, cfg: ReportConfig = STANDARD) -> DataFrame:
    """The flagship with 36-hour windows, aligned to the epoch; ``window`` keys windows sharing a start day."""
    result = network_relative_popularity(
        open_dump(spark, root).for_site(cfg.site), cfg.start, cfg.end, "36 hours", "all_kinds", whole_days_only=False
    )
    return result.drop("community")


def community_relative_popularity(spark: SparkSession, root: str, cfg: ReportConfig = STANDARD) -> DataFrame:
    """The flagship for every site in one job, labelled with the interval."""
    iv = parse_interval(cfg.interval)
    result = network_relative_popularity(open_dump(spark, root), cfg.start, cfg.end, iv, "all_kinds")
    return result.select("community", F.lit(iv.label).alias("interval"), *[c for c in result.columns if c not in ("community", "window")])


# ---- reports -------------------------------------------------------------------------------------

def popularity_report(spark: SparkSession, root: str, cfg: ReportConfig = STANDARD) -> DataFrame:
    """The flagship as written to CSV: zero-filled, fixed columns, numbered by start and tag."""
    return reports.popularity_report(relative_popularity(spark, root, cfg))


def report_preview(spark: SparkSession, root: str, cfg: ReportConfig = STANDARD) -> DataFrame:
    """The first 20 flagship rows by start and tag, as printed after a run."""
    return reports.report_preview(relative_popularity(spark, root, cfg), 20)


def clip_series(spark: SparkSession, root: str, cfg: ReportConfig = STANDARD) -> DataFrame:
    """Report rows whose window starts in the chart range."""
    return reports.clip_series(popularity_report(spark, root, cfg), cfg.chart_first, cfg.chart_last)


def _site_tags(spark: SparkSession, root: str, cfg: ReportConfig) -> DataFrame:
    return open_dump(spark, root).for_site(cfg.site).tags


def tag_ranking(spark: SparkSession, root: str, cfg: ReportConfig = STANDARD) -> DataFrame:
    """The site's dictionary ranked by its stored count, ties by name."""
    return reports.tag_ranking(_site_tags(spark, root, cfg))


def top_tags(spark: SparkSession, root: str, cfg: ReportConfig = STANDARD) -> DataFrame:
    """The N top-ranked tags of the site, for choosing which series to chart."""
    return reports.top_tags(_site_tags(spark, root, cfg), cfg.top_n)


def _first_ranked(spark: SparkSession, root: str, cfg: ReportConfig) -> DataFrame:
    return reports.top_tags(_site_tags(spark, root, cfg), 1).select(F.col("tag_name").alias("tag"))


def tag_count_series(spark: SparkSession, root: str, cfg: ReportConfig = STANDARD) -> DataFrame:
    """The top-ranked tag's six count series (per kind and cumulative) over windows."""
    return reports.tag_count_series(popularity_report(spark, root, cfg), _first_ranked(spark, root, cfg))


def tag_share_series(spark: SparkSession, root: str, cfg: ReportConfig = STANDARD) -> DataFrame:
    """The top-ranked tag's six share series over windows."""
    return reports.tag_share_series(popularity_report(spark, root, cfg), _first_ranked(spark, root, cfg))


def all_count_series(spark: SparkSession, root: str, cfg: ReportConfig = STANDARD) -> DataFrame:
    """Six count series of every dictionary tag, long form."""
    return reports.all_count_series(popularity_report(spark, root, cfg))


def all_share_series(spark: SparkSession, root: str, cfg: ReportConfig = STANDARD) -> DataFrame:
    """Six share series of every dictionary tag, long form."""
    return reports.all_share_series(popularity_report(spark, root, cfg))


def top_count_series(spark: SparkSession, root: str, cfg: ReportConfig = STANDARD) -> DataFrame:
    """Count series of the N top-ranked tags with their rank."""
    return reports.top_count_series(popularity_report(spark, root, cfg), top_tags(spark, root, cfg))


def top_share_series(spark: SparkSession, root: str, cfg: ReportConfig = STANDARD) -> DataFrame:
    """Share series of the N top-ranked tags with their rank."""
    return reports.top_share_series(popularity_report(spark, root, cfg), top_tags(spark, root, cfg))


def top_share_comparison(spark: SparkSession, root: str, cfg: ReportConfig = STANDARD) -> DataFrame:
    """The N top tags side by side per level and window in the chart range, columns by rank."""
    return reports.top_share_comparison(
        popularity_report(spark, root, cfg), top_tags(spark, root, cfg), cfg.top_n, cfg.chart_first, cfg.chart_last
    )


def tag_share_change(spark: SparkSession, root: str, cfg: ReportConfig = STANDARD) -> DataFrame:
    """Window-over-window change of each tag's all-kinds share."""
    return reports.tag_share_change(popularity_report(spark, root, cfg))


def rising_tags(spark: SparkSession, root: str, cfg: ReportConfig = STANDARD) -> DataFrame:
    """Per window, the tags whose share rose most since the previous window."""
    return reports.rising_tags(tag_share_change(spark, root, cfg), cfg.rising_k)


# ---- tag analyses --------------------------------------------------------------------------------

def orphan_activity(spark: SparkSession, root: str) -> DataFrame:
    """Rows the popularity jobs drop, each with the reason, to judge data loss."""
    d = open_dump(spark, root)
    return quality.orphan_activity(d.posts, d.comments, d.votes, d.post_history, d.post_links)


def unknown_tags(spark: SparkSession, root: str) -> DataFrame:
    """Tags used on questions but missing from the site's dictionary."""
    d = open_dump(spark, root)
    return tag_stats.unknown_tags(d.posts, d.tags)


def tag_count_audit(spark: SparkSession, root: str) -> DataFrame:
    """Each dictionary tag's stored count against the questions that actually carry it."""
    d = open_dump(spark, root)
    return tag_stats.tag_count_audit(d.posts, d.tags)


def tag_cooccurrence(spark: SparkSession, root: str) -> DataFrame:
    """How often two dictionary tags label the same question, with their Jaccard ratio."""
    d = open_dump(spark, root)
    return tag_stats.tag_cooccurrence(d.posts, d.tags)


def tag_first_seen(spark: SparkSession, root: str) -> DataFrame:
    """First and last day each dictionary tag was used on a question, and how often."""
    d = open_dump(spark, root)
    return tag_stats.tag_first_seen(d.posts, d.tags)


def unanswered_rate_by_tag(spark: SparkSession, root: str) -> DataFrame:
    """Share of each tag's questions that never got an answer, per site and year."""
    return tag_stats.unanswered_rate_by_tag(open_dump(spark, root).posts)


def accepted_answer_rate_by_tag(spark: SparkSession, root: str) -> DataFrame:
    """Share of each tag's questions with an accepted answer, per site and year."""
    return tag_stats.accepted_answer_rate_by_tag(open_dump(spark, root).posts)


def closed_question_rate_by_tag(spark: SparkSession, root: str) -> DataFrame:
    """Share of each tag's questions that were closed, per site and year."""
    return tag_stats.closed_question_rate_by_tag(open_dump(spark, root).posts)


def duplicate_rate_by_tag(spark: SparkSession, root: str) -> DataFrame:
    """Share of each tag's questions closed as duplicates, per site and year."""
    d = open_dump(spark, root)
    return tag_stats.duplicate_rate_by_tag(d.posts, d.post_links)


def question_score_by_tag(spark: SparkSession, root: str) -> DataFrame:
    """Mean score, total views and mean answers of each tag's questions, per site and year."""
    return tag_stats.question_score_by_tag(open_dump(spark, root).posts)


def answer_latency_by_tag(spark: SparkSession, root: str) -> DataFrame:
    """Exact median hours to first answer of each tag's questions, per site and year."""
    return tag_stats.answer_latency_by_tag(open_dump(spark, root).posts)


def vote_type_breakdown_by_tag(spark: SparkSession, root: str) -> DataFrame:
    """Votes on each tag's posts by vote type, per site and year."""
    d = open_dump(spark, root)
    return tag_stats.vote_type_breakdown_by_tag(d.posts, d.votes)


def edit_activity_by_tag(spark: SparkSession, root: str) -> DataFrame:
    """Edits to each tag's posts by field changed: rows and whole revisions."""
    d = open_dump(spark, root)
    return tag_stats.edit_activity_by_tag(d.posts, d.post_history)


def tag_badge_awards(spark: SparkSession, root: str) -> DataFrame:
    """Tag badges awarded per tag, class and year, with dictionary membership."""
    d = open_dump(spark, root)
    return tag_stats.tag_badge_awards(d.badges, d.tags)


def top_answerers_by_tag(spark: SparkSession, root: str) -> DataFrame:
    """The five users who answer most in each tag of each site."""
    d = open_dump(spark, root)
    return users.top_answerers_by_tag(d.posts, d.users, 5)


def user_tag_activity(spark: SparkSession, root: str) -> DataFrame:
    """Each user's questions, answers and comments per tag and site."""
    d = open_dump(spark, root)
    return users.user_tag_activity(d.posts, d.comments)


def user_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Writing sessions of each user: bursts of posts and comments 30 idle minutes apart."""
    d = open_dump(spark, root)
    return users.user_sessions(d.posts, d.comments, 30)


# ---- network measures ----------------------------------------------------------------------------

def network_tag_popularity(spark: SparkSession, root: str) -> DataFrame:
    """Each tag name's share of all network activity per calendar year."""
    return network.network_tag_popularity(open_dump(spark, root))


def community_activity_share(spark: SparkSession, root: str) -> DataFrame:
    """Each site's share of all network activity per calendar year."""
    return network.community_activity_share(open_dump(spark, root))


def hourly_activity_profile(spark: SparkSession, root: str) -> DataFrame:
    """Activities per site, kind and hour of day (UTC)."""
    return network.hourly_activity_profile(open_dump(spark, root))


def quarterly_activity_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows per site, table and calendar quarter."""
    return network.quarterly_activity_counts(open_dump(spark, root))


def cross_site_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Network accounts: sites used, total reputation and posts written."""
    return network.cross_site_accounts(open_dump(spark, root))


def activity_rank_tags(spark: SparkSession, root: str, cfg: ReportConfig = STANDARD) -> DataFrame:
    """Each site's top tags by activity in the date range rather than the stored counter."""
    return network.activity_rank_tags(open_dump(spark, root), cfg.start, cfg.end, cfg.rank_k)


def rolling_tag_share(spark: SparkSession, root: str, cfg: ReportConfig = STANDARD) -> DataFrame:
    """Each tag's share of the site's activity in 28-day windows sliding by 7 days."""
    result = network.rolling_tag_share(open_dump(spark, root).for_site(cfg.site), cfg.start, cfg.end, 28, 7)
    return result.drop("community")


def approx_top_tags(spark: SparkSession, root: str) -> DataFrame:
    """Tag names holding at least 1% of a year's network activity."""
    return network.approx_top_tags(open_dump(spark, root), 0.01)


def approx_distinct_users_by_tag(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct active users per tag, site and year (HyperLogLog++)."""
    d = open_dump(spark, root)
    return sketches.approx_distinct_users_by_tag(d.posts, d.comments)


def approx_answer_latency_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Estimated p50, p90, p99 hours to first answer per tag and site."""
    return sketches.approx_answer_latency_quantiles(open_dump(spark, root).posts)


def approx_reputation_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Estimated reputation quartiles and 99th percentile per site."""
    return sketches.approx_reputation_quantiles(open_dump(spark, root).users)


def linked_post_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Clusters of questions joined by duplicate links, per site."""
    checkpoint_dir(spark)
    d = open_dump(spark, root)
    return graph.linked_post_clusters(d.posts, d.post_links)


def dump_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Checks of the staged tables: counts, copies, versions, bad dates, dangling references."""
    return quality.dump_quality_report(open_dump(spark, root))


def retagging_effect(spark: SparkSession, root: str) -> DataFrame:
    """Each tag's yearly activity by the tags questions held at the time, beside today's tags."""
    return retagging.retagging_effect(open_dump(spark, root))


def tag_contributor_retention(spark: SparkSession, root: str) -> DataFrame:
    """Of the users who first wrote in a tag in a year, how many write in it in later years."""
    d = open_dump(spark, root)
    return users.tag_contributor_retention(d.posts, d.comments, d.tags)


def tag_contributor_flow(spark: SparkSession, root: str) -> DataFrame:
    """Where each tag's people mainly write in the year after."""
    d = open_dump(spark, root)
    return users.tag_contributor_flow(d.posts, d.comments, d.tags)


def answer_survival_by_tag(spark: SparkSession, root: str) -> DataFrame:
    """How long questions of each tag stay unanswered, those still waiting included."""
    return survival.answer_survival_by_tag(open_dump(spark, root).posts)


def question_link_rank(spark: SparkSession, root: str) -> DataFrame:
    """Each site's questions ranked by the links that lead to them."""
    d = open_dump(spark, root)
    return linkrank.question_link_rank(d.posts, d.post_links)


def _busy_activity(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/busy_activity.parquet")


def tag_activity_anomalies(spark: SparkSession, root: str, cfg: ReportConfig = STANDARD) -> DataFrame:
    """Days on which a tag's activity departs from its usual weekly pattern."""
    return weekly.tag_activity_anomalies(_busy_activity(spark, root), cfg.start, cfg.end)


def tag_trend_breaks(spark: SparkSession, root: str, cfg: ReportConfig = STANDARD) -> DataFrame:
    """When each tag's share of its site moved to a new lasting level."""
    return weekly.tag_trend_breaks(_busy_activity(spark, root), cfg.start, cfg.end)


def tag_communities(spark: SparkSession, root: str) -> DataFrame:
    """Each site's tags in topics, by the questions they share."""
    return topics.tag_communities(_busy_activity(spark, root))


def tag_share_backtest(spark: SparkSession, root: str, cfg: ReportConfig = STANDARD) -> DataFrame:
    """How well four ways to forecast each tag's weekly share would have done, up to four weeks ahead."""
    return backtest.tag_share_backtest(_busy_activity(spark, root), cfg.start, cfg.end)


def frequent_tag_sets(spark: SparkSession, root: str) -> DataFrame:
    """Sets of two or more tags that at least three of a site's questions hold."""
    return tagsets.frequent_tag_sets(open_dump(spark, root).posts)


def tag_synonym_merge(spark: SparkSession, root: str, cfg: ReportConfig = STANDARD) -> DataFrame:
    """Popularity of every site's tags with synonyms folded into the tag they stand for."""
    names = spark.read.parquet(f"{root.rstrip('/')}/tag_synonyms.parquet")
    return synonyms.synonym_popularity(open_dump(spark, root), names, cfg.start, cfg.end, cfg.interval)


# ---- raw dumps -----------------------------------------------------------------------------------

def _dump_lines(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/dump_lines.parquet").select("community", "file_name", "line_no", "line")


def xml_row_scan(spark: SparkSession, root: str) -> DataFrame:
    """Row elements of the raw dump lines under ``root`` with decoded attributes."""
    from tagtrends.sources.xml import xml_row_scan as scan

    return scan(_dump_lines(spark, root))


def stage_dumps(spark: SparkSession, root: str) -> DataFrame:
    """Stage the raw dump lines under ``root`` into typed tables; returns rows loaded and quarantined.

    The staged tables go to ``staged-<hash of root>`` in the session's checkpoint folder; sites
    staged by an earlier run are skipped.
    """
    import hashlib

    from tagtrends.plans.staging import stage_dumps as stage

    target = f"{checkpoint_dir(spark).rstrip('/')}/staged-{hashlib.sha1(root.encode()).hexdigest()[:12]}"
    return stage(spark, _dump_lines(spark, root), target)


# ---- forecasts -----------------------------------------------------------------------------------

def tag_share_forecast(spark: SparkSession, root: str, cfg: ReportConfig = STANDARD) -> DataFrame:
    """Linear-trend forecast of each tag's share for the next three windows of the standard report.

    Shares follow the any-kind day rule, so that every active day counts.
    """
    from tagtrends.operators.forecast import tag_share_forecast as forecast

    return forecast(reports.zero_fill(relative_popularity_any_kind(spark, root, cfg)), parse_interval(cfg.interval).days, horizon=3, history=8)


def tag_concentration(spark: SparkSession, root: str, cfg: ReportConfig = STANDARD) -> DataFrame:
    """Per site and window: tags with activity, Herfindahl index of tag shares, and the leading tag.

    Shares follow the any-kind day rule, so every active day counts.
    """
    iv = parse_interval(cfg.interval)
    result = network_relative_popularity(open_dump(spark, root), cfg.start, cfg.end, iv, "any_kind")
    return reports.tag_concentration(result, ["community"])
