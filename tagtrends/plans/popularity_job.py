"""The popularity job for one site: compute, write the report and ranking, show a preview.

Usage::

    spark-submit tagtrends/plans/popularity_job.py START END INTERVAL DUMP_ROOT OUTPUT_ROOT SITE [DAY_RULE]

e.g. ``2020-01-01 2022-12-31 "56 days" s3://dumps/staged s3://reports/velocode velocode``. The
interval must be a positive whole number of days or weeks and the dates ``YYYY-MM-DD``; anything
else is rejected before Spark reads a byte. Results go to ``OUTPUT_ROOT/popularity`` (one CSV
folder per tag) and ``OUTPUT_ROOT/tags`` (the ranking).
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession

from tagtrends.operators.popularity import DAY_RULES, relative_popularity
from tagtrends.operators.reports import report_preview, tag_ranking, zero_fill
from tagtrends.operators.windows import parse_date, parse_interval
from tagtrends.session import checkpoint_dir
from tagtrends.sinks import write_popularity, write_tag_ranking
from tagtrends.sources import open_dump


def run(
    spark: SparkSession,
    start: str,
    end: str,
    interval: str,
    dump_root: str,
    output_root: str,
    site: str,
    day_rule: str = "all_kinds",
    mode: str = "append",
) -> DataFrame:
    """Run the job; returns the (unfilled) result so callers can inspect it further."""
    parse_date(start), parse_date(end), parse_interval(interval)
    if day_rule not in DAY_RULES:
        raise ValueError(f"unknown day rule {day_rule!r}")
    dump = open_dump(spark, dump_root)
    checkpoint_dir(spark)
    # the report and the preview both read the result, which is small beside the activity it sums up
    result = relative_popularity(dump, site, start, end, interval, day_rule).checkpoint()
    out = output_root.rstrip("/")
    write_popularity(zero_fill(result), f"{out}/popularity", mode)
    write_tag_ranking(tag_ranking(dump.for_site(site).tags), f"{out}/tags", mode)
    report_preview(result, 20).show(20, truncate=False)
    return result


def main(argv: list[str]) -> None:
    if len(argv) < 6:
        raise SystemExit(__doc__)
    start, end, interval, dump_root, output_root, site = argv[:6]
    day_rule = argv[6] if len(argv) > 6 else "all_kinds"
    spark = SparkSession.builder.appName("tag-popularity").getOrCreate()
    run(spark, start, end, interval, dump_root, output_root, site, day_rule)


if __name__ == "__main__":
    main(sys.argv[1:])
