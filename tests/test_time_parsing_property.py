"""Time-text parsing agrees with a plain Python statement of the rule on generated texts."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tagtrends.functions import parse_day

SHAPE = re.compile(r"\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?")


def expected(text):
    if text is None or not SHAPE.fullmatch(text):
        return None
    try:
        return dt.datetime(int(text[0:4]), int(text[5:7]), int(text[8:10]), int(text[11:13]), int(text[14:16]),
                           int(text[17:19])).date()
    except ValueError:
        return None


def _text(y, mo, d, h, mi, s, sep, frac):
    return f"{y:04d}-{mo:02d}-{d:02d}{sep}{h:02d}:{mi:02d}:{s:02d}{frac}"


texts = st.one_of(
    st.none(),
    st.builds(
        _text,
        st.integers(1000, 2999), st.integers(0, 13), st.integers(0, 32), st.integers(0, 25), st.integers(0, 61),
        st.integers(0, 61), st.sampled_from(["T", " ", "t", "_"]), st.sampled_from(["", ".5", ".123", ".123456", "."]),
    ),
    st.text(alphabet="0123456789-T:. NA/", max_size=24),
)


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(texts, min_size=150, max_size=200))
def test_parse_day_matches_rule(spark, batch):
    df = spark.createDataFrame([(t,) for t in batch], "t string")
    got = [r[0] for r in df.select(parse_day("t")).collect()]
    assert got == [expected(t) for t in batch]
