"""Tag-list parsing agrees with a plain Python statement of the rule on generated texts."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tagtrends.functions import parse_tags


def expected(text):
    if text is None:
        return None
    body = text[1:] if text.startswith("<") else text
    body = body[:-1] if body.endswith(">") else body
    out = []
    for name in body.split("><"):
        if name not in out:
            out.append(name)
    return out


texts = st.one_of(
    st.none(),
    st.lists(st.sampled_from(["a", "B", "c#", "c++", ".net", "007", " x ", "", "é", "a-b"]), max_size=6).map(
        lambda names: "".join(f"<{n}>" for n in names)
    ),
    st.text(alphabet="<>ab|#", max_size=12),
)


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(texts, min_size=50, max_size=80))
def test_parse_tags_matches_rule(spark, batch):
    df = spark.createDataFrame([(t,) for t in batch], "t string")
    got = [r[0] for r in df.select(parse_tags("t")).collect()]
    assert got == [expected(t) for t in batch]
