"""A small hand-made dump (made up for the tests) with its expected popularity results."""

from __future__ import annotations

from fractions import Fraction

FILES = {
    "Posts.xml": """<?xml version="1.0" encoding="utf-8"?>
<posts>
  <row Id="1" PostTypeId="1" CreationDate="2020-01-02T08:00:00.000" Tags="&lt;python&gt;&lt;spark&gt;" />
  <row Id="2" PostTypeId="1" CreationDate="2020-01-02T09:00:00.000" Tags="&lt;c#&gt;&lt;c#&gt;" />
  <row Id="3" PostTypeId="1" CreationDate="2020-01-09T00:00:00.000" Tags="&lt;python&gt;&lt;ghost&gt;" />
  <row Id="4" PostTypeId="2" ParentId="1" CreationDate="2020-01-02T10:00:00.000" />
  <row Id="5" PostTypeId="2" ParentId="2" CreationDate="2020-01-02T11:00:00.000" />
  <row Id="6" PostTypeId="2" ParentId="1" CreationDate="2020-01-08T23:59:59.999" />
  <row Id="7" PostTypeId="2" ParentId="999" CreationDate="2020-01-02T12:00:00.000" />
  <row Id="8" PostTypeId="1" CreationDate="2020-01-02T12:00:00.000" />
  <row Id="9" PostTypeId="5" CreationDate="2020-01-02T12:00:00.000" />
  <row Id="10" PostTypeId="1" CreationDate="2020-01-01T12:00:00.000" Tags="&lt;spark&gt;" />
  <row Id="11" PostTypeId="2" CreationDate="2020-01-02T12:00:00.000" />
  <row Id="12" PostTypeId="1" CreationDate="2020-01-21T12:00:00.000" Tags="&lt;python&gt;" />
</posts>""",
    "Comments.xml": """<comments>
  <row Id="1" PostId="1" Score="2" Text="a &amp; b" CreationDate="2020-01-02T13:00:00.000" UserId="1" />
  <row Id="2" PostId="4" CreationDate="2020-01-02T13:00:00.000" />
  <row Id="3" PostId="2" CreationDate="2020-01-02T13:00:00.000" />
  <row Id="4" PostId="10" CreationDate="2020-01-10T13:00:00.000" />
  <row Id="5" PostId="9" CreationDate="2020-01-02T13:00:00.000" />
</comments>""",
    "Votes.xml": """<votes>
  <row Id="1" PostId="1" VoteTypeId="2" CreationDate="2020-01-02T14:00:00.000" />
  <row Id="2" PostId="4" VoteTypeId="2" CreationDate="2020-01-02T14:00:00.000" />
  <row Id="3" PostId="4" VoteTypeId="3" CreationDate="2020-01-02T14:00:00.000" />
  <row Id="4" PostId="5" VoteTypeId="1" CreationDate="2020-01-02T14:00:00.000" />
  <row Id="5" PostId="3" VoteTypeId="2" CreationDate="2020-01-09T14:00:00.000" />
  <row Id="6" PostId="999" VoteTypeId="2" CreationDate="2020-01-02T14:00:00.000" />
</votes>""",
    "PostHistory.xml": """<posthistory>
  <row Id="1" PostHistoryTypeId="1" PostId="1" RevisionGUID="rev-1" CreationDate="2020-01-02T08:00:00.000" />
  <row Id="2" PostHistoryTypeId="1" PostId="2" RevisionGUID="rev-2" CreationDate="2020-01-02T09:00:00.000" />
  <row Id="3" PostHistoryTypeId="2" PostId="3" RevisionGUID="rev-3" CreationDate="2020-01-09T00:00:00.000" />
</posthistory>""",
    "PostLinks.xml": """<postlinks>
  <row Id="1" PostId="1" CreationDate="2020-01-02T15:00:00.000" Undeclared="ignored" />
  <row Id="2" PostId="2" CreationDate="2020-01-02T15:00:00.000" />
</postlinks>""",
    "Tags.xml": """<tags>
  <row Id="1" TagName="python" Count="3" WikiPostId="9" />
  <row Id="2" TagName="spark" Count="2" />
  <row Id="3" TagName="c#" Count="2" />
  <row Id="4" TagName="unused" Count="0" />
</tags>""",
    "Users.xml": """<users>
  <row Id="1" Reputation="101" CreationDate="2019-12-31T23:59:59.999" DisplayName="user-1" LastAccessDate="2020-01-21T00:00:00.000" />
</users>""",
    "Badges.xml": """<badges>
  <row Id="1" UserId="1" Name="python" Date="2020-01-03T00:00:00.000" Class="3" TagBased="True" />
</badges>""",
}

START, END, INTERVAL = "2020-01-02", "2020-01-20", "1 week"
WINDOWS = ["2020-01-02", "2020-01-09", "2020-01-16"]
TAGS = ["c#", "python", "spark", "unused"]


def _row(counts, totals):
    levels, running = [], 0
    for c in counts:
        running += c
        levels.append(running)
    shares = [Fraction(lv, t) if t else None for lv, t in zip(levels, totals)]
    return counts, totals, shares


EXPECTED_ACTIVE = {
    "all_kinds": {
        ("2020-01-02", "c#"): _row([1, 1, 1, 1, 1, 1], [3, 6, 11, 18, 21, 24]),
        ("2020-01-02", "python"): _row([1, 1, 2, 3, 1, 1], [3, 6, 11, 18, 21, 24]),
        ("2020-01-02", "spark"): _row([1, 1, 2, 3, 1, 1], [3, 6, 11, 18, 21, 24]),
    },
    "any_kind": {
        ("2020-01-02", "c#"): _row([1, 1, 1, 1, 1, 1], [3, 8, 13, 20, 23, 26]),
        ("2020-01-02", "python"): _row([1, 2, 2, 3, 1, 1], [3, 8, 13, 20, 23, 26]),
        ("2020-01-02", "spark"): _row([1, 2, 2, 3, 1, 1], [3, 8, 13, 20, 23, 26]),
        ("2020-01-09", "python"): _row([1, 0, 0, 1, 1, 0], [1, 1, 2, 3, 4, 4]),
        ("2020-01-09", "spark"): _row([0, 0, 1, 0, 0, 0], [1, 1, 2, 3, 4, 4]),
    },
}
"""Active (window, tag) rows; every other row has null counts and shares and its window's totals."""


def lines_rows(community: str = "golden"):
    """(community, file_name, line_no, line) rows of the dump files."""
    out = []
    for name, text in FILES.items():
        for i, line in enumerate(text.split("\n"), start=1):
            out.append((community, name, i, line))
    return out
