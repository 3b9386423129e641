"""Written results read back unchanged: tag folders, headers, order, ranking kept apart."""

from __future__ import annotations

import glob
import os

from tagtrends.operators.reports import popularity_report
from tagtrends.plans.popularity_job import run
from tests.conftest import data_dir

AWKWARD = ["c#", "c++", ".net", "a/b", "007", "-x"]


def test_job_rejects_bad_parameters(spark, scratch):
    import pytest

    for args in [("2020-01-01", "2020-02-01", "1 month"), ("2020-13-01", "2020-02-01", "1 week")]:
        with pytest.raises(ValueError):
            run(spark, *args, data_dir("sf0.001"), scratch, "velocode")
