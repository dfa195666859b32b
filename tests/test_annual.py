"""The batch of yearly reports writes every report, equal to the report run alone."""

from __future__ import annotations

from curbside import jobs
from tests.conftest import data_dir


def test_annual_reports_written_and_equal_to_single_reports(spark):
    d = data_dir("sf0.01")
    summary = {r.report: (r.rows, r.path) for r in jobs.annual_ticket_reports(spark, d).collect()}
    assert len(summary) == 17
    for name in ("expired_share", "state_share", "holiday_counts", "top_descriptions"):
        written = spark.read.parquet(summary[name][1])
        alone = getattr(jobs, name)(spark, d)
        assert summary[name][0] == alone.count()
        assert written.exceptAll(alone.select(*written.columns)).count() == 0
