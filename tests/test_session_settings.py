"""Results do not depend on the session time zone or on ANSI mode."""

from __future__ import annotations

import pytest

from tests.compare import assert_same, spark_rows
from tidemark.plans import curation, measures, studies

JOBS = [curation.late_bars, curation.dedupe_bars, curation.typed_raw_bars, studies.event_index,
        measures.event_horizon_returns, curation.snapshot_inventory]


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_same_rows_in_another_zone_without_ansi(spark, odd, job):
    expected = spark_rows(job(spark, odd))
    zone = spark.conf.get("spark.sql.session.timeZone")
    ansi = spark.conf.get("spark.sql.ansi.enabled")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        spark.conf.set("spark.sql.ansi.enabled", "false")
        # Timestamps come back as instants, so rows compare across zones.
        rows = spark_rows(job(spark, odd))
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
        spark.conf.set("spark.sql.ansi.enabled", ansi)
    assert_same(rows, expected)
