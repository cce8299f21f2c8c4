"""Broken connections, rebooking after cancellations, and the correction history of flights."""

from __future__ import annotations

import tempfile
from datetime import datetime

import pytest

from contrail.plans import disruptions, revisions
from oracle import assert_same

CASES = {
    "missed_connections": (disruptions.run_missed_connections, disruptions.MISSED_CONNECTIONS_SQL),
    "cancelled_flight_rebooking": (disruptions.run_cancelled_flight_rebooking, disruptions.CANCELLED_FLIGHT_REBOOKING_SQL),
    "flight_revisions": (revisions.run_flight_revisions, revisions.FLIGHT_REVISIONS_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, data_dir, folder, name):
    run, sql = CASES[name]
    assert assert_same(run(spark, f"{data_dir}/{folder}"), sql, f"{data_dir}/{folder}") > 0


def test_connections_are_not_broadcast(spark, data_dir):
    found = disruptions.run_missed_connections(spark, f"{data_dir}/sf0.001")
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
