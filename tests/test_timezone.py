"""Results do not depend on the session time zone: every timestamp is UTC without zone."""

import pytest

from tests import test_landing, test_scenario


@pytest.fixture
def pacific(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_scenario_in_another_session_time_zone(pacific, tmp_path):
    test_scenario.test_batch_two_incremental_and_full(pacific, tmp_path)


def test_landing_in_another_session_time_zone(pacific):
    test_landing.test_typed_rows_and_quarantine_account_for_every_non_blank_line(pacific)
