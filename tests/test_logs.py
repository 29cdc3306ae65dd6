"""Event-log jobs against their reference SQL on the stored tables."""

import pytest

from riskweave.plans import logs
from tests.conftest import check_against_sql

CASES = [
    ("crowded_ip_burst_users", ["UID"]),
    ("unified_event_log", None),
    ("sessionize_events", None),
    ("session_table", ["UID", "period"]),
    ("active_users", ["UID"]),
    ("labelled_transactions", None),
    ("event_ip_load", None),
    ("handset_brands", ["device2"]),
    ("major_version_usage", ["major"]),
    ("txn_amount_fields", None),
    ("stacked_user_counts", ["split", "UID"]),
    ("user_event_counts", ["UID"]),
    ("user_txn_op_ratio", ["UID"]),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,keys", CASES)
def test_matches_sql(spark, name, keys, scale):
    job = getattr(logs, name)
    sql = getattr(logs, name.upper() + "_SQL")
    check_against_sql(spark, job, sql, scale, keys)
