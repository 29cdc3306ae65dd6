"""Per-user profile jobs against their reference SQL on the stored tables."""

import pytest

from riskweave.plans import profile
from riskweave.plans import sql_fragments as Q
from tests.conftest import assert_frames_match, check_against_sql, data_dir, duck

CASES = [
    ("user_column_profile", ["UID", "log", "column"]),
    ("user_amount_stats", ["UID", "measure"]),
    ("user_time_stats", ["UID", "measure"]),
    ("user_numeric_profile", ["UID", "log", "measure"]),
    ("user_payment_stats", ["UID", "measure"]),
    ("user_category_shares", ["UID", "log", "column", "value"]),
    ("user_null_profile", ["UID", "log", "column"]),
    ("user_top_values", ["UID", "log", "column"]),
    ("user_brand_shares", ["UID", "brand"]),
    ("daily_hour_span", ["UID", "log"]),
    ("daily_activity", ["UID", "log"]),
    ("daily_null_stats", ["UID", "log", "column"]),
    ("daily_merchant_stats", ["UID", "measure"]),
    ("session_sizes", ["UID", "kind"]),
    ("session_txn_ratio", ["UID"]),
    ("session_diversity", ["UID", "column"]),
    ("daily_diversity", ["UID", "column"]),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,keys", CASES)
def test_matches_sql(spark, name, keys, scale):
    job = getattr(profile, name)
    sql = getattr(profile, name.upper() + "_SQL")
    check_against_sql(spark, job, sql, scale, keys)


def test_models_are_counted_by_brand(spark):
    folder = data_dir("sf0.001")
    brand = Q.brand("device2")
    want = duck(folder).execute(
        f"SELECT UID, count(*) AS n_values, count(DISTINCT {brand}) AS n_distinct "
        f"FROM {Q.spine_events('op_train')} GROUP BY UID").df()
    got = (profile.user_column_profile(spark, folder, brands=True)
           .filter("log = 'op' AND column = 'device2'").select("UID", "n_values", "n_distinct").toPandas())
    assert_frames_match(got, want, ["UID"])


def test_brands_are_joined_and_not_part_of_the_plan(spark, capsys):
    shares = profile.user_brand_shares(spark, data_dir("sf0.001"))
    brands = {r.brand for r in shares.select("brand").distinct().collect()}
    shares.explain(True)
    plan = capsys.readouterr().out
    assert "LEX624" in brands and "LEX624" not in plan


def test_listed_brands_only(spark):
    # "NOBODY" is made up: no user has it.
    got = profile.user_brand_shares(spark, data_dir("sf0.001"), ["OPPO", "NOBODY"]).toPandas()
    want = duck(data_dir("sf0.001")).execute(
        f"SELECT UID, b.brand, share FROM (SELECT UID, share FROM ({profile.USER_BRAND_SHARES_SQL}) WHERE brand = 'OPPO') "
        "CROSS JOIN (VALUES ('OPPO'), ('NOBODY')) b(brand)").df()
    want.loc[want["brand"] == "NOBODY", "share"] = 0.0
    assert_frames_match(got, want, ["UID", "brand"])
