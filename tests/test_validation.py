"""Backtest over time, users like those to be scored, and stacked scores."""

import json
import os

import pandas as pd
from riskweave.sources.tables import Tables
from tests.conftest import data_dir, duck


def _users(table: str) -> set:
    return set(duck(data_dir("sf0.001")).execute(f"SELECT DISTINCT UID FROM {table}").df()["UID"])


def test_half_months_split_the_log(spark):
    days = {p: {r[0] for r in Tables(spark, data_dir("sf0.001"), p).op_train.select("day").distinct().collect()}
            for p in ("early", "late")}
    assert days["early"] == days["late"] == set(range(1, 16))
