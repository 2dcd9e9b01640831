"""Forecast against a pandas computation of the same model; word counts against SQL."""

from __future__ import annotations

import os
from datetime import date, timedelta

import pandas as pd
import pandas as pd
import pyarrow.parquet as pq
import pytest

from fleetspark.plans import fault_reports as fr
from fleetspark.plans import message_log as ml
from tests.compare import assert_same_rows


def _pandas_forecast(root: str, today: date, weeks: int = 4, horizon: int = 7) -> dict:
    df = pq.read_table(os.path.join(root, "fault_reports.parquet"),
                       columns=["report_id", "fault_level2_name", "fault_report_time", "received_at"]).to_pandas()
    df = df.dropna(subset=["fault_report_time"])
    df = df[df["received_at"] < pd.Timestamp(today, tz="UTC") + pd.Timedelta(hours=12)]  # the default run time
    df["day"] = df["fault_report_time"].dt.tz_convert("UTC").dt.date
    start = today - timedelta(days=7 * weeks)
    df = df[(df["day"] >= start) & (df["day"] < today)].copy()
    df["cat"] = df["fault_level2_name"].fillna("技术支持")
    df = df.drop_duplicates(["report_id", "cat", "day"])
    daily = df.groupby(["cat", "day"]).size()
    out = {}
    for cat in df["cat"].unique():
        for k in range(horizon):
            d = today + timedelta(days=k)
            xs = [daily.get((cat, d - timedelta(days=7 * w)), 0) for w in range(1, weeks + 1)]
            mean = sum(xs) / weeks
            std = (sum(x * x for x in xs) / weeks - mean * mean) ** 0.5
            out[(cat, d)] = (mean, max(mean - 1.96 * std, 0.0), mean + 1.96 * std)
    return out


@pytest.mark.parametrize("which", ["odd", "sf_mid"])
def test_forecast_matches_pandas(spark, request, which):
    root = request.getfixturevalue(which)
    want = _pandas_forecast(root, date(2024, 4, 15))
    got = {(r.fault_level2_name, r.day): (r.forecast, r.low, r.high)
           for r in fr.fault_volume_forecast(spark, root).collect()}
    assert set(got) == set(want)
    for key, values in want.items():
        assert got[key] == pytest.approx(values, abs=1e-9)


@pytest.mark.parametrize("which", ["odd", "sf_mid"])
def test_word_counts_match_sql(spark, request, which):
    root = request.getfixturevalue(which)
    assert_same_rows(ml.word_counts(spark, root), root, ml.WORD_COUNTS_SQL)


def test_forecast_tracks_held_out_week(spark, sf_mid):
    """Forecast the week from 2024-04-08 on earlier history and compare with that week."""
    got = fr.fault_volume_forecast(spark, sf_mid, as_of="2024-04-08T00:00:00").toPandas()
    df = pq.read_table(os.path.join(sf_mid, "fault_reports.parquet"),
                       columns=["report_id", "fault_level2_name", "fault_report_time", "received_at"]).to_pandas()
    df = df.dropna(subset=["fault_report_time"])
    df["day"] = df["fault_report_time"].dt.tz_convert("UTC").dt.date
    week = df[(df["day"] >= date(2024, 4, 8)) & (df["day"] < date(2024, 4, 15))]
    week = week.drop_duplicates(["report_id"])
    actual = week.groupby(week["fault_level2_name"].fillna("技术支持")).size()
    predicted = got.groupby("fault_level2_name")["forecast"].sum()
    both = pd.concat([actual.rename("actual"), predicted.rename("predicted")], axis=1).fillna(0)
    model_error = (both["actual"] - both["predicted"]).abs().sum()
    zero_error = both["actual"].abs().sum()
    assert model_error < 0.5 * zero_error
    assert abs(both["predicted"].sum() - both["actual"].sum()) < 0.25 * both["actual"].sum()
