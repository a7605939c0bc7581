"""Two-level imputation as whole jobs: laws of the result, one request beside all of them, report and backtest."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lacuna.operators.profile import eligible_indicators
from lacuna.plans import defaults, imputation
from lacuna.sources.indicator_file import load_panel


def test_report_follows_the_imputation(spark, small_dir):
    report = imputation.imputation_report(spark, small_dir).first()
    values = {r["entity"]: r for r in imputation.two_level_imputation(spark, small_dir).collect()}
    assert report["data"] == pytest.approx({e: r["value"] for e, r in values.items()})
    assert report["lower_intervals"].keys() == {e for e, r in values.items() if r["imputed"]}
    # correlations are those of the mean-filled training rows
    names, corr = report["correlation"]["index"], report["correlation"]["data"]
    expected = {(r["feature_a"], r["feature_b"]): r["corr"] for r in imputation.feature_correlation(spark, small_dir).collect()}
    assert {(a, b): corr[i][j] for i, a in enumerate(names) for j, b in enumerate(names)} == pytest.approx(expected)


def test_unusable_choices_are_named(spark, small_dir):
    with pytest.raises(ValueError, match="nothing-here"):
        imputation.two_level_imputation(spark, small_dir, target="nothing-here")
    with pytest.raises(ValueError, match="no-such-predictor"):
        imputation.two_level_imputation(spark, small_dir, predictors=["no-such-predictor"])


def test_backtest_hides_each_value_from_its_own_prediction(spark, small_dir, tmp_path):
    got = {r["entity"]: r for r in imputation.imputation_backtest(spark, small_dir, trees=3).collect()}
    panel = load_panel(spark, small_dir)
    known = {r["entity"]: r["value"] for r in imputation.two_level_imputation(spark, small_dir, trees=3).where("NOT imputed").collect()}
    assert {e: r["actual"] for e, r in got.items()} == known
    assert all(r["predicted"] is not None and r["covered"] == (r["lower"] <= r["actual"] <= r["upper"]) for r in got.values())
    # one entity's value changes: its own prediction does not
    one = min(got)
    column = f"y{defaults.PERIOD}"
    wide = spark.read.parquet(f"{small_dir}/indicator_data.parquet")
    mine = (F.col("country_code") == one) & (F.col("indicator_code") == defaults.TARGET)
    wide.withColumn(column, F.when(mine, F.col(column) * 1.5).otherwise(F.col(column))).write.parquet(f"{tmp_path}/indicator_data.parquet")
    spark.read.parquet(f"{small_dir}/cohort.parquet").write.parquet(f"{tmp_path}/cohort.parquet")
    changed = {r["entity"]: r for r in imputation.imputation_backtest(spark, str(tmp_path), trees=3).collect()}[one]
    assert changed["actual"] == pytest.approx(got[one]["actual"] * 1.5)
    for column in ("predicted", "lower", "upper", "interpolated"):
        assert changed[column] == pytest.approx(got[one][column])
    series = sorted((r["period"], r["value"]) for r in panel.where((F.col("entity") == one) & (F.col("indicator") == defaults.TARGET)).collect() if r["value"] is not None and r["period"] != defaults.PERIOD)
    before, after = [s for s in series if s[0] < defaults.PERIOD][-1:], [s for s in series if s[0] > defaults.PERIOD][:1]
    if before and after:
        (p0, v0), (p1, v1) = before[0], after[0]
        assert got[one]["interpolated"] == pytest.approx(v0 + (v1 - v0) * (defaults.PERIOD - p0) / (p1 - p0))
