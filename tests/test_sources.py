"""Ingest rules on odd rows, and the survey JSON exchange."""

from __future__ import annotations

import os

from lacuna.sources.indicator_file import _key_status, panel_from_wide, quarantine
from lacuna.sources.survey_json import read_column_json, write_column_json
from lacuna.sources.tables import INDICATOR_DATA_SCHEMA, SURVEY_RESPONSES_SCHEMA, YEARS


def _wide(spark, rows):
    full = [tuple([c, i] + list(vals) + [None] * (len(YEARS) - len(vals))) for c, i, vals in rows]
    return spark.createDataFrame(full, INDICATOR_DATA_SCHEMA)


def test_repeats_conflicts_and_nan(spark):
    nan = float("nan")
    wide = _wide(
        spark,
        [
            ("A", "x", [1.0, nan]),
            ("A", "x", [1.0, nan]),  # exact repeat: kept once
            ("B", "x", [1.0]),
            ("B", "x", [2.0]),  # conflicting repeat: quarantined
            ("C", "x", [nan]),
            ("C", "x", [None]),  # NaN and NULL differ: quarantined
            (None, "x", [5.0]),  # no entity: dropped
        ],
    )
    panel = panel_from_wide(wide)
    rows = panel.collect()
    assert {r["entity"] for r in rows} == {"A"}
    assert len(rows) == len(YEARS)
    by_year = {r["period"]: r["value"] for r in rows}
    assert by_year[YEARS[0]] == 1.0 and by_year[YEARS[1]] is None
    bad = quarantine(wide).collect()
    assert sorted(r["country_code"] for r in bad) == ["B", "B", "C", "C"]
    assert all(r["reason"] for r in bad)


def test_survey_json_round_trip(spark, odd_dir, scratch):
    df = spark.read.schema(SURVEY_RESPONSES_SCHEMA).parquet(os.path.join(odd_dir, "survey_responses.parquet"))
    path = os.path.join(scratch, "responses")
    write_column_json(df, path, rows_per_document=50)
    back = read_column_json(spark, path, SURVEY_RESPONSES_SCHEMA)
    assert back.count() == df.count()
    assert back.drop("row").exceptAll(df).count() == 0
    rows = sorted(back.select("row").collect())
    assert [r["row"] for r in rows] == list(range(df.count()))


def test_ingest_never_overwrites_an_existing_folder(spark, small_dir, scratch):
    import pytest

    from lacuna.sources.indicator_file import ingest

    paths = ingest(spark, small_dir, scratch)
    assert spark.read.parquet(paths["panel"]).count() > 0
    with pytest.raises(Exception):
        ingest(spark, small_dir, scratch)


def test_two_rows_of_a_key_travel_whatever_the_number_of_years(spark):
    # made-up rows: a repeat with NULL and NaN, and a NaN beside a number
    nan = float("nan")
    rows = [("A", "x", 1.0, None, nan)] * 2 + [("B", "x", 1.0, 2.0, nan), ("B", "x", 1.0, 2.0, 3.0)]
    status = _key_status(spark.createDataFrame(rows, "country_code string, indicator_code string, y2000 double, y2001 double, y2002 double"), [2000, 2001, 2002])
    assert len(status.columns) == 5
    assert {r["country_code"]: r["_clean"] for r in status.collect()} == {"A": True, "B": False}
