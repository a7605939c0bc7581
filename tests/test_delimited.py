"""Comma-separated input: awkward fields survive, columns are found by name, wrong headers are named."""

from __future__ import annotations

import os

import pytest

from lacuna.plans import panel_jobs
from lacuna.sources import delimited


def _file(scratch: str, name: str, text: str) -> str:
    path = os.path.join(scratch, name)
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(text)
    return path


def test_fields_survive_in_any_column_order(spark, scratch):
    path = _file(
        scratch, "catalog.csv",
        'Category,Indicator,Indicator Code,Dataset,Dimension\n'
        'c1,"Énergie, ""total""\nper head", a ,d1,\n'
        'c2,back\\slash,b,d1,""\n'
        ',,c,,x\n',
    )
    rows = sorted(delimited.read_indicator_catalog_csv(spark, path).collect())
    assert [tuple(r) for r in rows] == [
        (1, " a ", 'Énergie, "total"\nper head', None, "d1", "c1"),
        (2, "b", "back\\slash", None, "d1", "c2"),
        (3, "c", None, "x", None, None),
    ]


def test_indicator_file_to_panel_and_catalogs(spark, scratch):
    wide = _file(
        scratch, "wide.csv",
        "2001,Indicator Code,2000,Country Code\n"
        "0.1,x,,A\n"
        "1e-300,x,2,B\n"
        "1e-300,x,3,B\n"  # conflicts with the line before
        "5,,1,C\n",  # no indicator code
    )
    catalog = _file(scratch, "catalog.csv", "Indicator Code,Indicator,Dimension,Dataset,Category\nz,unused,,d2,\nx,used,,d1,\n")
    datasets = _file(scratch, "datasets.csv", "Dataset Name,Dataset Code\nOne,d1\nTwo,d2\n")
    out = os.path.join(scratch, "out")
    panel = panel_jobs.csv_ingest(spark, wide, catalog, datasets, out)
    assert sorted(map(tuple, panel.collect())) == [("A", "x", 2000, None), ("A", "x", 2001, 0.1)]
    assert spark.read.parquet(f"{out}/quarantine").count() == 2
    assert [(r["row_no"], r["indicator"]) for r in spark.read.parquet(f"{out}/indicator_catalog").collect()] == [(2, "x")]
    assert [r["dataset"] for r in spark.read.parquet(f"{out}/dataset_catalog").collect()] == ["d1"]


def test_wrong_headers_are_named(spark, scratch):
    with pytest.raises(ValueError, match="'Country Code'"):
        delimited.read_indicator_csv(spark, _file(scratch, "a.csv", "Indicator Code,2000\nx,1\n"))
    with pytest.raises(ValueError, match="'Notes'"):
        delimited.read_indicator_csv(spark, _file(scratch, "b.csv", "Country Code,Indicator Code,2000,Notes\nA,x,1,n\n"))
