"""The parse error report lists exactly the lines the parsers reject, and writes them aside."""

import os

import pytest

from helpers import duck_for, scale_dir
from frameops.plans import validation


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_rejected_keys_match_sql(spark, scale):
    tables = scale_dir(scale)
    want = sorted(duck_for(tables).execute(validation.REJECTED_KEYS_SQL).fetchall())
    got = sorted(
        (r.source_table, r.line_id)
        for r in validation.parse_error_report(spark, tables).select("source_table", "line_id").collect()
    )
    assert got == want


def test_report_is_written_as_quarantine_table(spark, tmp_path):
    out = str(tmp_path / "quarantine")
    report = validation.parse_error_report(spark, scale_dir("odd"), quarantine_dir=out)
    assert report.where("reason IS NULL OR reason = ''").count() == 0
    written = {d for d in os.listdir(out) if d.startswith("source_table=")}
    assert written == {f"source_table={t}" for t in validation.PARSERS}
    assert spark.read.parquet(out).count() == report.count()
