"""The command line runs the detector and the validation report."""

from __future__ import annotations

import contextlib
import io
import os

from echoscope.__main__ import main
from echoscope.sources import reports


def test_detect_and_validate_from_the_command_line(spark, data_root, scratch):
    tables = os.path.join(data_root, "sf0.001")
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        main(["detect", "--graph", tables, "--out", f"{scratch}/run", "--days", "30"])
        main(["validate", "--graph", tables])
    text = out.getvalue()
    assert "active accounts written" in text and "created_sentinel" in text
    summary = reports.read_summary_csv(spark, f"{scratch}/run/summary")
    detail = reports.read_detail_report(spark, f"{scratch}/run/detail")
    assert summary.count() == detail.count() > 0
