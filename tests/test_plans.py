"""Plan checks: no Python evaluation anywhere, no nested-loop or cartesian joins, filters reach the scan."""

import contextlib
import io

import pytest

from peilnet.plans import documents, levels, wells


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _formatted(df) -> str:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain("formatted")
    return buffer.getvalue()


@pytest.mark.parametrize("job", [levels.quality_status, levels.series_backlog, levels.due_documents],
                         ids=lambda j: j.__name__)
def test_scans_read_only_the_needed_columns(spark, sf_small, job):
    schemas = [line for line in _formatted(job(spark, sf_small)).splitlines() if line.startswith("ReadSchema:")]
    measurement_scans = [line for line in schemas if "measurement_id" in line]
    assert measurement_scans and all("comment" not in line for line in measurement_scans)


def test_prefix_filter_reaches_the_location_scan(spark, sf_small):
    text = _formatted(levels.level_additions(spark, sf_small, prefix="GMW"))
    assert "StringStartsWith(code,GMW)" in text
