"""Export files are parsed only after they have been spread over tasks."""
from shopfloor.plans import versions
from shopfloor.sources import tables
from tests.conftest import data_dir
from tests.test_plans import _plan


def test_files_are_parsed_after_they_are_spread(spark):
    plan = _plan(versions.export_corrections(tables.read(spark, data_dir("sf0.001"), tables.EXPORTS)))
    parsed, read = plan.split("Exchange hashpartitioning(export_id", 1)
    assert "regexp_replace" in parsed and "regexp_replace" not in read
