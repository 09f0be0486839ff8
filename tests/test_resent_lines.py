"""Resent lines are found with one move of the raw lines."""
from shopfloor.plans import corrections
from shopfloor.sources import tables
from tests.conftest import data_dir
from tests.test_plans import _plan


def test_resent_lines_are_moved_once(spark):
    stg = tables.read(spark, data_dir("sf0.001"), tables.RAW_LINES)
    assert _plan(corrections.drop_resent_lines(stg)).count("Exchange ") == 1
