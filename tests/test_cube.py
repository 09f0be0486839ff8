"""The sales cube doesn't multiply sales by its groupings."""
from shopfloor.plans.cube import sales_cube
from shopfloor.sources import tables
from tests.conftest import data_dir
from tests.test_plans import _plan


def test_only_combinations_are_multiplied_by_the_groupings(spark):
    assert "Expand" not in _plan(sales_cube(tables.Star.load(spark, data_dir("sf0.001"))))
