"""Compare queries with the SQL specifications of the same name on a full city dataset."""

import os

import pytest

from kerbwatt import cli
from tests.comparing import assert_meets_spec
from tests.conftest import get_sample_dir

pytestmark = pytest.mark.usefixtures("shared_gold")

QUERIES = cli.discover_queries()


@pytest.mark.parametrize("name", ["geocode_charging_sites", "top_zones_month"])
def test_query_matches_spec_with_nulls_and_duplicates(spark, name):
    data_dir = get_sample_dir("odd")
    if not os.path.isdir(data_dir):
        pytest.skip("the samples have no copy with nulls and repeats")
    assert_meets_spec(QUERIES[name](spark, data_dir), name, data_dir)
