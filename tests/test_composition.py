import pytest

from sward.plans.composition import BIOMASS_BY_STATE_AND_MONTH_SQL, biomass_by_state_and_month, places_and_months
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("which", ["mid", "odd"])
def test_matches_sql_and_subtotals_add_up(spark, mid_dir, odd_dir, which):
    base = mid_dir if which == "mid" else odd_dir
    found = biomass_by_state_and_month(spark, base)
    assert_same_rows(found, base, BIOMASS_BY_STATE_AND_MONTH_SQL)
    rows = found.collect()
    overall = sum(r.n_images for r in rows if r.state is None and r.month is None)
    assert overall == sum(r.n_images for r in rows if r.state and r.month is None)
    assert overall == sum(r.n_images for r in rows if r.month and r.state is None)


def test_images_whose_rows_disagree_are_unknown(spark):
    # Made-up rows: spelling may differ, the state and month may not.
    rows = [("a", " Tas", "2015/6/26"), ("a", "TAS ", "2015-06-01"), ("a", None, "junk"), ("b", "Vic", "2015/6/26"),
            ("b", "NSW", "2015/7/1"), ("c", " ", None), ("d", None, "2015/2/30")]
    found = places_and_months(spark.createDataFrame(rows, "image_path string, State string, Sampling_Date string"))
    assert sorted(map(tuple, found.collect())) == [
        ("a", "TAS", "2015-06"), ("b", "unknown", "unknown"), ("c", "unknown", "unknown"), ("d", "unknown", "unknown")]
