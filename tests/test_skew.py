"""A salted join returns exactly the rows of the plain join, with one key
holding most of the hot side."""

import pytest

from tallyframe.operators.skew import salted_join
from tests.conftest import rows_of


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_equals_plain_join(spark, how):
    hot = spark.createDataFrame([(f"p{i}", "HOT" if i % 3 else f"K{i % 7}") for i in range(300)]
                                + [("p-null", None)], "portfolio string, symbol string")
    other = spark.createDataFrame([("HOT", 1.0), ("K0", 2.0), ("K3", 3.0), ("K3", 4.0), (None, 5.0)],
                                  "symbol string, close double")
    got = salted_join(hot, other, ["symbol"], ["portfolio"], salts=5, how=how)
    assert rows_of(got.collect()) == rows_of(hot.join(other, ["symbol"], how).collect())


def test_salted_join_rejects_outer_joins(spark):
    df = spark.createDataFrame([("a",)], "symbol string")
    with pytest.raises(ValueError):
        salted_join(df, df, ["symbol"], ["symbol"], how="full")
