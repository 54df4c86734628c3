"""Tests that the queries do not hard-code values from the default policy.

The input categories are renamed and timestamps are shifted by 28 years, after which the calendar repeats.
Under a policy with the same changes and renamed price bands, every result must be identical except for labels.
"""

from datetime import date, datetime

import pyarrow as pa
import pytest

from shelfspark.policy import Policy, PriceBands, PromotionWindows
from shelfspark.queries.catalog import QUERIES
from tests.awkward_data import generate_edge_case_tables, write_input_tables
from tests.comparison import SQL_QUERIES, assert_tables_equal, run_sql

RENAME_MAP = {
    "housewares": "toys",
    "bed_bath_table": "games",
    "furniture_decor": "crafts",
    "low": "value",
    "mid": "core",
    "mid_high": "plus",
    "high": "luxury",
}
CUSTOM_POLICY = Policy(
    main_category="toys",
    benchmark_categories=("games", "crafts"),
    price_bands=PriceBands(names=("value", "core", "plus", "luxury")),
    promotion_windows=PromotionWindows(
        date(2045, 11, 20), date(2045, 11, 26), date(2045, 10, 23), date(2045, 11, 19)
    ),
)


@pytest.fixture(scope="module")
def moved_dir(tmp_path_factory):
    def remap_value(value: object) -> object:
        return (
            value.replace(year=value.year + 28)
            if isinstance(value, datetime)
            else RENAME_MAP.get(value, value)
        )

    tables = {
        name: [tuple(map(remap_value, row)) for row in rows]
        for name, rows in generate_edge_case_tables(seed=1).items()
    }
    return write_input_tables(tmp_path_factory.mktemp("moved"), tables)


@pytest.mark.parametrize(
    "name",
    [
        "benchmark_band_gap",
        "dashboard_kpis",
        "decision_preview",
        "margin_waterfall",
        "promo_net_of_benchmarks",
        "whatif_decisions",
    ],
)
def test_custom_policy_on_remapped_data_matches_default_result(
    spark, name, moved_dir, awkward_dir
):
    inverse_map = {new: old for old, new in RENAME_MAP.items()}
    actual = QUERIES[name](spark, moved_dir, policy=CUSTOM_POLICY).toArrow()
    restored_rows = [
        {column: inverse_map.get(value, value) for column, value in row.items()}
        for row in actual.to_pylist()
    ]
    assert_tables_equal(
        pa.Table.from_pylist(restored_rows, actual.schema),
        run_sql(SQL_QUERIES[name], awkward_dir),
    )
