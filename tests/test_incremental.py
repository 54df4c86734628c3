"""Tests that incremental jobs produce the same result as a full run, including after interruptions."""

from datetime import date

import pytest

from shelfspark.plans.backfill import MatrixHistory
from shelfspark.plans.decisions import build_fact
from shelfspark.plans.incremental import DelistRegistry, FactStore, PriceHistoryStore
from shelfspark.plans.landing import (
    IncompleteFileError,
    land_files,
    get_landing_table,
    quarantine_items,
)
from shelfspark.plans.outputs import OUTPUT_SCHEMAS
from shelfspark.policy import DEFAULT_POLICY as POLICY
from shelfspark.sources.marketplace import Marketplace
from shelfspark.sources.storage import Folder
from shelfspark.sources.tables import read_table
from tests.builders import assert_df_equal, create_df, rows, sales, stopped_at


@pytest.fixture
def drop(tmp_path):
    """Write three category translation CSV files and return the drop directory and the file sizes by path."""
    (tmp_path / "drop/category_translation").mkdir(parents=True)
    file_sizes = {}
    for name in "abc":
        content = f"product_category_name_english,product_category_name\n{name},x\n{name},x\n".encode(
            "utf-8-sig"
        )
        path = f"category_translation/{name}.csv"
        file_sizes[path] = (tmp_path / "drop" / path).write_bytes(content)
    return f"{tmp_path}/drop", file_sizes


def test_landing_resumes_after_interruption_and_is_idempotent(
    spark, tmp_path, drop, monkeypatch
):
    data_dir = f"{tmp_path}/data"
    with stopped_at(monkeypatch, Folder, "create_text", call=2):
        land_files(spark, *drop, data_dir, files_per_batch=1)
    assert len(land_files(spark, *drop, data_dir)) == 2
    assert land_files(spark, *drop, data_dir) == []
    assert rows(read_table(spark, data_dir, "category_translation")) == [
        ("x", name) for name in "aabbcc"
    ]


def test_landing_rejects_file_until_size_matches(spark, tmp_path, drop):
    (drop_dir, file_sizes), data_dir = drop, f"{tmp_path}/data"
    with pytest.raises(IncompleteFileError, match="category_translation/b.csv"):
        land_files(
            spark,
            drop_dir,
            {**file_sizes, "category_translation/b.csv": 10**6},
            data_dir,
        )
    assert rows(get_landing_table(spark, data_dir, "category_translation").read()) == [
        ("x", name) for name in "aacc"
    ]
    assert land_files(spark, drop_dir, file_sizes, data_dir) == [
        "category_translation/b.csv"
    ]


def test_landing_raises_on_missing_file_unless_already_landed(spark, tmp_path, drop):
    (drop_dir, file_sizes), data_dir = drop, f"{tmp_path}/data"
    with pytest.raises(IncompleteFileError, match="1 files .*products/late.csv"):
        land_files(spark, drop_dir, {**file_sizes, "products/late.csv": 5}, data_dir)
    assert (
        get_landing_table(spark, data_dir, "category_translation").read().count() == 6
    )
    assert land_files(spark, f"{tmp_path}/emptied", file_sizes, data_dir) == []


def test_landing_distinguishes_headers_with_long_common_prefix(spark, tmp_path, drop):
    (drop_dir, file_sizes), data_dir = drop, f"{tmp_path}/data"
    columns = ["product_category_name", "product_category_name_english"]
    for name, (header, values) in {
        "d e%": (columns, "x,d"),
        "e": (columns[::-1], "e,x"),
    }.items():
        path = f"category_translation/{name}.csv"
        file_sizes[path] = (tmp_path / "drop" / path).write_text(
            f"{'w' * 20_000},{','.join(header)}\n,{values}\n"
        )
    land_files(spark, drop_dir, file_sizes, data_dir)
    assert rows(read_table(spark, data_dir, "category_translation")) == [
        ("x", name) for name in "aabbccde"
    ]


def test_landing_handles_schema_drift_and_rejects_file_modified_after_landing(
    spark, tmp_path, drop
):
    (drop_dir, file_sizes), data_dir = drop, f"{tmp_path}/data"
    swapped_path = tmp_path / "drop/category_translation/swapped.csv"
    size = swapped_path.write_bytes(
        b"product_category_name,note,product_category_name_english\r\nx,new,d\r\n"
    )
    land_files(
        spark,
        drop_dir,
        {**file_sizes, "category_translation/swapped.csv": size},
        data_dir,
    )
    assert rows(read_table(spark, data_dir, "category_translation")) == [
        ("x", name) for name in "aabbccd"
    ]

    size = swapped_path.write_bytes(swapped_path.read_bytes() + b"x,newer,e\r\n")
    with pytest.raises(IncompleteFileError, match="swapped.csv"):
        land_files(
            spark, drop_dir, {"category_translation/swapped.csv": size}, data_dir
        )


def test_accepted_and_quarantined_items_reconcile_with_input(
    spark, awkward_dir, tmp_path
):
    marketplace = Marketplace.from_parquet(spark, awkward_dir)
    quarantine_items(marketplace, str(tmp_path))
    accepted_df, quarantined_df = (
        spark.read.parquet(f"{tmp_path}/{name}") for name in ["accepted", "quarantined"]
    )
    assert_df_equal(
        accepted_df.union(quarantined_df.drop("reasons")), marketplace.items
    )
    assert_df_equal(
        accepted_df.filter("price > 0 AND freight_value >= 0").distinct(), accepted_df
    )


def test_fact_store_matches_full_build_after_interruptions_and_replays(
    spark, awkward_dir, tmp_path, monkeypatch
):
    marketplace = Marketplace.from_parquet(spark, awkward_dir)

    def apply_load(load_id: int) -> FactStore:
        batch = marketplace.replacing(
            order_headers=marketplace.orders.filter(
                f"pmod(hash(order_id), 3) = {load_id}"
            ),
            order_items=marketplace.items.filter(
                f"pmod(hash(order_id), 3) = {load_id}"
            ),
            order_reviews=marketplace.reviews.filter(
                f"pmod(hash(review_id), 3) = {load_id}"
            ),
        )
        store = FactStore(spark, str(tmp_path), POLICY)
        store.apply(batch, load_id)
        return store

    apply_load(0)
    with stopped_at(monkeypatch, Folder, "create_text", call=2):
        apply_load(1)
    store = [apply_load(load_id) for load_id in (0, 1, 2, 1)][-1]
    expected_df = build_fact(marketplace, POLICY.price_bands, POLICY.categories)
    assert_df_equal(
        store.fact.read().drop("inserted_load", "updated_load"), expected_df
    )
    assert_df_equal(
        store.fact.read_batch(2), store.fact.read().filter("updated_load = 2")
    )

    cancelled_df = marketplace.orders.filter("order_id < 'o2'").replace(
        "delivered", "canceled"
    )
    store.apply(marketplace.without_reviews().replacing(order_headers=cancelled_df), 3)
    assert_df_equal(
        store.fact.read().select(expected_df.columns),
        expected_df.filter("order_id >= 'o2'"),
    )


def test_late_arriving_sales_split_and_merge_price_periods(spark, tmp_path):
    def merge_sales(load_id: int, *sale_records: tuple[str, int]) -> list[tuple]:
        store = PriceHistoryStore(spark, str(tmp_path), POLICY.price_bands)
        store.merge(
            sales(
                spark,
                *[
                    {"ts": f"2018-01-{ts_suffix}", "price": price}
                    for ts_suffix, price in sale_records
                ],
            ),
            load_id,
        )
        periods = rows(store.history.read(), "valid_from", "valid_to", "price")
        return [(start.day, end and end.day, price) for start, end, price in periods]

    assert merge_sales(1, ("01", 10), ("09", 10)) == [(1, None, 10)]
    assert merge_sales(2, ("05 08:00", 30)) == [(1, 5, 10), (5, 9, 30), (9, None, 10)]
    assert merge_sales(3, ("05 09:00", 10)) == [(1, None, 10)]
    assert merge_sales(2, ("05 08:00", 30)) == [(1, None, 10)]


def test_delist_registry_syncs_to_latest_list_and_logs_changes(
    spark, tmp_path, monkeypatch
):
    def create_delist_df(*records: tuple):
        fields = ["product_id", "reason", "score"]
        skus = [
            {"seller_id": "s", "price_band": "low", **dict(zip(fields, record))}
            for record in records
        ]
        return create_df(spark, OUTPUT_SCHEMAS["delist_list"], skus)

    def open_registry() -> DelistRegistry:
        return DelistRegistry(spark, str(tmp_path))

    open_registry().merge(
        create_delist_df(
            ("gone", "low_score", 0.1),
            ("worse", "low_score", 0.1),
            ("same", "low_score", 0.1),
        ),
        "may",
    )
    june_df = create_delist_df(
        ("new", "low_score", 0.1),
        ("worse", "poor_reviews", 0.1),
        ("same", "low_score", 0.2),
    )
    with stopped_at(monkeypatch, Folder, "create_text", call=2):
        open_registry().merge(june_df, "june")
    assert rows(
        open_registry().merge(june_df, "june"), "product_id", "change_kind"
    ) == [
        ("gone", "removed"),
        ("new", "added"),
        ("worse", "reason_changed"),
    ]
    assert open_registry().merge(june_df, "july").isEmpty()
    assert_df_equal(open_registry().listed.read(), june_df)


def test_backfill_skips_completed_months_and_redo_overwrites_one_partition(
    spark, tmp_path, monkeypatch
):
    fact_df = sales(
        spark,
        *[
            {"ts": ts}
            for ts in [
                "2018-01-31 23:59:59",
                "2018-02-01",
                "2018-03-01",
                "2018-03-31 12:00",
            ]
        ],
    )
    history = MatrixHistory(spark, str(tmp_path), POLICY)

    def get_units_by_month() -> dict[int, int]:
        return {
            month.month: items
            for month, items in rows(history.read(), "sale_month", "items")
        }

    with stopped_at(monkeypatch, Folder, "create_text", call=2):
        history.backfill(fact_df, months_per_step=1)
    assert get_units_by_month() == {1: 1}
    january_files = sorted(tmp_path.glob("sale_month=2018-01-01/*"))
    assert history.backfill(fact_df) == [date(2018, 2, 1), date(2018, 3, 1)]

    history.redo(fact_df.union(fact_df), date(2018, 2, 14))
    assert get_units_by_month() == {1: 1, 2: 2, 3: 2}
    history.redo(fact_df.limit(0), date(2018, 3, 1))
    assert get_units_by_month() == {1: 1, 2: 2}
    assert sorted(tmp_path.glob("sale_month=2018-01-01/*")) == january_files
