"""Test what jobs shuffle, broadcast and write. Automatic broadcast joins are disabled to simulate large tables."""

import io
import re
from collections import ChainMap, defaultdict
from contextlib import contextmanager, redirect_stdout
from functools import partial
from itertools import product
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import lit

from martwright.operators import key_sets
from martwright.operators.constraints import Unique
from martwright.operators.joins import (
    flag_matching_keys,
    lookup,
    semi_join,
    without_keys,
)
from martwright.operators.key_sets import KeySet
from martwright.operators.point_in_time import Timeline
from martwright.plans import facts as fact_plans
from martwright.plans.facts import rekey_facts
from martwright.plans.load import WarehouseLoad, load_warehouse
from martwright.retail import facts, issues
from martwright.retail.dimensions import DIM_CUSTOMER, ORDERS_CURRENT
from martwright.retail.facts import (
    FACTS,
    ITEM_FACT,
    ORDER_FACT,
    PAYMENT_FACT,
    RETURN_FACT,
    SHIPMENT_FACT,
)
from martwright.retail.feeds import (
    ORDERS,
    ORDER_ITEMS,
    PAYMENTS,
    PRODUCTS,
    RETURNS,
    SHIPMENTS,
    open_input,
)
from martwright.retail.monitoring import rows_with_issues
from martwright.sources import id_ranges
from martwright.sources.id_ranges import IdSet
from martwright.sources.warehouse import Warehouse
from tests import shop
from tests.support import FeedBuilder, day, frame, rows, create_small_data_session


def _session(spark):
    session = create_small_data_session(spark)
    session.conf.set("spark.sql.shuffle.partitions", "2")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(scope="module")
def large_spark(spark):
    return _session(spark)


def _get_exchange_columns(df, operator: str = "Exchange") -> list[set[str]]:
    """Return the input columns of each matching operator in the physical plan (shuffles by default)."""
    with redirect_stdout(io.StringIO()) as plan:
        df.explain("formatted")
    inputs = re.findall(
        rf"^\(\d+\) {operator}\nInput \[\d+\]: (.*)", plan.getvalue(), re.MULTILINE
    )
    return [set(re.findall(r"(\w+)#\d+", columns)) for columns in inputs]


def test_large_id_set_is_broadcast_as_bitmap_without_shuffle(spark):
    ids = IdSet(spark.range(0, 2_400_000, 2, 2), "id")
    matched_df = ids.scanning(
        spark.range(0, 3_000_000, 3, 2).selectExpr("id", "-id AS price"), 1_000_000
    )
    assert _get_exchange_columns(matched_df, "BroadcastExchange") == [
        {"_id_block", "_id_bits"}
    ]
    assert not _get_exchange_columns(matched_df)
    assert matched_df.count() == 400_000


@pytest.mark.parametrize(
    "exceeded", range(4), ids=["listed", "fetched", "broadcast", "shuffled"]
)
def test_id_set_results_match_across_representations(
    large_spark, monkeypatch, exceeded
):
    for limit in ("LISTED_IDS", "FETCHED_BLOCKS", "FEW_BLOCKS")[:exceeded]:
        monkeypatch.setattr(id_ranges, limit, 1)
    members = [
        None,
        -(2**63),
        -513,
        -512,
        -101,
        -1,
        63,
        64,
        99,
        311,
        511,
        512,
        2**63 - 1,
    ]
    non_members = [1 - 2**63, -511, -100, 0, 1, 62, 127, 200, 513, 2**62, 2**63 - 2]
    df = frame(large_spark, "id long", [(value,) for value in members + non_members])
    ids = IdSet.stored(
        frame(large_spark, "id long", [(value,) for value in members * 2]), "id"
    )
    for matched_df in (
        ids.rows,
        ids.among(df),
        ids.scanning(df, 100),
        ids.flag(df, "found").where("found"),
    ):
        assert rows(matched_df, "id") == [(value,) for value in members]
    assert rows(ids.outside(df)) == [(value,) for value in non_members]
    assert ids.ranges(100) == {None, -(2**63 // 100), -5, -1, 0, 3, 5, 2**63 // 100}
    assert ids.ranges(None) == {0}


@contextmanager
def _capture_writes():
    """Capture the DataFrames written to Parquet inside the context, keyed by table name."""
    written = defaultdict(list)
    original_write = DataFrameWriter.parquet

    def write_spy(writer, path):
        written[path.split("/")[-2]].append(writer._df)
        original_write(writer, path)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", write_spy)
        yield written


def _count_column_shuffles(column: str, *dfs) -> int:
    assert dfs
    return sum(column in columns for df in dfs for columns in _get_exchange_columns(df))


def test_upserts_and_deletes_do_not_shuffle_unchanged_rows(large_spark):
    make_prices = partial(frame, large_spark, "id long, price long")
    with _capture_writes() as written, Warehouse.temporary(
        large_spark
    ).publishing() as draft:
        draft.upsert("a", make_prices([(1, 10), (2, 20), (3, 30), (None, 40)]), "id")
        draft.upsert("a", make_prices([(1, 11), (None, 41)]), "id")
        deletes_df = make_prices([(2, 0), (None, 0)])
        draft.remove("a", deletes_df, "id", IdSet(deletes_df, "id"))
    assert rows(draft["a"]) == [(None, 40), (None, 41), (1, 11), (3, 30)]
    assert _count_column_shuffles("price", *written["a"]) == 0


@pytest.mark.parametrize("key", ["id", "code", ["id", "code"], ["code", "id"]], ids=str)
def test_key_set_matches_equivalent_joins(large_spark, key):
    df = frame(
        large_spark,
        "id long, code string",
        [*product([None, 0, 1, 1, 2], [None, "a", "b"])],
    )
    keys_df = frame(
        large_spark,
        "id long, code string",
        [(1, "a"), (1, "a"), (2, None), (None, "a")],
    )
    keys = KeySet(keys_df, key)
    assert rows(keys.among(df)) == rows(semi_join(df, keys_df, key))
    assert rows(keys.outside(df)) == rows(without_keys(df, keys_df, key))
    assert rows(keys.flag(df, "found")) == rows(
        flag_matching_keys(df, keys_df, key, "found")
    )


def _make_sample_feeds(spark) -> FeedBuilder:
    """Build two synthetic orders. Order 1 has two versions of its item, payment and shipment, an invalid item and a return."""
    feeds = FeedBuilder(spark)
    feeds.land_moves((1, "Ash", 0), (2, "Elm", 0))
    feeds.land(PRODUCTS, "product_id product_name", (1, "Spade"))
    feeds.land(ORDERS, shop.ORDER, *((n, n, day(2), 0, 0) for n in (1, 2)))
    feeds.land(
        ORDER_ITEMS,
        shop.LINE_COLUMNS,
        *((n, n, 1, None, 2, 10, 0, 0) for n in (1, 2, 1)),
        (3, 1, 1, None, 0, 1, 0, 0),
    )
    feeds.land(
        PAYMENTS,
        shop.PAYMENT_COLUMNS,
        *((n, n, "SUCCESS", 20, day(3)) for n in (1, 2, 1)),
    )
    feeds.land(
        SHIPMENTS,
        shop.SHIPMENT_COLUMNS,
        *((n, n, "SHIPPED", day(4), None, 1) for n in (1, 2, 1)),
    )
    feeds.land(RETURNS, shop.RETURN_COLUMNS, (1, 1, "REQUESTED", 1, 0, day(6), None))
    return feeds


@pytest.fixture(scope="module")
def loaded(large_spark):
    """Return the loaded `warehouse`, its `tables` (including raw) and the `written` DataFrames. Tests must not modify them."""
    raw_tables = _make_sample_feeds(large_spark).tables()
    warehouse = Warehouse.temporary(large_spark)
    with _capture_writes() as written:
        load = WarehouseLoad(warehouse, raw_tables, day(10))
        load.sales(FACTS, load.dimensions)
    return SimpleNamespace(
        warehouse=warehouse, tables=ChainMap(warehouse, raw_tables), written=written
    )


def _record_calls(monkeypatch, target, name: str, extract) -> list:
    """Spy on a function and return a list that collects `extract(*args)` for each call."""
    calls, original = [], getattr(target, name)

    def spy(*args):
        calls.append(extract(*args))
        return original(*args)

    monkeypatch.setattr(target, name, spy)
    return calls


def test_listing_dozens_of_partitions_starts_no_spark_job(spark):
    session = _session(spark)
    context = spark.sparkContext
    session.conf.unset("spark.sql.sources.parallelPartitionDiscovery.threshold")
    session.conf.set(id_ranges.IDS_PER_RANGE, "1")
    with Warehouse.temporary(session).publishing() as draft:
        draft.append("a", session.range(0, 36, 1, 1), by="id")
    context.setLocalProperty("spark.jobGroup.id", "opening")
    try:
        assert len(draft["a"].inputFiles()) == 36
        session.range(0, 1, 1, 1).collect()
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    assert len(context.statusTracker().getJobIdsForGroup("opening")) <= 1


def test_sequential_ids_and_timestamps_compress_to_under_one_byte_each(large_spark):
    warehouse = Warehouse.temporary(large_spark)
    with warehouse.publishing() as draft:
        draft.append(
            "a",
            large_spark.range(0, 100_000, 1, 1).selectExpr(
                "id", "timestamp_seconds(7 * id) AS at"
            ),
        )
    assert warehouse.folder.size("a") < 200_000
    assert rows(warehouse["a"], "count_if(unix_seconds(at) = 7 * id)") == [(100_000,)]


@pytest.mark.parametrize(
    ("tasks", "ranges", "shuffles"), [(200, 3, 0), (200, 40, 1), (2000, 3, 1)]
)
def test_write_repartitions_only_to_avoid_too_many_files(
    spark, tasks, ranges, shuffles
):
    session = create_small_data_session(spark, ids_per_range=1)
    with Warehouse.temporary(session).publishing() as draft:
        draft.append("a", session.range(0, ranges, 1, 1), by="id")
        session.conf.set("spark.sql.adaptive.enabled", "true")
        session.conf.set("spark.sql.shuffle.partitions", tasks)
        with _capture_writes() as written:
            draft.append("b", session.range(0, 2, 1, 2), by="id")
    assert _count_column_shuffles("id", *written["b"]) == shuffles
    assert draft.table("b").ranges == {0, 1}


@pytest.mark.parametrize(
    "feed", [ORDER_ITEMS, PAYMENTS, SHIPMENTS, RETURNS], ids=lambda feed: feed.name
)
def test_staging_does_not_shuffle_child_rows_for_parent_lookup(loaded, feed):
    assert _count_column_shuffles("batch_id", *loaded.written[feed.staged]) == 0


def test_listing_issues_does_not_shuffle_clean_rows(loaded):
    issues_df = rows_with_issues(loaded.tables, ORDER_ITEMS, include_clean=False)
    assert rows(issues_df, "order_item_id", "issue_code") == [("3", "INVALID_QUANTITY")]
    overrides = {
        ORDER_ITEMS.ledger: loaded.tables[ORDER_ITEMS.ledger].where("record_id <> 3")
    }
    assert not _get_exchange_columns(
        rows_with_issues(
            loaded.tables.new_child(overrides), ORDER_ITEMS, include_clean=False
        )
    )


def test_rekeying_looks_up_only_customers_with_stale_surrogate_keys(
    loaded, monkeypatch
):
    periods_df = loaded.tables[DIM_CUSTOMER]
    rekeyed_df = periods_df.selectExpr(
        "if(customer_id = 1, 9L, customer_sk) AS customer_sk", "* EXCEPT (customer_sk)"
    )
    looked_up_ids = _record_calls(
        monkeypatch,
        Timeline,
        "attach",
        lambda _, events_df, *__: rows(events_df, "customer_id"),
    )
    with pytest.raises(InterruptedError), loaded.warehouse.publishing() as draft:
        draft.replace(DIM_CUSTOMER, rekeyed_df)
        assert (
            rows(
                rekey_facts(draft, day(11)),
                "record_id",
                "previous_customer_sk",
                "customer_sk",
            )
            == [(1, 1, 9)] * 5
        )
        raise InterruptedError("The other tests still need the old keys.")
    assert looked_up_ids == [[(1,)]] * 5


def test_returns_join_only_referenced_order_items(loaded, monkeypatch):
    joined_keys = _record_calls(
        monkeypatch, facts, "lookup", lambda _, items_df, key: rows(items_df, key)
    )
    returns_df = RETURN_FACT.candidates(
        loaded.tables[RETURNS.staged], loaded.tables, None
    )
    assert rows(returns_df, "return_id", "order_id") == [(1, 1)]
    assert joined_keys == [[(1,)]]


def test_rows_with_duplicate_ids_are_fetched_without_shuffle(large_spark):
    df = frame(
        large_spark,
        "id long, price long",
        [(1, 10), (1, 11), (2, 20), (None, 30), (None, 31)],
    )
    violations_df = Unique("uq_id", "id").offenders(df, {})
    assert rows(violations_df) == [(1, 10), (1, 11)]
    assert not _get_exchange_columns(violations_df)


def _assert_only_duplicates_are_ranked(loaded, monkeypatch, fact) -> None:
    """Assert that only record 1's versions 1 and 3 are ranked, not its newer orphan version or record 2's only version."""
    staged_df = loaded.tables[fact.versions]
    orphan_df = staged_df.where("raw_record_id = 3").withColumns(
        {"raw_record_id": lit(9), "order_id": lit(9)}
    )
    ranked_ids = _record_calls(
        monkeypatch, facts, "latest_version", lambda df, *_: rows(df, "raw_record_id")
    )
    customer_timeline = Timeline(loaded.tables[DIM_CUSTOMER], "customer_id")
    candidates_df = fact.candidates(
        staged_df.union(orphan_df), loaded.tables, customer_timeline
    )
    assert rows(candidates_df, fact.feed.key, fact.source) == [(1, 3), (2, 2)]
    assert ranked_ids == [[(1,), (3,)]]


def test_order_items_are_ranked_only_if_duplicated_and_not_shuffled_after_order_join(
    loaded, monkeypatch
):
    _assert_only_duplicates_are_ranked(loaded, monkeypatch, ITEM_FACT)
    (items_df,) = loaded.written[ITEM_FACT.table]
    assert not any(
        {"unit_price", "customer_sk"} <= columns
        for columns in _get_exchange_columns(items_df)
    )


def test_orphan_check_compares_strings_only_without_canonical_order_id_match(
    large_spark, monkeypatch
):
    make_order_ids = partial(frame, large_spark, "sent_order_id string")
    orders_df = make_order_ids((text,) for text in (" 1", "02", "x"))
    items_df = make_order_ids(
        (text,) for text in ("1 ", "01", "2", "02", "3", "x", "y", " ")
    )
    compared_counts = _record_calls(
        monkeypatch,
        issues,
        "without_keys",
        lambda unmatched_df, *_: unmatched_df.count(),
    )
    assert rows(issues.find_orphan_lines(items_df, orders_df), "order_text") == [
        ("01",),
        ("2",),
        ("3",),
        ("y",),
    ]
    assert compared_counts == [6]


def test_payments_are_ranked_only_if_duplicated(loaded, monkeypatch):
    _assert_only_duplicates_are_ranked(loaded, monkeypatch, PAYMENT_FACT)


def test_shipments_are_ranked_only_if_duplicated(loaded, monkeypatch):
    _assert_only_duplicates_are_ranked(loaded, monkeypatch, SHIPMENT_FACT)


def test_small_file_gets_small_bloom_filter(large_spark):
    warehouse = Warehouse.temporary(large_spark)
    with warehouse.publishing() as draft:
        draft.append("a", large_spark.range(0, 10, 1, 1), by="id")
    assert warehouse.folder.size("a") < 10_000


def test_open_input_lowers_max_partition_bytes_unless_configured(spark):
    default_session = spark.newSession()
    custom_session = spark.newSession()
    conf_key = "spark.sql.files.maxPartitionBytes"
    custom_session.conf.set(conf_key, "1g")
    assert [
        open_input(session, "unread").spark.conf.get(conf_key)
        for session in (default_session, custom_session)
    ] == ["32m", "1g"]


def test_product_lookup_does_not_shuffle_order_items(loaded):
    shuffled_columns = [
        columns
        for df in loaded.written[ITEM_FACT.table]
        for columns in _get_exchange_columns(df)
    ]
    assert shuffled_columns
    assert not any(
        "product_sk" in columns and "order_item_id" not in columns
        for columns in shuffled_columns
    )


def test_business_view_does_not_shuffle_fact_rows(loaded):
    view_df = facts.to_business_view(
        ORDER_FACT, loaded.tables[ORDER_FACT.table], loaded.tables
    )
    assert rows(view_df, "order_id", "customer_valid_from") == [
        (1, day(0)),
        (2, day(0)),
    ]
    assert _count_column_shuffles("order_id", view_df) == 0


def test_current_orders_shuffle_only_ranking_columns(loaded):
    assert (
        _count_column_shuffles("shipping_amount", *loaded.written[ORDERS_CURRENT]) == 0
    )


def test_keep_latest_handles_duplicate_versions_and_shared_row_ids(large_spark):
    make_versions = partial(frame, large_spark, "id long, price long, row long")
    with Warehouse.temporary(large_spark).publishing() as draft:
        draft.keep_latest(
            "a",
            make_versions([(1, 9, 7), (1, 9, 7), (2, 5, 7), (2, 6, None)]),
            "id",
            ["price"],
            "row",
        )
        draft.keep_latest(
            "a",
            make_versions([(1, 8, 8), (3, 1, 9), (None, 1, 10), (None, 2, 11)]),
            "id",
            ["price"],
            "row",
        )
    assert rows(draft["a"]) == [(None, 2, 11), (1, 9, 7), (2, 6, None), (3, 1, 9)]


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("case", ["packed", "repeated id", "too large", "empty"])
def test_lookup_value_matches_equivalent_join(large_spark, monkeypatch, how, case):
    known_ids = [None, 2**63 - 1, 63, 0, 5, -1, -64, -65, 64, -(2**63)]
    prices = (
        [(value, price) for price, value in enumerate(known_ids)]
        + [(7, None)]
        + [(5, 99)] * (case == "repeated id")
    )
    if case == "too large":
        monkeypatch.setattr(key_sets, "PACKED_BYTES", 100)
    prices_df = frame(
        large_spark, "id long, price long", [] if case == "empty" else prices
    )
    sales_df = frame(
        large_spark,
        "sale long, id long",
        enumerate([*known_ids, 5, 7, 1, 62, -2, 128, 1 - 2**63]),
    )
    result_df = key_sets.lookup_value(sales_df, prices_df, "id", "price", how)
    assert result_df.columns == ["sale", "id", "price"]
    assert rows(result_df) == rows(lookup(sales_df, prices_df, "id", how))
    assert _count_column_shuffles("sale", result_df) == (
        case in ("repeated id", "too large")
    )


def test_adjacent_ids_are_counted_separately(large_spark):
    counts = [
        (None, 2),
        (-(2**63), 1),
        (-17, 3),
        (-16, 1),
        (-1, 2),
        (0, 1),
        (15, 300),
        (16, 1),
        (2**63 - 1, 2),
    ]
    df = frame(
        large_spark,
        "id long",
        [(value,) for value, count in counts for _ in range(count)],
    )
    assert rows(id_ranges.count_rows_by_id(df, "id")) == counts


def test_duplicate_check_shuffles_only_orders_with_non_canonical_ids(
    large_spark, monkeypatch
):
    make_orders = partial(
        frame, large_spark, "raw_record_id long, order_id long, sent_order_id string"
    )
    existing_df = make_orders(
        [
            (1, 1, "1"),
            (2, 2, "2"),
            (3, 2, "2"),
            (4, 3, "03"),
            (5, 4, "4"),
            (6, 6, "6"),
            (7, 6, "6"),
        ]
    )
    new_df = make_orders(
        [
            (11, 1, " 1"),
            (12, 2, "2"),
            (13, 3, "03"),
            (14, 3, "3"),
            (15, 5, "5"),
            (16, 5, "5"),
            (17, None, ""),
        ]
    )
    joined_ids = _record_calls(
        monkeypatch,
        issues,
        "lookup",
        lambda orders_df, *_: rows(orders_df, "raw_record_id"),
    )
    duplicates_df = issues.find_new_duplicate_orders(new_df, existing_df)
    assert rows(duplicates_df, "raw_record_id") == [
        (record_id,) for record_id in (1, 4, 11, 12, 13, 15, 16)
    ]
    assert joined_ids == [[(4,), (13,)]]


def test_return_validation_shuffles_once_and_joins_only_referenced_order_items(
    loaded, monkeypatch
):
    joined_keys = _record_calls(
        monkeypatch, issues, "lookup", lambda _, sales_df, key, how: rows(sales_df, key)
    )
    returns_df = loaded.tables[RETURNS.landed]
    result_df = issues.return_standing(
        returns_df, returns_df, loaded.tables[ITEM_FACT.table]
    )
    assert rows(result_df, "return_id", "is_newest", "sold") == [(1, True, 2)]
    assert joined_keys == [[(1,)]]
    assert _count_column_shuffles("requested_at", result_df) == 1


def test_change_detection_compares_only_existing_records_in_large_batch(
    large_spark, loaded, monkeypatch
):
    monkeypatch.setattr(id_ranges, "LISTED_IDS", 1)
    payments = (
        (1, 1, "SUCCESS", 20, day(3)),
        (2, 1, "FAILED", 20, day(3)),
        (3, 2, "SUCCESS", 20, day(3)),
    )
    versions_df = PAYMENTS.typed_rows(
        _make_sample_feeds(large_spark).land(PAYMENTS, shop.PAYMENT_COLUMNS, *payments)
    )
    comparisons = _record_calls(
        monkeypatch,
        fact_plans,
        "changed_rows",
        lambda source, target, *_: (source, target),
    )
    with pytest.raises(InterruptedError), loaded.warehouse.publishing() as draft:
        draft.append(PAYMENTS.staged, versions_df)
        changes_df = fact_plans.compute_pending_changes(draft, PAYMENT_FACT, day(11))
        raise InterruptedError("The other tests still need the old payments.")
    actual = rows(
        changes_df,
        "payment_id",
        "payment_fact_sk",
        "previous_order_id",
        "loaded_at",
        "updated_at",
    )
    assert actual == [(2, 2, 2, day(10), day(11)), (3, 6, None, day(11), day(11))]
    assert [
        rows(source, "payment_id")
        for source, target in comparisons
        if target is not None
    ] == [[(1,), (2,)]]
