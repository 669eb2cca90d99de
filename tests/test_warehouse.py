"""Tests for publishing, upserting and maintaining warehouse tables."""

from pathlib import Path

import duckdb
import pytest

from martwright.errors import ConcurrentWriteError, SchemaMismatchError
from martwright.plans.progress import consume_changes
from martwright.session import run_concurrently
from martwright.sources.id_ranges import (
    DEFAULT_IDS_PER_RANGE,
    IDS_PER_RANGE,
    LISTED_IDS,
    IdSet,
    estimate_range_width,
)
from martwright.sources.scratch import materialize, scratch_scope, get_checkpoint_folder
from martwright.sources.warehouse import Warehouse
from tests.support import frame, reopen_warehouse, rows


@pytest.fixture
def prices(spark):
    return lambda *values: frame(spark, "id long, price long", values)


def test_draft_is_published_atomically(warehouse, prices):
    with warehouse.publishing() as draft:
        draft.append("a", prices((1, 10)))
        draft.marks["seen"] = 1
        assert "a" not in warehouse
    with pytest.raises(OSError), warehouse.publishing() as draft:
        draft.append("a", prices((2, 20)))
        draft.append("b", prices((3, 30)))
        draft.marks["seen"] = 2
        raise OSError("storage went away")
    reopened = reopen_warehouse(warehouse)
    assert (list(reopened), rows(reopened["a"]), reopened.marks) == (
        ["a"],
        [(1, 10)],
        {"seen": 1},
    )
    assert len(reopened.unused_paths()) == 2


def test_upsert_keeps_latest_write_per_key(warehouse, prices):
    with warehouse.publishing() as draft:
        draft.upsert("a", prices((1, 10), (2, 20), (3, 30)), "id")
        draft.upsert("a", prices((1, 11), (4, 40)), "id")
        draft.upsert(
            "a",
            prices((1, None), (5, 50)),
            "id",
            replacing=prices((1, 0), (2, 0), (4, 0)),
        )
        draft.append_unseen("a", prices((3, 99), (6, 60)), "id")
    assert rows(reopen_warehouse(warehouse)["a"]) == [
        (1, None),
        (3, 30),
        (5, 50),
        (6, 60),
    ]


def test_append_rejects_schema_mismatch(spark, warehouse, prices):
    with pytest.raises(SchemaMismatchError), warehouse.publishing() as draft:
        draft.append("a", prices((1, 10)))
        draft.append("a", frame(spark, "id long, price string", [(2, "20")]))


def test_concurrent_write_is_detected(warehouse):
    with reopen_warehouse(warehouse).publishing() as draft:
        draft.marks["seen"] = 1
    with pytest.raises(ConcurrentWriteError), warehouse.publishing() as draft:
        draft.marks["seen"] = 2


def test_consumer_reads_changes_since_its_last_publish(warehouse, prices):
    def read_changes():
        with warehouse.publishing() as consumer_draft:
            return consume_changes(consumer_draft, "reader", ["a"])

    with warehouse.publishing() as draft:
        draft.append("a", prices((1, 10)))
    assert read_changes().start_over
    assert not read_changes()
    with warehouse.publishing() as draft:
        draft.append("a", prices((2, 20)))
        draft.upsert("a", prices((1, 11)), "id")
    assert rows(read_changes().rows["a"]) == [(1, 11), (2, 20)]
    with warehouse.publishing() as draft:
        draft.rewrite("a", lambda df: df)
    assert not read_changes()
    for price in (12, 13):
        with warehouse.publishing() as draft:
            draft.upsert("a", prices((1, price)), "id")
    assert read_changes().start_over
    with warehouse.publishing() as draft:
        draft.replace("a", prices())
    assert read_changes().start_over


@pytest.fixture
def ranged(spark, tmp_path):
    """Return a warehouse with 1,000 ids per range partition."""
    session = spark.newSession()
    session.conf.set(IDS_PER_RANGE, "1000")
    return Warehouse(session, str(tmp_path))


def _files(df) -> set[Path]:
    return {Path(file.removeprefix("file:")) for file in df.inputFiles()}


def test_upsert_rewrites_only_affected_partition(ranged, prices):
    large_id, max_id = 5000, 2**63 - 1
    with ranged.publishing() as draft:
        draft.upsert(
            "a",
            prices(
                (1, 10),
                (2, 20),
                (large_id, 30),
                (max_id, 40),
                (-max_id - 1, 50),
                (None, 60),
            ),
            "id",
        )
    files_before = _files(ranged["a"])
    with ranged.publishing() as draft:
        draft.upsert("a", prices((large_id, 31)), "id")
    assert {file.parent.name for file in files_before ^ _files(ranged["a"])} == {
        "id_range=5"
    }
    lookup_ids = IdSet(
        prices((large_id, 0), (max_id, 0), (-max_id - 1, 0), (None, 0)), "id"
    )
    assert rows(ranged.near("a", lookup_ids), "price") == [(31,), (40,), (50,), (60,)]


def test_upsert_rewrite_size_is_independent_of_table_size(ranged, prices):
    def measure_rewritten_bytes(name: str, num_ranges: int) -> int:
        # The ranges are 4,096 apart, so they would all share a partition if range numbers wrapped around.
        ids_df = ranged.spark.range(0, 1000 * num_ranges, 1, 1).selectExpr(
            "id DIV 1000 * 4096000 + id % 1000 AS id"
        )
        with ranged.publishing() as draft:
            files_before = _files(
                draft.upsert(
                    name, ids_df.selectExpr("id", "xxhash64(id) AS price"), "id"
                )
            )
            draft.upsert(name, prices((7, 1)), "id")
        return sum(file.stat().st_size for file in _files(ranged[name]) - files_before)

    assert measure_rewritten_bytes("large", 20) == pytest.approx(
        measure_rewritten_bytes("small", 2), rel=0.01
    )


@pytest.mark.parametrize(
    ("ids", "times_default"),
    [
        pytest.param("id + 9000000000000000000", 1, id="counting up from far out"),
        pytest.param(
            "id % 5 * 1000000000000 + id DIV 5", 1, id="a sequence per source"
        ),
        pytest.param("if(id % 10 = 0, xxhash64(id), id)", 1, id="stray ids"),
        pytest.param(
            "if(id < 40000, 7, id * 1500)", 1024, id="far apart with a hot id"
        ),
        pytest.param("xxhash64(id)", 2**40, id="hashes"),
        pytest.param("if(id = 0, 9000000000, NULL)", 1, id="one id"),
        pytest.param("id * 1000", 1, id="far apart but near zero"),
    ],
)
def test_estimated_range_width_scales_with_typical_id_gap(spark, ids, times_default):
    ids_df = spark.range(0, 50_000, 1, 2).selectExpr(f"{ids} AS id")
    assert estimate_range_width(ids_df, "id") == times_default * DEFAULT_IDS_PER_RANGE


def test_hashed_ids_use_few_partitions_after_null_only_first_write(warehouse, prices):
    hashed_df = warehouse.spark.range(0, 5000, 1, 2).selectExpr(
        "xxhash64(id) AS id", "id AS price"
    )
    updates_df = hashed_df.where("price = 7").selectExpr("id", "-price AS price")
    with warehouse.publishing() as draft:
        draft.append("a", prices((None, 5000)), by="id")
        draft.upsert("a", hashed_df, "id")
        draft.upsert("a", updates_df, "id")
        draft.append("b", updates_df, by="id")
    reopened = reopen_warehouse(warehouse)
    assert reopened.table("a").ranges == {None, -1, 0, 1}
    assert rows(reopened["a"], "price") == [
        (price,) for price in (-7, *range(7), *range(8, 5001))
    ]
    assert rows(reopened.having("a", IdSet(updates_df, "id")), "price") == [(-7,)]
    assert reopened.table("b").width == reopened.table("a").width
    assert not [
        path
        for path in reopened.unused_paths()
        if path.startswith(reopened.folder / "b/")
    ]


def test_null_ids_do_not_set_range_width(warehouse, prices):
    hashed_df = warehouse.spark.range(0, 5000, 1, 2).selectExpr(
        "xxhash64(id) AS id", "id AS price"
    )
    with warehouse.publishing() as draft:
        draft.fit_ranges(prices((None, 10)), "id")
        assert draft.width_of("id") is None
        draft.fit_ranges(hashed_df, "id")
        draft.append("a", prices((1, 10)), by="id")
    assert (
        warehouse.table("a").width
        == estimate_range_width(hashed_df, "id")
        > DEFAULT_IDS_PER_RANGE
    )


@pytest.mark.parametrize("ids", ["id + 7000000000", "xxhash64(id)"])
def test_ids_far_from_zero_are_written_once(warehouse, ids):
    with warehouse.publishing() as draft:
        draft.append(
            "a", warehouse.spark.range(0, 100, 1, 1).selectExpr(f"{ids} AS id"), by="id"
        )
    assert (warehouse["a"].count(), warehouse.unused_paths()) == (100, [])


def test_ids_near_zero_are_written_once(warehouse, prices):
    with warehouse.publishing() as draft:
        draft.append(
            "a", prices((1, 10), (None, 20), (-3 * DEFAULT_IDS_PER_RANGE, 30)), by="id"
        )
    assert (warehouse.table("a").ranges, warehouse.unused_paths()) == (
        {0, None, -3},
        [],
    )


@pytest.mark.parametrize("count", [3, LISTED_IDS + 1], ids=["listed", "spans"])
def test_id_filter_is_pushed_down_to_scan(ranged, count, capsys):
    with ranged.publishing() as draft:
        draft.append("a", ranged.spark.range(0, 9000, 1, 1), by="id")
    matched_df = ranged.having(
        "a", IdSet(ranged.spark.range(2000, 2000 + 2 * count, 2), "id")
    )
    assert rows(matched_df) == [(2000 + 2 * index,) for index in range(count)]
    assert {file.parent.name for file in _files(matched_df)} <= {
        "id_range=2",
        "id_range=3",
        "id_range=4",
    }
    matched_df.explain("formatted")
    assert (
        "In(id, [2000,2002,2004])" if count == 3 else "LessThanOrEqual(id,2998)"
    ) in capsys.readouterr().out


def test_bloom_filter_excludes_absent_ids_within_file_min_max(warehouse):
    with warehouse.publishing() as draft:
        (file,) = _files(
            draft.append("a", warehouse.spark.range(0, 200_000, 2, 1), by="id")
        )
    probe_sql = f"SELECT bloom_filter_excludes FROM parquet_bloom_probe('{file}', 'id', {{}}::BIGINT)"
    assert [
        duckdb.sql(probe_sql.format(probe_id)).fetchall() for probe_id in (1000, 1001)
    ] == [[(False,)], [(True,)]]


def test_remove_does_not_rewrite_unaffected_folders(ranged, prices):
    with ranged.publishing() as draft:
        unaffected_files = _files(
            draft.append("a", prices((1, 10), (5000, 30)), by="id")
        )
        draft.append("a", prices((2, 20), (3, 21)))
        deletes_df = prices((2, 20), (5001, 0))
        draft.remove("a", deletes_df, "price", IdSet(deletes_df, "id"))
    assert rows(ranged["a"]) == [(1, 10), (3, 21), (5000, 30)]
    assert unaffected_files < _files(ranged["a"])


def test_nested_draft_is_visible_only_after_outer_draft_publishes(warehouse, prices):
    with warehouse.publishing() as outer:
        with outer.publishing() as inner:
            inner.append("a", prices((1, 10)))
        with pytest.raises(OSError), outer.publishing() as inner:
            inner.append("a", prices((2, 20)))
            raise OSError("storage went away")
        assert "a" in outer and "a" not in reopen_warehouse(warehouse)
    assert rows(reopen_warehouse(warehouse)["a"]) == [(1, 10)]


def test_keep_latest_replaces_row_only_with_higher_version(warehouse, prices):
    for versions_df in (
        prices((1, 10), (2, 20)),
        prices((1, 9), (2, 21), (2, 22), (3, 30)),
    ):
        with warehouse.publishing() as draft:
            previous_load = draft.table("a").last_load if "a" in draft else 0
            draft.keep_latest("a", versions_df, "id", ["price"])
    assert rows(warehouse["a"]) == [(1, 10), (2, 22), (3, 30)]
    assert rows(warehouse.since("a", previous_load)) == [(2, 22), (3, 30)]


def test_sections_are_written_separately_and_read_as_one_table(warehouse, prices):
    for part_number in (1, 2):
        with warehouse.publishing() as draft:
            draft.append(f"a.part{part_number}", prices((part_number, 0)))
    assert list(warehouse) == ["a", "a.part1", "a.part2"]
    assert rows(reopen_warehouse(warehouse)["a"]) == [(1, 0), (2, 0)]


def test_split_write_creates_no_folder_for_empty_partition(warehouse, prices):
    with warehouse.publishing() as draft:
        unmatched, matched = draft.write_apart(
            "a", prices((1, 10), (2, None)), "price > 10"
        )
    assert (rows(unmatched.rows), rows(matched.rows), matched.folders) == (
        [(1, 10), (2, None)],
        [],
        (),
    )


def test_scratch_tables_are_written_to_shared_checkpoint_folder(spark, prices):
    folder = get_checkpoint_folder(spark).removeprefix("file:")
    assert all(
        folder in file for file in materialize(prices((1, 10)), "prices").inputFiles()
    )


def test_scratch_scope_cleans_up_only_its_own_tables(spark, prices):
    def write_scratch_file() -> Path:
        return Path(
            materialize(prices((1, 10)), "prices").inputFiles()[0].removeprefix("file:")
        )

    unscoped_file = write_scratch_file()
    with scratch_scope(spark):
        scoped_files = run_concurrently(spark, [write_scratch_file, write_scratch_file])
        assert all(file.exists() for file in scoped_files)
    assert unscoped_file.exists()
    assert not any(file.exists() for file in scoped_files)
