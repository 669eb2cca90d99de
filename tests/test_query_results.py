"""Compare each query with its reference SQL row by row, or check its invariants if it has no SQL equivalent."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from itertools import groupby, pairwise, product

import pytest

from martwright.queries import (
    customers,
    facts,
    intake,
    intake_sql,
    loads,
    loads_sql,
    model_sql,
    reports,
)
from tests import chaos
from tests.support import assert_same_table, open_duckdb, to_tuples

SUITE_CHECK_COUNTS = (("orders", 10), ("warehouse", 14))

# These also run on random feeds, where the order of loads and versions matters far more often.
ORDER_SENSITIVE = (
    loads.run_warehouse_increment,
    loads.erase_customers_from_warehouse,
    customers.replay_customer_loads,
    customers.repair_customer_history,
    facts.refresh_fact_order,
    facts.merge_return_updates,
    intake.resolve_item_parent_issues,
    intake.release_held_rows,
)


def _sql(query) -> str | None:
    return getattr(
        import_module(f"{query.__module__}_sql"), query.__name__.upper(), None
    )


def _queries_with_sql():
    for module in (loads, customers, facts, reports, intake):
        members = (
            value
            for value in vars(module).values()
            if getattr(value, "__module__", None) == module.__name__
        )
        yield from filter(_sql, members)


def _make_query_params(tables: str, *queries):
    return [
        pytest.param(query, tables, id=f"{query.__name__}-{tables}")
        for query in queries
    ]


@pytest.fixture(scope="module")
def folders(data_dir, tmp_path_factory):
    random_dir = tmp_path_factory.mktemp("chaos")
    scattered_dir = tmp_path_factory.mktemp("scattered")
    chaos.write_feeds(random_dir, seed=1)
    chaos.write_feeds(scattered_dir, seed=2, id_step=1 << 55)
    return {
        "shared": data_dir / "sf0.01",
        "random": random_dir,
        "scattered": scattered_dir,
    }


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Run the selected tests' queries in a thread pool, since a single query leaves most cores idle."""

    def run_query(query, tables):
        return query(spark, str(folders[tables])).toArrow()

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(5)
    yield {
        (case["query"], case["tables"]): pool.submit(run_query, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(results, query, tables):
    return results[query, tables].result()


@pytest.mark.parametrize(
    ("query", "tables"), _make_query_params("shared", loads.backfill_warehouse_daily)
)
def test_backfill_reports_daily_counts_and_matches_single_load_staging(
    result, folders, tables
):
    connection = open_duckdb(folders[tables])
    days = {
        day
        for (day,) in connection.sql(
            model_sql.union_per_feed("SELECT ingested_at::DATE FROM raw_{feed}")
        ).fetchall()
    }
    expected_counts = dict(connection.sql(loads_sql.RUN_WAREHOUSE_LOAD).fetchall())
    assert sorted(row[:2] for row in to_tuples(result)) == sorted(
        product(days, expected_counts)
    )
    final_counts = {
        name: count for day, name, *_, count in to_tuples(result) if day == max(days)
    }
    # The other tables depend on batch boundaries, and are compared with real daily loads in test_backfill.
    comparable = {
        name for name in expected_counts if name.startswith(("stg_", "dim_"))
    } - {"stg_returns", "dim_customer"}
    assert {name: final_counts[name] for name in comparable} == {
        name: expected_counts[name] for name in comparable
    }


@pytest.mark.parametrize(
    ("query", "tables"), _make_query_params("random", loads.sign_off_warehouse_loads)
)
def test_sign_off_runs_all_checks_for_both_loads(result):
    suite_results = sorted(to_tuples(result))
    assert [row[:3] for row in suite_results] == [
        (load, *suite) for load in (1, 2) for suite in SUITE_CHECK_COUNTS
    ]
    for _, _, executed, passed, failed, failed_rows, suite_passed in suite_results:
        assert (passed + failed, suite_passed) == (executed, failed_rows == 0)


@pytest.mark.parametrize(
    ("query", "tables"), _make_query_params("random", loads.build_issue_ledger)
)
def test_issue_ids_are_unique_across_feeds_and_increase_across_loads(
    result, folders, tables
):
    sorted_issues = result.sort_by("issue_id")
    assert len(sorted_issues["issue_id"].unique()) == len(sorted_issues)
    assert [
        load for load, _ in groupby(sorted_issues["detected_load"].to_pylist())
    ] == [1, 2]
    connection = open_duckdb(folders[tables]).register("ledger", result)
    expected = connection.sql(intake_sql.RESOLVE_ITEM_PARENT_ISSUES).to_arrow_table()
    warnings = connection.sql(
        "FROM ledger WHERE source_table = 'order_items' AND action = 'FLAG'"
    ).to_arrow_table()
    assert_same_table(warnings.select(expected.column_names), expected)


@pytest.mark.parametrize(
    ("query", "tables"), _make_query_params("shared", loads.verify_table_constraints)
)
def test_loaded_warehouse_has_no_constraint_violations(result):
    assert len(set(result["table_name"].to_pylist())) == 18
    assert set(result["violations"].to_pylist()) == {0}


@pytest.mark.parametrize(
    ("query", "tables"), _make_query_params("random", intake.assign_arrival_ids)
)
def test_arrival_ids_increase_with_ingestion_time(result):
    ids = result.sort_by(
        [("ingested_at", "ascending"), ("raw_record_id", "ascending")]
    )["version_id"].to_pylist()
    assert len(ids) == 500
    assert all(previous_id < next_id for previous_id, next_id in pairwise([0, *ids]))


@pytest.mark.parametrize(
    ("query", "tables"),
    [
        *_make_query_params("scattered", loads.run_warehouse_increment),
        *_make_query_params("random", *ORDER_SENSITIVE),
        *_make_query_params("shared", *_queries_with_sql()),
    ],
)
def test_query_matches_reference_sql(result, folders, query, tables):
    expected = open_duckdb(folders[tables]).sql(_sql(query)).to_arrow_table()
    assert expected.num_rows > 0
    assert_same_table(result, expected)
