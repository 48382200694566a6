from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from hangarlake.operators import flights as operators
from hangarlake.plans import flights
from hangarlake.plans.sql_terms import IS_DATED_QUARTER
from hangarlake.sources.flight_layout import FlightLayout, measure_scan
from hangarlake.sources.stored import StoredTable
from hangarlake.sources.tables import read_table
from tests import odd_rows
from tests.comparison import assert_matches_sql, run_sql
from tests.lakes import append_rows, rows_of, write_lake
from tests.plan_shapes import get_final_plan

LAKE_FIXTURES = ["sample_lake", "odd_lake", "empty_lake"]


@pytest.fixture
def layout_plans(monkeypatch) -> list[str]:
    """Capture the physical plan of each flight layout write during a test."""
    plans, original_write = [], FlightLayout._write

    def record_plan_and_write(table, state, df, *args):
        plans.append(get_final_plan(df))
        return original_write(table, state, df, *args)

    monkeypatch.setattr(FlightLayout, "_write", record_plan_and_write)
    return plans


def make_month_of_flights(year: int, month: int) -> list[dict]:
    """Build one flight per day from the 28th down to the 1st, with ``arr_delay`` set to the day of the month."""
    partition_values = {
        "fl_year": year,
        "fl_quarter": f"Q{(month + 2) // 3}",
        "fl_month": month,
    }
    return [
        partition_values | {"fl_date": date(year, month, day), "arr_delay": day}
        for day in range(28, 0, -1)
    ]


def list_partition_files(out_dir: str) -> list[Path]:
    return list(Path(out_dir).rglob("fl_month=*/*.parquet"))


@pytest.mark.parametrize("lake", LAKE_FIXTURES)
def test_date_and_partition_filters_return_same_quarter_stats(spark, request, lake):
    data_dir = request.getfixturevalue(lake)
    query = (
        f"select count(arr_delay), avg(arr_delay) from flights where {IS_DATED_QUARTER}"
    )
    expected = tuple(run_sql(query, data_dir).to_pylist()[0].values())
    by_date, by_partition = rows_of(
        flights.partition_pruning_comparison(spark, data_dir)
    )
    assert (by_date[0], by_partition[0]) == ("by_date", "by_partition")
    assert by_date[1:3] == by_partition[1:3] == pytest.approx(expected)
    assert by_partition[3] <= by_date[3] and by_partition[4] <= by_date[4]


def test_partition_filter_scans_three_months_and_date_filter_scans_all(
    spark, sample_lake, out_dir
):
    flights.partition_pruning_comparison(spark, sample_lake, out_dir)
    total_files = len(
        StoredTable(spark, f"{out_dir}/flights_by_date").read().inputFiles()
    )
    metrics_df = (
        StoredTable(spark, f"{out_dir}/pruning_comparison")
        .read()
        .filter("seconds > 0 and bytes_scanned > 0")
    )
    assert rows_of(metrics_df, "access_path", "files_scanned") == [
        ("by_date", total_files),
        ("by_partition", 3),
    ]


def test_date_range_scans_only_overlapping_month_partitions(spark, sample_lake):
    stored_df = flights.flights_by_date(spark, sample_lake, None)
    source_df = read_table(spark, sample_lake, "flights")
    month_counts_by_range = {
        (date(2018, 11, 15), date(2019, 2, 10)): 4,
        (date(2019, 3, 1), date(2019, 4, 1)): 1,
        (date(2018, 12, 31), date(2019, 1, 2)): 2,
        (date(2019, 6, 1), date(2019, 1, 1)): 0,
    }
    for date_range, month_count in month_counts_by_range.items():
        pruned_scan = measure_scan(
            operators.compute_delay_stats(
                stored_df.filter(operators.date_range_filter_with_pruning(*date_range))
            )
        ).first()
        assert pruned_scan.files_scanned == month_count
        assert (
            pruned_scan.flights_cnt
            == operators.compute_delay_stats(
                source_df.filter(operators.date_range_filter(*date_range))
            )
            .first()
            .flights_cnt
        )


def test_layout_is_reused_until_the_input_changes(spark, empty_lake, out_dir):
    append_rows(empty_lake, "flights", odd_rows.FLIGHTS)
    first_df, second_df = (
        flights.flights_by_date(spark, empty_lake, out_dir) for _ in range(2)
    )
    assert set(second_df.inputFiles()) == set(first_df.inputFiles())

    append_rows(empty_lake, "flights", odd_rows.FLIGHTS[:1])
    assert (
        flights.flights_by_date(spark, empty_lake, out_dir).count()
        == len(odd_rows.FLIGHTS) + 1
    )


def test_new_input_file_appends_to_its_partition_and_removed_file_triggers_rebuild(
    spark, tmp_path, out_dir
):
    lake = write_lake(tmp_path / "my lake 100%", flights=odd_rows.FLIGHTS)
    (first_input_file,) = Path(lake, "flights.parquet").iterdir()
    files_before = set(flights.flights_by_label(spark, lake, out_dir).inputFiles())
    append_rows(lake, "flights", [(date(2019, 2, 1), 2019, "Q1", 2)])
    stored_df = flights.flights_by_label(spark, lake, out_dir)
    (added_file,) = set(stored_df.inputFiles()) ^ files_before
    assert "/fl_year=2019/fl_quarter=Q1/fl_month=2/" in added_file
    assert rows_of(stored_df) == rows_of(read_table(spark, lake, "flights"))

    first_input_file.unlink()
    assert flights.flights_by_label(spark, lake, out_dir).count() == 1


def test_monthly_input_files_are_stored_complete_and_sorted_without_shuffle(
    spark, empty_lake, out_dir, layout_plans
):
    for month in range(1, 7):
        append_rows(empty_lake, "flights", make_month_of_flights(2019, month))
    append_rows(empty_lake, "flights", [*odd_rows.FLIGHTS, *odd_rows.FLIGHTS, ()])
    monthly_df = flights.carrier_ontime_monthly(spark, empty_lake, out_dir)
    assert_matches_sql(monthly_df, flights.CARRIER_ONTIME_MONTHLY_SQL, empty_lake)
    stored_df = flights.flights_by_label(spark, empty_lake, out_dir)
    assert rows_of(stored_df) == rows_of(read_table(spark, empty_lake, "flights"))
    for file in list_partition_files(out_dir):
        dates = pq.ParquetFile(file).read()["fl_date"].drop_null().to_pylist()
        assert dates == sorted(dates)
    (plan,) = layout_plans
    assert "Exchange" not in plan


def test_late_arriving_and_null_date_rows_are_partitioned_without_shuffle(
    spark, empty_lake, out_dir, layout_plans
):
    late_row = make_month_of_flights(2019, 1)[0] | {"fl_date": date(2018, 12, 31)}
    null_date_row = (None, 2019, "Q1", 1)
    for month in (1, 2):
        append_rows(
            empty_lake,
            "flights",
            [*make_month_of_flights(2019, month), late_row, late_row, null_date_row],
        )
        partition_stats_df = flights.flight_partition_layout(spark, empty_lake, out_dir)
    assert rows_of(partition_stats_df) == [
        (2018, "Q4", 12, 4, date(2018, 12, 31), date(2018, 12, 31), 4 * 28),
        (2019, "Q1", 1, 28, date(2019, 1, 1), date(2019, 1, 28), sum(range(29))),
        (2019, "Q1", 2, 28, date(2019, 2, 1), date(2019, 2, 28), sum(range(29))),
        (None, None, None, 2, None, None, 0),
    ]
    assert ["Exchange" in plan for plan in layout_plans] == [False, False]


def test_mixed_month_input_is_compacted_to_one_file_per_partition(
    spark, tmp_path, out_dir, configure
):
    configure({"spark.sql.files.minPartitionNum": "4"})
    mixed_rows = [
        flight
        for year in (2018, 2019)
        for month in range(1, 13)
        for flight in make_month_of_flights(year, month)
    ]
    for _ in range(4):
        append_rows(tmp_path, "flights", mixed_rows)
    assert flights.flights_by_label(spark, str(tmp_path), out_dir).count() == 4 * len(
        mixed_rows
    )
    assert len(list_partition_files(out_dir)) == 24


def test_oversized_row_group_is_rebalanced_by_month(
    spark, tmp_path, out_dir, configure, layout_plans
):
    configure({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k"})
    append_rows(
        tmp_path,
        "flights",
        [
            flight
            for month in (1, 2, 3)
            for flight in make_month_of_flights(2019, month) * 100
        ],
    )
    assert (
        flights.flights_by_label(spark, str(tmp_path), out_dir).count() == 3 * 28 * 100
    )
    (plan,) = layout_plans
    assert "REBALANCE" in plan


def test_layout_reduces_split_size_only_for_its_own_scans_and_preserves_other_config(
    spark, tmp_path, out_dir, configure
):
    configure(
        {
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
            "spark.sql.files.maxPartitionBytes": "1g",
            "spark.sql.files.minPartitionNum": "1",
            "spark.sql.parquet.compression.codec": "gzip",
        }
    )
    for _ in range(4):
        append_rows(tmp_path, "flights", make_month_of_flights(2019, 1))
    stored_df = flights.flights_by_label(spark, str(tmp_path), out_dir)
    assert [file.suffixes[-2] for file in list_partition_files(out_dir)] == [".gz"] * 4
    assert stored_df.sparkSession is spark
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == "1g"


def test_already_partitioned_input_is_read_in_place(
    spark, sample_lake, tmp_path, out_dir
):
    source_df = read_table(spark, sample_lake, "flights")
    source_df.write.partitionBy(*operators.PARTITION_COLUMNS).parquet(
        f"{tmp_path}/flights.parquet"
    )
    monthly_df = flights.carrier_ontime_monthly(spark, str(tmp_path), out_dir)
    assert_matches_sql(monthly_df, flights.CARRIER_ONTIME_MONTHLY_SQL, sample_lake)
    assert not Path(out_dir).exists()


@pytest.mark.parametrize("lake", LAKE_FIXTURES)
def test_approx_percentile_rank_error_is_within_one_percent(spark, request, lake):
    data_dir = request.getfixturevalue(lake)
    delays_by_group = defaultdict(list)
    arrived_df = read_table(spark, data_dir, "flights").dropna(subset="arr_delay")
    for *group, delay in rows_of(
        arrived_df, "fl_year", "fl_quarter", "carrier", "arr_delay"
    ):
        delays_by_group[tuple(group)].append(delay)

    result = rows_of(flights.delay_percentiles_approx(spark, data_dir))
    assert {row[:3]: row[3] for row in result} == {
        group: len(values) for group, values in delays_by_group.items()
    }
    for row in result:
        values = delays_by_group[row[:3]]
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[4:]):
            assert estimate in values
            assert bisect_left(values, estimate) <= (quantile + 0.01) * len(values) + 1
            assert bisect_right(values, estimate) >= (quantile - 0.01) * len(values) - 1


@pytest.mark.parametrize("lake", LAKE_FIXTURES)
def test_distinct_aircraft_estimates_are_within_tolerance_per_quarter_and_year(
    spark, request, lake
):
    data_dir = request.getfixturevalue(lake)
    tail_nums_by_group = defaultdict(list)
    non_null_df = (
        read_table(spark, data_dir, "flights")
        .select("origin", "fl_year", "fl_quarter", "tail_num")
        .dropna()
    )
    for origin, year, quarter, tail_num in rows_of(non_null_df):
        tail_nums_by_group[origin, year, quarter, False].append(tail_num)
        tail_nums_by_group[origin, year, None, True].append(tail_num)

    result = rows_of(flights.distinct_aircraft_approx(spark, data_dir))
    assert {row[:4]: row[4] for row in result} == {
        group: len(tail_nums) for group, tail_nums in tail_nums_by_group.items()
    }
    for row in result:
        assert (
            1
            <= row[5]
            == pytest.approx(len(set(tail_nums_by_group[row[:4]])), rel=0.05, abs=5)
        )


def test_high_cardinality_estimate_ignores_duplicates_and_row_order(spark):
    fleet_df = spark.range(200_000).selectExpr(
        "'A' origin", "2019 fl_year", "'Q1' fl_quarter", "'T' || id as tail_num"
    )
    baseline_df, with_duplicates_df = (
        operators.estimate_distinct_aircraft(df)
        for df in (fleet_df.coalesce(1), fleet_df.union(fleet_df).repartition(5))
    )
    (estimate,) = {
        row.aircraft_estimate for row in baseline_df.union(with_duplicates_df).collect()
    }
    assert estimate == pytest.approx(200_000, rel=0.05)
