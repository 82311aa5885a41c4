"""Physical plans: pruned scans, pushed filters, one scan for the combined job, no Python."""

from __future__ import annotations

from staylens import jobs
from staylens.plans import reports
from staylens.sources import read_events


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def final_plan(df) -> str:
    """The plan as it ran, where steps that several branches share stand once."""
    df.collect()
    return plan_text(df).partition("== Initial Plan ==")[0]


def test_combined_job_scans_the_input_once(spark, sf001):
    plan = plan_text(jobs.all_reports(spark, sf001))
    assert plan.count("FileScan parquet") == 1


def test_combined_job_reads_only_the_columns_it_needs(spark, sf001, capsys):
    jobs.all_reports(spark, sf001).explain("formatted")
    read_schema = capsys.readouterr().out.split("ReadSchema: ")[1].split("\n")[0]
    assert read_schema == (
        "struct<user_location_country:int,srch_adults_cnt:string,srch_children_cnt:int,"
        "is_booking:tinyint,hotel_continent:int,hotel_country:int,hotel_market:int>"
    )


def test_flag_filters_reach_the_scan(spark, sf001, capsys):
    jobs.top_domestic_countries(spark, sf001).explain("formatted")
    pushed = capsys.readouterr().out.split("PushedFilters: ")[1].split("\n")[0]
    assert "EqualTo(is_booking,1)" in pushed
    assert "IsNotNull(user_location_country)" in pushed and "IsNotNull(hotel_country)" in pushed


def test_top_k_is_a_take_ordered(spark, sf001):
    plan = plan_text(reports.top_couple_hotels(read_events(spark, sf001)))
    assert "TakeOrderedAndProject" in plan


def test_report_rank_filter_becomes_a_group_limit(spark, sf001):
    spark_plan = jobs.all_reports(spark, sf001)._jdf.queryExecution().sparkPlan().toString()
    assert "WindowGroupLimit" in spark_plan


def test_no_python_in_the_report_plans(spark, sf001):
    for job in [jobs.all_reports, jobs.monthly_reports, jobs.csv_line_quality, jobs.duplicate_file_check]:
        plan = plan_text(job(spark, sf001))
        assert "Python" not in plan and "ArrowEval" not in plan and "BatchEval" not in plan


def test_single_partition_result_has_one_partition(spark, sf001):
    df = jobs.single_partition_result(spark, sf001)
    assert df.rdd.getNumPartitions() == 1
    assert [r["rank"] for r in df.collect()] == list(range(1, 11))


def test_subtotals_lay_out_markets_and_months_but_no_users(spark, sf001):
    laid_out = [line for line in plan_text(jobs.demand_subtotals(spark, sf001)).splitlines() if "Expand" in line]
    assert laid_out and not any("user_id" in line for line in laid_out)


def test_subtotals_send_users_to_one_task_by_a_single_shuffle(spark, sf001):
    exchanges = [line for line in plan_text(jobs.demand_subtotals(spark, sf001)).splitlines() if "Exchange hashpartitioning" in line]
    assert sum("user_id" in line for line in exchanges) == 1


def test_events_of_a_crawler_are_picked_in_several_tasks(spark, sf001):
    picked = [line for line in plan_text(jobs.crawler_users(spark, sf001)).splitlines() if "LeftSemi" in line]
    assert picked and all("hour_of_day" in line for line in picked)


def test_similar_hotels_read_the_log_once(spark, sf001):
    assert final_plan(jobs.similar_hotels(spark, sf001)).count("FileScan parquet") == 1


def test_pairs_of_similar_hotels_are_joined_without_a_shuffle(spark, sf001):
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")  # as if every table were large
    try:
        assert "SortMergeJoin" not in plan_text(jobs.similar_hotels(spark, sf001))
    finally:
        spark.conf.set(threshold, before)
