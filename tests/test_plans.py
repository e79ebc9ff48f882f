"""Plan shape: no Python UDFs, pruned scans, one shuffle of the facts."""

from solargrid.plans import hourly_jobs, plant_jobs, yield_jobs


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_udfs(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    for job in (hourly_jobs.annual_stats, plant_jobs.plant_daily, yield_jobs.annotate_surface, hourly_jobs.best_orientation_report):
        text = plan_text(job(spark, tables))
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_statistics_shuffle_facts_once(spark, data_dir):
    df = hourly_jobs.diurnal_by_month(spark, f"{data_dir}/sf0.001")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        text = df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert text.count("Exchange hashpartitioning") == 1


def test_hourly_scan_is_pruned(spark, data_dir):
    df = hourly_jobs.yearly_energy(spark, f"{data_dir}/sf0.001")
    text = plan_text(df)
    read_schema = text.split("ReadSchema: ")[1].split("\n")[0]
    assert "Gb_i" not in read_schema and "T2m" not in read_schema


def _final_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]


def test_dataset_choice_reuses_the_facts_shuffle(spark, data_dir):
    final = _final_plan(hourly_jobs.most_even_output(spark, f"{data_dir}/sf0.01"))
    assert "ReusedExchange" in final
    assert final.count("FileScan parquet") == 1


def test_dataset_choice_in_one_pass_over_the_facts(spark, data_dir):
    tables = f"{data_dir}/sf0.01"
    jobs = (
        hourly_jobs.best_orientation,
        hourly_jobs.reference_orientation,
        hourly_jobs.best_worst_yield_ratio,
        hourly_jobs.self_consumption_optimum,
    )
    for job in jobs:
        final = _final_plan(job(spark, tables))
        facts_scans = [line for line in final.split("\n") if "FileScan parquet" in line and "pv_hourly" in line]
        assert len(facts_scans) == 1, job.__name__
        assert final.count("partial_max_by") == 1, job.__name__


def test_comparisons_take_the_dataset_from_the_reference(spark, data_dir):
    tables = f"{data_dir}/sf0.01"
    for job in (hourly_jobs.compare_orientations_monthly, hourly_jobs.compare_orientations_diurnal):
        final = _final_plan(job(spark, tables))
        # One pass for the reference orientation and one each for the reference
        # and preset rows of the statistics; none for a separate dataset choice.
        assert final.count("partial_max_by") <= 3, job.__name__


def test_plant_breakdown_reduces_the_facts_once(spark, data_dir):
    text = plan_text(plant_jobs.plant_breakdown_monthly(spark, f"{data_dir}/sf0.001"))
    assert "plant_strings" in text and "pv_hourly" not in text
