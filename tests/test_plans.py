"""Plan shapes: one scan and one shuffle for the hourly summary, narrow filtered scans."""

import os
import re

from anemo.plans import folder_jobs as fj


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_hourly_summary_is_one_aggregate(spark, data_dir):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = plan_text(fj.hourly_summary(spark, os.path.join(data_dir, "sf0.001")))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert plan.count("FileScan") == 1
    assert "Join" not in plan
    assert plan.count("Exchange") == 1


def test_scan_prunes_columns_and_takes_filters(spark, data_dir):
    # Long enough that the plan names every column and filter.
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        plan = plan_text(fj.valid_readings(spark, os.path.join(data_dir, "sf0.001")).select("reading_id"))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    filters = re.search(r"PushedFilters: \[(.*?)\], ReadSchema", plan).group(1)
    columns = re.search(r"ReadSchema: struct<(.*)>", plan).group(1)
    assert "IsNotNull(temp_out)" in filters and "IsNotNull(rain)" in filters
    assert "reading_id" in columns and "rec_time" not in columns and "idx" not in columns
