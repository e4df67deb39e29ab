"""Every job that has reference SQL must return exactly the SQL's rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sluice.functions.text import utc_stamp
from sluice.operators import content as operators
from sluice.plans import content, history, landing, registry

from .oracle import rows_of_df, rows_of_sql

CASES = [(m, name[:-4].lower()) for m in (registry, landing, history, content)
         for name in dir(m) if name.endswith("_SQL") and not name.startswith("_")]


@pytest.mark.parametrize("module,name", CASES, ids=[n for _, n in CASES])
def test_job_matches_sql(spark, tables_dir, module, name):
    job = getattr(module, name)
    sql = getattr(module, name.upper() + "_SQL")
    assert rows_of_df(job(spark, tables_dir)) == rows_of_sql(tables_dir, sql)


@pytest.mark.parametrize("module,name", CASES, ids=[n for _, n in CASES])
def test_job_matches_sql_on_odd_rows(spark, odd_dir, module, name):
    job = getattr(module, name)
    sql = getattr(module, name.upper() + "_SQL")
    assert rows_of_df(job(spark, odd_dir)) == rows_of_sql(odd_dir, sql)


@pytest.mark.parametrize("zone", ["Asia/Tokyo", "America/Los_Angeles"])
def test_dates_are_utc_in_any_session(spark, tables_dir, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        assert rows_of_df(landing.late_file_arrivals(spark, tables_dir)) == rows_of_sql(tables_dir, landing.LATE_FILE_ARRIVALS_SQL)
        assert rows_of_df(history.feed_health_daily(spark, tables_dir)) == rows_of_sql(tables_dir, history.FEED_HEALTH_DAILY_SQL)
        moment = dt.datetime(2026, 12, 31, 18, 5, 9, tzinfo=dt.timezone.utc)
        assert spark.range(1).select(utc_stamp(F.timestamp_seconds(F.lit(int(moment.timestamp()))))).first()[0] == "20261231_180509"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_reports_on_made_up_files(spark):
    files = spark.createDataFrame([("d/a", "d", "a", 1, "|"), ("d/b", "d", "b", 1, "|"), ("d/c", "d", "c", 1, ";"), ("d/e", "d", "e", 1, ",")],
                                  "file_path string, dir_path string, file_name string, config_id long, delimiter string")
    lines = spark.createDataFrame([("d", "a", 1, "\r"), ("d", "a", 2, 'x,"p|q",y;z\r'), ("d", "b", 1, "one|two,three,four"), ("d", "c", 1, "single"),
                                   ("d", "e", 1, "a;b|c"), ("d", "e", 2, "a,b")], "dir_path string, file_name string, line_no int, line string")
    assert sorted(map(tuple, operators.wrong_delimiter_files(files, lines).collect())) == [("d/a", 1, "|", ",", 3), ("d/e", 1, ",", "|", 2)]
