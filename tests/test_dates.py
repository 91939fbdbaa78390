import datetime as dt

import pytest

from textwatch.functions.dates import utc_day, utc_week
from textwatch.sources.tables import table_stamp


@pytest.mark.parametrize("zone", ["UTC", "Asia/Tokyo", "America/Los_Angeles"])
def test_days_are_utc_in_any_session(spark, zone):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", zone)
    instants = session.sql(
        "SELECT timestamp_micros(m) AS t FROM VALUES (1782863999999999), (1782864000000000), (-1), (NULL) AS v(m)"
    )
    days = [tuple(r) for r in instants.select(utc_day("t"), utc_week("t")).collect()]
    assert days == [
        (dt.date(2026, 6, 30), dt.date(2026, 6, 29)),
        (dt.date(2026, 7, 1), dt.date(2026, 6, 29)),
        (dt.date(1969, 12, 31), dt.date(1969, 12, 29)),
        (None, None),
    ]


def test_stamp_changes_with_the_table(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "t.parquet"))
    first = table_stamp(spark, str(tmp_path), "t")
    assert table_stamp(spark, str(tmp_path), "t") == first
    spark.range(1).write.mode("append").parquet(str(tmp_path / "t.parquet"))
    assert table_stamp(spark, str(tmp_path), "t") != first
