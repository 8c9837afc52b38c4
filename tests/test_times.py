"""Tests that time expressions match Python's datetime results in any session time zone."""

from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stowline.functions import times
from tests import harness
from tests.compare import rows

AS_OF = datetime(2025, 1, 8, 12)
MICROSECOND = timedelta(microseconds=1)
ZONES = ["UTC", "America/New_York", "Australia/Lord_Howe", "Pacific/Apia"]

any_time = st.datetimes(datetime(1900, 1, 1), datetime(2200, 1, 1))
near_rounding_tie = st.builds(
    lambda half_steps, offset_us: AS_OF
    - timedelta(seconds=432 * half_steps)
    + offset_us * MICROSECOND,
    st.integers(-100_000, 100_000),
    st.integers(-1, 1),
)


def in_python(time: datetime) -> tuple:
    age_days = Decimal((AS_OF - time) // MICROSECOND) / 86_400_000_000
    return (
        time,
        time.strftime("%m/%d/%y"),
        time.strftime("%I:%M:%S ") + ("AM" if time.hour < 12 else "PM"),
        time.strftime("%I:%m:%S ") + ("AM" if time.hour < 12 else "PM"),
        time.replace(minute=0, second=0, microsecond=0),
        (AS_OF - time).total_seconds(),
        float(age_days.quantize(Decimal("0.01"), ROUND_HALF_UP)),
    )


@settings(max_examples=12, deadline=None, derandomize=True, database=None)
@given(
    values=st.lists(any_time | near_rounding_tie, min_size=30),
    zone=st.sampled_from(ZONES),
)
@example(
    values=[datetime(2024, 3, 10, 2, 30), datetime(2024, 11, 3, 1, 30)], zone=ZONES[1]
)
@example(values=[datetime(2011, 12, 30, 12)], zone="Pacific/Apia")
def test_time_expressions_match_python_reference(spark, values, zone):
    time_col = F.col("time")
    with harness.settings(spark, {"spark.sql.session.timeZone": zone}):
        result_df = harness.create_df(
            spark, [(value,) for value in values], "time timestamp_ntz"
        ).select(
            time_col,
            times.format_short_date(time_col),
            times.clock_time(time_col),
            times.clock_time_with_month(time_col),
            times.truncate_to_hour(time_col),
            times.elapsed_time(time_col, times.timestamp_ntz_lit(AS_OF)),
            times.age_in_days(time_col, AS_OF),
        )
        assert rows(result_df) == sorted(map(in_python, values))
