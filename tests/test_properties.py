"""Property tests: column rules against plain Python statements of them, on generated rows."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from courselake.functions import submission_status
from courselake.sources.text import escape_field, unescape_field

SETTINGS = settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

days = st.one_of(st.none(), st.integers(min_value=0, max_value=30).map(lambda n: dt.datetime(2026, 3, 1) + dt.timedelta(days=n)))
states = st.one_of(st.none(), st.sampled_from(["unsubmitted", "submitted", "graded", "pending_review", "deleted"]))


def status_in_python(state, submitted, due, as_of):
    if state == "unsubmitted" and due is not None and due < as_of:
        return "missing"
    if state == "unsubmitted":
        return "unsubmitted"
    if due is not None and submitted is not None and due < submitted:
        return "late"
    if submitted is None or due is None:
        return "submitted"
    return "on_time"


@SETTINGS
@given(rows=st.lists(st.tuples(states, days, days), min_size=1, max_size=40), as_of=days.filter(lambda d: d is not None))
def test_submission_status_matches_its_rules(spark, rows, as_of):
    df = spark.createDataFrame(rows, "state string, submitted timestamp_ntz, due timestamp_ntz")
    out = df.select(submission_status("state", "submitted", "due", F.lit(as_of).cast("timestamp_ntz")).alias("s")).collect()
    assert [r.s for r in out] == [status_in_python(s, sub, due, as_of) for s, sub, due in rows]


text = st.one_of(st.none(), st.text(alphabet=st.sampled_from(list("ab\\\t\n\rNtnr é")), max_size=12))


@SETTINGS
@given(values=st.lists(text, min_size=1, max_size=30))
def test_escaped_text_round_trips_and_stays_on_one_field(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    rows = df.select(escape_field(F.col("v")).alias("e"), unescape_field(escape_field(F.col("v"))).alias("back")).collect()
    assert [r.back for r in rows] == values
    for r in rows:
        assert r.e is None or not any(c in r.e for c in "\t\n\r")
