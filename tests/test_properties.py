"""Properties: encoding then parsing returns clean rows; batch cuts do not matter."""

import datetime as dt
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from adtrail.operators import keyed, records
from adtrail.schemas import CLICKS, ENVELOPE, IMPRESSIONS
from adtrail.sinks import messages
from adtrail.sinks.keyed_folder import KeyedFolder
from adtrail.streaming import ingest
from tests.helpers import START

# text without the wire's separators; titles may hold quotes, commas, accents and spaces
clean_text = st.text(
    alphabet=st.characters(blacklist_characters="\t\n\r", blacklist_categories=("Cs",)), max_size=12
)
impression_rows = st.lists(
    st.tuples(
        clean_text.filter(lambda s: s != ""),
        clean_text,
        clean_text,
        st.floats(allow_nan=True, allow_infinity=True),
        clean_text,
        clean_text,
        st.integers(min_value=-(2**63), max_value=2**63 - 1),
    ),
    min_size=1,
    max_size=25,
)

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _same(a, b):
    if isinstance(a, float) and math.isnan(a):
        return isinstance(b, float) and math.isnan(b)
    return a == b


@SETTINGS
@given(rows=impression_rows)
def test_encode_then_parse_round_trip(spark, rows):
    df = spark.createDataFrame(rows, IMPRESSIONS.table_schema)
    published = messages.to_messages(df, IMPRESSIONS).collect()
    assert len(published) == len(rows)
    log = spark.createDataFrame(
        [(None, bytes(m["value"]), m["topic"], 0, i, START) for i, m in enumerate(published)], ENVELOPE
    )
    parsed = [tuple(r[c] for c in IMPRESSIONS.columns) for r in records.parse_messages(log, IMPRESSIONS).collect()]
    def key(r):
        return repr(r)

    assert len(parsed) == len(rows)
    for a, b in zip(sorted(parsed, key=key), sorted(rows, key=key)):
        assert all(_same(x, y) for x, y in zip(a, b)), (a, b)


click_events = st.lists(
    st.tuples(st.sampled_from(["Req-1", "Req-2", "req-1", "Req-3"]), st.integers(-5, 5), st.booleans()),
    min_size=1,
    max_size=30,
)


@SETTINGS
@given(events=click_events, cuts=st.lists(st.integers(0, 30), max_size=4))
def test_table_does_not_depend_on_batch_cuts(spark, tmp_path_factory, events, cuts):
    rows = [
        (None, (f"{rid}\t{t}\n" if ok else f"{rid}\tx{t}\n").encode(), CLICKS.topic, 0, i,
         START + dt.timedelta(seconds=i))
        for i, (rid, t, ok) in enumerate(events)
    ]
    log = spark.createDataFrame(rows, ENVELOPE)
    want = sorted(keyed.current_records(records.parse_messages(log, CLICKS), CLICKS).collect())
    table = KeyedFolder(spark, str(tmp_path_factory.mktemp("cuts") / "t"), CLICKS)
    bounds = sorted({0, len(rows), *[c for c in cuts if c <= len(rows)]})
    for batch_id, (lo, hi) in enumerate(zip(bounds, bounds[1:])):
        ingest.ingest_batch(spark.createDataFrame(rows[lo:hi], ENVELOPE), batch_id, table, "run")
    assert sorted(table.read().collect()) == want
