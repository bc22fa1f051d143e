"""Small envelope tables built inside tests.

All messages, request ids and titles in the tests are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from adtrail.schemas import ENVELOPE

START = dt.datetime(2026, 11, 2, tzinfo=dt.timezone.utc)


def envelope_rows(payloads, topic, partition=0, first_offset=0, step_s=1):
    rows = []
    for i, p in enumerate(payloads):
        value = None if p is None else p.encode("utf-8")
        ts = START + dt.timedelta(seconds=step_s * i)
        rows.append((None, value, topic, partition, first_offset + i, ts))
    return rows


def make_log(spark, payloads, topic, **kw):
    return spark.createDataFrame(envelope_rows(payloads, topic, **kw), ENVELOPE)
