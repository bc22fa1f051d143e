"""Read rejected impression messages that leave no doubt about what their producer meant.

Tabs inside a title shift the fields after it, and some producers add fields at
the end. Where only one way of cutting such a message gives a valid record, that
is the record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtrail.functions import wire
from adtrail.schemas import IMPRESSIONS, OK, RECOVERED

APP_ID = r"\AApp-[0-9]+\z"


def only_reading(payload: Column) -> Column:
    """The impression record of a payload that can be read in exactly one way, else null.

    Titles may span several fields, and fields after the time are ignored. Everything follows from the place of the app
    id (its cost stands before it) and that of the time, so only these are searched for.
    """
    text = wire.strip_newlines(payload)
    text = F.when(F.endswith(text, F.lit(wire.CR)), F.left(text, F.length(text) - 1)).otherwise(text)

    def places(fields: Column) -> Column:
        def every(first: int) -> Column:
            return F.sequence(F.lit(first), F.size(fields) - 1)

        apps = F.filter(every(4), lambda i: F.get(fields, i).rlike(APP_ID) & wire.is_double_text(F.get(fields, i - 1)))
        times = F.filter(every(6), lambda i: wire.is_long_text(F.get(fields, i)))
        return F.struct(fields.alias("fields"), apps.alias("apps"), times.alias("times"))

    def ends(found: Column) -> Column:
        app = F.get(found["apps"], F.lit(0))
        after = F.filter(found["times"], lambda i: i >= app + 2)
        return F.struct(
            found["fields"].alias("fields"), app.alias("app"), F.get(found["apps"], F.lit(1)).alias("next"),
            F.get(after, F.lit(0)).alias("time"), F.size(after).alias("times"),
        )

    def certain(found: Column) -> Column:
        # a later app id reads as one too when the time stands far enough behind it
        return (found["times"] == 1) & (found["next"].isNull() | (found["time"] < found["next"] + 2))

    def record(found: Column) -> Column:
        fields, app, time = found["fields"], found["app"], found["time"]
        values = {
            "request_id": F.get(fields, F.lit(0)),
            "ad_id": F.get(fields, F.lit(1)),
            "ad_title": F.array_join(F.slice(fields, F.lit(3), app - 3), wire.TAB),
            "advertiser_cost": F.get(fields, app - 1).try_cast("double"),
            "app_id": F.get(fields, app),
            "app_title": F.array_join(F.slice(fields, app + 2, time - app - 1), wire.TAB),
            "impression_time": F.get(fields, time).try_cast("long"),
        }
        return F.struct(*(values[c].alias(c) for c in IMPRESSIONS.columns))

    # each step is bound in an array, so that it runs once however often the next one uses it
    whole = F.filter(F.array(wire.split_fields(text)), lambda f: (F.size(f) >= IMPRESSIONS.arity) & (F.get(f, F.lit(0)) != F.lit("")))
    return F.get(F.transform(F.filter(F.transform(F.transform(whole, places), ends), certain), record), F.lit(0))


def recover_impressions(rows: DataFrame) -> DataFrame:
    """Validated messages in which rejected ones with exactly one reading are accepted, with the status ``recovered``."""
    read = rows.withColumn("_read", F.when(F.col("status") != F.lit(OK), only_reading(F.col("payload"))))
    found = F.col("_read").isNotNull()
    columns = {c: F.when(found, F.col(f"_read.{c}")).otherwise(F.col(c)) for c in IMPRESSIONS.columns}
    return read.withColumns(columns | {"status": F.when(found, F.lit(RECOVERED)).otherwise(F.col("status"))}).drop("_read")
