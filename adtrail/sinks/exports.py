"""Text exports of a versioned table that hold only what changed since the last one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtrail.schemas import RecordSpec
from adtrail.sinks import messages
from adtrail.sinks.versions import VersionedTable, read_if_there

EXPORTS = "version long, folder string"


def changed_rows(old: DataFrame, new: DataFrame, spec: RecordSpec) -> DataFrame:
    """Rows of ``new`` whose key ``old`` lacks or has with other values; nulls equal nulls and NaN equals NaN."""
    row = F.struct(*(c for c in spec.columns if c != spec.key))
    before = old.select(F.col(spec.key).alias("old_key"), row.alias("old_row"))
    both = new.join(before, F.col(spec.key) == F.col("old_key"), "left")
    return both.where(F.col("old_key").isNull() | ~row.eqNullSafe(F.col("old_row"))).select(*spec.columns)


class ChangeExporter:
    """Exports a table's changes to folders of text files under ``root``, remembering which version went out last."""

    def __init__(self, table: VersionedTable, spec: RecordSpec, root: str) -> None:
        self.table, self.spec, self.root = table, spec, root.rstrip("/")

    def exported(self) -> int:
        """The version that receivers have; 0 before the first export."""
        return read_if_there(self.table.spark, f"{self.root}/exported", EXPORTS).agg(F.max("version")).first()[0] or 0

    def mark(self, version: int, folder: str | None = None) -> None:
        """Remember that receivers have ``version``."""
        row = self.table.spark.createDataFrame([(version, folder)], EXPORTS)
        row.coalesce(1).write.mode("append").parquet(f"{self.root}/exported")

    def export(self, max_lines: int) -> str:
        """Write the rows that changed since the last export, ``max_lines`` per file at most; the folder of the files.

        Rows that have no text form are left out and reported in ``<folder>-left-out``. The export counts as done last of
        all: after a crash, the next one writes its files anew over the unfinished ones.
        """
        last, version = self.exported(), self.table.latest()
        new = self.table.read(version)
        changed = changed_rows(self.table.read(last) if last else new.limit(0), new, self.spec)
        folder = f"{self.root}/changes-{last}-{version}"
        report = messages.export_text_files(changed, self.spec, folder, max_lines, "overwrite")
        report.write.mode("overwrite").parquet(f"{folder}-left-out")
        self.mark(version, folder)
        return folder
