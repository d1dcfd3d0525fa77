"""Load each delivery from its highest-priority candidate file."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions import line_rules
from tillroll.operators.encoding import category_index
from tillroll.operators.joins import broadcast_if_small
from tillroll.operators.partitioning import ensure_min_partitions
from tillroll.sources.csv_files import parse_csv_lines
from tillroll.sources.tables import LINE_COLUMNS
from tillroll.sources.workbooks import DEFAULT_SHEET, import_workbooks, is_workbook
from tillroll.workspace import pin

# Candidate file paths within a delivery, in priority order.
DEFAULT_CANDIDATES = ("data/lines.csv", "lines.csv", "archive.xlsx", "archive.csv")

NO_SOURCE = "no_source"
NO_RECORDS = "no_records"


class DeliveryFileSelector:
    """Select each delivery's highest-priority file from the CSV and workbook tables.

    Selection falls back to the next candidate only if a file is missing; an empty or corrupt file
    is reported instead. Selection reads only metadata, and only the selected files are parsed.
    """

    def __init__(
        self,
        csv_files: DataFrame,
        workbook_files: DataFrame,
        candidates: Sequence[str] = DEFAULT_CANDIDATES,
        sheet: str = DEFAULT_SHEET,
    ) -> None:
        path = F.col("file_path")
        csv_df = csv_files.filter(
            path.isin([name for name in candidates if not is_workbook(name)])
        )
        workbook_df = workbook_files.filter(
            path.isin([name for name in candidates if is_workbook(name)])
        )
        priority = F.struct(
            category_index("file_path", candidates), "file_id", "file_path"
        )
        self._chosen = pin(
            csv_df.unionByName(workbook_df)
            .groupBy("delivery_id")
            .agg(F.min(priority).alias("file"))
            .select("delivery_id", "file.file_id", "file.file_path")
        )
        selected_df = broadcast_if_small(self._chosen)
        csv_df, workbook_df = (
            ensure_min_partitions(files_df).join(
                selected_df, ["file_id", "file_path"], "left_semi"
            )
            for files_df in (csv_df, workbook_df)
        )
        self._all = (
            csv_files.unionByName(workbook_files).select("delivery_id").distinct()
        )
        self._csv_lines = parse_csv_lines(csv_df)
        self._workbooks = import_workbooks(workbook_df, sheet)

    def has_source(self) -> bool:
        """Return whether any delivery contains a candidate file."""
        return not self._chosen.isEmpty()

    def lines(self) -> DataFrame:
        """Return the typed lines from all selected files, with revenue added."""
        lines_df = self._csv_lines.drop("encoding").unionByName(self._workbooks.lines)
        revenue = line_rules.revenue().alias("revenue")
        return lines_df.select(
            "delivery_id", "record_no", "file_path", *LINE_COLUMNS, revenue
        )

    def problems(self, loaded_df: DataFrame) -> DataFrame:
        """Return deliveries missing from ``loaded_df``, with the selected file and the reason."""
        default_reason = F.when(F.col("file_path").isNull(), NO_SOURCE).otherwise(
            NO_RECORDS
        )
        return (
            self._all.join(
                loaded_df.select("delivery_id").distinct(), "delivery_id", "left_anti"
            )
            .join(self._chosen, "delivery_id", "left")
            .join(
                self._workbooks.problems.select("delivery_id", "problem"),
                "delivery_id",
                "left",
            )
            .select(
                "delivery_id",
                "file_path",
                F.coalesce("problem", default_reason).alias("reason"),
            )
        )
