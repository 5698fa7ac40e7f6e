"""The report listing as text cells, and the selection as the prompts' JSON block."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalscope.functions.formatting import date_cell, number_cell, text_cell
from signalscope.operators.selection import nan_to_null

# Key names of the JSON records handed to report prompts: the workbook headers.
JSON_KEYS = [
    ("Symbol", "symbol"),
    ("Company Name", "company_name"),
    ("Reversal Date", "reversal_date"),
    ("Direction", "direction"),
    ("Reversal Price", "reversal_price"),
    ("HR1 Value", "hr1_value"),
    ("Last Close Price", "last_close_price"),
    ("Expected Magnitude %", "expected_magnitude_pct"),
    ("Remaining Magnitude %", "remaining_magnitude_pct"),
    ("Expected Duration (Days)", "expected_duration_days"),
    ("Remaining Days", "remaining_days"),
]

_DOUBLES = {"reversal_price", "hr1_value", "last_close_price", "expected_magnitude_pct",
            "remaining_magnitude_pct"}


def listing_cells(selected: DataFrame) -> DataFrame:
    """Seven text cells per selected row; a column the sheet lacks prints ''.

    ``selected`` carries ``pos`` and the ``has_*`` header flags (see
    ``selection.selected_rows``).
    """
    def cell(column, printed):
        return F.when(F.col(f"has_{column}"), printed).otherwise(F.lit("")).alias(column)

    return selected.select(
        "snapshot_id",
        F.col("pos").cast("int").alias("pos"),
        cell("symbol", text_cell("symbol")),
        cell("company_name", text_cell("company_name")),
        cell("reversal_date", date_cell("reversal_date")),
        cell("direction", text_cell("direction")),
        cell("reversal_price", number_cell("reversal_price")),
        cell("hr1_value", number_cell("hr1_value")),
        cell("last_close_price", number_cell("last_close_price")),
    )


def json_record(prefix_row_no: bool = True):
    """The struct serialised for one row: header-named fields, NaN as null."""
    fields = []
    for key, column in JSON_KEYS:
        if column == "reversal_date":
            value = F.date_format(column, "yyyy-MM-dd HH:mm:ss")
        elif column in _DOUBLES:
            value = nan_to_null(column)
        else:
            value = F.col(column)
        fields.append(value.alias(key))
    record = F.struct(*fields)
    if prefix_row_no:
        return F.struct(F.col("row_no").alias("row_no"), record.alias("record"))
    return record


def subset_json(selected: DataFrame) -> DataFrame:
    """One JSON array per snapshot of its selected rows in ``row_no`` order.

    A workbook is bounded by the sheet row limit, so gathering one snapshot's rows
    into a single value is bounded too.
    """
    ordered = F.transform(F.array_sort(F.collect_list(json_record())), lambda r: r["record"])
    return (selected.groupBy("snapshot_id")
            .agg(F.count("*").alias("n_rows"),
                 F.to_json(ordered, {"ignoreNullFields": "false"}).alias("subset_json")))
