"""Readers for the invoice-line tables and the stage-table store."""

from tillroll.sources.tables import (
    LINE_COLUMNS, read_invoice_lines, read_line_feed, read_sheet_rows, table_path,
)
from tillroll.sources.stages import read_stage, write_stage

__all__ = [
    "LINE_COLUMNS", "read_invoice_lines", "read_line_feed", "read_sheet_rows", "table_path",
    "read_stage", "write_stage",
]
