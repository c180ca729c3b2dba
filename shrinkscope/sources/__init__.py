"""Reading and writing stock-take data: landed tables, raw uploads, exports."""

from shrinkscope.sources.tables import (
    REQUIRED_COLUMNS,
    MissingColumnsError,
    check_required_columns,
    read_table,
)

__all__ = ["REQUIRED_COLUMNS", "MissingColumnsError", "check_required_columns", "read_table"]
