"""Column reference helpers."""

from pyspark.sql import Column
from pyspark.sql.functions import col

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column, so functions can accept either, like Spark's built-ins."""
    return col(column) if isinstance(column, str) else column


def quoted(name: str) -> str:
    """Backtick-quote an identifier so Spark reads it literally, e.g. a CSV header with dots or spaces."""
    return "`" + name.replace("`", "``") + "`"
