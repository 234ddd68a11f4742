"""Column expressions. All use Spark built-in functions and behave the same with ANSI mode on or off.

The expressions used by every job take column names and are written as SQL strings. A SQL string
reaches the JVM in one call, whereas each ``Column`` API operator takes about a dozen.
"""

from pyspark.sql import Column

ColumnOrName = Column | str


def quoted(name: str) -> str:
    """Quote a column, table or database name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def literal(text: str) -> str:
    """Escape and quote text as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
