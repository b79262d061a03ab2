"""Order-line drops delivered as CSV files (header row, quoted fields).

Columns are bound by header name, not position: headers are matched without
regard to case, spaces, hyphens or underscores (``Row ID``, ``Sub-Category``,
``row_id`` all work).  Every field is read as text first and then cast to the
declared type, so ids and postal codes keep their leading zeros and a
malformed number fails the load instead of becoming NULL silently.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.sources.tables import ORDER_LINES_SCHEMA


def _norm(name: str) -> str:
    return re.sub(r"[\s_\-]+", "", name).lower()


def read_order_line_csv(spark: SparkSession, path: str, encoding: str = "UTF-8",
                        multiline: bool = False) -> DataFrame:
    """Read CSV drops under ``path`` into the declared order-line schema.

    Missing optional columns (``source_file``, ``loaded_at``) are filled with
    the file name and NULL; any other missing column is an error.  A quoted
    empty field is empty text, an unquoted one is NULL.  Set ``multiline``
    only for drops whose quoted fields contain line breaks: it makes every
    file a single task, where plain files are split across many.
    """
    # The reader's default NULL marker is the empty string, which would also turn a
    # quoted "" into NULL; a NUL character never occurs in text, so only an
    # unquoted empty field is read as NULL.
    text = (spark.read.option("header", True).option("inferSchema", False)
            .option("escape", '"').option("multiLine", multiline).option("encoding", encoding)
            .option("nullValue", "\u0000")
            .csv(path))
    by_norm = {_norm(c): c for c in text.columns}
    cols = []
    for field in ORDER_LINES_SCHEMA.fields:
        src = by_norm.get(_norm(field.name))
        if src is not None:
            cols.append(F.col(f"`{src}`").cast(field.dataType).alias(field.name))
        elif field.name == "source_file":
            cols.append(F.element_at(F.split(F.input_file_name(), "/"), -1).alias(field.name))
        elif field.name == "loaded_at":
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
        else:
            raise ValueError(f"CSV drop at {path} has no column for {field.name!r}")
    return text.select(*cols)
