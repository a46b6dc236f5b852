"""Column expressions shared by the corpus operators."""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    struct,
    transform,
    translate,
    xxhash64,
)

# Ids may be null or duplicated, so documents use a composite key of id and text hash.
DOCUMENT_KEY = ("doc_id", "text_hash")
ROW_STRUCT_COLUMN = "row"


def sanitize_text(col_name: str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with replacement characters."""
    return make_valid_utf8(coalesce(col(col_name).cast("string"), lit("")))


def document_key() -> list[Column]:
    """Return the column expressions for ``DOCUMENT_KEY``."""
    return [col("doc_id"), xxhash64(sanitize_text()).alias("text_hash")]


def ascii_lower(text: Column) -> Column:
    """Lowercase the ASCII letters in ``text``, leaving all other characters unchanged."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if it is used per array element."""
    return transform(array(value), lambda x: func(x))[0]


def nest_row(df: DataFrame, *columns: Column) -> DataFrame:
    """Nest each row in ``ROW_STRUCT_COLUMN`` to avoid name collisions, and append ``columns``."""
    return df.select(struct("*").alias(ROW_STRUCT_COLUMN), *columns)


def unnest_row(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Undo :func:`nest_row` and append ``extra_cols``, replacing any columns of the same name."""
    replaced_cols = {name.lower() for name in extra_cols}
    retained_cols = [
        name
        for name in df.schema[ROW_STRUCT_COLUMN].dataType.names
        if name.lower() not in replaced_cols
    ]
    return df.select(
        *(col(ROW_STRUCT_COLUMN)[name].alias(name) for name in retained_cols),
        *extra_cols
    )
