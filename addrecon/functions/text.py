"""Text normalization and hashing shared by the register and the authority."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from addrecon.schemas import get_string_columns


def empty_to_null(df: DataFrame) -> DataFrame:
    """Replace empty strings with null in all string columns. Whitespace-only values are kept."""
    string_columns = set(get_string_columns(df.schema))
    return df.selectExpr(
        *(
            (
                f"nullif(`{name}`, '') AS `{name}`"
                if name in string_columns
                else f"`{name}`"
            )
            for name in df.columns
        )
    )


def normalize_text(column: str) -> Column:
    """Trim and uppercase a column for comparison, returning null if the result is empty."""
    return F.expr(f"nullif(upper(trim({column})), '')")


def title_case(text: Column | str) -> Column:
    """Capitalize each contiguous run of letters: ``O'BRIEN-1ST`` becomes ``O'Brien-1St``.

    ``initcap`` only treats spaces as word boundaries, so a space is inserted before each run of
    letters and removed afterwards.
    """
    spaced_text = F.regexp_replace(text, r"\p{L}+", " $0")
    return F.regexp_replace(F.initcap(spaced_text), r" (?=\p{L})", "")


def hash_columns(*columns: Column | str) -> Column:
    """Hash columns into a SHA-256 digest, to use in place of a wide composite key in a shuffle.

    Two rows have the same digest if and only if all their values match under null-safe equality.
    """
    return F.unhex(F.sha2(F.to_json(F.struct(*columns)), 256))
