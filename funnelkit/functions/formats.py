"""Display strings for report tables: dollars, thousands and percentages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def thousands(c: Column) -> Column:
    """A whole number with ',' every three digits; the sign is kept."""
    return F.format_number(c.cast("long"), 0)


def dollars(c: Column) -> Column:
    """'$1,234' for a whole number; '-$1,234' when negative."""
    whole = c.cast("long")
    body = F.format_number(F.abs(whole), 0)
    return F.when(whole < 0, F.concat(F.lit("-$"), body)).otherwise(F.concat(F.lit("$"), body))


def percent(c: Column, digits: int = 1) -> Column:
    """A fraction shown as a percentage rounded with ties to even: 0.1234 -> '12.3%'.

    Null stays an empty string.
    """
    # In decimals, as 100 * 0.2875 is a little less than 28.75 in binary and would no longer be a tie.
    scaled = F.bround(c.cast("decimal(30,15)") * 100, digits)
    shown = F.format_number(scaled, digits)
    return F.coalesce(F.concat(shown, F.lit("%")), F.lit(""))


FORMATS = {"dollars": dollars, "thousands": thousands, "percent": percent}


def format_report(df, formats: dict[str, str], dates: tuple[str, ...] = ()):
    """A report table with the named columns rendered as display text.

    ``formats`` maps a column to 'dollars', 'thousands' or 'percent';
    ``dates`` are rendered as YYYY-MM-DD. Other columns pass unchanged.
    """
    unknown = {f for f in formats.values() if f not in FORMATS}
    if unknown:
        raise ValueError(f"unknown formats {sorted(unknown)}")
    cols = []
    for c in df.columns:
        if c in formats:
            cols.append(FORMATS[formats[c]](F.col(c)).alias(c))
        elif c in dates:
            cols.append(F.date_format(c, "yyyy-MM-dd").alias(c))
        else:
            cols.append(F.col(c))
    return df.select(*cols)


def snake_case(name: str) -> str:
    """'Lead to Won %' -> 'lead_to_won'; letters and digits kept, runs of anything else become '_'."""
    import re

    spaced = re.sub(r"(?<=[a-z0-9])(?=[A-Z])", "_", name.strip())
    return re.sub(r"[^0-9a-zA-Z]+", "_", spaced).strip("_").lower()


def snake_case_columns(df):
    """The same rows with snake_case column names (for exported report headers)."""
    return df.toDF(*[snake_case(c) for c in df.columns])
