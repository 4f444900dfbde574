"""String cleaning and formatting helpers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from dockpulse.functions import ColumnOrName, as_column

ASCII_SPACE = " \t\n\x0b\f\r"

# Unicode whitespace plus the separators U+001C to U+001F. U+3000 is the highest whitespace code point.
UNICODE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))


def strip(text: ColumnOrName, characters: str = UNICODE_SPACE) -> Column:
    """Remove ``characters`` from both ends. Spark's ``trim`` removes plain spaces only."""
    return F.btrim(text, F.lit(characters))


def commune_label() -> Column:
    """Return the commune grouping key. Stations with a null commune are grouped under ''."""
    return F.coalesce("commune", F.lit("")).alias("commune")


def figure(value: ColumnOrName) -> Column:
    """Format a value for display in a message, using '?' for null."""
    return F.coalesce(as_column(value).cast("string"), F.lit("?"))


def format_percent(pct: ColumnOrName) -> Column:
    """Format a percentage for display in a message, e.g. '7.0%'."""
    return F.concat(figure(as_column(pct).cast("decimal(20,1)")), F.lit("%"))
