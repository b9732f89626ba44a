"""Column expressions for free text."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from songshelf.functions.columns import ColumnOrName, any_of

# Code points with the Unicode White_Space property.
WHITESPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def trim(text: ColumnOrName) -> Column:
    """Strip leading and trailing Unicode whitespace. Spark's built-in ``trim`` removes only ASCII spaces."""
    return F.btrim(text, F.lit(WHITESPACE))


def null_to_empty(text: ColumnOrName) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def empty_to_null(text: ColumnOrName) -> Column:
    """Replace an empty string with null."""
    return F.nullif(text, F.lit(""))


def is_blank(text: ColumnOrName) -> Column:
    """Return true if the text is null, empty or only whitespace."""
    return trim(null_to_empty(text)) == ""


def contains_any(text: Column, substrings: Iterable[str]) -> Column:
    """Return true if the text contains any of the substrings, even within a word. Matching is case-sensitive."""
    return any_of(text.contains(substring) for substring in substrings)


def remove_all(text: Column, substrings: Iterable[str]) -> Column:
    """Remove every occurrence of each substring, in the order given."""
    for substring in substrings:
        text = F.replace(text, F.lit(substring))
    return text


def zero_pad(text: ColumnOrName, width: int = 3) -> Column:
    """Left-pad the text with zeros to ``width``. Unlike ``lpad``, this never truncates longer text."""
    return F.concat(F.repeat(F.lit("0"), width - F.length(text)), text)


def capitalize(text: Column) -> Column:
    """Uppercase the first character and lowercase the rest."""
    return F.concat(F.upper(F.left(text, F.lit(1))), F.lower(F.substr(text, F.lit(2))))


def words(*texts: ColumnOrName) -> Column:
    """Tokenize the texts into lowercase alphanumeric words, preserving order. Null texts yield no tokens."""
    return F.regexp_extract_all(
        F.lower(F.concat_ws(" ", *texts)), F.lit(r"[\p{L}\p{Nd}]+"), 0
    )


def typed(cell: Column, data_type: str) -> Column:
    """Cast a cell to ``data_type``, or null on failure. Spreadsheet-style integers such as ``5120.0`` are accepted."""
    if data_type in ("int", "bigint"):
        return F.regexp_replace(cell.cast("string"), r"\.0*\z", "").try_cast(data_type)
    return cell.try_cast(data_type)
