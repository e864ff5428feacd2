"""Column expressions for string cleaning, chart label formatting and CSV parsing."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters with Unicode's White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Possessive quantifiers prevent a regex stack overflow on long fields.
_QUOTED_CONTENT_PATTERN = r'[^"]*+(?:""[^"]*+)*+'


def strip(text: Column) -> Column:
    """Trim leading and trailing whitespace, including tabs and non-breaking spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def is_not_blank(text: Column) -> Column:
    """Check whether the text contains a non-whitespace character. Null input returns null."""
    return text.rlike(r"\P{IsWhite_Space}")


def null_if_empty(text: Column) -> Column:
    """Replace empty strings with null."""
    return F.nullif(text, F.lit(""))


def truncate_label(text: Column, longest: int, keep: int, suffix: str) -> Column:
    """Truncate a chart label longer than ``longest`` to its first ``keep`` characters plus ``suffix``."""
    truncated = F.concat(F.substring(text, 1, keep), F.lit(suffix))
    return F.when(F.length(text) > longest, truncated).otherwise(text)


def pad_right(text: Column, width: int) -> Column:
    """Right-pad with spaces to ``width`` characters without truncating longer strings."""
    return F.concat(text, F.repeat(F.lit(" "), width - F.length(text)))


def split_csv_line(line: Column) -> Column:
    """Split a CSV line into any number of fields, preserving their quotes."""
    field_pattern = rf',((?:"{_QUOTED_CONTENT_PATTERN}"?)?[^,]*+)'
    quote_aware_split = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(field_pattern)
    )
    return F.when(line.contains('"'), quote_aware_split).otherwise(F.split(line, ","))


def unquote(field: Column) -> Column:
    """Remove a CSV field's enclosing quotes and unescape doubled quotes."""
    unquoted = F.regexp_replace(field, rf'^"({_QUOTED_CONTENT_PATTERN})"?', "$1")
    return F.when(
        field.startswith('"'), F.replace(unquoted, F.lit('""'), F.lit('"'))
    ).otherwise(field)
