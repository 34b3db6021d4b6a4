"""Expressions for cleaning and parsing short strings and JSON payloads."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from aislewise.functions import ColumnOrName, to_column


def remove_characters(text: ColumnOrName, characters: str) -> Column:
    """Remove every occurrence of the given characters."""
    return F.translate(text, characters, "")


def email_domain(email: ColumnOrName) -> Column:
    """Extract the text between the last ``@`` and the next whitespace; null if missing or empty."""
    email = to_column(email)
    domain = F.regexp_extract(F.substring_index(email, "@", -1), r"^\S*", 0)
    return F.when(email.contains("@"), F.nullif(domain, F.lit("")))


def parse_opening_hour(hours_text: ColumnOrName) -> Column:
    """Parse the opening (a.m.) hour from a string like ``8a - 10p``."""
    return _extract_two_digit_number(hours_text, r"(?<!\d)(\d++)a -")


def parse_closing_hour(hours_text: ColumnOrName) -> Column:
    """Parse the closing (p.m.) hour from a string like ``8a - 10p``, in 24-hour format."""
    return _extract_two_digit_number(hours_text, r"- (\d++)p") + 12


def normalize_zip5(postal_code: ColumnOrName) -> Column:
    """Normalize a ZIP code that a spreadsheet parsed as a number: restore one leading zero and drop any suffix."""
    code = to_column(postal_code)
    return (
        F.when(F.length(code) <= 1, "")
        .when(F.length(code) <= 4, F.concat(F.lit("0"), code))
        .otherwise(F.substring(code, 1, 5))
    )


def parse_json_object(payload: ColumnOrName, schema: str) -> Column:
    """Parse a JSON object. Malformed JSON yields no fields, and a field of the wrong type is null."""
    # Spark's parsers ignore trailing content after an object. Wrapping the payload in an array exposes it,
    # because it then changes or breaks the sentinel elements that follow.
    wrapped = F.concat(F.lit("["), payload, F.lit(",{},{}]"))
    parsed = F.array(
        F.from_json(
            wrapped,
            ArrayType(StructType.fromDDL(schema)),
            {"allowSingleQuotes": "false"},
        )
    )
    return F.transform(
        parsed, lambda elements: F.when(F.array_size(elements) == 3, elements[0])
    )[0]


def is_json_object(payload: ColumnOrName) -> Column:
    """Return whether the payload is a single valid JSON object."""
    return (
        parse_json_object(payload, "unread int").isNotNull()
        & F.try_parse_json(payload).isNotNull()
    )


def to_json_payload(*columns: ColumnOrName) -> Column:
    """Serialize columns to a JSON object keyed by column name, including null fields."""
    return F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})


def _extract_two_digit_number(text: ColumnOrName, pattern: str) -> Column:
    number = F.regexp_extract(text, pattern, 1).try_cast("int")
    return F.when(number <= 99, number)
