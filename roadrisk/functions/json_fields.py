"""Strict JSON parsing and typed field access.

``from_json`` validates numbers and booleans, but coerces any value to text for a string field, so ``5``
and ``"5"`` are indistinguishable. :class:`JsonObject` re-parses the source only for the rare ambiguous
values, which is much faster than reading every field as a variant.

The expressions are built as SQL strings because records have dozens of fields, and each ``Column``
operation is a separate call into the JVM.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadrisk.functions.numbers import NUMBER_PATTERN, PLAIN_DECIMAL_PATTERN
from roadrisk.schemas import to_struct_ddl

_STANDARD_JSON = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
_BACKSLASH, _QUOTE = "chr(92)", "chr(34)"
# A number that overflows a double is parsed as the string Infinity, with or without quotes.
_JSON_PREFIX_PATTERN = (
    r'^(?:[\[{]|(?:-?\d++(?:\.\d++)?(?:[eE][+-]?\d++)?|true|false|"?-?Infinity"?)\z)'
)
_JSON_STRING_PATTERN = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
_INTEGRAL_PATTERN = r"^[+-]?\d++(?:\.0*+)?\z"


def parse_json(json_sql: str, data_type: str) -> Column:
    """Parse the SQL expression ``json_sql`` as exactly one JSON value of ``data_type``, returning null if invalid.

    In a struct, a type mismatch nulls only the affected field. The input is parsed as the first element
    of a two-element array, because Spark would otherwise ignore trailing content and return a struct of
    nulls for malformed JSON.
    """
    array_sql = f"from_json('[' || {json_sql} || ',null]', 'array<{data_type}>', {_STANDARD_JSON})"
    return F.expr(
        f"transform(array({array_sql}), items -> if(size(items) = 2, get(items, 0), NULL))[0]"
    )


def mask_string_values(json_sql: str) -> str:
    """Build SQL that empties the string values in ``json_sql``, to distinguish stringified JSON from real objects."""
    # Match keys too, so that a match never starts inside one, then restore them.
    masked_sql = rf"regexp_replace({json_sql}, r'({_JSON_STRING_PATTERN}\s*+:)|{_JSON_STRING_PATTERN}', repeat({_QUOTE}, 2) || '$1')"
    return f"replace({masked_sql}, repeat({_QUOTE}, 3), {_QUOTE})"


def json_elements(json_sql: str) -> Column:
    """Split a JSON array into JSON-encoded elements, returning null if the input is not an array."""

    def encode_element(element: Column, masked_element: Column) -> Column:
        array_json = F.to_json(F.array(element))
        quoted = array_json.substr(F.lit(2), F.length(array_json) - 2)
        return F.when(masked_element == "", quoted).otherwise(
            F.coalesce(element, F.lit("null"))
        )

    return F.zip_with(
        parse_json(json_sql, "array<string>"),
        parse_json(mask_string_values(json_sql), "array<string>"),
        encode_element,
    )


@dataclass(frozen=True)
class JsonObject:
    """Typed field accessors for column ``parsed``, the result of :func:`parse_json` on the expression ``source``.

    The accessors expect fields declared as strings in the schema. Use a dotted path such as
    'geometry.type' for nested fields.
    """

    parsed: str
    source: str

    def is_broken(self) -> Column:
        """Check whether the source failed to parse as a JSON object."""
        return F.isnull(self.parsed)

    def value(self, path: str) -> Column:
        """Return the parsed field without type validation."""
        return F.col(f"{self.parsed}.{path}")

    def text(self, path: str) -> Column:
        """Return a JSON string verbatim, or null for any other type."""
        value = f"{self.parsed}.{path}"
        return F.expr(
            f"CASE WHEN {value} IS NULL OR {value} NOT RLIKE r'{_JSON_PREFIX_PATTERN}' THEN {value}"
            f" WHEN {self._is_quoted(path)} THEN {value} END"
        )

    def text_or_number(self, path: str) -> Column:
        """Return a JSON string or number as a string, or null for any other type."""
        return F.coalesce(
            F.when(self.value(path).rlike(NUMBER_PATTERN), self.value(path)),
            self.text(path),
        )

    def decimal(self, path: str) -> Column:
        """Parse a JSON number or plain decimal string as a finite double, returning null if invalid."""
        value = f"{self.parsed}.{path}"
        number = f"try_cast(if({value} RLIKE r'{PLAIN_DECIMAL_PATTERN}', {value}, {self._json_number(path)}) AS DOUBLE)"
        return F.expr(f"if(abs({number}) < double('Infinity'), {number}, NULL)")

    def whole(self, path: str, data_type: str) -> Column:
        """Parse like :meth:`decimal`, but require an integral value that fits the integer ``data_type``."""
        value = f"{self.parsed}.{path}"
        number = f"try_cast({self._json_number(path)} AS DOUBLE)"
        integer_part = f"substring_index({value}, '.', 1)"
        return F.expr(
            f"CASE WHEN {value} RLIKE r'{_INTEGRAL_PATTERN}' THEN try_cast({integer_part} AS {data_type})"
            f" WHEN {number} % 1 = 0 THEN try_cast({number} AS {data_type}) END"
        )

    def bit(self, path: str) -> Column:
        """Return a JSON boolean as 1.0 or 0.0, or null for any other type."""
        value = f"{self.parsed}.{path}"
        as_number = f"if({self._is_quoted(path)}, NULL, double({value} = 'true'))"
        return F.expr(f"if({value} IN ('true', 'false'), {as_number}, NULL)")

    def _is_quoted(self, path: str) -> str:
        """Build a SQL predicate that checks whether the field is a JSON string.

        A string without escapes appears verbatim between quotes in the source, so the source is re-parsed
        only if it contains the quoted value or a backslash.
        """
        quoted_value = f"""'"' || {self.parsed}.{path} || '"'"""
        may_be_string = f"contains({self.source}, {quoted_value}) OR contains({self.source}, {_BACKSLASH})"
        schema = reduce(
            lambda acc, name: to_struct_ddl({name: acc}),
            reversed(path.split(".")),
            "variant",
        )
        variant_field = f"from_json({self.source}, '{schema}', {_STANDARD_JSON}).{path}"
        return f"(({may_be_string}) AND schema_of_variant({variant_field}) = 'STRING')"

    def _json_number(self, path: str) -> str:
        value = f"{self.parsed}.{path}"
        return f"if({value} RLIKE r'{NUMBER_PATTERN}', if({self._is_quoted(path)}, NULL, {value}), NULL)"


def serialize_json(value: Column | str) -> Column:
    """Serialize a struct, map or array to JSON, including null fields."""
    return F.to_json(value, {"ignoreNullFields": "false"})
