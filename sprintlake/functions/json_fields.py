"""Strictly typed access to the top-level fields of JSON objects.

``from_json`` alone is too permissive for messages and request bodies: it coerces any value to a string,
cannot distinguish a missing field from a null, and ignores trailing text after the closing brace. Parsing each
field as a VARIANT preserves its JSON type, so a type mismatch in one field is detected without losing the others.

The accessors return SQL strings, since callers combine dozens of them in one expression.
"""

from collections.abc import Iterable
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, concat, explode, expr, from_json, lit

OBJECT_COLUMN = "json_object"
IS_OBJECT = f"{OBJECT_COLUMN} IS NOT NULL"

# SQL predicate that validates each field type. A "code" is a string that producers may also send as an integer;
# integers beyond 64 bits are parsed as decimals with scale 0.
_TYPE_CHECKS = {
    "string": "schema_of_variant({field}) = 'STRING'",
    "code": r"schema_of_variant({field}) RLIKE r'^(STRING|BIGINT|DECIMAL\((19|[23]\d),0\))'",
    "bigint": "schema_of_variant({field}) = 'BIGINT'",
    "int": "schema_of_variant({field}) = 'BIGINT' AND TRY_CAST({field} AS INT) IS NOT NULL",
    "double": "substring_index(schema_of_variant({field}), '(', 1) IN ('BIGINT', 'DECIMAL', 'DOUBLE')"
    " AND abs(TRY_CAST({field} AS DOUBLE)) < double('Infinity')",
    "date": r"CAST({field} AS STRING) RLIKE r'\A(?!0000)\d\d\d\d-\d\d-\d\d\z'"
    " AND TRY_CAST({field} AS DATE) IS NOT NULL",
    "timestamp": r"CAST({field} AS STRING) RLIKE r'\A(?!0000)\d\d\d\d-\d\d-\d\d \d\d:\d\d:\d\d\z'"
    " AND TRY_CAST(CAST({field} AS STRING) AS TIMESTAMP_NTZ) IS NOT NULL",
}
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


def with_json_object(df: DataFrame, column: str, fields: Iterable[str]) -> DataFrame:
    """Parse ``fields`` from the JSON string in ``column`` for use with the accessors below.

    Adds ``OBJECT_COLUMN``, which is null unless the string is exactly one complete JSON object.
    """
    # Without this, a duplicate key nested inside one field would make the whole string fail to parse.
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    fields_ddl = ", ".join(f"`{name}`: VARIANT" for name in fields)
    # Detect trailing content by wrapping the input in an array, followed by a random sentinel that it cannot forge.
    # If the sentinel is parsed as the second element, the input ended exactly where its object did.
    sentinel = uuid4().hex
    wrapped = concat(lit('{"items":['), column, lit(f',{{"{sentinel}":true}}]}}'))
    parsed = from_json(
        wrapped,
        f"items ARRAY<STRUCT<{fields_ddl}, `{sentinel}`: BOOLEAN>>, corrupt STRING",
        _STRICT_JSON_OPTIONS,
    )
    items = f"{OBJECT_COLUMN}.items"
    unwrapped = f"IF({OBJECT_COLUMN}.corrupt IS NULL AND size({items}) = 2 AND get({items}, 1).`{sentinel}`, {items}[0], NULL)"
    # The explode blocks predicate pushdown, so the JSON is parsed once no matter how many filters reference it.
    return df.withColumn(OBJECT_COLUMN, explode(array(parsed))).withColumn(
        OBJECT_COLUMN, expr(unwrapped)
    )


def sql_type(field_type: str) -> str:
    """Return the Spark SQL type for ``field_type``."""
    return "string" if field_type == "code" else field_type


def _field_ref(name: str) -> str:
    return f"{OBJECT_COLUMN}.`{name}`"


def get_value(name: str, field_type: str) -> str:
    """Build SQL that reads the field as ``field_type``; null if it is missing, null or of another JSON type."""
    return f"IF({_TYPE_CHECKS[field_type].format(field=_field_ref(name))}, {get_validated_value(name, field_type)}, NULL)"


def get_validated_value(name: str, field_type: str) -> str:
    """Like :func:`get_value`, but skip the type check for a field that has already been validated."""
    if field_type == "timestamp":
        return f"CAST(CAST({_field_ref(name)} AS STRING) || 'Z' AS TIMESTAMP)"
    return f"CAST({_field_ref(name)} AS {sql_type(field_type)})"


def is_supplied(name: str) -> str:
    """Build a SQL predicate that is true if the field is present, even as a JSON null."""
    return f"{_field_ref(name)} IS NOT NULL"


def is_json_null(name: str) -> str:
    """Build a SQL predicate that is true if the field is an explicit JSON null."""
    return f"is_variant_null({_field_ref(name)})"


def is_mistyped(name: str, field_type: str) -> str:
    """Build a SQL predicate that is true if the field has a non-null value that is not a valid ``field_type``."""
    return f"({is_supplied(name)} AND NOT {is_json_null(name)} AND NOT ({_TYPE_CHECKS[field_type].format(field=_field_ref(name))}))"
