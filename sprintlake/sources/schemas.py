"""Schema definitions and validation for the input tables."""

from pyspark.sql.types import StructType

SCHEMAS = {
    "departments": "id bigint, name string, parent_id bigint, sort int",
    "users": """
        id bigint, account string, realname string, role string, email string, phone string,
        department_id bigint, avatar_color string, created_at timestamp, last_login timestamp""",
    "products": """
        id bigint, name string, code string, description string, status string, created_by bigint,
        created_at timestamp, updated_at timestamp""",
    "stories": """
        id bigint, title string, description string, product_id bigint, status string, priority int,
        estimate double, created_by bigint, assigned_to bigint, created_at timestamp, updated_at timestamp""",
    "projects": """
        id bigint, name string, code string, description string, start_date date, end_date date,
        status string, pm_id bigint, product_id bigint, progress double, created_at timestamp,
        updated_at timestamp""",
    "tasks": """
        id bigint, name string, description string, project_id bigint, assigned_to bigint, status string,
        priority string, estimate double, consumed double, start_date date, deadline date,
        finished_date timestamp, story_id bigint, created_at timestamp, updated_at timestamp""",
    "bugs": """
        id bigint, title string, description string, steps string, product_id bigint, project_id bigint,
        severity string, priority int, status string, assigned_to bigint, created_by bigint,
        resolved_build string, resolution string, created_at timestamp, resolved_at timestamp,
        closed_at timestamp""",
    "activities": """
        id bigint, user_id bigint, action string, object_type string, object_id bigint, object_name string,
        detail string, created_at timestamp""",
    "topic_records": """
        topic string, partition_no bigint, offset_no bigint, msg_key string, msg_value string,
        sent_at timestamp""",
    "change_requests": """
        seq bigint, entity string, op string, item_id bigint, project_id bigint, user_id bigint,
        changed_at timestamp, body string""",
    "dimension_scores": """
        score_id bigint, project_id bigint, card string, dimension string, score double,
        scored_at timestamp""",
    "deals": """
        deal_id bigint, product_id bigint, sold_on date, quantity double, unit_price double, discount double,
        total_amount double""",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}

ENTITY_TABLES = (
    "departments",
    "users",
    "products",
    "stories",
    "projects",
    "tasks",
    "bugs",
    "activities",
)

# Maps each declared type to the source types that can be losslessly upcast to it.
_UPCASTABLE_TYPES = {
    "bigint": ("int", "smallint", "tinyint"),
    "int": ("smallint", "tinyint"),
    "double": ("float",),
    "timestamp": ("timestamp_ntz",),
}


class SchemaError(ValueError):
    """Raised when a source table does not match its declared schema."""


def column_types(table: str) -> dict[str, str]:
    """Return the table's column names mapped to their type names, in schema order."""
    return dict(column.split() for column in SCHEMAS[table].split(","))


def validate_schema(table: str, actual_schema: StructType) -> None:
    """Raise a :class:`SchemaError` listing any missing columns and type mismatches. Extra columns are allowed."""
    actual_types = {
        field.name.lower(): field.dataType.simpleString() for field in actual_schema
    }
    errors = []
    for column, expected_type in column_types(table).items():
        if column not in actual_types:
            errors.append(f"{table}.{column} is missing")
        elif actual_types[column] not in (
            expected_type,
            *_UPCASTABLE_TYPES.get(expected_type, ()),
        ):
            errors.append(
                f"{table}.{column} is {actual_types[column]}, expected {expected_type}"
            )
    if errors:
        raise SchemaError("; ".join(errors))
