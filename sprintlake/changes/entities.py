"""Supported operations and constraints for each entity type."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from sprintlake.sources.schemas import column_types

OPERATIONS = ("create", "update", "delete")


@dataclass(frozen=True)
class EntitySpec:
    """Change request rules for one table. Body fields that are not listed for an operation are ignored."""

    name: str
    table: str
    # Non-nullable columns: a create must supply them and an update must not set them to null.
    required: tuple[str, ...]
    on_create: tuple[str, ...]
    # Default values for columns that are missing or null in the body of a create.
    defaults: Mapping[str, object]
    on_update: tuple[str, ...] = ()
    deletable: bool = False
    # Column with a unique constraint, if any.
    unique: str | None = None
    # Request column that holds the id of the row to update or delete.
    target: str = "item_id"
    # Columns that a create copies from the request column of the same name instead of from the body.
    from_request: tuple[str, ...] = ()
    # Status timestamps, as column -> status. Each column records when an update first set that status.
    stamps: Mapping[str, str] = field(default_factory=dict)

    @property
    def types(self) -> dict[str, str]:
        return column_types(self.table)

    def supports(self, operation: str) -> bool:
        return {
            "create": True,
            "update": bool(self.on_update),
            "delete": self.deletable,
        }[operation]

    def body_fields(self, operation: str) -> tuple[str, ...]:
        return {"create": self.on_create, "update": self.on_update, "delete": ()}[
            operation
        ]


TASK = EntitySpec(
    "task",
    "tasks",
    required=("name", "project_id"),
    on_create=(
        "name",
        "description",
        "assigned_to",
        "priority",
        "estimate",
        "deadline",
    ),
    defaults={"status": "todo", "priority": "medium", "estimate": 0.0, "consumed": 0.0},
    on_update=("name", "description", "assigned_to", "status", "priority", "consumed"),
    deletable=True,
    from_request=("project_id",),
    stamps={"finished_date": "done"},
)
_BUG_FIELDS = (
    "title",
    "description",
    "steps",
    "product_id",
    "project_id",
    "severity",
    "priority",
    "assigned_to",
)
BUG = EntitySpec(
    "bug",
    "bugs",
    required=("title",),
    on_create=_BUG_FIELDS,
    defaults={"severity": "normal", "priority": 3, "status": "active"},
    on_update=(*_BUG_FIELDS, "status", "resolved_build", "resolution"),
    deletable=True,
    stamps={"resolved_at": "resolved", "closed_at": "closed"},
)
_STORY_FIELDS = (
    "title",
    "description",
    "product_id",
    "priority",
    "estimate",
    "assigned_to",
)
STORY = EntitySpec(
    "story",
    "stories",
    required=("title", "product_id"),
    on_create=_STORY_FIELDS,
    defaults={"status": "draft", "priority": 3, "estimate": 0.0},
    on_update=(*_STORY_FIELDS, "status"),
)
_PROJECT_FIELDS = (
    "name",
    "description",
    "start_date",
    "end_date",
    "pm_id",
    "product_id",
)
PROJECT = EntitySpec(
    "project",
    "projects",
    required=("code", "name"),
    on_create=("code", *_PROJECT_FIELDS),
    defaults={"status": "waiting", "progress": 0.0},
    on_update=(*_PROJECT_FIELDS, "status", "progress"),
    unique="code",
    target="project_id",
)
PRODUCT = EntitySpec(
    "product",
    "products",
    required=("code", "name"),
    on_create=("code", "name", "description"),
    defaults={"status": "active"},
    unique="code",
)
USER = EntitySpec(
    "user",
    "users",
    required=("account", "realname"),
    on_create=("account", "realname", "role", "email", "phone", "department_id"),
    defaults={"role": "dev", "department_id": 0, "avatar_color": "#6366f1"},
    unique="account",
)
DEPARTMENT = EntitySpec(
    "department",
    "departments",
    required=("name",),
    on_create=("name", "parent_id"),
    defaults={"sort": 0},
    unique="name",
)
ENTITIES = {
    entity.name: entity
    for entity in (TASK, BUG, STORY, PROJECT, PRODUCT, USER, DEPARTMENT)
}

Action = tuple[EntitySpec, str]


def supported_actions(
    entities: Iterable[str] = ENTITIES, operations: Iterable[str] = OPERATIONS
) -> list[Action]:
    """Return the supported ``(entity, operation)`` pairs among the given entities and operations."""
    entities, operations = list(entities), list(operations)
    unknown = sorted(
        (set(entities) - set(ENTITIES)) | (set(operations) - set(OPERATIONS))
    )
    if unknown:
        raise ValueError(f"unknown entities or operations: {', '.join(unknown)}")
    actions = [
        (ENTITIES[name], op)
        for name in entities
        for op in operations
        if ENTITIES[name].supports(op)
    ]
    if not actions:
        raise ValueError(
            f"none of {', '.join(entities)} supports {' or '.join(operations)}"
        )
    return actions
