"""Synthetic project tracker dataset that covers data quality edge cases.

The data is skewed: one project, user, product, task and bug each account for about a third of the rows that can
reference them. It includes negative, zero and 64-bit IDs, orphaned foreign keys, and nulls in every nullable column.
Messages and change requests are duplicated, out of order, incorrectly typed and truncated.
"""

import json
import random
from datetime import date, datetime, timedelta

from sprintlake import vocabulary
from sprintlake.changes.entities import ENTITIES
from sprintlake.plans import SNAPSHOT_TIME
from sprintlake.sources.schemas import column_types

WORDS = (
    *(
        "API",
        "api",
        "Core",
        "an",
        "崩溃",
        "超时",
        "1500",
        "乱码",
        "颜色",
        "ABNORMAL",
        "Fatal",
        "error",
        "WARN",
    ),
    *("", " ", "%", "_", '"', "\\", "\n", "\r\n", "\t", "😀", "é", "ＡＰＩ", "￮"),
)
NONSTANDARD_CODES = ("", "Done", "done ", "1", "2", "4", "严重")
CODES = {
    ("users", "role"): ("dev", "dev", *vocabulary.ROLES),
    ("products", "status"): ("active", "active", "closed"),
    ("projects", "status"): ("doing", "doing", *vocabulary.PROJECT_STATUSES),
    ("stories", "status"): ("active", "active", *vocabulary.STORY_STATUSES),
    ("tasks", "status"): ("todo", "todo", "done", "done", *vocabulary.TASK_STATUSES),
    ("tasks", "priority"): vocabulary.TASK_PRIORITIES,
    ("bugs", "status"): vocabulary.BUG_STATUSES,
    ("bugs", "severity"): ("critical", "major", "3", *vocabulary.SEVERITIES),
    ("activities", "action"): ("built", "edited"),
}
FOREIGN_KEYS = {
    "parent_id": "departments",
    "department_id": "departments",
    "product_id": "products",
    "project_id": "projects",
    "story_id": "stories",
    **dict.fromkeys(("assigned_to", "created_by", "pm_id", "user_id"), "users"),
}
TABLE_SIZES = dict(
    departments=25,
    users=60,
    products=30,
    projects=40,
    stories=150,
    tasks=700,
    bugs=400,
    activities=250,
)
NON_NULLABLE_COLUMNS = {
    *(
        "id",
        "name",
        "title",
        "code",
        "account",
        "realname",
        "role",
        "action",
        "tasks.project_id",
        "stories.product_id",
    ),
    *(
        "topic",
        "partition_no",
        "offset_no",
        "sent_at",
        "seq",
        "entity",
        "op",
        "changed_at",
        "change_requests.user_id",
    ),
    *("score_id", "card", "dimension", "scored_at", "deal_id", "conv_id"),
}
MALFORMED_JSON = (
    None,
    "",
    "null",
    "[]",
    "7",
    "ping",
    '[{"id": 1}]',
    '{"id": 1} trailing',
    "{'id': 1}",
)
DIMENSIONS = {
    "innovation": "tech_complexity rd_activity quality_level efficiency team_capability achievement_value Efficiency",
    "transfer": "tech_maturity market_demand innovation_level team_capability resource_support",
    "path": "technology_transfer cooperative_development spin_off licensing other",
}


def is_nullable(table: str, column: str) -> bool:
    return not {column, f"{table}.{column}"} & NON_NULLABLE_COLUMNS


def nullify_optional_columns(tables: dict[str, list[dict]]) -> dict[str, list[dict]]:
    """Return the rows with every nullable column omitted, so that it loads as null."""
    return {
        table: [
            {
                column: value
                for column, value in row.items()
                if not is_nullable(table, column)
            }
            for row in rows
        ]
        for table, rows in tables.items()
    }


class EdgeCaseTracker:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        id_pool = [*range(-20, 900), *range(2**40, 2**40 + 300)]
        id_pool.remove(0)
        self.ids = {
            table: [*self.random.sample(id_pool, size - 1), 0]
            for table, size in TABLE_SIZES.items()
        }

    def tables(self) -> dict[str, list[dict]]:
        entities = {
            table: [self.row(table, row_id) for row_id in ids]
            for table, ids in self.ids.items()
        }
        return entities | {
            "topic_records": self.redelivered(self.records()),
            "change_requests": self.redelivered(
                [self.request(seq) for seq in range(-5, 2700, 3)]
            ),
            "dimension_scores": self.marks(),
            "deals": [self.deal(deal_id) for deal_id in range(300)],
            "conversations": self.redelivered([self.turn() for _ in range(150)]),
        }

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability

    def link(self, table: str) -> int:
        if self.chance(1 / 3):
            return self.ids[table][0]
        return 999_999 if self.chance(0.05) else self.random.choice(self.ids[table])

    def text(self) -> str:
        return "".join(self.random.choices(WORDS, k=self.random.choice((0, 2, 5, 9))))

    def time(self) -> datetime:
        """Return a random timestamp, often within a microsecond of a day boundary or the snapshot time."""
        hours = self.random.choice(
            (self.random.randint(-4, 20) * 12, self.random.randint(0, 1500))
        )
        return SNAPSHOT_TIME - timedelta(
            hours=hours, microseconds=self.random.choice((0, 0, 1, -1))
        )

    def value(self, table: str, column: str, dtype: str) -> object:
        if is_nullable(table, column) and self.chance(0.12):
            return None
        if column in FOREIGN_KEYS:
            return self.link(FOREIGN_KEYS[column])
        if (table, column) in CODES:
            return self.random.choice(
                NONSTANDARD_CODES if self.chance(0.15) else CODES[table, column]
            )
        return {
            "string": self.text,
            "int": lambda: self.random.choice((-1, 0, 2, 3, 10)),
            "bigint": lambda: self.random.randint(0, 9),
            "double": lambda: self.random.choice(
                (-1.0, 0.0, 0.25, 0.5, 1.5, 4.5, 7.0, 16.0, 999.0)
            ),
            "date": lambda: self.time().date(),
            "timestamp": self.time,
        }[dtype]()

    def row(self, table: str, row_id: int) -> dict:
        row = {
            column: self.value(table, column, dtype)
            for column, dtype in column_types(table).items()
        }
        unique_column = {
            "users": "account",
            "products": "code",
            "projects": "code",
            "departments": "name",
        }.get(table)
        return (
            row
            | {"id": row_id}
            | ({unique_column: f"key{row_id}"} if unique_column else {})
        )

    def as_json(self, fields: dict) -> str | None:
        if self.chance(0.05):
            return self.random.choice(MALFORMED_JSON)
        invalid = (
            "n/a",
            2,
            2.5,
            True,
            [1],
            {"id": 5, "status": "done"},
            None,
            "2025-02-30",
            "2025-1-5",
        )
        fields = {
            name: self.random.choice(invalid) if self.chance(0.04) else value
            for name, value in fields.items()
        }
        payload = json.dumps(fields, default=str, ensure_ascii=self.chance(0.5))
        return payload[: len(payload) // 2] if self.chance(0.03) else payload

    def records(self) -> list[dict]:
        records = []
        for offset in range(900):
            topic = self.random.choice(
                ("tasks", "tasks", "bugs", "bugs", "projects", "Tasks")
            )
            row = self.row(topic.lower(), self.link(topic.lower()))
            delay = self.random.choice((600, 601, 90_000)) if self.chance(0.1) else 0
            records.append(
                {
                    "topic": topic,
                    "partition_no": self.random.randint(0, 1),
                    "offset_no": offset * 1_000_003,
                    "msg_key": None if self.chance(0.1) else str(row["id"]),
                    "msg_value": self.as_json(
                        {
                            name: value
                            for name, value in row.items()
                            if self.chance(0.95)
                        }
                    ),
                    "sent_at": datetime(2025, 6, 28, 23)
                    + timedelta(seconds=offset // 3 * 30 - delay),
                }
            )
        return records

    def request(self, seq: int) -> dict:
        entity = self.random.choice(("task", "task", "task", "bug", "bug", *ENTITIES))
        op = self.random.choices(
            ("create", "update", "delete", "archive"), (30, 64, 4, 2)
        )[0]
        table = ENTITIES[entity].table
        row = self.row(
            table,
            self.random.choice((self.link(table), self.random.randint(1000, 1012))),
        )
        body = {
            name: value
            for name, value in row.items()
            if self.chance(0.9 if op == "create" else 0.25)
        }
        # The hot task key is deleted mid-stream; the hot bug key is never deleted, so it keeps receiving updates.
        item_id = (
            self.random.choice(self.ids[table][1:])
            if (entity, op) == ("bug", "delete")
            else self.link(table)
        )
        return {
            "seq": seq,
            "entity": "Task" if self.chance(0.01) else entity,
            "op": op,
            "item_id": None if self.chance(0.05) else item_id,
            "project_id": None if self.chance(0.1) else self.link("projects"),
            "user_id": self.link("users"),
            "changed_at": self.time(),
            "body": (
                self.random.choice((None, '{"assigned_to": "n/a"}'))
                if op == "delete"
                else self.as_json(body)
            ),
        }

    def marks(self) -> list[dict]:
        scores = []
        for _ in range(260):
            card = self.random.choice(list(DIMENSIONS))
            project_id = None if self.chance(0.1) else self.link("projects")
            assessment = {
                "project_id": project_id,
                "card": card,
                "scored_at": self.time(),
            }
            for dimension in DIMENSIONS[card].split() * self.random.randint(1, 2):
                score = self.random.choice(
                    (
                        None,
                        -1.0,
                        850.0,
                        75.0,
                        *(self.random.randint(1000, 2000) / 20,) * 9,
                    )
                )
                scores.append(assessment | {"dimension": dimension, "score": score})
        self.random.shuffle(scores)
        return [row | {"score_id": score_id} for score_id, row in enumerate(scores)]

    def deal(self, deal_id: int) -> dict:
        deal = {
            "product_id": self.link("products"),
            "sold_on": date(2025, 6, 30) - timedelta(days=self.random.randint(-2, 12)),
            "quantity": self.random.choice((0.0, 0.5, 1.0, 2.5, 7.0)),
        }
        for column in ("unit_price", "discount", "total_amount"):
            deal[column] = self.random.randint(-9999, 2_999_999) / 100
        return {"deal_id": deal_id} | {
            name: value for name, value in deal.items() if self.chance(0.9)
        }

    def turn(self) -> dict:
        turn = {
            "turn": self.random.randint(0, 6),
            "role": self.random.choice(("user", "system")),
            "text": self.text(),
        }
        return {"conv_id": self.link("products")} | {
            name: value for name, value in turn.items() if self.chance(0.85)
        }

    def redelivered(self, rows: list[dict]) -> list[dict]:
        """Return ``rows`` shuffled, with a few rows duplicated once and one row duplicated many times."""
        rows = (
            rows
            + self.random.sample(rows, len(rows) // 20)
            + [rows[len(rows) // 2]] * (len(rows) // 5)
        )
        self.random.shuffle(rows)
        return rows
