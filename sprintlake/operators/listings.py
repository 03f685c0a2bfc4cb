"""Search, pagination and lookups by id.

Filters are optional and combined with AND; ``None`` and the empty string disable a filter.
Search terms match as literal substrings. Each result has its ``position``, its ``page`` and its list's ``total``.
A search returns all pages unless ``page`` is given; early pages use a top-k selection to avoid a full sort.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, desc, lit, lower, when

from sprintlake.operators.joins import with_lookups
from sprintlake.operators.ordering import (
    Order,
    number_rows,
    top_rows,
    top_rows_per_group,
)
from sprintlake.operators.rollups import product_story_counts, project_task_progress

# Columns exposed in listings; long text fields and internal timestamps are excluded.
PUBLIC_COLUMNS = {
    "bugs": "id title severity priority status product_id project_id assigned_to resolution created_at",
    "tasks": "id name project_id assigned_to status priority estimate consumed start_date deadline"
    " finished_date created_at",
    "projects": "id name code description start_date end_date status pm_id progress product_id created_at",
    "products": "id name code description status created_at",
    "stories": "id title status priority estimate product_id assigned_to created_at",
    "users": "id account realname role email phone department_id avatar_color created_at",
}
MAX_PAGE_SIZE = {
    "bugs": 500,
    "tasks": 200,
    "projects": 100,
    "products": 100,
    "stories": 100,
    "users": 100,
}


def select_public_columns(rows: DataFrame, table: str) -> DataFrame:
    """Select the columns of ``table`` that are exposed in listings."""
    return rows.select(PUBLIC_COLUMNS[table].split())


def filter_by_values(rows: DataFrame, **filters: object) -> DataFrame:
    """Apply an equality filter for each given column, skipping ``None`` and empty string values."""
    for column, value in filters.items():
        if value not in (None, ""):
            rows = rows.filter(col(column) == value)
    return rows


def _filter_by_search(rows: DataFrame, search: str | None, *columns: str) -> DataFrame:
    if not search:
        return rows
    return rows.filter(
        reduce(or_, (lower(column).contains(lower(lit(search))) for column in columns))
    )


def _validate_pagination(table: str, page: int | None, page_size: int) -> None:
    if page is not None and page < 1:
        raise ValueError(f"pages are numbered from 1, not {page}")
    if not 1 <= page_size <= MAX_PAGE_SIZE[table]:
        raise ValueError(
            f"a page of {table} holds 1 to {MAX_PAGE_SIZE[table]} rows, not {page_size}"
        )


def _select_pages(
    matches: DataFrame,
    table: str,
    order: Order,
    page: int | None,
    page_size: int,
    group_by: str | None = None,
) -> DataFrame:
    """Return one page, or all pages if ``page`` is ``None``, paginating each ``group_by`` group separately if set."""
    _validate_pagination(table, page, page_size)
    rows = select_public_columns(matches, table)
    if page is None:
        numbered = number_rows(
            rows, order, [group_by] if group_by else []
        ).withColumnRenamed("list_length", "total")
    elif group_by is None:
        numbered = paginate(rows, table, order, page, page_size)
    else:
        totals = rows.groupBy(col(group_by).alias("list")).agg(
            count("*").alias("total")
        )
        top_k = top_rows_per_group(rows, group_by, order, page * page_size)
        page_rows = top_k.filter(col("position") > (page - 1) * page_size)
        numbered = page_rows.join(totals, col(group_by).eqNullSafe(col("list")))
    pagination_exprs = (
        "CAST(position AS BIGINT)",
        f"(position - 1) DIV {page_size:d} + 1 AS page",
        "total",
    )
    return numbered.selectExpr(*rows.columns, *pagination_exprs)


def _move_pagination_columns_last(rows: DataFrame) -> DataFrame:
    return rows.selectExpr(
        "* EXCEPT (position, page, total)", "position", "page", "total"
    )


def _with_display_names(
    rows: DataFrame, lookups: Mapping[str, DataFrame], required: Sequence[str] = ()
) -> DataFrame:
    """Resolve foreign keys to display names: empty if unmatched, null if an optional key is unset (null or 0).

    ``lookups`` maps each foreign key column to a DataFrame of ``id`` and the name column to add.
    """
    enriched = with_lookups(
        rows,
        {key: lookup.withColumnRenamed("id", key) for key, lookup in lookups.items()},
    )
    for key, lookup in lookups.items():
        name_col = lookup.columns[1]
        display_name = coalesce(name_col, lit(""))
        enriched = enriched.withColumn(
            name_col,
            display_name if key in required else when(col(key) != 0, display_name),
        )
    return enriched


def bug_listing(bugs: DataFrame, users: DataFrame, products: DataFrame) -> DataFrame:
    """Add ``assignee_name`` and ``product_name`` to ``bugs``."""
    name_lookups = {
        "assigned_to": users.selectExpr("id", "realname AS assignee_name"),
        "product_id": products.selectExpr("id", "name AS product_name"),
    }
    return _with_display_names(bugs, name_lookups)


def task_listing(tasks: DataFrame, projects: DataFrame, users: DataFrame) -> DataFrame:
    """Add ``project_name`` and ``assignee_name`` to ``tasks``."""
    name_lookups = {
        "project_id": projects.selectExpr("id", "name AS project_name"),
        "assigned_to": users.selectExpr("id", "realname AS assignee_name"),
    }
    return _with_display_names(tasks, name_lookups, required=["project_id"])


def user_directory(users: DataFrame, departments: DataFrame) -> DataFrame:
    """Add ``department_name`` to ``users``."""
    return _with_display_names(
        users,
        {"department_id": departments.selectExpr("id", "name AS department_name")},
    )


def priority_order() -> Order:
    """Return the task and story sort order. Task priorities are strings, so they sort urgent, medium, low, high."""
    return [desc("priority"), desc("id")]


def search_bugs(
    bugs: DataFrame,
    users: DataFrame,
    products: DataFrame,
    *,
    search: str | None = None,
    status: str | None = None,
    severity: str | None = None,
    product_id: int | None = None,
    project_id: int | None = None,
    assigned_to: int | None = None,
    order: Order | None = None,
    page: int | None = None,
    page_size: int = 20,
) -> DataFrame:
    """Search bugs by title (case-insensitive). The default order is severity string and id, descending."""
    matches = filter_by_values(
        bugs,
        status=status,
        severity=severity,
        product_id=product_id,
        project_id=project_id,
        assigned_to=assigned_to,
    )
    order = order or [desc("severity"), desc("id")]
    pages = _select_pages(
        _filter_by_search(matches, search, "title"), "bugs", order, page, page_size
    )
    return _move_pagination_columns_last(bug_listing(pages, users, products))


def search_tasks(
    tasks: DataFrame,
    projects: DataFrame,
    users: DataFrame,
    *,
    search: str | None = None,
    project_id: int | None = None,
    status: str | None = None,
    assigned_to: int | None = None,
    order: Order | None = None,
    page: int | None = None,
    page_size: int = 50,
) -> DataFrame:
    """Search tasks by name, paginated per project. Unlike the other searches, this one is case-sensitive."""
    matches = filter_by_values(
        tasks, project_id=project_id, status=status, assigned_to=assigned_to
    )
    if search:
        matches = matches.filter(col("name").contains(search))
    pages = _select_pages(
        matches,
        "tasks",
        order or priority_order(),
        page,
        page_size,
        None if project_id else "project_id",
    )
    return _move_pagination_columns_last(task_listing(pages, projects, users))


def search_projects(
    projects: DataFrame,
    tasks: DataFrame,
    *,
    search: str | None = None,
    status: str | None = None,
    page: int | None = None,
    page_size: int = 20,
) -> DataFrame:
    """Search projects by name (case-insensitive), newest first, with progress computed from their tasks."""
    matches = _filter_by_search(
        filter_by_values(projects, status=status), search, "name"
    )
    return _move_pagination_columns_last(
        project_task_progress(
            _select_pages(matches, "projects", [desc("id")], page, page_size), tasks
        )
    )


def search_products(
    products: DataFrame,
    stories: DataFrame,
    *,
    search: str | None = None,
    status: str | None = None,
    page: int | None = None,
    page_size: int = 20,
) -> DataFrame:
    """Search products by name or code (case-insensitive), newest first, with story counts."""
    matches = _filter_by_search(
        filter_by_values(products, status=status), search, "name", "code"
    )
    return _move_pagination_columns_last(
        product_story_counts(
            _select_pages(matches, "products", [desc("id")], page, page_size), stories
        )
    )


def search_stories(
    stories: DataFrame,
    *,
    product_id: int | None = None,
    status: str | None = None,
    page: int | None = None,
    page_size: int = 20,
) -> DataFrame:
    """List stories, paginated per product and sorted by numeric priority and id, descending."""
    matches = filter_by_values(stories, product_id=product_id, status=status)
    return _select_pages(
        matches,
        "stories",
        priority_order(),
        page,
        page_size,
        None if product_id else "product_id",
    )


def search_users(
    users: DataFrame,
    departments: DataFrame,
    *,
    search: str | None = None,
    role: str | None = None,
    department_id: int | None = None,
    page: int | None = None,
    page_size: int = 50,
) -> DataFrame:
    """Search users by name or account (case-insensitive), oldest first, with their department name."""
    matches = _filter_by_search(
        filter_by_values(users, role=role, department_id=department_id),
        search,
        "realname",
        "account",
    )
    return _move_pagination_columns_last(
        user_directory(
            _select_pages(matches, "users", ["id"], page, page_size), departments
        )
    )


def paginate(
    matches: DataFrame, table: str, order: Order, page: int, page_size: int
) -> DataFrame:
    """Return one page of ``matches`` from ``table``, with each row's ``position`` and the ``total`` match count.

    Early pages use a top-k selection to avoid a full sort.
    """
    _validate_pagination(table, page, page_size)
    rows = select_public_columns(matches, table)
    page_rows = top_rows(rows, order, page * page_size).filter(
        col("position") > (page - 1) * page_size
    )
    return page_rows.withColumns(
        {
            "position": col("position").cast("bigint"),
            "total": rows.groupBy().count().scalar(),
        }
    )


def lookup_by_id(rows: DataFrame, table: str, ids: DataFrame) -> DataFrame:
    """Return the public columns of the ``table`` rows whose id is in the single-column DataFrame ``ids``.

    Ids are deduplicated before the join; null and unmatched ids produce no rows.
    """
    return select_public_columns(rows, table).join(
        ids.toDF("id").distinct(), "id", "left_semi"
    )


def ordered_departments(departments: DataFrame) -> DataFrame:
    """Return a flat list of departments with their ``position`` in display order."""
    return number_rows(departments, ["sort", "id"]).drop("list_length")
