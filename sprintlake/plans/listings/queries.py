"""Tracker listing and search queries. Extra keyword arguments to a search are forwarded as filters."""

from pyspark.sql import DataFrame, SparkSession

from sprintlake.operators import listings, rollups
from sprintlake.sources.tables import read_table, read_tables


def _listed(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return listings.select_public_columns(read_table(spark, folder, table), table)


def search_bugs(
    spark: SparkSession,
    folder: str,
    search: str = "api",
    status: str = "active",
    **filters
) -> DataFrame:
    """Search bugs by title and return all result pages, with assignee and product names."""
    tables = read_tables(spark, folder, "bugs", "users", "products")
    return listings.search_bugs(*tables, search=search, status=status, **filters)


def search_tasks(
    spark: SparkSession,
    folder: str,
    search: str = "API",
    status: str = "done",
    **filters
) -> DataFrame:
    """Search tasks by name and return all result pages for each project."""
    tables = read_tables(spark, folder, "tasks", "projects", "users")
    return listings.search_tasks(*tables, search=search, status=status, **filters)


def search_projects(
    spark: SparkSession,
    folder: str,
    search: str = "core",
    status: str = "doing",
    **filters
) -> DataFrame:
    """Search projects by name and return all result pages, with progress computed from their tasks."""
    tables = read_tables(spark, folder, "projects", "tasks")
    return listings.search_projects(*tables, search=search, status=status, **filters)


def search_products(
    spark: SparkSession,
    folder: str,
    search: str = "core",
    status: str = "active",
    **filters
) -> DataFrame:
    """Search products by name or code and return all result pages, with story counts."""
    tables = read_tables(spark, folder, "products", "stories")
    return listings.search_products(*tables, search=search, status=status, **filters)


def search_stories(
    spark: SparkSession, folder: str, status: str = "active", **filters
) -> DataFrame:
    """Return all pages of matching stories for each product, in backlog order."""
    return listings.search_stories(
        read_table(spark, folder, "stories"), status=status, **filters
    )


def search_users(
    spark: SparkSession, folder: str, search: str = "an", role: str = "dev", **filters
) -> DataFrame:
    """Search users by name or account and return all result pages, with department names."""
    tables = read_tables(spark, folder, "users", "departments")
    return listings.search_users(*tables, search=search, role=role, **filters)


def paginate_tasks(
    spark: SparkSession,
    folder: str,
    page: int = 2,
    page_size: int = 50,
    status: str = "todo",
    **filters
) -> DataFrame:
    """Return one page of tasks across all projects, with the total match count."""
    filtered_tasks = listings.filter_by_values(
        read_table(spark, folder, "tasks"), status=status, **filters
    )
    return listings.paginate(
        filtered_tasks, "tasks", listings.priority_order(), page, page_size
    ).drop("start_date", "deadline", "finished_date", "created_at")


def lookup_by_id(spark: SparkSession, folder: str) -> DataFrame:
    """Return the bugs referenced by any change request, before the changes are applied."""
    bugs, requests = read_tables(spark, folder, "bugs", "change_requests")
    return listings.lookup_by_id(
        bugs,
        "bugs",
        listings.filter_by_values(requests, entity="bug").select("item_id"),
    )


def ordered_departments(spark: SparkSession, folder: str) -> DataFrame:
    """Return the departments in display order."""
    return listings.ordered_departments(read_table(spark, folder, "departments"))


def bug_listing(spark: SparkSession, folder: str) -> DataFrame:
    """Return the public columns of every bug, with assignee and product names."""
    return listings.bug_listing(
        _listed(spark, folder, "bugs"), *read_tables(spark, folder, "users", "products")
    )


def user_directory(spark: SparkSession, folder: str) -> DataFrame:
    """Return the public columns of every user, with the department name."""
    return listings.user_directory(
        _listed(spark, folder, "users"), read_table(spark, folder, "departments")
    )


def product_story_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return every product with its story count."""
    return rollups.product_story_counts(
        _listed(spark, folder, "products"), read_table(spark, folder, "stories")
    )


def project_task_progress(spark: SparkSession, folder: str) -> DataFrame:
    """Return every project with progress computed from its tasks."""
    return rollups.project_task_progress(
        _listed(spark, folder, "projects"), read_table(spark, folder, "tasks")
    )
