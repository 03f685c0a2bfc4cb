import pytest

from sprintlake.functions.severity import severity_code
from sprintlake.operators import listings
from sprintlake.plans.listings import queries
from sprintlake.sources.tables import read_table
from tests.support import to_sorted_tuples

SEARCHES = {
    "bugs": (
        queries.search_bugs,
        ("status", "severity", "product_id", "project_id", "assigned_to"),
    ),
    "tasks": (queries.search_tasks, ("status", "project_id", "assigned_to")),
    "projects": (queries.search_projects, ("status",)),
    "products": (queries.search_products, ("status",)),
    "stories": (queries.search_stories, ("status", "product_id")),
    "users": (queries.search_users, ("role", "department_id")),
}


def ids(df) -> list[int]:
    return [row_id for row_id, in to_sorted_tuples(df, "id")]


@pytest.mark.parametrize("table", SEARCHES)
def test_filters_are_optional_and_combined_with_and(spark, awkward, awkward_dir, table):
    search, columns = SEARCHES[table]
    search_kwargs = {} if table == "stories" else {"search": ""}
    unfiltered_df = search(
        spark, awkward_dir, **search_kwargs, **dict.fromkeys(columns)
    )
    assert ids(unfiltered_df) == sorted(row["id"] for row in awkward[table])

    sample_row = next(
        row for row in awkward[table] if all(row[column] for column in columns)
    )
    filters = {column: sample_row[column] for column in columns}
    expected = sorted(
        row["id"] for row in awkward[table] if filters.items() <= row.items()
    )
    assert ids(search(spark, awkward_dir, **search_kwargs, **filters)) == expected


def test_zero_is_a_valid_filter_value(spark, awkward, awkward_dir):
    expected = sorted(bug["id"] for bug in awkward["bugs"] if bug["product_id"] == 0)
    assert (
        expected
        and ids(queries.search_bugs(spark, awkward_dir, None, None, product_id=0))
        == expected
    )


@pytest.mark.parametrize("text", ["%", "_", "\\", "FATAL", "ａｐｉ"])
def test_search_text_is_literal_and_case_insensitive(spark, awkward, awkward_dir, text):
    expected = sorted(
        bug["id"] for bug in awkward["bugs"] if text.lower() in bug["title"].lower()
    )
    assert ids(queries.search_bugs(spark, awkward_dir, text, status=None)) == expected


def test_bugs_can_be_sorted_by_severity(spark, awkward_dir):
    order = [severity_code("severity", "normal"), "id"]
    sorted_df = queries.search_bugs(spark, awkward_dir, None, None, order=order)
    codes = [
        code for _, code in to_sorted_tuples(sorted_df.select("position", order[0]))
    ]
    assert codes == sorted(codes) and set(codes) == {1, 2, 3, 4, 5}


def test_pages_are_disjoint_and_cover_all_matches(spark, awkward, awkward_dir):
    expected_ids = sorted(
        task["id"] for task in awkward["tasks"] if task["status"] == "todo"
    )
    pages = [
        to_sorted_tuples(
            queries.paginate_tasks(spark, awkward_dir, page, 90), "position", "id"
        )
        for page in range(1, 6)
    ]
    rows = [row for page in pages for row in page]
    assert [position for position, _ in rows] == list(range(1, len(expected_ids) + 1))
    assert sorted(row_id for _, row_id in rows) == expected_ids and pages[-1] == []


@pytest.mark.parametrize("page, page_size", [(0, 50), (1, 0), (1, 201)])
def test_rejects_invalid_pagination_arguments(spark, awkward_dir, page, page_size):
    with pytest.raises(ValueError):
        queries.paginate_tasks(spark, awkward_dir, page, page_size)


@pytest.mark.parametrize("table", ["bugs", "projects", "products"])
def test_lookup_returns_each_existing_id_once(spark, awkward, awkward_dir, table):
    existing_id = awkward[table][3]["id"]
    ids_df = spark.createDataFrame(
        [(existing_id,), (existing_id,), (None,), (999_999,)], "wanted bigint"
    )
    result_df = listings.lookup_by_id(
        read_table(spark, awkward_dir, table), table, ids_df
    )
    assert ids(result_df) == [existing_id] and not {"steps", "updated_at"} & set(
        result_df.columns
    )
