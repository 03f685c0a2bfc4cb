"""Job that refreshes the team dashboard."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from sprintlake.operators import dashboard, distributions, members, trends
from sprintlake.sources.store import Store
from sprintlake.sources.tables import Tables, read_source


def refresh_dashboard(
    spark: SparkSession, source: str | Tables, store: str, as_of: datetime
) -> DataFrame:
    """Overwrite all panels atomically, so viewers never see a mix of runs, and return the dashboard totals."""
    projects, tasks, bugs, stories, users, activities = read_source(
        spark, source, "projects", "tasks", "bugs", "stories", "users", "activities"
    )
    with Store(spark, store).commit() as draft:
        draft.notes["dashboard_as_of"] = as_of.isoformat()
        draft.replace_all(
            {
                "dashboard_totals": dashboard.dashboard_totals(
                    projects, tasks, bugs, stories, users
                ),
                "tasks_by_user": members.tasks_by_user(users, tasks),
                "open_work_by_user": members.open_work_by_user(users, tasks, bugs),
                "open_bug_severity": distributions.open_bug_severity(bugs),
                "open_project_progress": dashboard.open_project_progress(
                    projects, tasks
                ),
                "daily_throughput": trends.daily_throughput(tasks, bugs, as_of),
                "recent_activity": dashboard.recent_activity(activities),
            }
        )
    return draft.read("dashboard_totals")
