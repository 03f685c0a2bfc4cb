"""Known values of the tracker's categorical columns. The tracker does not enforce them, so other values can occur."""

ROLES = ("admin", "pm", "dev", "qa", "po")
PROJECT_STATUSES = ("waiting", "doing", "suspended", "closed", "done")
STORY_STATUSES = ("draft", "active", "developing", "testing", "done", "closed")
TASK_STATUSES = ("todo", "doing", "done", "closed", "paused")
TASK_PRIORITIES = ("urgent", "high", "medium", "low")
BUG_STATUSES = ("active", "resolved", "closed")

OPEN_TASK_STATUSES = ("todo", "doing")
ACTIVE_STORY_STATUSES = ("active", "developing", "testing")

# Canonical severity labels, most severe first, mapped to their aliases in the three naming schemes in use.
SEVERITY_ALIASES = {
    "fatal": ("fatal", "critical", "1"),
    "serious": ("serious", "major", "2"),
    "normal": ("normal", "3"),
    "minor": ("minor", "4"),
    "suggestion": ("suggestion",),
}
SEVERITIES = tuple(SEVERITY_ALIASES)
