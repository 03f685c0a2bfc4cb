"""Input for the team's language-model assistant, and its answers in bulk."""

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    lit,
    struct,
    to_json,
    xxhash64,
)

from sprintlake.functions.numbers import percent, format_percent
from sprintlake.operators.health import with_risk_assessment
from sprintlake.operators.joins import with_lookups
from sprintlake.operators.ordering import last_rows_per_group
from sprintlake.operators.rollups import project_counts
from sprintlake.operators.rules import with_keyword_severity

# Called once per task; returns the function that turns a prompt into the model's reply.
ModelFactory = Callable[[], Callable[[str], str]]

SYSTEM_PROMPT = "You assist a software delivery team."
MISSING = "N/A"
BUG_REQUEST = "Give a repair priority and two or three concrete pieces of repair advice for this bug."
PROJECT_REQUEST = (
    "Assess the health of this project and give two pieces of improvement advice."
)


def conversation_context(
    conversations: DataFrame, keep: int = 10, system_prompt: str = SYSTEM_PROMPT
) -> DataFrame:
    """Each conversation's last ``keep`` messages, behind a system message that says how long it really is."""
    kept = count("*").over(Window.partitionBy("conv_id"))
    messages = last_rows_per_group(
        conversations, "conv_id", ["turn", "role", "text"], keep
    ).select(
        "conv_id",
        (kept - col("from_end") + 1).cast("int").alias("position"),
        "role",
        col("text").alias("content"),
    )
    context = to_json(struct("conv_id", col("count").alias("messages")))
    openings = conversations.groupBy("conv_id").count()
    return messages.union(
        openings.select(
            "conv_id", lit(0), lit("system"), concat(lit(system_prompt + "\n"), context)
        )
    )


def _format_value(fact: Column) -> Column:
    return coalesce(fact.cast("string"), lit(MISSING))


def _build_prompt(request: str, facts: dict[str, Column], *assessed: str) -> Column:
    """A request, followed by the ``facts`` by caption and then the columns that were ``assessed``."""
    stated = facts | {
        f"Assessed {name.replace('_', ' ')}": col(name) for name in assessed
    }
    lines = [
        concat(lit(f"{caption}: "), _format_value(fact))
        for caption, fact in stated.items()
    ]
    return concat_ws("\n", lit(request), *lines).alias("prompt")


def _build_prompt_rows(
    rows: DataFrame,
    kind: str,
    request: str,
    facts: dict[str, Column],
    predicted: str,
    *grounds: str,
) -> DataFrame:
    return rows.select(
        lit(kind).alias("kind"),
        "id",
        concat_ws(" | ", *map(_format_value, facts.values())).alias("facts"),
        col(predicted).alias("prediction"),
        _build_prompt(request, facts, predicted, *grounds),
    )


def with_filed_severity(bugs: DataFrame) -> DataFrame:
    """``bugs`` with their stored severity as ``filed_severity``, which leaves room for a predicted one."""
    return bugs.withColumnRenamed("severity", "filed_severity")


def with_bug_prompt(scored: DataFrame) -> DataFrame:
    """The answer for each of the :func:`filed_bugs` that a model has scored, and a prompt that quotes it."""
    facts = {"Title": col("title"), "Severity": col("filed_severity")}
    prompt = _build_prompt(BUG_REQUEST, facts, "severity", "confidence")
    return scored.select(
        "id", "method", col("severity").alias("prediction"), "confidence", prompt
    )


def with_project_prompt(scored: DataFrame) -> DataFrame:
    """The answer for each project that a model has scored, and a prompt that quotes it."""
    facts = {
        "Name": col("name"),
        "Tasks done": format_percent(percent("task_done", "task_total")),
        "Bugs resolved": format_percent(percent("bug_resolved", "bug_total")),
    }
    grounds = ("health_score", "risk_factors")
    prompt = _build_prompt(PROJECT_REQUEST, facts, "risk_level", *grounds)
    return scored.select(
        "id", "method", col("risk_level").alias("prediction"), *grounds, prompt
    )


def analysis_prompts(
    bugs: DataFrame, products: DataFrame, projects: DataFrame, tasks: DataFrame
) -> DataFrame:
    """One prompt per bug and per project, stating its facts and its rule-based prediction."""
    guessed = with_keyword_severity(with_filed_severity(bugs))
    guessed = with_lookups(
        guessed,
        {"product_id": products.selectExpr("id AS product_id", "name AS product")},
    )
    bug_facts = {
        "Title": col("title"),
        "Severity": col("filed_severity"),
        "Status": col("status"),
        "Product": col("product"),
    }
    assessed = with_risk_assessment(project_counts(projects, tasks, bugs))
    project_facts = {
        "Name": col("name"),
        "Status": col("status"),
        "Tasks done": format_percent(percent("task_done", "task_total")),
        "Bugs": col("bug_total"),
        "End date": col("end_date"),
    }
    return _build_prompt_rows(
        guessed, "bug", BUG_REQUEST, bug_facts, "severity", "confidence"
    ).union(
        _build_prompt_rows(
            assessed,
            "project",
            PROJECT_REQUEST,
            project_facts,
            "risk_level",
            "health_score",
            "risk_factors",
        )
    )


def answer_prompts(
    prompts: DataFrame, connect: ModelFactory, concurrency: int
) -> DataFrame:
    """Ask a language model each distinct ``prompt`` once, from ``concurrency`` tasks at a time.

    A call that fails gives a null ``advice`` and its ``error``, so that one refusal does not cost the
    answers already paid for. The result calls the model whenever it is evaluated: write it once.
    """

    def answer(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ask = connect()
        for batch in batches:
            replies = [
                (prompt, *_call_model(ask, prompt)) for prompt in batch["prompt"]
            ]
            yield pd.DataFrame(
                replies, columns=["prompt", "advice", "error"], dtype=object
            )

    distinct = (
        prompts.select("prompt").distinct().repartition(concurrency, xxhash64("prompt"))
    )
    return distinct.mapInPandas(answer, "prompt string, advice string, error string")


def _call_model(
    ask: Callable[[str], str], prompt: str
) -> tuple[str | None, str | None]:
    try:
        advice = ask(prompt)
    except Exception as error:
        return None, f"{type(error).__name__}: {error}"
    return (advice, None) if advice else (None, "empty reply")
