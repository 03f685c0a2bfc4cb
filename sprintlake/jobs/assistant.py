"""Jobs that build a prompt for every bug and project and generate advice with an LLM."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from sprintlake.operators.assistant import (
    ModelFactory,
    analysis_prompts,
    answer_prompts,
)
from sprintlake.operators.joins import with_lookups
from sprintlake.sources.store import Store
from sprintlake.sources.tables import Tables, read_source

PROMPTS = "analysis_prompts"
REPLIES = "model_replies"
ADVICE = "advice"


def write_prompts(spark: SparkSession, source: str | Tables, store: str) -> DataFrame:
    """Overwrite the ``PROMPTS`` table and return it."""
    with Store(spark, store).commit() as txn:
        txn.replace(
            PROMPTS,
            analysis_prompts(
                *read_source(spark, source, "bugs", "products", "projects", "tasks")
            ),
        )
    return txn.read(PROMPTS)


def generate_advice(
    spark: SparkSession,
    source: str | Tables,
    store: str,
    connect: ModelFactory,
    concurrency: int = 8,
) -> DataFrame:
    """Overwrite the ``ADVICE`` table with replies from a user-supplied LLM, one row per bug and project.

    Replies are cached by prompt, so later runs only call the model for items whose facts changed or whose call failed.
    """
    prompts = write_prompts(spark, source, store)
    output_store = Store(spark, store)
    with output_store.commit() as txn:
        run_id = str(txn.version + 1)
        cached_replies = (
            txn.read(REPLIES).filter(col("advice").isNotNull())
            if txn.has(REPLIES)
            else None
        )
        uncached_prompts = (
            prompts
            if cached_replies is None
            else prompts.select("prompt")
            .distinct()
            .join(cached_replies, "prompt", "anti")
        )
        txn.put(REPLIES, answer_prompts(uncached_prompts, connect, concurrency), run_id)
    with output_store.commit() as txn:
        new_replies = txn.read(REPLIES, [run_id])
        replies = (
            new_replies if cached_replies is None else cached_replies.union(new_replies)
        )
        txn.replace(
            ADVICE, with_lookups(prompts, {"prompt": replies}).drop("facts", "prompt")
        )
    return txn.read(ADVICE)
