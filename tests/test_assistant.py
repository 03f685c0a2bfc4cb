from sprintlake.jobs import assistant
from sprintlake.operators.assistant import conversation_context
from tests.support import frame, to_sorted_tuples, write_tables


def test_long_conversation_is_truncated_to_latest_turns(spark):
    # Synthetic chat turns.
    turns = [
        {"conv_id": 4, "turn": n, "role": "user", "text": f"question {n}"}
        for n in range(5)
    ]
    assert to_sorted_tuples(
        conversation_context(
            frame(spark, "conversations", turns), keep=2, system_prompt="Be brief."
        )
    ) == [
        (4, 0, "system", 'Be brief.\n{"conv_id":4,"messages":5}'),
        (4, 1, "user", "question 3"),
        (4, 2, "user", "question 4"),
    ]


def make_fake_model(name: str, refused: str):
    """Return a fake LLM client factory. Replies are prefixed with ``name``; prompts containing ``refused`` time out."""

    def create_client():
        def complete(prompt: str) -> str:
            if refused in prompt:
                raise TimeoutError("too slow")
            return f"{name}: {prompt.splitlines()[1]}"

        return complete

    return create_client


def test_advice_is_regenerated_only_for_failed_or_changed_rows(spark, tmp_path):
    def run_advice_job(dir_name: str, titles: list[str], model) -> list[tuple]:
        source = write_tables(
            tmp_path / dir_name,
            bugs=[{"id": n, "title": title} for n, title in enumerate(titles)],
        )
        return to_sorted_tuples(
            assistant.generate_advice(spark, source, str(tmp_path / "store"), model),
            "id",
            "advice",
            "error",
        )

    assert run_advice_job(
        "monday",
        ["crash", "crash", "hang", "typo"],
        make_fake_model("first", refused="hang"),
    ) == [
        (0, "first: Title: crash", None),
        (1, "first: Title: crash", None),
        (2, None, "TimeoutError: too slow"),
        (3, "first: Title: typo", None),
    ]
    assert run_advice_job(
        "tuesday",
        ["crash", "crash", "hang", "typos"],
        make_fake_model("second", refused="crash"),
    ) == [
        (0, "first: Title: crash", None),
        (1, "first: Title: crash", None),
        (2, "second: Title: hang", None),
        (3, "second: Title: typos", None),
    ]
