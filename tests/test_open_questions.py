"""Test subjects, scenarios and answers for free-form questions. Inline questions are synthetic."""

import random
from collections import defaultdict

import pytest
import regex

from tests.builders import make_dataframe, question, read_rows, record, write_tables
from tests.comparing import collect_by_key, collect_rows, run_sql
from tillcast import frames
from tillcast.operators import planning
from tillcast.operators.assistant import answer_open_questions
from tillcast.queries import planning_sql

WORD_CHAR_PATTERN = r"[\p{L}\p{M}\p{Nd}]"
PERCENT_CHANGE_PATTERN = regex.compile(
    rf"(?<!{WORD_CHAR_PATTERN})(rises|grows|falls|drops) +(?:by +)?([0-9]+(?:\.[0-9]+)?)%"
)


@pytest.fixture(scope="module")
def run(spark):
    records = [
        record("curd", 10, sku_name="Set Curd 400g", unit_price=100.0),
        record("tea", 20, sku_name="Green Tea", category="Beverages", unit_price=2.0),
    ]
    return planning.with_metrics(make_dataframe(spark, "issued_forecasts", records))


@pytest.fixture(params=["given", "tangled"])
def data_dir(request, tmp_path, monkeypatch) -> str:
    """Return the input data directory.

    The "tangled" case builds long names and questions from a small vocabulary and disables
    broadcasting.
    """
    if request.param == "given":
        return request.getfixturevalue("medium_data")
    request.getfixturevalue("eager_splitting")
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", -1)
    rng = random.Random(3)
    vocabulary = ["a", "B", "दही", "if", "and", "demand", "for", "7"]
    lengths = (1, 2, 3, 8, 9, 33, 45) * 3
    names = [None, "", "?", *("-".join(rng.choices(vocabulary, k=n)) for n in lengths)]
    records = [
        record(
            f"{n} {name}"[:30], n % 5, run, sku_name=name, category=rng.choice(names)
        )
        for run in (0, 2)
        for n, name in enumerate(names)
    ]
    changes = [" Rises 5%", " falls  by 250.5% and ", " drops 0%, "]
    changes += [" grows 1,200% ", "rises 1% ", " "]

    def make_clause() -> str:
        return (rng.choice(names) or "")[rng.choice([0, 0, 5]) :] + rng.choice(changes)

    texts = [make_clause() + make_clause() for _ in range(150)]
    questions = [
        question(text, rng.uniform(-0.5, 4))
        for text in [*texts, None, records[9]["sku_id"]]
    ]
    return write_tables(
        tmp_path, issued_forecasts=records, open_questions=questions + questions[:9]
    )


def words_of(text: str | None) -> list[str]:
    return regex.findall(f"{WORD_CHAR_PATTERN}+", (text or "").lower())


def enumerate_spans(words: list[str]) -> list[tuple[int, int]]:
    return [(start, stop) for stop in range(len(words) + 1) for start in range(stop)]


def questions_with_catalogue(data_dir: str):
    """Yield each answerable question with its run's records, indexed by phrase in rank order."""
    phrase_index_by_run = defaultdict(lambda: defaultdict(list))
    context_rows = run_sql(planning_sql.FORECAST_CONTEXT, data_dir)
    context_by_key = {(row["run_date"], row["sku_id"]): row for row in context_rows}
    for row in sorted(
        run_sql(planning_sql.PLANNING_BOARD, data_dir), key=lambda row: row["place"]
    ):
        name_tokens = words_of(row["sku_name"])
        phrases = [
            name_tokens[start:stop] for start, stop in enumerate_spans(name_tokens)
        ]
        phrases += [words_of(row["category"]), words_of(row["sku_id"])]
        for phrase in {"", *map(" ".join, phrases)}:
            phrase_index_by_run[row["run_date"]][phrase].append(
                row | context_by_key[row["run_date"], row["sku_id"]]
            )
    for row in {
        row["question_id"]: row for row in read_rows(data_dir, "open_questions")
    }.values():
        run_date = max(
            (day for day in phrase_index_by_run if day <= row["asked_at"].date()),
            default=None,
        )
        if run_date and 3 <= len(row["question"] or "") <= 800:
            ids = {"question_id": row["question_id"], "run_date": run_date}
            yield ids, row["question"], phrase_index_by_run[run_date]


def test_rule_based_answers_quantify_only_unambiguous_scenarios(spark, run):
    change_prefix = "the next 14 days go from"
    curd_increase = (
        f"curd rises 10%, {change_prefix} 140 to 154 units and from ₹14,000 to ₹15,400."
    )
    scenarios = {
        "Is the error within a 95% confidence band?": [],
        "What if we cut the price of curd by 20%?": [],
        "What if the price of curd drops 20%?": [],
        "Is demand steady? What if it falls 10%?": [],
        "What if curd rises 10%?": [curd_increase],
        "What if curd drops 10%?": [
            f"curd falls 10%, {change_prefix} 140 to 126 units"
        ],
        "What if curd rises 10% and tea falls 50%?": [
            curd_increase,
            "tea falls 50%, the next 14 days",
        ],
        "If demand grows by 1000.5%": [
            f"all SKUs rises 1000.5%, {change_prefix} 420 to 4622"
        ],
    }
    questions = [question(text, question_id=n) for n, text in enumerate(scenarios)]
    rows = collect_by_key(
        "question_id",
        answer_open_questions(
            make_dataframe(spark, "planner_questions", questions), run
        ),
    )
    assert {row["answered_by"] for row in rows.values()} == {"rules"}
    assert [rows[n]["subjects"] for n in (3, 6)] == [[], ["curd", "tea"]]
    for question_id, expected in enumerate(scenarios.values()):
        actual = rows[question_id]["answer"].split("If demand for ")[1:]
        assert len(actual) == len(expected) and all(
            map(str.startswith, actual, expected)
        ), actual


def test_model_receives_context_and_falls_back_to_rules_on_failure(spark, run):
    def fake_model(context: str, text: str) -> str:
        if "fail" in text:
            raise TimeoutError
        return "" if "mute" in text else f"{text} {context}"

    texts = ["Curd or beverages?", "fail on stock", "mute", "Curd or beverages?"]
    questions_df = make_dataframe(spark, "planner_questions", map(question, texts))
    rows = collect_rows(
        answer_open_questions(questions_df, run, fake_model).orderBy("question_id")
    )
    assert [(row["answered_by"], row["model_failure"]) for row in rows] == [
        ("model", None),
        ("rules", "TimeoutError"),
        ("rules", "EmptyReply"),
        ("model", None),
    ]
    facts = [
        "Overall MAE: 1.5",
        "curd (SKUs: 1): 140 units",
        "beverages (SKUs: 1): 280",
    ]
    assert all(fact in rows[0]["answer"] for fact in [*facts, "- Green Tea"])
    assert rows[1]["answer"].startswith("Refill these first")
