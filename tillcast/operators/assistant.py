"""Answer free-form questions with a language model grounded in the forecast.

A large catalogue's digest does not fit in a prompt, so each question gets its own context: the
run's overall errors, the totals and top digest lines for the run and for every subject the
question mentions, its computed demand scenarios, and the answer from the keyword rules.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat_ws,
    expr,
    format_string,
    isnotnull,
    lit,
    regexp_replace,
    sort_array,
    struct,
    when,
)

from tillcast.functions.formatting import money, whole
from tillcast.models.chat import LanguageModel, reply
from tillcast.operators import planning
from tillcast.operators.questions import answer_questions
from tillcast.operators.scenarios import demand_scenarios
from tillcast.operators.skew import find_hot_groups
from tillcast.operators.subjects import EVERYTHING, question_subjects
from tillcast.session import run_concurrently, task_count
from tillcast.settings import HORIZON
from tillcast.sources.scratch import materialize

INSTRUCTIONS = (
    "A retail planner has a question about a demand forecast. Work only from the facts that "
    "follow, quote their figures, and say so when they are not enough."
)


def ground_questions(questions: DataFrame, figures: DataFrame) -> DataFrame:
    """Add ``subjects``, ``grounding`` and ``rule_answer`` columns to each valid question.

    ``rule_answer`` has one sentence per unambiguous scenario, followed by the keyword-rule answer.
    """
    heading = array_join(planning.digest_heading(), "\n").alias("heading")
    headings = planning.portfolio_kpis(figures).select("run_date", heading)
    subjects, scenarios = run_concurrently(
        questions.sparkSession,
        lambda: _describe_subjects(question_subjects(questions, figures)),
        lambda: _describe_scenarios(demand_scenarios(questions, figures)),
    )
    grounded = (
        answer_questions(questions, figures)
        # Safe to broadcast: there is only one heading per run.
        .join(broadcast(headings), "run_date", "left")
        .join(subjects, "question_id", "left")
        .join(scenarios, "question_id", "left")
    )
    rule_answer = concat_ws("\n", "scenarios", "answer")
    return grounded.select(
        *questions.columns,
        "run_date",
        "intent",
        coalesce("subjects", array().cast("array<string>")).alias("subjects"),
        concat_ws("\n", lit(INSTRUCTIONS), "heading", "excerpt", rule_answer).alias(
            "grounding"
        ),
        rule_answer.alias("rule_answer"),
    )


def answer_open_questions(
    questions: DataFrame, figures: DataFrame, model: LanguageModel | None = None
) -> DataFrame:
    """Answer every valid question; ``answered_by`` is 'model' or 'rules'.

    Falls back to the rules if there is no model, there is no forecast yet, or the model call
    fails. On failure, ``model_failure`` holds the error name.
    """
    grounded = ground_questions(questions, figures)
    if model is None:
        null_reply = lit(None).cast("struct<text: string, failure: string>")
        return _select_answers(grounded.withColumn("reply", null_reply))
    return _select_answers(
        _add_model_replies(materialize(grounded, "grounded-questions"), model)
    )


def replay_open_questions(questions: DataFrame, figures: DataFrame) -> DataFrame:
    """Answer questions from their logged ``model_reply`` and ``model_error`` columns.

    A reply is used only if its call succeeded, it is not blank, and a forecast existed.
    """
    text = regexp_replace("model_reply", r"(?U)\A\s++|(?<!\s)\s++\z", "")
    failure = coalesce("model_error", when(text == "", "EmptyReply"))
    logged_reply = struct(
        when(failure.isNull(), text).alias("text"), failure.alias("failure")
    )
    grounded = ground_questions(questions, figures)
    return _select_answers(
        grounded.withColumn("reply", when(isnotnull("run_date"), logged_reply))
    )


def _select_answers(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "question_id",
        "run_date",
        "intent",
        "subjects",
        "coalesce(reply.text, rule_answer) AS answer",
        "if(reply.text IS NULL, 'rules', 'model') AS answered_by",
        "reply.failure AS model_failure",
    )


def _add_model_replies(grounded: DataFrame, model: LanguageModel) -> DataFrame:
    """Call the model once per distinct prompt, materializing replies to avoid repeat calls."""
    prompt_keys = ("grounding", "question")
    prompts = grounded.filter("run_date IS NOT NULL").select(*prompt_keys).distinct()
    prompts = prompts.repartition(task_count(grounded.sparkSession))
    replies = materialize(
        prompts.withColumn("reply", reply(model, *map(col, prompt_keys))), "replies"
    )
    return find_hot_groups(grounded, prompt_keys).join(
        grounded, replies, ["question_id"], how="left"
    )


def _describe_subjects(subjects: DataFrame) -> DataFrame:
    """Collect each question's subject names and build its digest excerpt.

    The question's length bounds the number of subjects, and each adds at most five lines. Names
    are aggregated separately, so the lines are shuffled only when ``excerpt`` is selected.
    """
    paragraph = format_string(
        f"Forecast for %s (SKUs: %d): %s units and %s in {HORIZON} days. Highest revenue:\n%s",
        _subject_name(),
        "skus",
        whole(col("subject_units")),
        money(col("subject_revenue")),
        array_join("digest_lines", "\n"),
    )
    sorted_paragraphs = sort_array(
        collect_list(struct("subject", paragraph.alias("paragraph")))
    )
    return subjects.groupBy("question_id").agg(
        array_remove(sort_array(collect_list("subject")), EVERYTHING).alias("subjects"),
        array_join(sorted_paragraphs["paragraph"], "\n").alias("excerpt"),
    )


def _describe_scenarios(scenarios: DataFrame) -> DataFrame:
    sentence = format_string(
        f"If demand for %s %s %s%%, the next {HORIZON} days go from %s to %s units "
        "and from %s to %s.",
        _subject_name(),
        when(col("pct") < 0, "falls").otherwise("rises"),
        expr("format_number(abs(pct), '0.##########')"),
        *(whole(col(f"{prefix}_units")) for prefix in ("base", "new")),
        *(money(col(f"{prefix}_revenue")) for prefix in ("base", "new")),
    )
    sorted_sentences = sort_array(
        collect_list(struct("change_no", sentence.alias("sentence")))
    )
    scenario_text = array_join(sorted_sentences["sentence"], "\n").alias("scenarios")
    return scenarios.filter("skus > 0").groupBy("question_id").agg(scenario_text)


def _subject_name() -> Column:
    return when(col("subject") == EVERYTHING, "all SKUs").otherwise(col("subject"))
