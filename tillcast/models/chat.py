"""Call a hosted language model from Spark tasks."""

import json
import os
import urllib.request
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

# Takes a system prompt (the grounding context) and a question, and returns the answer.
LanguageModel = Callable[[str, str], str]

_SETTINGS_PREFIX = "spark.tillcast.assistant"
_REQUESTS_PER_TASK = 4
_REPLY_TYPE = pa.struct([("text", pa.string()), ("failure", pa.string())])


@dataclass(frozen=True)
class ChatEndpoint:
    """Client for an OpenAI-compatible chat completions API.

    The API key is read on the executor from the environment variable named by
    ``api_key_variable``, so it never appears in query plans or logs.
    """

    url: str
    model: str
    api_key_variable: str | None = None
    timeout_seconds: float = 30

    def __call__(self, context: str, question: str) -> str:
        messages = [
            {"role": "system", "content": context},
            {"role": "user", "content": question},
        ]
        body = json.dumps({"model": self.model, "messages": messages, "temperature": 0})
        headers = {"Content-Type": "application/json"}
        if self.api_key_variable:
            headers["Authorization"] = f"Bearer {os.environ[self.api_key_variable]}"
        request = urllib.request.Request(self.url, body.encode(), headers)
        with urllib.request.urlopen(request, timeout=self.timeout_seconds) as response:
            return json.load(response)["choices"][0]["message"]["content"]


def get_configured_endpoint(spark: SparkSession) -> ChatEndpoint | None:
    """Return the endpoint from ``spark.tillcast.assistant.{url,model,apiKeyVariable}``, if set."""
    url = spark.conf.get(f"{_SETTINGS_PREFIX}.url", None)
    if not url:
        return None
    key_variable = spark.conf.get(f"{_SETTINGS_PREFIX}.apiKeyVariable", None)
    return ChatEndpoint(url, spark.conf.get(f"{_SETTINGS_PREFIX}.model"), key_variable)


def reply(model: LanguageModel, context: Column, question: Column) -> Column:
    """Return a struct of the model's ``text`` or a ``failure``. Failed requests never raise."""

    def call_model(context: str, question: str) -> tuple[str | None, str | None]:
        try:
            text = (model(context, question) or "").strip()
        except Exception as error:
            return None, type(error).__name__
        return (text, None) if text else (None, "EmptyReply")

    @arrow_udf("text string, failure string")
    def language_model(contexts: pa.Array, questions: pa.Array) -> pa.Array:
        with ThreadPoolExecutor(_REQUESTS_PER_TASK) as pool:
            replies = pool.map(call_model, contexts.to_pylist(), questions.to_pylist())
            return pa.array(list(replies), _REPLY_TYPE)

    return language_model.asNondeterministic()(context, question)
