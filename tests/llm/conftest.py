import io
import re

import pytest
from pyspark import cloudpickle
from pyspark.serializers import CloudPickleSerializer

from tests.llm.corpora import EDGE_CASE_TEXTS, generate_text, write_corpus


class TaskImportBlocker(cloudpickle.Pickler):
    """Reject library code that is not pickled by value, since executors would have to import it."""

    def reducer_override(self, obj):
        module = getattr(obj, "__module__", None) or getattr(obj, "__name__", "")
        assert not re.match(
            r"tillcast(?!\.llm)", module
        ), f"Executors would need {module}"
        return super().reducer_override(obj)


@pytest.fixture(autouse=True, scope="package")
def tasks_carry_their_own_code():
    def dumps_with_import_check(_, task) -> bytes:
        buffer = io.BytesIO()
        TaskImportBlocker(buffer).dump(task)
        return buffer.getvalue()

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(CloudPickleSerializer, "dumps", dumps_with_import_check)
        yield


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory) -> str:
    """Write a corpus of duplicated edge cases, a long text, repeated passages and licence phrases."""
    passage = generate_text(60, 1)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(30_000, 2),
        f"{generate_text(10, 3)}\n{passage}\n \n{passage}\n \n#a | b <c> 100% & *$",
        passage.replace(" ", "\t \r\n"),
        "MIT-License, mit\nlicense; the GNU Lesser General Public License. Apache_LICENSEd",
        *EDGE_CASE_TEXTS,
    ]
    return write_corpus(tmp_path_factory.mktemp("odd-corpus"), texts)


@pytest.fixture(params=["small_data", "odd_corpus"])
def corpus_dir(request) -> str:
    return request.getfixturevalue(request.param)
