from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpora import (
    documents,
    apply_random_edits,
    generate_words,
    generate_text,
    with_edge_cases,
    write_corpus,
)
from tillcast.llm.__main__ import main
from tillcast.llm.corpus import load_table, store
from tillcast.llm.latent_space import randomized_svd
from tillcast.llm.queries import default_tokenizer_file

CLEAN_TEXTS = {n: generate_text(200, n) for n in range(120)}
PASSAGE = generate_text(70, 500)
ITEM = generate_text(30, 501)
INJECTED_TEXTS = {
    # These toxic words are synthetic placeholders.
    **{
        n: f"{generate_text(90, n)} xqwaffle {generate_text(9, 2 * n)} hjerk"
        for n in range(200, 216)
    },
    300: CLEAN_TEXTS[0],
    301: " ".join(apply_random_edits(generate_words(200, 1), 3, 1)),
    310: f"{generate_text(100, 310)}\n{PASSAGE}",
    311: f"{generate_text(100, 311)}\n{PASSAGE}\n{generate_text(20, 312)}",
    312: PASSAGE,
    320: f"{generate_text(100, 320)} {ITEM} {generate_text(100, 321)}",
    330: None,
    331: "",
}


@pytest.fixture(scope="module")
def planted(tmp_path_factory) -> str:
    labels = [(n, 1, int(n >= 200)) for n in (*range(100), *range(200, 213))]
    return write_corpus(
        tmp_path_factory.mktemp("planted"), CLEAN_TEXTS | INJECTED_TEXTS, labels, [ITEM]
    )


def test_each_stage_removes_only_expected_documents(spark, planted):
    docs = load_table(spark, planted, "documents")
    dropped_ids_by_stage = [set(range(200, 216)), {300, 301, 331}, {312}, {320}]
    for (name, stage), dropped_ids in zip(corpus_pipeline.STAGES, dropped_ids_by_stage):
        input_df = with_edge_cases(
            docs, "score", "is_duplicate", "n_removed", "contaminated"
        )
        output_df = store(stage(spark, input_df, planted), name)
        assert output_df.dtypes == docs.dtypes
        input_ids = {row.doc_id for row in docs.collect()}
        assert sorted(row.doc_id for row in output_df.collect()) == sorted(
            input_ids - dropped_ids
        ), name
        docs = output_df
    deduped_text = f"{generate_text(100, 311)}\n{generate_text(20, 312)}"
    assert {row.doc_id: row.text for row in docs.collect()} == (
        CLEAN_TEXTS | {310: INJECTED_TEXTS[310], 311: deduped_text, 330: None}
    )
    assert docs.filter("NOT n_chars <=> length(text)").isEmpty()


def test_run_packs_tokens_of_retained_documents(spark, planted):
    tokenizer = Tokenizer.from_file(default_tokenizer_file())
    packed = defaultdict(list)
    for row in corpus_pipeline.run(spark, planted).orderBy("doc_id", "piece").collect():
        packed[row.doc_id] += np.frombuffer(row.ids, "<u4").tolist()
    retained = CLEAN_TEXTS | {
        310: INJECTED_TEXTS[310],
        311: f"{generate_text(100, 311)} {generate_text(20, 312)}",
        330: "",
    }
    assert packed == {
        n: [*tokenizer.encode(text).ids, 1] for n, text in retained.items()
    }


def test_toxicity_model_trains_on_data_dir_regardless_of_stage_input(spark, planted):
    docs = documents(spark, {0: INJECTED_TEXTS[215], 200: CLEAN_TEXTS[0]})
    output_df = corpus_pipeline.drop_toxic(spark, docs, planted)
    assert [row.doc_id for row in output_df.collect()] == [200]


def test_decontamination_fits_on_full_stage_input(spark, planted, monkeypatch):
    fit_row_counts = []

    def spy_svd(texts, *args):
        fit_row_counts.append(texts.count())
        return randomized_svd(texts, *args)

    monkeypatch.setattr("tillcast.llm.decontamination.randomized_svd", spy_svd)
    docs = documents(spark, [*(f"word{n}" for n in range(2_500)), ITEM])
    assert corpus_pipeline.drop_contaminated(spark, docs, planted).count() == 2_500
    assert fit_row_counts == [2_502]


def test_cli_writes_report(spark, planted, tmp_path):
    main(["license_scan", planted, "--output", str(tmp_path / "report")], spark)
    assert spark.read.parquet(str(tmp_path / "report")).count() == len(
        CLEAN_TEXTS | INJECTED_TEXTS
    )


def test_every_stage_handles_empty_input(spark, planted):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, documents(spark, []), planted).count() == 0


def test_arrow_batch_size_is_bounded_after_running_a_stage(spark, planted):
    def get_batch_sizes(batches):
        yield from (pa.record_batch({"size": [batch.nbytes]}) for batch in batches)

    corpus_pipeline.pack_sequences(spark, documents(spark, ["a"]), planted)
    texts_df = spark.range(0, 300, 1, 1).selectExpr(
        "repeat(string(id % 10), 100000) AS text"
    )
    batch_sizes = [
        size for (size,) in texts_df.mapInArrow(get_batch_sizes, "size long").collect()
    ]
    assert sum(batch_sizes) >= 30_000_000 and max(batch_sizes) < 6 << 20
