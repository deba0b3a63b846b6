import re

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit, repeat

import corpus_pipeline
from offerlake import session
from offerlake.llm import queries
from offerlake.llm.__main__ import main
from offerlake.llm.piece_encoding import decode_documents
from offerlake.session import ARROW_BATCH_BYTES_CONF, limit_arrow_batch_size
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text, write_corpus
from tests.support import collect_sorted_column, collect_sorted_tuples


def test_each_stage_removes_only_targeted_content(spark, tmp_path, piece_model):
    clean_rows = [(n, generate_text(n, 80)) for n in range(100)]
    # Inject corrupted texts, duplicates, a benchmark passage and a synthetic email address.
    corrupted_rows = [
        (n, generate_text(n, 80).replace(" ", "### ")) for n in range(100, 140)
    ]
    injected_rows = [
        (200, clean_rows[3][1]),
        (201, clean_rows[4][1].replace(" ", "\n", 1)),
    ]
    injected_rows += [(202, f"{generate_text(202, 60)} {generate_text(999, 12)}")]
    pii_row = (203, f"{generate_text(203, 80)} kim@example.com")
    corpus_dir = write_corpus(
        tmp_path,
        documents=[
            (n, text, "xx", "web", len(text))
            for n, text in [*clean_rows, *corrupted_rows, *injected_rows, pii_row]
        ],
        labels=[(n, int(n < 100), 0) for n in range(0, 140, 2)],
        benchmark=[(1, generate_text(999, 30))],
    )
    decoded_df = decode_documents(corpus_pipeline.run(spark, corpus_dir), piece_model)
    assert collect_sorted_tuples(decoded_df) == [
        *clean_rows,
        (203, f"{generate_text(203, 80)} [EMAIL]"),
    ]


@pytest.mark.parametrize(("first_stage", "wordless"), [(0, []), (1, [901])])
def test_all_stages_handle_edge_cases_and_conflicting_columns(
    spark, tmp_path, first_stage, wordless
):
    corpus_dir = write_corpus(
        tmp_path,
        benchmark=[(1, generate_text(906, 10)), (None, None)],
        labels=[(None, None, None)],
    )
    docs_df = documents(
        spark, [*EDGE_CASE_ROWS, (1, "a@b.co"), (2, generate_text(2, 50_000))]
    ).withColumn("n_chars", lit(-1))
    input_columns = docs_df.columns
    for _, stage in corpus_pipeline.STAGES[first_stage:-1]:
        docs_df = session.materialize(stage(spark, docs_df, corpus_dir))
        assert docs_df.columns == input_columns
    assert collect_sorted_tuples(
        docs_df.where("n_chars >= 0"), "text", "n_chars", "spans"
    ) == [("[EMAIL]", 7, "spans")]
    encoded_df = corpus_pipeline.encode_pieces(spark, docs_df, corpus_dir)
    assert collect_sorted_column(encoded_df, "doc_id") == [
        None,
        -(2**63),
        1,
        2,
        *wordless,
        904,
        905,
        2**63 - 1,
    ]


@pytest.mark.parametrize(
    "query",
    [*queries.QUERIES.values(), corpus_pipeline.run],
    ids=lambda query: query.__name__,
)
def test_empty_tables_give_empty_results(spark, tmp_path, query):
    assert query(spark, write_corpus(tmp_path)).collect() == []


@pytest.mark.parametrize(("chosen", "megabytes"), [(None, 3), ("5m", 5)])
def test_limits_arrow_batch_size_unless_already_configured(spark, chosen, megabytes):
    def get_batch_sizes(batches):
        return (pa.record_batch({"size": [batch.nbytes]}) for batch in batches)

    isolated_session = spark.newSession()
    if chosen:
        isolated_session.conf.set(ARROW_BATCH_BYTES_CONF, chosen)
    limit_arrow_batch_size(isolated_session)
    texts_df = isolated_session.range(1000, numPartitions=1).select(
        repeat(lit("x"), 10_000)
    )
    assert (
        round(
            max(
                collect_sorted_column(
                    texts_df.mapInArrow(get_batch_sizes, "size long"), "size"
                )
            )
            / 2**20
        )
        == megabytes
    )


def test_cli_runs_query(spark, tmp_path):
    main(
        [
            "license_scan",
            write_corpus(tmp_path, documents=[(1, "All rights reserved.")]),
            str(tmp_path / "out"),
        ]
    )
    assert collect_sorted_column(
        spark.read.parquet(str(tmp_path / "out")), "labels"
    ) == ["reserved"]


def test_decontamination_plans_contain_no_python_operators(
    spark, data_dir, monkeypatch
):
    plans, writer_cls = [], type(spark.range(0).write)
    original_parquet = writer_cls.parquet

    def capture_plan_and_write(self, *args, **options):
        plans.append(self._df._jdf.queryExecution().executedPlan().toString())
        original_parquet(self, *args, **options)

    monkeypatch.setattr(writer_cls, "parquet", capture_plan_and_write)
    session.materialize(queries.benchmark_contamination(spark, data_dir))
    assert len(plans) > 5 and not re.search(
        "Python|Arrow|Pandas|RDD|Cartesian|NestedLoop", "".join(plans)
    )
