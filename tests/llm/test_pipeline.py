"""The abusive text and email address in this module are synthetic test data."""

import tokenizers

from corpus_pipeline import STAGES
from reviewmill.llm.bpe import resolve_tokenizer_path
from reviewmill.queries.tables import table
from reviewmill.sources.workspace import materialize
from tests.llm.corpus import make_documents_df, generate_text, with_conflicting_columns


def run_stages(spark, docs_df, data_dir):
    results = [docs_df]
    for _, stage in STAGES:
        assert results[-1].dtypes == docs_df.dtypes
        results.append(materialize(stage(spark, results[-1], data_dir)))
    return [result_df.collect() for result_df in results[1:]]


def test_each_stage_processes_previous_stage_output(spark, sf_dir):
    rows = [
        (1, f"{generate_text(1, 200)} you stupid worthless idiot"),
        (2, generate_text(1, 200)),
        (3, f"{generate_text(1, 200)} again"),
    ]
    rows += [
        (4, "write to jo@example.org by 1.2.2003"),
        (5, None),
        (6, ""),
        (7, "twice"),
        (7, "twice"),
    ]
    rows += [(None, "no id"), (8, generate_text(2, 30_000))]
    docs_df = make_documents_df(spark, rows).selectExpr(
        "*", "string(NULL) AS lang", "bigint(length(text)) AS n_chars"
    )
    docs_df = with_conflicting_columns(docs_df, "score hits kept pii ids shard")
    non_toxic_rows, deduplicated_rows, pseudonymized_rows, sequences = run_stages(
        spark, docs_df, sf_dir
    )

    assert {row.doc_id for row in non_toxic_rows} == {
        2,
        3,
        4,
        5,
        6,
        7,
        8,
        None,
    } and len(non_toxic_rows) == 9
    assert {row.doc_id for row in deduplicated_rows} == {
        2,
        4,
        5,
        6,
        7,
        8,
        None,
    } and len(deduplicated_rows) == 7
    [changed_row] = {*pseudonymized_rows} - {*deduplicated_rows}
    assert (
        changed_row.doc_id == 4
        and "jo@example" not in changed_row.text
        and changed_row.n_chars == len(changed_row.text)
    )
    tokenizer = tokenizers.Tokenizer.from_file(resolve_tokenizer_path())
    expected_tokens = [
        token
        for row in pseudonymized_rows
        for token in [*tokenizer.encode(row.text or "").ids, 1]
    ]
    assert sorted(token for row in sequences for token in row.ids) == sorted(
        expected_tokens
    )


def test_all_stages_handle_empty_input(spark, sf_dir):
    assert run_stages(spark, table(spark, sf_dir, "documents").limit(0), sf_dir) == [
        [],
        [],
        [],
        [],
    ]
