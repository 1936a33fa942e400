from pyspark.sql import functions as F

import corpus_pipeline
from searchlens.llm.corpus import SCHEMAS
from tests.llm.texts import generate_text
from tests.support import assert_same_rows, make_df, read_table_rows


def write_source(spark, source_dir, documents, benchmark_items):
    rows = [
        (doc_id, text, lang, "source", len(text or ""))
        for doc_id, text, lang in documents
    ]
    make_df(spark, SCHEMAS["documents"], rows).write.parquet(
        str(source_dir / "documents.parquet")
    )
    make_df(spark, SCHEMAS["benchmark"], benchmark_items).write.parquet(
        str(source_dir / "benchmark.parquet")
    )
    return rows


def test_each_stage_removes_only_expected_rows(spark, tmp_path, out):
    benchmark_text, clean_docs = generate_text("item", 25), [
        (n, generate_text(n, 30 + 5 * n), "ka") for n in range(40)
    ]
    clean_docs += [
        (40, generate_text(40, 50), None),
        (41, generate_text(41, 120_000), "ka"),
        (None, generate_text(42, 60), "ka"),
    ]
    removed_by_stage = {
        "language_id": [
            (50, None, "ka"),
            (51, "", "ka"),
            (52, generate_text(0, 90, "ру"), None),
        ],
        "quality_rules": [
            (53, generate_text(53, 9), "ka"),
            (54, f"{generate_text(54, 30)} " * 4, "ka"),
        ],
        "near_dedup": [
            clean_docs[3],
            (55, clean_docs[4][1].upper(), "ka"),
            (56, f"{clean_docs[30][1]} kamo", "ka"),
        ],
        "decontamination": [
            (
                57,
                f"{generate_text(57, 80)} {benchmark_text} {generate_text(58, 80)}",
                "ka",
            )
        ],
    }
    rows = write_source(
        spark,
        tmp_path,
        [x for cases in removed_by_stage.values() for x in cases] + clean_docs,
        [(1, benchmark_text)],
    )
    tokens = corpus_pipeline.run(spark, str(tmp_path), out)
    for stage, cases in removed_by_stage.items():
        rows = rows[len(cases) :]
        assert_same_rows(read_table_rows(out, stage), rows)
    assert_same_rows(tokens.select("doc_id"), [row[:1] for row in clean_docs])
    assert all(0 < row.n_tokens == len(row.token_ids) for row in tokens.collect())


def test_stages_preserve_input_columns_that_collide_with_internal_names(
    spark, tmp_path
):
    write_source(spark, tmp_path, [], [(1, generate_text("item", 25))])
    rows = [
        (n, generate_text(n, 40), "ka", None, None, "a", "b", "c", "d")
        for n in range(3)
    ]
    docs = make_df(
        spark,
        f"{SCHEMAS['documents']}, rejected STRING, kept STRING, document STRING, `a.b` STRING",
        rows,
    )
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, docs, str(tmp_path))
        assert result.columns == docs.columns
        assert_same_rows(result, rows)
    colliding_df = docs.withColumns(
        {name: F.lit("own") for name in ("decoded", "others", "row", "n_tokens")}
    )
    tokens = corpus_pipeline.tokenize(spark, colliding_df, str(tmp_path))
    assert tokens.columns == [
        *colliding_df.drop("text").columns,
        "ids_sha256",
        "decoded_sha256",
        "token_ids",
    ]
    assert all(
        row.decoded == row.row == "own" and row.n_tokens == len(row.token_ids)
        for row in tokens.collect()
    )


def test_empty_corpus_returns_no_tokens(spark, tmp_path):
    write_source(spark, tmp_path, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
