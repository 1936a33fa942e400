from searchlens import cli
from searchlens.llm import queries
from tests.support import read_table_rows


def test_cli_discovers_and_runs_corpus_jobs(spark, sample_dir, out):
    assert len(cli.discover_jobs([queries])) == 17
    cli.run(
        spark,
        cli.build_parser([queries]).parse_args(
            ["repetition_verdicts", sample_dir, out]
        ),
    )
    assert len(read_table_rows(out, "repetition_verdicts")) == len(
        read_table_rows(sample_dir, "documents")
    )
