from hangarlake.llm.__main__ import main
from tests.lakes import rows_of
from tests.llm.corpora import DOCS_SCHEMA, write_corpus


def test_job_accepts_parameters_as_cli_options(spark, tmp_path, out_dir):
    data_dir = write_corpus(
        tmp_path, documents=([(1, "one"), (2, "one two")], DOCS_SCHEMA)
    )
    main(
        ["token_counts", "--data-dir", data_dir, "--limit", "1", "--result", out_dir],
        spark,
    )
    assert rows_of(spark.read.parquet(out_dir)) == [(1, 3, 1, False), (2, 7, 2, True)]
