from datetime import date

import pytest

from hangarlake.cli import jobs, main
from hangarlake.operators.views import PARTITIONED_VIEW
from tests.lakes import rows_of
from tests.pdf_files import build_pdf, show


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_words = capsys.readouterr().out.split()
    assert "lake_end_to_end" in jobs() and set(jobs()) <= set(help_words)


def test_job_accepts_parameters_as_cli_options(spark, odd_lake, out_dir):
    date_args = ["--start", "2019-03-31", "--end", "2019-05-01"]
    main(
        [
            "date_range_pruned_stats",
            "--data-dir",
            odd_lake,
            *date_args,
            "--result",
            out_dir,
        ],
        spark,
    )
    assert rows_of(spark.read.parquet(out_dir)) == [(date(2019, 3, 31), 1, 15.0)]


def test_intake_ingests_folder_and_publishes_views(
    spark, odd_lake, tmp_path, out_dir, capsys
):
    command = [
        "intake",
        "--data-dir",
        odd_lake,
        "--out-dir",
        out_dir,
        "--folder",
        str(tmp_path / "stage"),
    ]
    main([*command, "--set-up"], spark)
    (tmp_path / "stage" / "R2_note.pdf").write_bytes(build_pdf([show("text")]))
    main(command, spark)
    assert "INTAKE_T3_PUBLISH" in capsys.readouterr().out
    assert rows_of(
        spark.table(PARTITIONED_VIEW), "file_name", "char_count", "case_id"
    ) == [("R2_note.pdf", 4, 3)]
