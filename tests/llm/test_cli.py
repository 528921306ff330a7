"""Test the command-line interface for the corpus jobs."""

import pytest
from pyspark.errors import AnalysisException

from tests.llm.corpus import write_table
from tests.support import assert_rows_equal
from valuelink.llm.cli import JOBS, main


def test_job_writes_output_and_fails_if_path_exists(spark, tmp_path):
    input_dir = write_table(
        tmp_path,
        "documents",
        [(1, "License: MIT"), (2, None)],
        "doc_id long, text string",
    )
    argv = ["document_licences", "--input", input_dir, "--output", f"{input_dir}/out"]
    main(argv)
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        main(argv)
    assert_rows_equal(
        spark.read.parquet(f"{input_dir}/out").select("doc_id", "licences"),
        [(1, "MIT"), (2, "")],
    )


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(job.__name__ in help_text for job in JOBS)
