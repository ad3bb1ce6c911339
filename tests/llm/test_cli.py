from __future__ import annotations

import pytest

from roomtally.llm.cli import JOBS, main
from roomtally.llm.queries import personal_data
from tests.support import assert_rows, collect_sorted_rows


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert len(JOBS) == 10 and all(name in help_text for name in JOBS)


def test_writes_full_result_and_rejects_overwrite(spark, corpus_dir, tmp_path):
    output = str(tmp_path / "out")
    main(["personal_data", "--input", corpus_dir, "--output", output])
    with pytest.raises(SystemExit, match="2"):
        main(["license_labels", "--input", corpus_dir, "--output", output])
    assert_rows(
        spark.read.parquet(output),
        collect_sorted_rows(personal_data(spark, corpus_dir)),
    )


def test_rejects_input_dir_without_documents(spark, tmp_path, capsys):
    with pytest.raises(SystemExit, match="2"):
        main(["personal_data", "--input", str(tmp_path)])
    assert "documents.parquet" in capsys.readouterr().err
