"""Tests for running a corpus operator from the command line."""

from rollbook.llm.__main__ import main
from tests.llm.support import documents
from tests.support import collect_tuples


def test_writes_query_result_to_output_directory(spark, tmp_path):
    documents(spark, [(1, "Released under the MIT License.")]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    main(["license_statements", str(tmp_path), str(tmp_path / "result")])
    assert collect_tuples(
        spark.read.parquet(str(tmp_path / "result")), "doc_id", "license"
    ) == [(1, "MIT")]
