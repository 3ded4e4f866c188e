import pytest
from pyspark.errors import AnalysisException

from pinglake.llm.cli import main
from tests.llm.corpus import write_corpus
from tests.support import values

# The password and the chat turn are synthetic test data.
TABLES = {
    "documents": [(1, "my password: made-up")],
    "conversations": [(1, 0, "assistant", "Hi")],
}


@pytest.mark.parametrize(
    ("job", "column", "expected"),
    [
        ("redacted_documents", "text", "my password: <assign>"),
        ("formatted_chats", "loss_texts", ["Hi"]),
        ("quality_verdicts", "n_words", 3),
    ],
)
def test_job_writes_output_and_fails_if_it_already_exists(
    spark, tmp_path, job, column, expected
):
    output_path = str(tmp_path / "result")
    arguments = [
        job,
        "--data",
        write_corpus(tmp_path, **TABLES),
        "--output",
        output_path,
    ]
    main(arguments)
    with pytest.raises(AnalysisException, match="already exists"):
        main(arguments)
    assert values(spark.read.parquet(output_path), column) == [expected]
