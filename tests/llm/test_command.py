from rostervault.llm.__main__ import main
from tests.llm.support import write_corpus
from tests.support import to_multiset


def test_cli_runs_query_by_name(spark, tmp_path):
    data_dir = write_corpus(tmp_path, documents=[(1, "a"), (2, "A")])
    output_dir = str(tmp_path / "out")
    main(["simhash_components", "--data", data_dir, "--output", output_dir])
    assert to_multiset(
        spark.read.parquet(output_dir), "doc_id", "component_id"
    ) == to_multiset([(1, 1), (2, 1)])
