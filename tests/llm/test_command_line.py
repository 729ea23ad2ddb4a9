from wellcast.llm.__main__ import main
from wellcast.sources.outputs import Outputs


def test_job_writes_result_table(spark, tiny, tmp_path):
    main(["page_texts", f"--input={tiny}", f"--output={tmp_path}"])
    result_df = Outputs(spark, str(tmp_path)).table("result").read()
    assert (
        result_df.filter("n_chars > 0").count()
        == spark.read.parquet(f"{tiny}/pages.parquet").count()
    )
