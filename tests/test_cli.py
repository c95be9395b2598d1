import pytest

from termsift.__main__ import find_job, main


def test_runs_a_job_into_a_new_folder(spark, data_root, out_dir):
    main(["category_doc_count", f"{data_root}/sf0.001", f"{out_dir}/result"])
    rows = spark.read.parquet(f"{out_dir}/result").collect()
    assert rows and set(rows[0].asDict()) == {"category", "n_category"}


def test_unknown_job_is_refused():
    with pytest.raises(SystemExit):
        find_job("no_such_job")
