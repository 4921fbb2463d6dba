from tradelens.session import new_work_dir, work_root


def test_work_root_reads_the_session_setting(spark):
    root = work_root(spark)
    assert root == spark.conf.get("spark.checkpoint.dir").rstrip("/")
    a, b = new_work_dir(spark, "x"), new_work_dir(spark, "x")
    assert a != b and a.startswith(root + "/x/")
