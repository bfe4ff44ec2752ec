"""Output folders and materialisation."""

from cinerank import storage


def test_dataset_root_keys_inputs_and_keeps_uris(spark, out_dir):
    a = storage.dataset_root(spark, "/data/a")
    b = storage.dataset_root(spark, "/data/b")
    uri = storage.dataset_root(spark, "hdfs://nn/data/a")
    assert a != b and a != uri
    assert a == storage.dataset_root(spark, "/data/a/")
    assert storage.dataset_root(spark, "/data/a", out_dir=out_dir + "/") == out_dir
    assert a.startswith(storage.shared_root(spark))


def test_fresh_dirs_are_unique(spark):
    assert storage.fresh_dir("/x/", "t") != storage.fresh_dir("/x", "t")
    assert storage.fresh_dir("/x/", "t").startswith("/x/t-")


def test_materialize_reads_back_the_same_rows_in_a_new_folder(spark):
    df = spark.createDataFrame([(1, "a"), (2, None)], "k int, v string")
    first = storage.materialize(df, "probe")
    second = storage.materialize(df, "probe")
    assert sorted(map(tuple, first.collect())) == [(1, "a"), (2, None)]
    assert first.inputFiles()[0].rsplit("/", 1)[0] != second.inputFiles()[0].rsplit("/", 1)[0]


def test_path_exists_and_removing_own_staging(spark, out_dir):
    path = f"{out_dir}/staging"
    assert not storage.path_exists(spark, path)
    spark.range(3).write.parquet(path)
    assert storage.path_exists(spark, path)
    storage.remove_own_dir(spark, path)
    assert not storage.path_exists(spark, path)
