import os

from corpus_pipeline import STAGES, limit_batches, run


def test_stages_keep_the_columns_and_drop_rows_only(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns, name
        assert 0 < kept.count() <= docs.count()
    assert run(spark, folder).where("not exact").isEmpty()


def test_batch_limit_only_lowers_the_setting(spark):
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    try:
        for given, kept in ((10000, 512), (0, 512), (100, 100)):
            spark.conf.set(setting, given)
            limit_batches(spark)
            assert int(spark.conf.get(setting)) == kept
    finally:
        spark.conf.set(setting, before)
