"""Archives and token files are read back by as many tasks as their bytes ask for."""

import os

import pytest

from labledger.llm import tokens, warc
from labledger.llm.files import reading_tasks
from labledger.session import new_run_dir

SETTING = "spark.sql.files.maxPartitionBytes"


@pytest.fixture
def part_bytes(spark):
    before = spark.conf.get(SETTING)
    yield lambda value: spark.conf.set(SETTING, value)
    spark.conf.set(SETTING, before)


def test_tasks_follow_the_bytes(spark, part_bytes):
    for setting, size, tasks in [("16m", 0, 1), ("16m", None, 1), ("16m", (16 << 20) + 1, 2), ("1000b", 5000, 5), ("2048", 4097, 3)]:
        part_bytes(setting)
        assert reading_tasks(spark, size) == tasks


def test_files_are_shared_among_tasks(spark, part_bytes):
    docs = spark.createDataFrame([(i, f"text {i} " * 50) for i in range(400)], "doc_id long, text string").repartition(4)
    files = tokens.write_token_files(docs, new_run_dir(spark, "ids"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    index = warc.write_archives(docs.selectExpr("doc_id page_id", "'http://x/' || doc_id url", "text html"), new_run_dir(spark, "warc"))
    part_bytes("4k")
    read = warc.read_records(index)
    assert read.rdd.getNumPartitions() >= 10 and read.count() == 400
    assert tokens.read_token_files(files).count() == 400
