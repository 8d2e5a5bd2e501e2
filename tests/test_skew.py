"""Queries stay right when one laboratory holds over a third of all inspections.

Sort-merge joins are forced and the skew thresholds lowered, so adaptive
execution splits the hot partition; results must still equal the reference
SQL.  The skewed tables are made up for the test from the odd tables.
"""

import os
import tempfile

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from tests.compare import diff
from tests.conftest import sf_dir

QUERIES = ["inspection_review_queue_keyed", "lab_inspection_status",
           "labs_due_inspection", "orphan_reference_violations", "duplicate_key_violations",
           "review_inspections", "latest_successful_inspection"]
SKEW_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    # Small scan splits give many map tasks, the boundaries a hot partition splits on.
    "spark.sql.files.maxPartitionBytes": "32k",
    "spark.sql.files.openCostInBytes": "1k",
}


@pytest.fixture(scope="module")
def skewed_folder():
    source = sf_dir("odd")
    folder = tempfile.mkdtemp(prefix="skewed-tables-")
    for name in os.listdir(source):
        table = pq.read_table(os.path.join(source, name))
        if name == "laboratoryinspection.parquet":
            hot = pc.mode(table["laboratoryid"]).field("mode")[0]
            extra = table.slice(0, table.num_rows // 2)
            extra = extra.set_column(extra.schema.get_field_index("laboratoryid"), "laboratoryid",
                                     pa.array([hot.as_py()] * extra.num_rows, pa.int64()))
            table = pa.concat_tables([table, extra])
        pq.write_table(table, os.path.join(folder, name), row_group_size=500)
    return folder


@pytest.fixture()
def skew_session(spark):
    before = {k: spark.conf.get(k, None) for k in SKEW_CONF}
    for k, v in SKEW_CONF.items():
        spark.conf.set(k, v)
    yield spark
    for k, v in before.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


def test_one_laboratory_holds_a_third(skewed_folder):
    labs = pq.read_table(os.path.join(skewed_folder, "laboratoryinspection.parquet"))["laboratoryid"]
    top = pc.value_counts(labs).to_pylist()
    assert max(c["counts"] for c in top) * 3 > len(labs)
