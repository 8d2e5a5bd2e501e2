"""The parallel JDBC read splits on a numeric column (no database is contacted)."""

from labledger.sources.jdbc import read_options


def test_read_options_split_on_column():
    # A made-up connection URL for the test; nothing connects to it.
    opts = read_options("jdbc:postgresql://db.example/compliance", "incident", "incidentid",
                        1, 5001, 16, {"user": "reader"})
    assert opts == {"url": "jdbc:postgresql://db.example/compliance", "dbtable": "incident",
                    "partitionColumn": "incidentid", "lowerBound": "1", "upperBound": "5001",
                    "numPartitions": "16", "fetchsize": "10000", "user": "reader"}
