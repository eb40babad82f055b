"""An in-process DuckDB database that runs the jobs' reference SQL against the input tables."""

from datetime import date

import duckdb
from pyspark.sql import DataFrame

from skillboard.queries.catalog import load_reference_sql
from skillboard.schemas import RAW
from skillboard.sources.inputs import ALL_INPUTS
from tests.support.compare import assert_same_rows
from tests.support.rows import read_input
from tests.support.spark import make_arrow_table

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int"}


class Database:
    """In-memory copies of a data directory's input tables, with the same table names."""

    def __init__(self, data_dir: str):
        self._connection = duckdb.connect()
        for table in ALL_INPUTS:
            self._connection.from_arrow(read_input(data_dir, table)).create(table.name)

    def rows(self, query: str) -> list[tuple]:
        """Run a SQL query and return its rows."""
        return self._connection.sql(query).fetchall()

    def execute(self, statement: str, *parameters: object) -> None:
        """Execute a SQL statement that modifies the tables."""
        self._connection.execute(statement, parameters)

    def result(self, query_name: str) -> list[tuple]:
        """Run the named reference query and return its rows."""
        return self.rows(load_reference_sql(query_name))

    def assert_matches(self, actual_df: DataFrame, query_name: str) -> int:
        """Assert that the schema and rows match a reference query, and return the row count."""
        expected = self._connection.sql(load_reference_sql(query_name))
        expected_types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        assert actual_df.dtypes == list(
            zip(expected.columns, expected_types, strict=True)
        )
        expected_rows = expected.fetchall()
        assert_same_rows(actual_df, expected_rows)
        return len(expected_rows)

    def raw_dates(self) -> set[str]:
        """Return the distinct snapshot dates in the raw table."""
        return {
            day
            for (day,) in self.rows("SELECT DISTINCT fecha_proceso FROM raw_players")
        }

    def append_raw(self, rows: list) -> None:
        """Append rows to the raw table."""
        self._connection.from_arrow(make_arrow_table(rows, RAW)).insert_into(
            "raw_players"
        )

    def append_curated(self, query_name: str) -> None:
        """Append the result of a reference query to the curated table."""
        self._connection.sql(load_reference_sql(query_name)).insert_into("cur_players")

    def final_rows(self, as_of: date) -> list[tuple]:
        """Compute the final table's rows from the curated table as of the given date."""
        return self.rows(
            f"WITH run AS (SELECT DATE '{as_of}' AS as_of), snapshots AS (FROM cur_players) "
            f"FROM ({load_reference_sql('final_rows')})"
        )
