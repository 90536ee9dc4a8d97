"""Fixture for reading the text tables at the smallest scale factor as plain Python values."""

import pyarrow.parquet as pq
import pytest

from tillwatch.sources.tables import get_table_path


@pytest.fixture(scope="session")
def table(shop_dir):
    """Return a function that reads a column into a dict keyed by the table's first column."""

    def read_column(table_name: str, column: str = "text") -> dict:
        arrow_table = pq.read_table(get_table_path(shop_dir, table_name))
        return dict(
            zip(arrow_table.column(0).to_pylist(), arrow_table[column].to_pylist())
        )

    return read_column
