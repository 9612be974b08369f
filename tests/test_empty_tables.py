"""Every query handles empty input tables."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from adweir.plans.catalog import all_queries
from tests.support import collect_records

# These queries return one row per check, table or setting, with zero counts for empty input.
FIXED_ROW_COUNTS = {
    "event_quality_report": 15,
    "metric_quality_report": 7,
    "table_row_counts": 9,
    "watermark_delay_sweep": 6,
    "dedup_retention_sweep": 5,
    "serving_database_load": 5,
}


@pytest.fixture(scope="module")
def empty_dir(odd_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("empty")
    for path in Path(odd_dir).iterdir():
        pq.write_table(pq.read_schema(path).empty_table(), output_dir / path.name)
    return str(output_dir)


@pytest.mark.parametrize("data_dir", ["empty"], indirect=True)
@pytest.mark.parametrize("query", all_queries().values())
def test_query_on_empty_tables(query, result):
    rows = collect_records(result)

    assert len(rows) == FIXED_ROW_COUNTS.get(query.__name__, 0)
    assert all(value == 0 for row in rows for value in list(row.values())[1:])
