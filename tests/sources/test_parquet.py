"""Tests for reading Parquet files in source order."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq

from tripyard.sources.parquet import read_parquet_in_order


def test_row_ids_are_ordered_by_filename_and_position(spark, tmp_path):
    pq.write_table(pa.table({"VendorID": [3, 1]}), tmp_path / "b.parquet")
    pq.write_table(
        pa.table({"VendorID": [9, 4, 7]}), tmp_path / "a.parquet", row_group_size=2
    )

    df = read_parquet_in_order(spark, str(tmp_path))
    assert df.columns == ["row_id", "vendorid"]
    assert [row.vendorid for row in df.orderBy("row_id").collect()] == [9, 4, 7, 3, 1]
