"""Writers: partitioned tables, CSV / JSON Lines / Parquet exports."""
