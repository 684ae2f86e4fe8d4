"""Writers: declared tables, partitioned and bounded Parquet writes, JSON envelopes."""
