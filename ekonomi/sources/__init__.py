"""Readers: delivered Parquet tables, landed files, CSV, JSON envelopes, the bond feed log."""
