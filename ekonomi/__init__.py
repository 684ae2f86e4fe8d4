"""ekonomi: Spark jobs for economic and financial time series.

The package loads retail prices, government bond quotes, fund returns and
labour-force statistics into typed, partitioned tables, keeps them current
with incremental loads that are safe to rerun, and computes bond maturity
features, traded volumes, yield curves, correlations, histograms and the
Sahm recession indicator as DataFrame operators.

Layout:
    sources    readers for Parquet, CSV, JSON envelopes and the bond feed log
    sinks      declared tables, partitioned and bounded writes, load audits
    functions  column expressions (text cleaning, dates, bond maturity maths)
    operators  DataFrame -> DataFrame building blocks (cleaning, statistics,
               windows, ordering, joins, ingest state)
    plans      end-to-end jobs over a directory of tables, one per report
    streaming  the price ingest as a checkpointed file stream
"""

__version__ = "0.1.0"
