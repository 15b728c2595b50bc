"""End-to-end mart jobs: ingestion, full builds, incremental updates and benchmarks."""
