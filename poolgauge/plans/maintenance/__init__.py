"""Table maintenance: upserts, incremental refreshes and downsampling."""
