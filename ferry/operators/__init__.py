"""DataFrame operators: registry, extraction, paging, envelopes, metrics,
stats and reports.  Each takes and returns DataFrames."""
