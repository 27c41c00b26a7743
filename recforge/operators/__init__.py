"""DataFrame operators: ingest, preparation, profiling, scoring, top-k, fold-in and fitting."""
