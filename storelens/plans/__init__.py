"""Jobs over a folder of raw tables (``jobs``), incremental merges and ingest
(``incremental``), end-to-end stages (``stages``), the results scorecard and
the reference SQL used to test the jobs."""
