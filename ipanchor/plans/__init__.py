"""Jobs that orchestrate the pipeline stages and write their results to tables."""
