"""Analyses of past runs, based on the JSON log lines that ``orderloom.jobs.tracking`` writes."""
