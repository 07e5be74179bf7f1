"""Long-running Structured Streaming jobs.  Each start_* function returns the StreamingQuery; every
job checkpoints, so a restart neither loses nor repeats committed output."""
