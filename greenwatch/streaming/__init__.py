"""Structured Streaming jobs: arriving observation files and catalog pages
keep the stored tables current. State lives in Spark's state store under a
checkpoint location, so a restarted query resumes without losing or
double-counting rows; each micro-batch upserts its changed keys into a
versioned table (see ``greenwatch.sinks.tables``), which is idempotent when a
batch is replayed."""
