"""Structured Streaming versions of the incremental jobs.

Every stream reads the export's ``raw_events`` with the declared schema,
keeps its progress in a checkpoint under the warehouse folder and writes with
exactly-once semantics: append-only results go to Spark's file sink (whose
commit log hides uncommitted files), and jobs whose rows change later write each
batch's rows with its batch id to plain Parquet, where readers take the latest
row of each key. A batch that is run again after a restart changes nothing.
"""
