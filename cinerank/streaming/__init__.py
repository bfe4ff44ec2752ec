"""Structured Streaming versions of the ingest jobs.

Each function starts one streaming query over a folder where export or page
files land, and returns the running ``StreamingQuery``.  Progress lives in the
checkpoint folder, so stopping the query and starting it again with the same
checkpoint resumes where it left off: sinks are either Spark's exactly-once file
sink or a full overwrite from complete-mode state.
"""
