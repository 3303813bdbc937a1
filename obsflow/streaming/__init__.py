"""Structured Streaming variants of the layer jobs and monitors.

Every query keeps its progress (and any state) in a checkpoint folder, so a stopped
query resumes where it left off. Sinks that are not exactly-once by themselves
(catalog-table appends inside ``foreachBatch``) record each committed micro-batch
and skip a batch that was already committed when it is replayed after a restart.
"""
