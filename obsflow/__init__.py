"""obsflow: turn polled weather observations into analysis-ready tables on Apache Spark.

The library is a set of DataFrame-to-DataFrame operators (``obsflow.operators``),
table sources and sinks (``obsflow.sources``), column expressions
(``obsflow.functions``), batch jobs that chain them (``obsflow.plans``) and
Structured Streaming variants of those jobs (``obsflow.streaming``).
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
