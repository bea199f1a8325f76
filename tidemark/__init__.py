"""tidemark: change-data-capture analytics on Spark.

Landed change logs of a source table become a keyed current-state table, kept
current by scheduled runs or Structured Streaming under one apply rule
(newest log position wins, deletes remembered), with point-in-time reads,
key histories, serving views, summaries and pipeline-health reports.

Packages: ``spec`` (table shape), ``functions`` (column functions),
``operators`` (DataFrame operators), ``sources`` (inputs and the state table),
``plans`` (jobs over a tables folder) and ``streaming`` (streaming jobs).
"""
