"""tarmac: flight-delay ranking jobs on Spark DataFrames.

Raw flight and airline text lines go in; typed tables, quarantined lines, per-carrier
delay KPIs, rankings, diagnostics and published text tables come out. Every job is a
composition of built-in DataFrame operations planned by Catalyst.

* :mod:`tarmac.functions`: column expressions (positional split, strict number reads,
  JVM double printing).
* :mod:`tarmac.sources`: parsers for raw lines, text sinks.
* :mod:`tarmac.operators`: filters, aggregates, joins, orderings, estimates.
* :mod:`tarmac.plans`: end-to-end rankings, diagnostics, staged and incremental loads.
* :mod:`tarmac.streaming`: the same totals and rankings kept current over a stream.
* :mod:`tarmac.jobs`: one function per job, taking ``(spark, tables_dir)``.
"""
