"""tracelake: host and network telemetry analytics on Spark.

Recorded kernel events, connect calls, trace-pipe messages, stored trace
logs and packet arrivals from many machines are processed as DataFrames,
in batch and in Structured Streaming. The library filters and
categorizes system activity, reconstructs outbound IPv4 connections from
call entries and returns, and detects packet floods from inter-arrival
gaps. It does not capture events itself.

Layout:

* ``tracelake.sources``   readers for the recorded tables and text logs
* ``tracelake.functions`` column expressions (address decoding, formats)
* ``tracelake.operators`` DataFrame-to-DataFrame operators
* ``tracelake.plans``     end-to-end queries and jobs over a table folder
* ``tracelake.sinks``     writers for tables, logs and reports
* ``tracelake.streaming`` the same jobs as Structured Streaming queries
"""

__version__ = "0.1.0"
