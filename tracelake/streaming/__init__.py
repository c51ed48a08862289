"""The monitors as Structured Streaming queries.

Sources are file streams over the recorded tables (or log folders) with
fixed schemas; outputs go to file sinks or to per-batch tables
(``tracelake.sinks.batches``), so restarting from the checkpoint neither
loses nor repeats output. Order-dependent monitors continue each key's
sequence from its last row (``tracelake.streaming.carried``) and share the
batch operators.
"""
