"""Structured Streaming jobs over the price feed.

Each ``start_*`` function takes a streaming DataFrame of price rows (see
:func:`price_stream`), the folder of the tables it maintains and a checkpoint
folder, and returns the running StreamingQuery. Sinks are exactly-once: either
Spark's own file sink, or ``foreachBatch`` writes keyed by the micro-batch id so
a batch replayed after a restart changes nothing.
"""
