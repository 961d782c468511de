"""Structured Streaming versions of the feed counts, ledger registration and vehicle load.

Sinks use ``foreachBatch`` and write committed folders named after the
micro-batch epoch: a batch replayed after a restart finds its folder and
skips, so the stream neither loses nor repeats rows.
"""
