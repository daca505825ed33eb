"""Structured Streaming jobs over arriving capture files and raw-zone landings.

Every job reads a file source with an explicit schema, keeps its progress in
a checkpoint folder (so a restart neither loses nor repeats input) and runs
with ``trigger(availableNow=True)``: it processes what has arrived and stops,
which suits a scheduled run; the same code runs continuously with a
processing-time trigger.

Aggregations whose results are updated as data arrives write every micro-batch
to an upsert log (``<out>/log/batch=<id>``, replaced if a batch is replayed);
the serving view keeps the newest version of each key.
"""
