"""Structured Streaming jobs over message topics, ticket feeds and capture files.

Every job runs as ``readStream`` -> ``foreachBatch`` (or a file sink) with a
checkpoint in the shared checkpoint folder.  Per-batch results are written into
a ``batch_id`` folder once; a replay of the same batch finds it committed and
writes nothing, so a restarted query neither loses nor doubles a batch.  Results that must combine
across batches (counts per event-time window) are partial aggregates merged on
read, which keeps no unbounded state in the stream and still counts late
records in their own window.
"""
