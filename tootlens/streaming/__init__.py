"""Structured Streaming jobs.

Every job takes a streaming source (a Kafka topic or landed files with the
same columns), writes under a checkpoint and survives restarts: after a stop
and restart the output equals one run over all input.

* Stateless fan-outs append through the exactly-once file sink.
* Scoring jobs run the batch scorer inside ``foreachBatch``: a post never
  spans micro-batches, so scoring needs no state.
* Running views either keep Spark state (hashtag counts, windowed trends with
  a watermark) or chain snapshots: batch N's snapshot is computed from batch
  N-1's snapshot and batch N's rows and overwritten if the batch is replayed.
"""
