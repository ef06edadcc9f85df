"""Structured Streaming jobs that keep results current as rows land.

Every job uses ``foreachBatch`` and writes each micro-batch into partitions
keyed by its batch id, replacing them on a replay. With the query's
checkpoint tracking which input files were processed, a restart after a
stop or failure re-runs only unfinished batches, and a re-run batch
overwrites its own output instead of adding to it.

There is no watermark: session rows can land weeks late and must still be
counted, so the running state lives in partial tables keyed by batch rather
than in the streaming state store, and each batch rewrites only the dates or
visitor buckets it touched.
"""
