"""Incremental jobs over landed feeds, run as Structured Streaming queries.

Each job reads a feed's appended files with a fixed schema, reduces every micro-batch to what the result needs, and
stores that under the batch's id. Reading combines the batches. A batch that is replayed after a crash overwrites its own
partition and nothing else, so no input is lost or counted twice.
"""
