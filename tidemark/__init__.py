"""tidemark: event-stream ingestion on Spark DataFrames and Structured Streaming.

Events are labelled and encoded as tab-separated wire text, published to a
topic (Kafka or a Parquet directory), read back as a restartable stream or a
table, decoded, screened for malformed messages, numbered, sharded, and
written as audit tables and time-rotated text files.

Subpackages:

- ``functions``: column expressions (wire codec, UTF-8 repair, time helpers).
- ``operators``: DataFrame transforms (codec, sequencing, rotation, layout).
- ``sources``: tables, topics and file sinks.
- ``plans``: the analytical jobs over the ingestion tables, one function per job.
- ``streaming``: Structured Streaming jobs with checkpointed state.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
