"""tapeline: market-trade feed ingestion and reporting on Spark.

Raw feed frames (from Kafka topics, record archives or landed text files)
are decoded, routed, flattened into typed trades and validated; reports and
streams build on the resulting trade table.  See ``tapeline.plans`` for the
batch jobs and ``tapeline.streaming`` for the checkpointed streams.
"""

__version__ = "0.1.0"
