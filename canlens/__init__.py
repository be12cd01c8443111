"""canlens: CAN-bus telemetry analytics on Spark.

Builds a catalog of messages, signals and units from a fleet's DBC bus
dictionaries, decodes raw frame logs into physical readings (batch or
stream), presents both as a knowledge graph of triples, and answers
diagnostic questions over them. Everything is expressed with DataFrames,
Spark SQL functions and Structured Streaming.
"""

__version__ = "0.1.0"
