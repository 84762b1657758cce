"""A validated, incremental warehouse of road traffic and weather readings on Apache Spark."""
