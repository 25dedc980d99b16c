"""Graph and mobility analytics on Apache Spark."""
