"""A star-schema warehouse of container terminal operations, built and analysed with Spark."""
