"""Sources and sinks: raw tables, the order message topic (Kafka protocol or a
file drop with the same columns), partitioned relational reads, and layer
tables written with their quality tag."""
