"""Sources: Kafka records, text lines, job profiles and the click-event load generator."""
