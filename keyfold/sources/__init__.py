"""Sources: declared table schemas, topics (stored or Kafka) with message decoding, text folders."""
