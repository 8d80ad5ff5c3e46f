"""Column expressions: numbers and labels, topic message encoding and decoding, CSV line parsing."""
