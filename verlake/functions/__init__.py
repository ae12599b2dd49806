"""Column expressions: reading feed text into typed values, and decoding push envelopes."""
