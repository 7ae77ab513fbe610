"""Reading, parsing, validating and writing event data."""
