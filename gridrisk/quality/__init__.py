"""Data tests and audits of the raw, landing and model layers."""
