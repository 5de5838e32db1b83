"""A vehicle-telemetry lakehouse on PySpark: raw layer, star schema, data mart, audits, analytics and streaming."""

__version__ = "0.1.0"
