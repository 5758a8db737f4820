"""slatally: service-level analytics (time in work, availability, outages, bonus ledgers) on Apache Spark."""

__version__ = "0.1.0"
