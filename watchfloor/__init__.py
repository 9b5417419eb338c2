"""Security-log analytics on Spark: from raw syslog lines to scored alerts and reports."""

__version__ = "0.1.0"
