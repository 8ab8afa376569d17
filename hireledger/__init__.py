"""Hiring analytics and tamper detection for signed offers, built on Apache Spark."""
