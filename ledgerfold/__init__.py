"""Subtotal reports over invoice ledgers, built on Apache Spark."""
