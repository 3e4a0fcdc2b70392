"""Ledger jobs composed from the operators. They take DataFrames and explicit paths as input."""
