"""Generic DataFrame transformations with no invoice-specific logic."""
