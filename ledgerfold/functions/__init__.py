"""Column expressions: measures, text parsing and report labels."""
