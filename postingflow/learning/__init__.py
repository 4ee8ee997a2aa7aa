"""Models that learn job attributes from data rather than deriving them from rules."""
