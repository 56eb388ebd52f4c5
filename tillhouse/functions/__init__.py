"""Column expressions for parsing raw text and applying the chain's business rules."""
