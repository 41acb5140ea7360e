"""Column expressions: quote-kind tables, ticker parsing, id text, tiers, dates."""
