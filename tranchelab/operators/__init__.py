"""DataFrame-to-DataFrame steps of the quote, history, sheet and model jobs."""
