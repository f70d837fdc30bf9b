"""DataFrame operators: cleaning, the market report, text analytics, card extraction."""
