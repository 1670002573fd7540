"""Domain-specific column expressions for strings, dates, vote codes and URLs."""
