"""Column expressions: numeric guards, JSON typing, prices, titles and display text."""
