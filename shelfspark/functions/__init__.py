"""Column expressions for text, times, money, titles and promotions."""
