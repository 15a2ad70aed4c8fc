"""Text corpus preprocessing for LLM training. See this package's `README.md` for each step."""
