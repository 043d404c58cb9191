"""Text corpus preprocessing for LLM training. No other package depends on this one."""
