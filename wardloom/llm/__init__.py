"""Text preprocessing operators for LLM training. The rest of the library does not use them."""
