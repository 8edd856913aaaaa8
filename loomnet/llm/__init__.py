"""Operators that prepare training text at corpus scale: tokens, scores, filters, duplicates, packing."""
