"""Operators that prepare training text: packing, decontamination, encoding, archiving, scoring and deduplication."""
