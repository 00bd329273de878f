"""Operators that prepare training text for language models: language, quality and
toxicity scores, near-duplicate and repeated-passage removal, benchmark
decontamination, URL reputation, sequence packing and sharding."""
