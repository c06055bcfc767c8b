"""Training-data preparation: filters, near-duplicate removal, extraction, packing and token files."""
