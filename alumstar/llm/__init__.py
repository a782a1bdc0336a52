"""Training-data operators over text tables: quality, language, duplicates, personal data, packing."""
