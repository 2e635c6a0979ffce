"""Training-data operators: archives, packing, search, language, near duplicates, safety, quality and mixing."""
