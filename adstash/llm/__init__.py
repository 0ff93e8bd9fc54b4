"""Operations on text corpora for training data: tokens, privacy, quality, duplicates, mixing and web archives."""
