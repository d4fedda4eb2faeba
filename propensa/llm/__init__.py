"""Operations that turn a raw text corpus into training data: filters, near-duplicate joins, classifiers and mixing."""
