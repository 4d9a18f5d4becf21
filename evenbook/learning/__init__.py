"""Models trained on analyst reviews, historical outcomes or unlabelled pool entries."""
