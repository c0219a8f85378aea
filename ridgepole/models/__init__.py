"""Model families, distributed training and tuning, and fitted models."""
