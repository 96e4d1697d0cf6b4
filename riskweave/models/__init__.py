"""Gradient-boosted default model: design matrix, fitting, storage, validation and attribution."""
