"""Supervised and unsupervised models, and hyperparameter search."""
