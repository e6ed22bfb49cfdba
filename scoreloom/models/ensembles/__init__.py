"""Bagged and boosted trees, trained on histograms of binned features."""
