"""Fitted models: feature scaling, PCA, genre classifiers and the song recommender."""
