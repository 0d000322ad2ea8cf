"""Pairwise user analytics: mutual friends, closeness and friend recommendations."""
