"""Friendship statistics by age, birthday and location."""
