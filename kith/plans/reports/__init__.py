"""Text reports: mutual friends, top pairs, mutual friend profiles and lowest average friend age."""
