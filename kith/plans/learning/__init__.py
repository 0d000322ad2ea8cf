"""Models trained on the network: link prediction, age regression, segmentation and embeddings."""
