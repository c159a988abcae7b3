"""Models trained on the corpus, held-out text or the request log."""
