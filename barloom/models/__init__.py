"""Train, store, score and evaluate models that predict the next return."""
