"""Install prediction models: boosted trees, a neural network and logistic stackers."""
