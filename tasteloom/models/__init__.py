"""Learners and their fitted models. A learner is an immutable set of hyperparameters with a ``fit`` method."""
