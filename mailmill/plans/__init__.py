"""Restartable jobs that update a store, a database or a saved model."""
