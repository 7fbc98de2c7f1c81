"""Global regression models, fitted once across all series, and hyperparameter search."""
