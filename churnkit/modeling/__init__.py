"""Churn model: seeded split, L2 logistic regression (MLlib), scoring and
evaluation against a constant no-churn baseline."""
