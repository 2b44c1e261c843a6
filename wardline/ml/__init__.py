"""Models fitted by distributed aggregation: logistic descent, naive Bayes, trees, SVMs."""
