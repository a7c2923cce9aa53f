"""Jobs built from the operators: the load, normalisation, merges, reports and the classifier."""
