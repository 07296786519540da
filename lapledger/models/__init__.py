"""Rating, network, prediction and recommendation models built from the records."""
